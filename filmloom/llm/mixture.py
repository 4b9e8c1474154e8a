"""Deficit round-robin scheduling over token queues, resumable at any window.

In each round, every non-empty queue receives its weighted share of one window as credit. It emits as many whole tokens
as its credit covers and carries the fractional remainder (its deficit) into the next round. Unused credit from an
exhausted queue is redistributed to the others. The output of all rounds is concatenated and split into windows.

The cumulative credit and deficits at any round can be computed from the queue lengths and weights. A task can
therefore start at any window with the exact deficits, without waiting for earlier windows to be processed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction


class WeightedRoundRobin:
    """Schedule for queues with the given ``lengths`` and positive ``weights``. Supports at most ``window`` queues."""

    def __init__(self, lengths: Sequence[int], weights: Sequence[int], window: int):
        self.lengths = list(lengths)
        self.weights = list(weights)
        self.window = window
        self.tokens = sum(lengths)
        self.windows = -(-self.tokens // window)
        # Each phase ends when the next queue is exhausted.
        self._phase_ends, self._phases = [], []
        drained_tokens, active_weight = 0, sum(weights)
        for length, weight in sorted(
            zip(lengths, weights), key=lambda queue: Fraction(*queue)
        ):
            self._phase_ends.append(drained_tokens + length * active_weight // weight)
            self._phases.append((drained_tokens, active_weight))
            drained_tokens = drained_tokens + length
            active_weight = active_weight - weight

    def sent_before(self, window: int) -> list[int]:
        """Return the number of tokens each queue emits before the given window index."""
        sent_counts = self._sent_in(window)
        # Deficits leave spare capacity at the end of the previous window, which the next round fills in queue order.
        spare_capacity = min(window * self.window, self.tokens) - sum(sent_counts)
        for queue_index, next_sent_count in enumerate(self._sent_in(window + 1)):
            extra_tokens = min(
                spare_capacity, next_sent_count - sent_counts[queue_index]
            )
            sent_counts[queue_index] += extra_tokens
            spare_capacity -= extra_tokens
            if not spare_capacity:
                break
        return sent_counts

    def _sent_in(self, num_rounds: int) -> list[int]:
        """Return each queue's emitted token count after ``num_rounds`` rounds (cumulative credit minus deficit)."""
        total_credit = min(num_rounds * self.window, self.tokens)
        drained_tokens, active_weight = self._phases[
            bisect_left(self._phase_ends, total_credit)
        ]
        active_credit = total_credit - drained_tokens
        return [
            min(length, active_credit * weight // active_weight)
            for length, weight in zip(self.lengths, self.weights)
        ]
