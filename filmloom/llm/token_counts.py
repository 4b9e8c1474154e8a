"""Token counting for a unigram tokenizer, reusing computation across words with a common prefix."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.llm.batches import WordCache, EncodedWords, slice_batches
from filmloom.llm.columns import text_or_empty

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Scores are fixed-point integers (millionths), so sums and ties do not depend on summation order.
SCORE_UNIT = 1e-6
# Each byte of an out-of-vocabulary character scores this much lower than the rarest piece.
UNKNOWN_PENALTY = 10.0
# A cost packs the negated score into the high bits and the token count, as a tiebreaker, into this many low bits.
_COUNT_BITS = 32
_WORDS_PER_TRIE = 2_000


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load the log-probabilities of a SentencePiece model's normal (non-special) pieces.

    A unigram model stores them directly. A BPE model stores ranks instead, which are converted to probabilities
    using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic)
        for rank, piece in enumerate(sorted(scores, key=lambda p: -scores[p]), 1)
    }


def count_tokens(documents: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and the ``n_tokens`` and ``log_probability`` of its best segmentation.

    Text is split on ASCII whitespace into pre-tokens, each prefixed with ``WORD_START``. Out-of-vocabulary characters
    fall back to one token per UTF-8 byte, and ties go to the segmentation with the fewest tokens. Null or empty text
    yields zeros. Rows are processed independently without a shuffle, so null and duplicate ids pass through. Other
    columns are ignored. Texts and words are never truncated.
    """
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"pieces": _build_piece_trie(scores)}
    )
    byte_cost = _score_to_cost(min(scores.values(), default=0.0) - UNKNOWN_PENALTY)

    def score_words(words: list[str]) -> pa.Array:
        costs = {}
        # Sorting groups words by prefix, so small tries retain almost all of the prefix reuse.
        for word_batch in batched(sorted(words), _WORDS_PER_TRIE):
            trie = PrefixTrie(broadcast_state.value["pieces"], byte_cost)
            costs.update((word, trie.insert(WORD_START + word)) for word in word_batch)
        unpacked_costs = [divmod(costs[word], 1 << _COUNT_BITS) for word in words]
        return pa.array(
            unpacked_costs, pa.struct({"loss": pa.int64(), "tokens": pa.int64()})
        )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so a word cache stored there is reused too.
        cache = broadcast_state.value.setdefault("memo", WordCache(score_words))
        for batch in slice_batches(batches, "text"):
            words = EncodedWords.of(batch["text"])
            losses, token_counts = (
                words.totals(column.to_numpy())
                for column in cache(words.distinct).flatten()
            )
            metrics = {
                "n_words": np.diff(words.bounds),
                "n_tokens": token_counts,
                "log_probability": -losses * SCORE_UNIT,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **metrics})

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return texts.mapInArrow(
        count_partition_tokens,
        "doc_id bigint, n_words bigint, n_tokens bigint, log_probability double",
    )


class PrefixTrie:
    """A trie of pre-tokens in which each node caches the forward (Viterbi) cost of its prefix.

    A node is (children, cost, partial matches). A partial match pairs the vocabulary trie node reached by a suffix of
    the prefix with the cost up to the start of that suffix, so a child can be computed from its parent alone.
    """

    def __init__(self, pieces: dict, byte_cost: int):
        self._pieces, self._byte_cost = pieces, byte_cost
        self._root = ({}, 0, [(pieces, 0)])

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return the cost of its best segmentation."""
        node = self._root
        for character in pre_token:
            node = node[0].get(character) or self._grow(node, character)
        return node[1]

    def _grow(self, parent: tuple, character: str) -> tuple:
        children, cost, partial_matches = parent
        best_cost = cost + self._byte_cost * len(character.encode())
        next_matches = []
        for piece_node, prefix_cost in partial_matches:
            if character in piece_node:
                subtrie, piece_cost = piece_node[character]
                if piece_cost is not None and prefix_cost + piece_cost < best_cost:
                    best_cost = prefix_cost + piece_cost
                if subtrie:
                    next_matches.append((subtrie, prefix_cost))
        next_matches.append((self._pieces, best_cost))
        child = children[character] = ({}, best_cost, next_matches)
        return child


def _build_piece_trie(scores: Mapping[str, float]) -> dict:
    """Build the vocabulary trie, mapping each character to [subtrie, cost of the piece ending there or None]."""
    root = {}
    for piece, score in scores.items():
        entry = [root, None]
        for character in piece:
            entry = entry[0].setdefault(character, [{}, None])
        entry[1] = _score_to_cost(score)
    return root


def _score_to_cost(score: float) -> int:
    return (round(-score / SCORE_UNIT) << _COUNT_BITS) + 1
