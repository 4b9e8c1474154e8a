import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from filmloom.llm.mixture import WeightedRoundRobin
from filmloom.llm.packing import PackingConfig, pack_sequences
from filmloom.llm.plans import CHAT_TOKENIZER, PACKING_TOKENIZER
from filmloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import records


def reference_round_robin(lengths, weights, window):
    """Return the queue index of each token by simulating deficit round robin one round at a time."""
    remaining = list(lengths)
    deficits = [Fraction(0)] * len(lengths)
    queue_order = []
    while any(remaining):
        credit = Fraction(window)
        while credit and (
            active := [
                queue
                for queue, deficit in enumerate(deficits)
                if deficit < remaining[queue]
            ]
        ):
            share = credit / sum(weights[queue] for queue in active)
            for queue in active:
                allocated = min(
                    share * weights[queue], remaining[queue] - deficits[queue]
                )
                deficits[queue] += allocated
                credit -= allocated
        for queue, deficit in enumerate(deficits):
            queue_order += [queue] * int(deficit)
            remaining[queue] -= int(deficit)
            deficits[queue] -= int(deficit)
    return queue_order


@pytest.mark.parametrize("seed", range(40))
def test_schedule_resumes_at_any_window(seed):
    rng = random.Random(seed)
    lengths = [rng.choice((0, 1, rng.randrange(300))) for _ in range(rng.randint(1, 7))]
    weights = [rng.randint(1, 50) for _ in lengths]
    window = rng.randint(7, 30)
    queue_order = reference_round_robin(lengths, weights, window)
    schedule = WeightedRoundRobin(lengths, weights, window)
    for i in range(schedule.windows + 2):
        assert schedule.sent_before(i) == [
            queue_order[: i * window].count(q) for q in range(len(lengths))
        ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, CHAT_TOKENIZER])
def test_packs_every_token_exactly_once(shuffling_spark, name):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(90)) for _ in range(80)),
        prose(rng, 20_000),
        "x" * 9_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs_df = documents(
        shuffling_spark,
        rows,
        source=lambda _: rng.choice(["hot", "hot", "a", "b", "c", "d", None]),
    )
    config = PackingConfig(window=100, max_sources=3, windows_per_block=7)
    sequences = records(
        pack_sequences(
            add_conflicting_columns(docs_df).repartition(5),
            resolve_tokenizer_path(name),
            config,
        )
    )

    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )
    actual = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence["input_ids"], "<u4").tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset and piece["length"] > 0
            piece_tokens = enumerate(
                ids[offset : offset + piece["length"]], piece["start"]
            )
            actual.update(
                (piece["doc_id"], piece["doc_tokens"], *token) for token in piece_tokens
            )
            offset += piece["length"]
        assert offset == sequence["n_tokens"] and not any(ids[offset:])
        assert offset == 100 or sequence["sequence_id"] == len(sequences) - 1
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


def test_windows_match_target_mixture_until_a_source_is_exhausted(spark):
    docs_df = documents(
        spark,
        [(doc_id, "the " * 99) for doc_id in range(90)],
        source=lambda doc_id: "abc"[doc_id % 3],
    )
    targets = {"a": 0.6, "b": 0.395, "c": 0.005}
    config = PackingConfig(window=64, proportions=targets, windows_per_block=5)
    token_counts = defaultdict(Counter)
    for sequence in records(
        pack_sequences(
            docs_df.repartition(4), resolve_tokenizer_path(PACKING_TOKENIZER), config
        )
    ):
        for piece in sequence["pieces"]:
            token_counts[sequence["sequence_id"]][piece["source"]] += piece["length"]
    cumulative_counts = Counter()
    for sequence_id in range(int(3000 / 0.6 / 64)):
        cumulative_counts += token_counts[sequence_id]
        for source, proportion in targets.items():
            assert abs(token_counts[sequence_id][source] - 64 * proportion) < 3
            assert (
                abs(cumulative_counts[source] - 64 * proportion * (sequence_id + 1)) < 2
            )


@pytest.mark.parametrize(("tokens", "stored"), [(8, 8), (9, 2048)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, tokens, stored):
    docs_df = documents(spark, [(1, "the " * (tokens - 1))])
    [sequence] = records(
        pack_sequences(docs_df, resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    assert (sequence["n_tokens"], len(sequence["input_ids"])) == (tokens, 4 * stored)


def test_empty_input_returns_no_rows(spark):
    assert (
        records(
            pack_sequences(
                documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
            )
        )
        == []
    )
