import math
import random
import re

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from filmloom.llm import batches
from filmloom.llm.plans import COUNTING_MODEL
from filmloom.llm.token_counts import (
    UNKNOWN_PENALTY,
    WORD_START,
    count_tokens,
    load_piece_scores,
)
from filmloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import assert_same_rows, index_by_key, get_physical_plan, records

SCORES = {
    WORD_START: -2,
    "a": -2,
    "b": -3,
    "ab": -5,
    "aa": -4.5,
    "bab": -4,
    f"{WORD_START}ab": -9,
    "cb": -1,
}


def segmentations(word):
    """Yield (score, negated token count) for every segmentation of a word."""
    if not word:
        yield 0.0, 0
        return
    n_bytes = len(word[0].encode())
    prefixes = [(1, n_bytes * (min(SCORES.values()) - UNKNOWN_PENALTY), n_bytes)]
    prefixes += [
        (len(piece), score, 1)
        for piece, score in SCORES.items()
        if word.startswith(piece)
    ]
    for length, score, n_tokens in prefixes:
        yield from (
            (score + suffix_score, neg_count - n_tokens)
            for suffix_score, neg_count in segmentations(word[length:])
        )


def test_counts_match_best_brute_force_segmentation(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join("".join(rng.choices("aabbcé", k=k)) for k in range(1, 8))
            for _ in range(60)
        ),
    ]
    rows = [*enumerate(texts), (None, "ab"), (3, texts[3])]
    expected = []
    for doc_id, text in rows:
        best = [
            max(segmentations(WORD_START + word))
            for word in re.findall(r"[^ \t-\r]+", text or "")
        ]
        metrics = {
            "n_tokens": -sum(neg_count for _, neg_count in best),
            "log_probability": math.fsum(s for s, _ in best),
        }
        expected.append({"doc_id": doc_id, "n_words": len(best), **metrics})
    counts_df = count_tokens(add_conflicting_columns(documents(spark, rows)), SCORES)
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_counts_match_unigram_tokenizer_with_same_vocabulary(spark):
    scores = load_piece_scores(resolve_tokenizer_path(COUNTING_MODEL))
    rng = random.Random(2)
    assert math.fsum(map(math.exp, scores.values())) == pytest.approx(1)
    texts = [
        "The quick brown fox isn't here, 12 times.",
        prose(rng, 30_000),
        prose(rng, 20_000).replace(" ", ""),
    ]
    tokenizer = Tokenizer(models.Unigram(list(scores.items())))
    counts_by_doc = index_by_key(
        count_tokens(documents(spark, enumerate(texts)), scores), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        pre_tokens = [WORD_START + word for word in text.split()]
        assert counts_by_doc[doc_id]["n_tokens"] == len(
            tokenizer.encode(pre_tokens, is_pretokenized=True)
        )


def test_word_cache_avoids_recomputation_until_full(monkeypatch):
    cache_misses = []
    cache = batches.WordCache(
        lambda words: cache_misses.extend(words)
        or pa.array(map(len, words), pa.int64())
    )
    assert cache(pa.array(["a", "bb"])).to_pylist() == [1, 2]
    assert cache(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    monkeypatch.setattr(batches, "MEMO_BYTES", 0)
    assert cache(pa.array(["bb"])).to_pylist() == [2]
    assert cache_misses == ["a", "bb", "ccc", "bb"]


def test_empty_input_returns_no_rows(spark):
    assert records(count_tokens(documents(spark, []), SCORES)) == []
