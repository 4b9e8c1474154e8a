"""Synthetic texts and document DataFrames for tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.sources.tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Ünï\u0301code İ 😀😀 漢字 no\u00a0break\u2028line \x00 \x1c",
    "\ufeffa\r\n\r\nb\n",
    "<|endoftext|> \\ </turn>",
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row node document line words size count component bucket spans features level hits section _salt".split()
CONFLICTING_COLUMNS += ["a.b"]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to contain repeated n-grams."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    """Generate one line of random words."""
    return " ".join(words(rng, count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens) or 1)
        tokens[index : index + 1] = words(rng, rng.choice((0, 1, 1, 2)))
    return " ".join(tokens)


def documents(
    spark, rows, source=lambda doc_id: "web", lang=lambda doc_id: "en"
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    data = [
        (
            doc_id,
            text,
            lang(doc_id),
            source(doc_id),
            None if text is None else len(text),
        )
        for doc_id, text in rows
    ]
    return literal_table(
        spark,
        data,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def reference_components(sets: list[set], threshold_percent: int = 80) -> list[int]:
    """Label each set with the lowest index in its connected component, using brute-force comparison."""
    labels = list(range(len(sets)))
    for i, j in reference_similar_pairs(sets, threshold_percent):
        low, high = sorted((labels[i], labels[j]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def reference_similar_pairs(
    sets: list[set], threshold_percent: int = 80
) -> list[tuple[int, int]]:
    """Return the index pairs of all non-empty sets whose Jaccard similarity meets the threshold."""
    return [
        (i, j)
        for j, b in enumerate(sets)
        for i, a in enumerate(sets[:j])
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
