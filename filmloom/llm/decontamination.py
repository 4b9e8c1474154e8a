"""Detect and remove benchmark contamination in training documents."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filmloom.llm.batches import to_record_batch, slice_batches
from filmloom.llm.suffix_automaton import SuffixAutomaton
from filmloom.sources.workspace import pin

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces, preserving byte offsets.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_ITEM_OVERHEAD_BYTES = 16
_FINDINGS_SCHEMA = pa.schema(
    {
        "hits": pa.list_(pa.list_(pa.int64())),
        "item_ids": pa.list_(pa.string()),
        "longest_match": pa.int64(),
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "remainder": pa.binary(),
    }
)


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for n-gram matching against benchmark items.

    A word matches if it is part of an n-gram of length ``window`` shared with an item, or of a full match of a
    shorter item. A document is contaminated if at least ``max_hit_percent`` percent of its words match. Items are
    processed in blocks of about ``block_bytes`` of text, with one pass over the documents per block. A block's
    automaton uses roughly 100 times that much memory.
    """

    window: int = 13
    max_hit_percent: int = 5
    block_bytes: int = 4 * 2**20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark`` (item_id, text), overwriting same-named columns.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted distinct strings), ``longest_match`` (in words), ``contaminated``
    and ``clean_text`` (the text with matched spans removed). Words are sequences of ASCII letters, digits and
    non-ASCII characters, compared ignoring ASCII case. Null texts have no words and stay null. Items with a null id
    still match but are omitted from ``item_ids``. Rows are processed independently without a shuffle, so null and
    duplicate ids pass through. If the benchmark is empty, all documents are clean.
    """
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in from_arrow_schema(_FINDINGS_SCHEMA)
    ]
    df = documents.select(
        F.struct("*").alias("row"), F.col("text").cast("binary"), *null_cols
    )
    df = df.withColumn("row", F.col("row").withField("text", F.lit("")))
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, rule.block_bytes)
    ):
        df = _scan_with_automaton(
            pin(df) if block_index else df, SuffixAutomaton.of(items, rule.window)
        )

    findings = {
        name: F.col(name) for name in ("n_words", "n_hit", "item_ids", "longest_match")
    }
    findings["contaminated"] = F.expr(
        f"n_hit > 0 AND 100 * n_hit >= {rule.max_hit_percent} * n_words"
    )
    findings["clean_text"] = F.coalesce("remainder", "text").cast("string")
    row = F.col("row").withField("text", F.col("text").cast("string"))
    for name, value in findings.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the ``text`` of the rest, preserving all columns."""
    wrapped_df = documents.select(F.struct("*").alias("original"), "text")
    wrapped_df = wrapped_df.withColumn(
        "original", F.col("original").withField("text", F.lit(""))
    )
    annotated_df = find_contamination(wrapped_df, benchmark, rule)
    cleaned_row = F.col("original").withField("text", F.col("clean_text"))
    return (
        annotated_df.where(~F.col("contaminated"))
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Hash-partition distinct items into one or more blocks, each within ``max_bytes`` excluding its largest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).dropna(subset="text")
    items = pin(
        items.distinct().withColumn("size", F.length("text") + _ITEM_OVERHEAD_BYTES)
    )
    num_blocks = (items.agg(F.sum("size")).first()[0] or 0) // max_bytes + 1
    while True:
        bucketed_df = items.withColumn(
            "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        )
        stats = (
            bucketed_df.groupBy("block")
            .agg(F.expr(f"sum(size) - max(size) > {max_bytes} AS too_large"))
            .collect()
        )
        if not any(row.too_large for row in stats):
            break
        num_blocks += num_blocks // 2 + 1
    for block_id in sorted(row.block for row in stats) or [0]:
        block_items = bucketed_df.where(F.col("block") == block_id).collect()
        yield [
            (item.item_id, bytes(item.text).translate(_NORMALISATION_TABLE).split())
            for item in block_items
        ]


def _scan_with_automaton(df: DataFrame, automaton: SuffixAutomaton) -> DataFrame:
    """Scan the documents with one automaton and merge its matches into the accumulated findings."""
    broadcast_tables = df.sparkSession.sparkContext.broadcast(tuple(automaton))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = SuffixAutomaton(*broadcast_tables.value)
        for batch in slice_batches(batches, "text"):
            columns = (
                batch.select(["text", "hits", "item_ids", "longest_match"])
                .to_pydict()
                .values()
            )
            findings = to_record_batch(
                [_update_findings(matcher, *row) for row in zip(*columns)],
                _FINDINGS_SCHEMA,
            )
            yield pa.record_batch(
                [batch["row"], batch["text"], *findings.columns],
                names=batch.schema.names,
            )

    return df.mapInArrow(scan_partition, df.schema)


def _update_findings(
    matcher: SuffixAutomaton,
    text: bytes | None,
    hits: list | None,
    ids: list | None,
    longest: int | None,
):
    normalised = (text or b"").translate(_NORMALISATION_TABLE)
    words = normalised.split()
    new_hits, new_ids, new_longest = matcher.scan(words)
    hits = _merge_ranges([*new_hits, *map(tuple, hits or ())])
    ids = sorted(new_ids.union(ids or ()) - {None})
    remainder = _remove_hit_spans(text, normalised, hits) if hits else None
    return (
        hits,
        ids,
        max(new_longest, longest or 0),
        len(words),
        sum(end - start for start, end in hits),
        remainder,
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_hit_spans(text: bytes, normalised: bytes, hits: list[list[int]]) -> bytes:
    """Remove the text from the first word through the last word of each matched range."""
    word_spans = [match.span() for match in re.finditer(rb"[^ ]+", normalised)]
    offsets = [
        0,
        *(
            pos
            for start, end in hits
            for pos in (word_spans[start][0], word_spans[end - 1][1])
        ),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
