"""Pack documents into training sequences that each match a target source mixture.

Each source is a token queue, and :mod:`filmloom.llm.mixture` determines how many tokens each window takes from it.
Documents are tokenized within their input partitions. The token ids are then shuffled once, into blocks of
consecutive windows, so a task holds one block at a time regardless of source or document size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmloom.llm.batches import slice_batches, lengths_to_offsets
from filmloom.llm.columns import text_or_empty
from filmloom.llm.mixture import WeightedRoundRobin
from filmloom.llm.tokenizing import DocumentEncoder, get_token_id_dtype, load_tokenizer
from filmloom.operators.lookup import Lookup
from filmloom.sources.workspace import pin

ID_BYTES = 4
_WEIGHT_SCALE = 2**30
_DOCUMENT_SCHEMA = "doc_id bigint, source string, doc_tokens bigint"
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, input_ids binary, "
    f"pieces array<struct<{_DOCUMENT_SCHEMA}, start bigint, length bigint, offset bigint>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``window`` tokens, with ``end_id`` appended to each document.

    ``proportions`` maps sources to relative weights; unlisted sources share one queue, weighted by its share of the
    corpus. Every token is packed exactly once, so the mixture holds until a source is exhausted, after which the
    remaining sources keep their ratios. Without ``proportions``, each source keeps its corpus share across all
    sequences; the top ``max_sources`` by document count get dedicated queues and the rest share one.
    """

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    proportions: Mapping[str, float] | None = None
    max_sources: int = 63
    windows_per_block: int = 256

    def __post_init__(self) -> None:
        if self.proportions and min(self.proportions.values()) <= 0:
            raise ValueError(
                "Proportions must be positive; filter out a source to leave it out."
            )
        if (
            len(self.proportions) if self.proportions else self.max_sources
        ) >= self.window:
            raise ValueError(
                "A window needs more tokens than there are sources with a queue of their own."
            )


def pack_sequences(
    documents: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence: zero-based ``sequence_id``, ``n_tokens``, ``input_ids`` and ordered ``pieces``.

    ``input_ids`` are little-endian unsigned 32-bit integers. Every sequence but the last is full; the last is padded
    to the window size unless its length is a power of two. Each piece has ``doc_id``, ``source``, ``doc_tokens``, its
    ``start`` in the document, its ``length`` and its ``offset`` in the sequence. Documents are queued in read order
    and split wherever their queue's token quota for a window ends.

    Null text encodes to just the end id, and a null source is treated as an empty string. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored, and empty input yields no sequences.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    dtype = np.dtype(get_token_id_dtype(tokenizer))
    texts = documents.select(
        F.col("doc_id").cast("long"),
        *[text_or_empty(name).alias(name) for name in ("source", "text")],
    )
    sources = list(
        config.proportions or _get_largest_sources(texts, config.max_sources)
    )
    encoded = pin(
        _encode_documents(texts, tokenizer, dtype, sources, config).withColumn(
            "chunk", F.spark_partition_id()
        )
    )

    # One row per queue and input partition, so the window function is cheap regardless of source size.
    chunks = encoded.groupBy("queue", "chunk").agg(F.sum("doc_tokens").alias("tokens"))
    running_total = F.sum("tokens").over(Window.partitionBy("queue").orderBy("chunk"))
    chunks = Lookup.of(chunks.withColumn("before", running_total - F.col("tokens")))
    tokens_by_queue = dict(chunks.rows.groupBy("queue").sum("tokens").collect())
    queue_lengths = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    schedule = WeightedRoundRobin(
        queue_lengths,
        _compute_queue_weights(queue_lengths, config.proportions),
        config.window,
    )

    queued_docs = encoded.join(chunks.hinted(), ["queue", "chunk"]).withColumn(
        "position", F.expr("position + before")
    )
    parts = _split_at_block_boundaries(
        queued_docs.drop("chunk", "tokens", "before"),
        schedule,
        dtype,
        config.windows_per_block,
    )
    return parts.groupBy("block").applyInArrow(
        lambda block: _assemble_sequences(block, schedule, dtype, config),
        _SEQUENCE_SCHEMA,
    )


def _get_largest_sources(texts: DataFrame, limit: int) -> list[str]:
    top_sources = (
        texts.groupBy("source").count().orderBy(F.desc("count"), "source").limit(limit)
    )
    return [row.source for row in top_sources.collect()]


def _compute_queue_weights(
    lengths: list[int], proportions: Mapping[str, float] | None
) -> list[int]:
    if proportions:
        scale = _WEIGHT_SCALE * sum(lengths[:-1]) / sum(proportions.values())
        lengths = [
            *(round(proportion * scale) for proportion in proportions.values()),
            _WEIGHT_SCALE * lengths[-1],
        ]
    return [max(length, 1) for length in lengths]


def _encode_documents(
    texts: DataFrame,
    tokenizer,
    dtype: np.dtype,
    sources: list[str],
    config: PackingConfig,
) -> DataFrame:
    """Tokenize each document into ``ids`` and assign its ``queue`` and partition-local ``position`` in that queue."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
        encoder = broadcast_state.value.setdefault(
            "encoder",
            DocumentEncoder(broadcast_state.value["tokenizer"], config.end_id, dtype),
        )
        queue_offsets = np.zeros(len(sources) + 1, np.int64)
        for batch in slice_batches(batches, "text"):
            ids = encoder(batch["text"])
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64) // dtype.itemsize
            )
            queues = (
                pc.index_in(batch["source"], pa.array(sources, pa.string()))
                .fill_null(len(sources))
                .to_numpy()
            )
            positions = np.empty_like(token_counts)
            for queue in np.unique(queues):
                starts = queue_offsets[queue] + lengths_to_offsets(
                    token_counts[queues == queue]
                )
                positions[queues == queue], queue_offsets[queue] = (
                    starts[:-1],
                    starts[-1],
                )
            columns = {
                "doc_tokens": token_counts,
                "queue": queues,
                "position": positions,
                "ids": ids,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "source": batch["source"], **columns}
            )

    return texts.mapInArrow(
        encode_batches, f"{_DOCUMENT_SCHEMA}, queue int, position bigint, ids binary"
    )


def _split_at_block_boundaries(
    queued_docs: DataFrame,
    schedule: WeightedRoundRobin,
    dtype: np.dtype,
    windows_per_block: int,
) -> DataFrame:
    """Split each document into one row per ``block`` it spans, with the part's ``start`` offset in the document."""
    blocks = range(-(-schedule.windows // windows_per_block))

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_queue_offsets = lru_cache(maxsize=4096)(
            lambda block: schedule.sent_before(block * windows_per_block)
        )
        for batch in slice_batches(batches, "ids"):
            parts = []
            columns = batch.select(["queue", "position", "ids"]).to_pydict().values()
            for row_index, (queue, doc_start, ids) in enumerate(zip(*columns)):
                position = doc_start
                doc_end = doc_start + len(ids) // dtype.itemsize
                while position < doc_end:
                    block = (
                        bisect_right(
                            blocks,
                            position,
                            key=lambda block: get_queue_offsets(block)[queue],
                        )
                        - 1
                    )
                    part_end = min(doc_end, get_queue_offsets(block + 1)[queue])
                    part_ids = ids[
                        (position - doc_start)
                        * dtype.itemsize : (part_end - doc_start)
                        * dtype.itemsize
                    ]
                    parts.append(
                        (row_index, position, part_ids, block, position - doc_start)
                    )
                    position = part_end
            row_indices, *values = zip(*parts)
            result = batch.select(["doc_id", "source", "doc_tokens", "queue"]).take(
                pa.array(row_indices)
            )
            for name, column in zip(("position", "ids", "block", "start"), values):
                result = result.append_column(name, pa.array(column))
            yield result

    return queued_docs.mapInArrow(
        split_documents,
        f"{_DOCUMENT_SCHEMA}, queue int, position bigint, ids binary, block bigint, start bigint",
    )


def _assemble_sequences(
    parts: pa.Table,
    schedule: WeightedRoundRobin,
    dtype: np.dtype,
    config: PackingConfig,
) -> pa.Table:
    """Build one block's sequences: concatenate its tokens in queue order, then scatter each quota into its window."""
    first_window = parts["block"][0].as_py() * config.windows_per_block
    end_window = min(first_window + config.windows_per_block, schedule.windows)
    quotas = np.diff(
        [
            schedule.sent_before(window)
            for window in range(first_window, end_window + 1)
        ],
        axis=0,
    )
    quota_starts = lengths_to_offsets(quotas.T.ravel())
    shifts = (
        lengths_to_offsets(quotas.ravel())[:-1].reshape(quotas.shape).T.ravel()
        - quota_starts[:-1]
    )

    parts = parts.sort_by([("queue", "ascending"), ("position", "ascending")])
    concatenated_ids = np.frombuffer(b"".join(parts["ids"].to_pylist()), dtype)
    packed_ids = np.full((len(quotas), config.window), config.pad_id, f"<u{ID_BYTES}")
    packed_ids.ravel()[
        np.arange(len(concatenated_ids)) + np.repeat(shifts, quotas.T.ravel())
    ] = concatenated_ids

    # A piece ends at a document boundary or a quota boundary.
    part_starts = lengths_to_offsets(
        pc.binary_length(parts["ids"]).to_numpy() // dtype.itemsize
    )
    boundaries = np.union1d(part_starts, quota_starts)
    output_offsets = (
        boundaries[:-1]
        + shifts[np.searchsorted(quota_starts, boundaries[:-1], "right") - 1]
    )
    order = np.argsort(output_offsets)
    starts = boundaries[order]
    lengths = np.diff(boundaries)[order]
    output_offsets = output_offsets[order]
    part_indices = np.searchsorted(part_starts, starts, "right") - 1
    fields = {
        name: parts[name].combine_chunks().take(part_indices)
        for name in ("doc_id", "source", "doc_tokens")
    }
    fields["start"] = (
        parts["start"].to_numpy()[part_indices] + starts - part_starts[part_indices]
    )
    pieces = pa.record_batch(
        {**fields, "length": lengths, "offset": output_offsets % config.window}
    ).to_struct_array()
    piece_bounds = np.searchsorted(
        output_offsets, np.arange(len(quotas) + 1) * config.window
    ).astype(np.int32)

    token_counts = quotas.sum(axis=1).tolist()
    return pa.table(
        {
            "sequence_id": np.arange(first_window, end_window),
            "n_tokens": token_counts,
            "input_ids": [
                (row[:n] if n.bit_count() == 1 else row).tobytes()
                for row, n in zip(packed_ids, token_counts)
            ],
            "pieces": pa.ListArray.from_arrays(piece_bounds, pieces),
        }
    )
