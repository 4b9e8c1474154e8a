"""Read streaming file sources and start streaming queries."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmloom.schema import TABLE_SCHEMAS
from filmloom.session import session_settings
from filmloom.sources.files import Location
from filmloom.sources.film_files import WHOLE_FILE_BYTES

# State is unbounded without a watermark, so store it on disk in RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Prevents a small batch from being written as one tiny file per state partition.
_MIN_TASK_ROWS = 5_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STARTING = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming query.

    With an ``interval`` such as '30 seconds' the query runs indefinitely; otherwise it processes the available data
    and stops. ``state_partitions`` applies only on the first start and defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None


def read_feed(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**_batch_size_options(files_per_batch))
        .parquet(str(path))
    )


def read_csv_feed(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return two streams of incoming CSV files: ``file`` and ``content`` for small ones, ``path`` for large ones."""
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).format("binaryFile")
    files = reader.load(str(path), **_batch_size_options(files_per_batch))
    is_large = F.col("length") > whole_file_bytes
    small_files = files.filter(~is_large).selectExpr(
        "_metadata.file_path AS file", "string(content) AS content"
    )
    return small_files, files.filter(is_large).select("path")


def start_stream(
    stream: DataFrame,
    name: str,
    output: str,
    process_batch: Callable[[DataFrame, str], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its tag, resuming from the checkpoint under ``output``.

    A tag has the form ``<stream_id>-<batch_id>``. It is stable across retries of a batch and differs from the tags
    of any stream with another checkpoint.
    """
    spark = stream.sparkSession
    checkpoint = f"{output}/_streams/{name}"
    identity_dir = Location(spark, f"{checkpoint}/identity")
    if not identity_dir.names():
        (identity_dir / uuid.uuid4().hex).create()
    stream_id = identity_dir.names()[0]

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialise the batch: Spark commits state only once it is fully read, and a no-op handler would not read it.
        row_count = batch.persist().count()
        try:
            process_batch(
                batch.coalesce(1 + row_count // _MIN_TASK_ROWS),
                f"{stream_id}-{batch_id}",
            )
        finally:
            batch.unpersist()

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(options.state_partitions)}
        if options.state_partitions
        else {}
    )
    # A query copies the session config when it starts, so the caller's settings can be restored immediately.
    with _STARTING, session_settings(spark, _STATE_SETTINGS | shuffle_conf):
        return (
            stream.writeStream.foreachBatch(run_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )


def is_same_stream(tag: str | None, other_tag: str) -> bool:
    """Return whether two batch tags come from the same stream."""
    return tag is not None and tag.partition("-")[0] == other_tag.partition("-")[0]


def _batch_size_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
