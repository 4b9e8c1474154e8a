"""Backfill a streaming job by replaying feeds that are already stored as tables."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filmloom.sources.files import Location
from filmloom.sources.tables import read_table, table_path
from filmloom.sources.workspace import new_folder
from filmloom.streaming.runner import StreamOptions, read_feed

BATCHES = 3
_MIN_TASK_BYTES = 2**19
_MAX_TASK_BYTES = 2**30


@dataclass(frozen=True)
class Replay:
    """Multi-batch ``feeds`` over stored tables, stream ``options`` sized to the data, and an ``output`` directory."""

    feeds: list[DataFrame]
    options: StreamOptions
    output: str

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, *tables: str, batches: int = BATCHES
    ) -> Replay:
        """Prepare to replay all rows of the named tables, unchanged, in at least ``batches`` micro-batches."""
        num_bytes = sum(
            Location(spark, table_path(data_dir, table)).size() for table in tables
        )
        cores = spark.sparkContext.defaultParallelism
        num_tasks = max(
            1,
            min(cores, math.ceil(num_bytes / _MIN_TASK_BYTES)),
            math.ceil(num_bytes / _MAX_TASK_BYTES),
        )
        # Each batch is cached during processing, so cap its size at one maximum-size task per core.
        batches = max(batches, math.ceil(num_bytes / (cores * _MAX_TASK_BYTES)))
        feeds = [
            _replay_table(spark, data_dir, table, batches, num_tasks)
            for table in tables
        ]
        return cls(
            feeds,
            StreamOptions(state_partitions=num_tasks),
            new_folder(spark, "replay"),
        )


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int,
    num_tasks: int,
) -> DataFrame:
    """Stream a table's files in place, or a copy split into more files if there are too few for the batches."""
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < max(2, num_batches):
        path = new_folder(spark, table_name)
        num_files = num_batches * num_tasks
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            path
        )
    return read_feed(spark, path, table_name, num_files // num_batches)
