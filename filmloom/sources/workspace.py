"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from filmloom.errors import FilmloomError
from filmloom.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise FilmloomError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="filmloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_application_folder(spark: SparkSession) -> str:
    """Return this Spark application's subfolder of the shared folder."""
    return f"{shared_folder(spark)}/filmloom-{spark.sparkContext.applicationId}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint, making its rows, partitioning and order stable."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, so later reads of a wide result benefit from column pruning."""
    return _write_and_reload(frame, new_folder(frame.sparkSession, "staged"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`stage` that writes temporary tables.

    The tables go in a new folder that is deleted on exit, so any result needed afterwards must be checkpointed with
    :func:`pin`. Within the block, Spark also deletes each query's shuffle files as soon as the query finishes, so a
    multi-step job needs disk space for its largest step rather than for all steps combined.
    """
    with scratch_folder(spark) as folder, session_settings(
        spark, {_SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        yield lambda frame: _write_and_reload(frame, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it on exit."""
    folder = new_folder(spark, "scratch")
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def _write_and_reload(frame: DataFrame, folder: str) -> DataFrame:
    # Intermediate tables are mostly hashes and free text, which do not benefit from dictionary encoding.
    frame.write.option("parquet.enable.dictionary", "false").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
