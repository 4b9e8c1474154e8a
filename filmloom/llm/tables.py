"""Reader for the Parquet tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmloom.sources.tables import repartition_for_parallelism, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``, repartitioned for parallelism."""
    path = table_path(data_dir, name)
    return repartition_for_parallelism(spark.read.parquet(path), path)
