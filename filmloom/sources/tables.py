"""Read Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom.errors import TableError
from filmloom.schema import TABLE_SCHEMAS
from filmloom.sources.files import Location
from filmloom.sources.versions import VersionedTable

_MIN_TASK_BYTES = 256 * 2**10


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` within ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema.

    Set ``spread`` for jobs with expensive per-row work: a table with too few row groups to use most cores is
    repartitioned first. Larger tables already have enough parallelism and are not shuffled.
    """
    path = table_path(data_dir, table_name)
    schema = TABLE_SCHEMAS[table_name]
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        raise TableError(f"Cannot read the table at {path}: {error}") from error
    return repartition_for_parallelism(df, path) if spread else df


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, read directly from Parquet at ``path``, if it has too few row groups to use the cores."""
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(files) > parallelism:
        return df
    num_partitions = min(parallelism, Location(spark, path).size() // _MIN_TASK_BYTES)
    if num_partitions < 2 or num_partitions < 2 * sum(
        Location(spark, unquote(file)).row_groups() for file in files
    ):
        return df
    return df.repartition(num_partitions, "_metadata.row_index").select(*df.columns)


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned table written by this library, or any Parquet file or folder."""
    versioned_table = VersionedTable(spark, path)
    try:
        return (
            versioned_table.read()
            if versioned_table.exists()
            else spark.read.parquet(str(path))
        )
    except (AnalysisException, Py4JJavaError) as error:
        raise TableError(f"Cannot read the table at {path}: {error}") from error


def open_validated_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read with :func:`open_table` and select the columns declared for ``table_name``, raising if any are missing."""
    df = open_table(spark, path)
    required_cols = TABLE_SCHEMAS[table_name].names
    missing_cols = [column for column in required_cols if column not in df.columns]
    if missing_cols:
        raise TableError(
            f"The table at {path} lacks the columns {', '.join(missing_cols)}."
        )
    return df.select(*required_cols)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` to the columns of ``schema``, dropping extra columns and filling missing ones with null."""
    existing_cols = set(df.columns)
    return df.select(
        *[
            (
                f.name
                if f.name in existing_cols
                else F.lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema
        ]
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
