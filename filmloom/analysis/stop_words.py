"""Stop word filtering for keyword jobs."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.sources.tables import literal_table, open_validated_table

MAX_INLINE_WORDS = 2_000


class StopWords:
    """Stop word filter built from a ``word`` column. Small lists are inlined as literals; large ones are anti-joined."""

    def __init__(self, df: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        words_df = df.select("word").filter(F.col("word").isNotNull())
        self._inline = [row.word for row in words_df.take(max_inline_words + 1)]
        self._lookup = (
            Lookup.of(words_df.distinct())
            if len(self._inline) > max_inline_words
            else None
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str | None) -> StopWords:
        """Load stop words from the table at ``path``, or use Spark's English defaults if ``path`` is None."""
        if path is not None:
            return cls(open_validated_table(spark, path, "stop_words"))
        return cls(
            literal_table(
                spark,
                zip(StopWordsRemover.loadDefaultStopWords("english")),
                "word string",
            )
        )

    def drop_rows(self, df: DataFrame, column: str) -> DataFrame:
        """Drop rows where ``column`` is a stop word."""
        if self._lookup is None:
            return df.filter(self._is_kept(F.col(column)))
        return join_lookup(
            df,
            Lookup(self._lookup.rows.toDF(column), self._lookup.size),
            [column],
            "left_anti",
        )

    def drop_from_lists(self, df: DataFrame, column: str, key: str) -> DataFrame:
        """Remove stop words from the array ``column``, preserving order. ``key`` must uniquely identify each row."""
        if self._lookup is None:
            return df.withColumn(column, F.filter(column, self._is_kept))
        filtered_df = self.drop_rows(
            df.select(key, F.posexplode(column).alias("position", "word")), "word"
        )
        arrays_df = filtered_df.groupBy(key).agg(
            F.sort_array(F.collect_list(F.struct("position", "word")))["word"].alias(
                "_kept"
            )
        )
        return (
            df.join(arrays_df, key, "left")
            .withColumn(column, F.coalesce("_kept", F.array()))
            .drop("_kept")
        )

    def _is_kept(self, word: Column) -> Column:
        return ~word.isin(self._inline)
