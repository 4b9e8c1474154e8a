"""Training-set statistics used for feature engineering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.concurrency import run_concurrently
from filmloom.operators.counting import value_counts
from filmloom.operators.lookup import Lookup
from filmloom.operators.quantiles import column_quantiles
from filmloom.operators.ranking import add_row_numbers
from filmloom.operators.reshape import union_all
from filmloom.operators.sizing import row_size_expr
from filmloom.schema import CREDIT_FIELDS
from filmloom.sources.tables import literal_table
from filmloom.sources.workspace import pin

STATISTICS_SCHEMA = "statistic string, subject string, figure double"

IMPUTED_FIELDS = ("released_year", "runtime", "meta_score")
# Maps each categorical field to its encoded feature name, which is also the name of the underlying statistic.
ENCODED_COLUMN_NAMES = {
    "genre": "genre_slot",
    **{name: f"{name}_freq" for name in CREDIT_FIELDS},
}
_QUANTILES = {
    **dict.fromkeys(IMPUTED_FIELDS, ("median", 0.5)),
    "no_of_votes": ("q75", 0.75),
}


@dataclass(frozen=True)
class FeatureStatistics:
    """Medians, the vote threshold, genre indices and name frequencies in a (statistic, subject, figure) ``table``.

    Genre and name cardinality grows with the data, so those values stay in the table and are joined. ``quantiles``
    caches the four scalar statistics by field, ``films`` is the training row count, ``size`` is an upper bound on
    the table size in bytes, and ``digest`` is a checksum of its contents.
    """

    table: DataFrame
    quantiles: dict[str, float | None]
    films: int
    genre_slots: int
    size: int
    digest: int

    @classmethod
    def fit(cls, films: DataFrame) -> FeatureStatistics:
        """Compute the statistics of cleaned ``films``."""
        spark = films.sparkSession
        quantiles, genre_vocabulary = run_concurrently(
            spark,
            [
                lambda: column_quantiles(
                    films, {name: p for name, (_, p) in _QUANTILES.items()}
                ),
                lambda: build_genre_vocabulary(films),
            ],
        )
        quantile_rows = [
            (statistic, name, quantiles[name])
            for name, (statistic, _) in _QUANTILES.items()
        ]
        tables = [
            literal_table(spark, quantile_rows, STATISTICS_SCHEMA),
            genre_vocabulary.select(F.lit("genre_slot"), "genre", "genre_slot"),
            value_counts(films, CREDIT_FIELDS).select(
                F.concat("field_name", F.lit("_freq")), "subject", "figure"
            ),
        ]
        return cls.from_table(
            pin(union_all(df.toDF("statistic", "subject", "figure") for df in tables))
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> FeatureStatistics:
        """Create an instance from a stored statistics table."""
        summary = table.selectExpr(
            "bigint(coalesce(sum(figure) FILTER (WHERE statistic = 'director_freq'), 0)) AS films",
            "count_if(statistic = 'genre_slot') AS genre_slots",
            f"sum({row_size_expr(table)}) AS size",
            "bit_xor(xxhash64(statistic, subject, figure)) AS digest",
            *[
                f"max(figure) FILTER (WHERE statistic = '{statistic}' AND subject = '{name}') AS {name}"
                for name, (statistic, _) in _QUANTILES.items()
            ],
        ).first()
        quantiles = {name: summary[name] for name in _QUANTILES}
        return cls(
            table,
            quantiles,
            summary.films,
            summary.genre_slots,
            summary.size,
            summary.digest,
        )

    @property
    def codes(self) -> Lookup:
        """The lookup of genre indices and name frequencies for :func:`filmloom.operators.counting.encode`."""
        encodings = self.table.filter(
            F.col("statistic").isin(*ENCODED_COLUMN_NAMES.values())
        )
        field_name = F.substring_index("statistic", "_", 1).alias("field_name")
        return Lookup(encodings.select(field_name, "subject", "figure"), self.size)


def build_genre_vocabulary(films: DataFrame) -> DataFrame:
    """Assign each distinct, unsplit ``genre`` string a zero-based ``genre_slot`` index in code-point order."""
    return add_row_numbers(
        films.select("genre").dropna().distinct(),
        "genre_slot",
        start=0,
        order=["genre"],
    )
