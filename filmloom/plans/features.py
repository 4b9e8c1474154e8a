"""Training data selection, splitting and feature encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmloom.features import encoding, engineering, monitoring, screening, selection
from filmloom.features.statistics import FeatureStatistics
from filmloom.plans.inputs import (
    read_raw_films,
    read_requested_films,
    read_training_set,
)
from filmloom.sources.tables import read_table
from filmloom.sources.versions import VersionedTable
from filmloom.sources.workspace import new_folder


def select_training_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw record as kept for training or with the reason it was excluded."""
    return selection.label_selection_outcomes(read_raw_films(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features and rating of every selected film and return the stored table."""
    features, _ = engineering.feature_table(read_raw_films(spark, data_dir))
    return VersionedTable(spark, new_folder(spark, "features")).replace(features)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write the medians, vote threshold, genre indices and name frequencies, and return the stored table."""
    statistics = FeatureStatistics.fit(
        selection.select_films_for_fitting(read_raw_films(spark, data_dir))
    )
    return VersionedTable(spark, new_folder(spark, "statistics")).replace(
        statistics.table
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for every parseable request using the stored training statistics."""
    statistics = FeatureStatistics.from_table(feature_statistics(spark, data_dir))
    return engineering.build_film_features(
        read_requested_films(spark, data_dir), statistics, ["request_id"]
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected film's assignment in the 80/20 train/test split."""
    return read_training_set(spark, data_dir).holdout_table()


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each film in the train split to one of five cross-validation folds."""
    return read_training_set(spark, data_dir).fold_table()


def feature_rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and its correlation with the rating."""
    return screening.compute_rating_correlations(
        *engineering.feature_table(read_raw_films(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each numeric field between training films and requests."""
    training_films = selection.rated(
        selection.select_films_for_fitting(read_raw_films(spark, data_dir))
    )
    return monitoring.compute_population_stability(
        training_films, read_requested_films(spark, data_dir)
    )


def unseen_value_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often requests contain a genre or person not seen in training."""
    fitting_films = selection.select_films_for_fitting(read_raw_films(spark, data_dir))
    return monitoring.unseen_values(
        fitting_films, read_requested_films(spark, data_dir)
    )


def impute_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing catalogue values and list the imputed fields for each film."""
    return encoding.impute(read_table(spark, data_dir, "movies"))


def person_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each catalogue film's director and stars, counting appearances per role."""
    return encoding.compute_credit_frequencies(read_table(spark, data_dir, "movies"))


def genre_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each catalogue film's genre combination."""
    return encoding.one_hot_encode_genres(read_table(spark, data_dir, "movies"))
