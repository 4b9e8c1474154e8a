"""Evaluation of fitted models and baseline predictors."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmloom.errors import ChangedInputError
from filmloom.features.splits import TrainingSet
from filmloom.functions.aggregates import bias, mae, regression_metrics, rmse
from filmloom.functions.bands import VERDICT_THRESHOLDS, decade, verdict
from filmloom.functions.numbers import finite_or_null
from filmloom.functions.text import main_genre
from filmloom.models.card import HoldoutFigures
from filmloom.models.rating_model import RatingModel, predict
from filmloom.operators.counting import cross_count
from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.operators.ranking import top_k_per_group
from filmloom.operators.reshape import melt, union_all
from filmloom.sources.tables import literal_table


def predictions_by_model(
    films_df: DataFrame, models: Mapping[str, RatingModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per film and model, with ``keep_cols``, ``model_name`` and ``prediction``."""
    output_cols = {name: f"_model{index}" for index, name in enumerate(models)}
    scored_df = predict(
        films_df,
        {output_cols[name]: model for name, model in models.items()},
        keep_cols,
    )
    return melt(
        scored_df,
        {name: F.col(column) for name, column in output_cols.items()},
        "model_name",
        "prediction",
        keep_cols,
    )


def holdout_metrics(test_df: DataFrame, models: Mapping[str, RatingModel]) -> DataFrame:
    """Compute each model's RMSE, MAE and R squared on ``test_df`` in a single pass."""
    by_model = predictions_by_model(test_df, models, ["rating"]).groupBy("model_name")
    return by_model.agg(
        F.count("*").alias("test_films"),
        *regression_metrics(F.col("rating"), F.col("prediction")),
    )


def get_feature_importances(models: Mapping[str, RatingModel]) -> DataFrame:
    """Return the importance of every feature in every model."""
    return union_all(
        model.importances().select(F.lit(name).alias("model_name"), "*")
        for name, model in models.items()
    )


def compare_models(
    test_df: DataFrame, models: Mapping[str, RatingModel], top_features: int = 5
) -> DataFrame:
    """Return each model's holdout metrics and its top features in descending order of importance."""
    order_by = [F.desc("importance"), "feature_name"]
    top_features_df = top_k_per_group(
        get_feature_importances(models), ["model_name"], top_features, order_by
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("place", "feature_name", "importance"))
    )
    feature_lists_df = top_features_df.groupBy("model_name").agg(
        ranked["feature_name"].alias("top_features"),
        ranked["importance"].alias("top_importances"),
    )
    return holdout_metrics(test_df, models).join(feature_lists_df, "model_name")


def with_holdout_figures(model: RatingModel, training: TrainingSet) -> RatingModel:
    """Return a copy of the model with the training set's digest and the holdout metrics on its model card."""
    metrics = HoldoutFigures(
        **compare_models(training.test, {"model": model})
        .drop("model_name")
        .first()
        .asDict()
    )
    return replace(
        model, card=replace(model.card, input_digest=training.digest, holdout=metrics)
    )


def get_verified_holdout(
    training: TrainingSet, models: Iterable[RatingModel]
) -> DataFrame:
    """Return the test set after verifying by input digest that it was held out when the ``models`` were trained."""
    for model in models:
        if model.card.input_digest != training.digest:
            raise ChangedInputError(
                f"The raw records are not those that {model.path} was trained from, so their test films may be among "
                "its train films. Give the original records, or train the model again."
            )
    return training.test


def segment_errors(movies_df: DataFrame, model: RatingModel) -> DataFrame:
    """Compute error metrics on rated catalogue films by main genre and decade. Nulls form their own segment."""
    rating = F.col("rating")
    prediction = F.col("prediction")
    metric_cols = [
        metric(rating, prediction).alias(metric.__name__)
        for metric in (bias, mae, rmse)
    ]
    return (
        _predict_rated_films(movies_df, model, "genre", "released_year")
        .groupBy(
            main_genre().alias("main_genre"),
            decade(F.col("released_year")).alias("decade"),
        )
        .agg(
            F.count("*").alias("films"),
            F.avg(rating).alias("mean_rating"),
            *metric_cols,
        )
    )


def verdict_confusion_matrix(movies_df: DataFrame, model: RatingModel) -> DataFrame:
    """Count rated catalogue films for each pair of true and predicted verdicts."""
    verdicts_df = _predict_rated_films(movies_df, model).select(
        verdict(F.col("rating")).alias("true_verdict"),
        verdict(F.col("prediction")).alias("predicted_verdict"),
    )
    counts_df = cross_count(
        verdicts_df,
        dict.fromkeys(verdicts_df.columns, list(VERDICT_THRESHOLDS)),
        "films",
    )
    return counts_df.withColumn(
        "true_films", F.sum("films").over(Window.partitionBy("true_verdict"))
    )


def evaluate_baselines(
    movies_df: DataFrame, group_cols: Sequence[str] = ("genre", "director")
) -> DataFrame:
    """Compute error metrics for the baselines: leave-one-out global and group means, and the critics' score.

    Leave-one-out means are derived from each group's count and sum, which avoids a self-join.
    Films with no other group members or no critics' score fall back to the leave-one-out global mean.
    """
    rating = F.col("rating")
    rated_df = movies_df.filter(finite_or_null(rating).isNotNull()).select(
        "rating", "meta_score", *group_cols
    )
    count, total = rated_df.agg(F.count("*"), F.sum(rating)).first()
    global_mean = F.try_divide(F.lit(total) - rating, F.lit(count - 1))
    predictors = {
        "overall": global_mean,
        "critics": F.coalesce(finite_or_null("meta_score") / 10, global_mean),
    }
    enriched_df = rated_df
    for name in group_cols:
        group_stats_df = (
            rated_df.dropna(subset=[name])
            .groupBy(name)
            .agg(F.sum(rating).alias("total"), F.count("*").alias("size"))
        )
        group_mean = (F.col("total") - rating) / (F.col("size") - 1)
        joined_df = join_lookup(
            enriched_df, Lookup.of(group_stats_df.filter(F.col("size") > 1)), [name]
        )
        enriched_df = joined_df.withColumn(f"by_{name}", group_mean).drop(
            name, "total", "size"
        )
        predictors[name] = F.coalesce(f"by_{name}", global_mean)
    metrics_df = (
        melt(
            enriched_df.filter(global_mean.isNotNull()),
            predictors,
            "predictor",
            "prediction",
            keep=["rating"],
        )
        .groupBy("predictor")
        .agg(*regression_metrics(rating, F.col("prediction")))
    )
    predictors_df = literal_table(
        movies_df.sparkSession,
        [(name, count) for name in predictors],
        "predictor string, films bigint",
    )
    return predictors_df.join(metrics_df, "predictor", "left")


def _predict_rated_films(
    movies_df: DataFrame, model: RatingModel, *keep_cols: str
) -> DataFrame:
    return predict(
        movies_df.filter(finite_or_null("rating").isNotNull()),
        {"prediction": model},
        ["rating", *keep_cols],
    )
