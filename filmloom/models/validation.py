"""Cross-validation on the train split. Feature statistics are fitted separately for each fold."""

from __future__ import annotations

from functools import partial
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.concurrency import run_concurrently
from filmloom.features.engineering import AS_OF_YEAR
from filmloom.features.splits import TrainingSet
from filmloom.functions.aggregates import rmse
from filmloom.models.settings import BoostingSettings, Settings
from filmloom.models.training import DesignMatrix
from filmloom.sources.tables import literal_table


def fold_design(
    training: TrainingSet,
    fold: int,
    as_of_year: int = AS_OF_YEAR,
    side_by_side: int = 1,
) -> DesignMatrix:
    """Build the train split's design matrix with ``fold`` held out. All trials on that fold reuse it."""
    return DesignMatrix.of(
        training.train,
        as_of_year,
        hold_out=F.col("fold") == fold,
        side_by_side=side_by_side,
    )


def fold_designs(
    training: TrainingSet, as_of_year: int = AS_OF_YEAR
) -> dict[int, DesignMatrix]:
    """Build a design matrix for each fold whose training and validation sets are both non-empty."""
    folds = [
        fold
        for fold, size in enumerate(training.fold_sizes, 1)
        if 0 < size < training.train_size
    ]
    jobs = [
        partial(fold_design, training, fold, as_of_year, len(folds)) for fold in folds
    ]
    return dict(
        zip(folds, run_concurrently(training.films.sparkSession, jobs), strict=True)
    )


def fold_error(design: DesignMatrix, settings: Settings) -> float:
    """Fit a model on the training folds and return its RMSE on the held-out fold."""
    prediction = design.fit(settings).tree_sum.prediction()
    return _rmse(
        design.held_out.withColumn("prediction", prediction), F.col("prediction")
    )


def cross_validate(
    training: TrainingSet, settings: Settings, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return each fold's RMSE, its baseline RMSE from predicting the mean, and the mean RMSE across folds."""
    spark = training.films.sparkSession

    def evaluate_fold(design: DesignMatrix) -> tuple[float, float]:
        return fold_error(design, settings), _rmse(
            design.held_out, _mean_rating(design)
        )

    designs = fold_designs(training, as_of_year)
    errors = dict(
        zip(
            designs,
            run_concurrently(
                spark, [partial(evaluate_fold, design) for design in designs.values()]
            ),
        )
    )
    mean_rmse = fmean(error for error, _ in errors.values()) if errors else None
    rows = [
        (
            fold,
            training.train_size - size,
            size,
            *errors.get(fold, (None, None)),
            mean_rmse,
        )
        for fold, size in enumerate(training.fold_sizes, 1)
    ]
    schema = "fold int, fit_films bigint, valid_films bigint, rmse double, baseline_rmse double, mean_rmse double"
    return literal_table(spark, rows, schema)


def error_curve(
    training: TrainingSet, settings: BoostingSettings, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return the training and validation RMSE after each boosting round, holding out fold 1 for validation.

    Round 0 predicts the mean rating. The training and validation sets are each scanned once for the whole curve.
    """
    design = fold_design(training, 1, as_of_year)
    train_rmse, valid_rmse = map(
        design.fit(settings).tree_sum.rmse_after_each_tree,
        (design.rows, design.held_out),
    )
    best_round = valid_rmse.index(min(valid_rmse))
    rows = [
        (round_no, *errors, round_no == best_round)
        for round_no, errors in enumerate(zip(train_rmse, valid_rmse, strict=True))
    ]
    schema = "round_no int, fit_rmse double, valid_rmse double, is_best boolean"
    return literal_table(training.films.sparkSession, rows, schema)


def _mean_rating(design: DesignMatrix) -> Column:
    return F.lit(design.rows.agg(F.avg("rating")).first()[0])


def _rmse(labelled_df: DataFrame, prediction: Column) -> float:
    return labelled_df.agg(rmse(F.col("rating"), prediction)).first()[0]
