"""Queries that compare estimators on samples with known true slopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.jobs import study
from tauline.operators import accuracy, estimators, reshape
from tauline.operators.estimators import MIN_SAMPLE_ROWS
from tauline.queries.tables import resolve_output_dir, study_samples, table
from tauline.sources.versions import read_latest

STUDY_TAUS = (0.1, 0.5, 0.9)
TRUE_SLOPE = 1.0


def one_shot_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate slopes over all study rows by averaging ten block fits, in both original and sorted row order."""
    return estimators.one_shot_average(
        study_samples(spark, data_dir, min_rows=MIN_SAMPLE_ROWS), STUDY_TAUS
    )


def one_step_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate slopes over all study rows from a pilot fit and a one-step update with the intercept held fixed."""
    return estimators.one_step_slopes(study_samples(spark, data_dir), STUDY_TAUS)


def compare_estimators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global, one-shot, pilot and one-step slope estimates for each run, in both layouts."""
    return estimators.compare_estimators(
        study_samples(spark, data_dir, ["run_id"], MIN_SAMPLE_ROWS), STUDY_TAUS
    )


def estimator_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit every run, save the slopes, and report each estimator's MSE relative to the global fit."""
    samples = study_samples(spark, data_dir, ["run_id"], MIN_SAMPLE_ROWS)
    return study.run_study(
        samples, STUDY_TAUS, TRUE_SLOPE, resolve_output_dir(spark, output)
    )


def estimator_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error per estimator and term from previously logged slope estimates."""
    return accuracy.estimator_mse(
        study.deduplicate_estimates(table(spark, data_dir, "study_estimates")),
        TRUE_SLOPE,
    )


def relative_efficiency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each logged estimator's MSE relative to the global fit and save a wide-format copy."""
    return study.summarize_log(
        table(spark, data_dir, "study_estimates"),
        TRUE_SLOPE,
        resolve_output_dir(spark, output),
    )


def unpivot_methods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpivot the saved relative errors to long format for plotting, keeping rows with null values."""
    output = resolve_output_dir(spark, output)
    relative_efficiency(spark, data_dir, output)
    methods = {estimator: estimator for estimator in study.APPROXIMATE_ESTIMATORS}
    return reshape.unpivot_methods(
        read_latest(spark, f"{output}/relative_errors"),
        accuracy.CONDITION_COLUMNS,
        methods,
    )
