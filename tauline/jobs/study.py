"""Compare the accuracy of the approximate estimators with the exact fit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.operators.accuracy import (
    CONDITION_COLUMNS,
    estimator_mse,
    relative_efficiency,
)
from tauline.operators.estimators import Samples, compare_estimators
from tauline.operators.reshape import pivot_methods, unpivot_methods
from tauline.plans.materialize import checkpoint
from tauline.sources.versions import publish

APPROXIMATE_ESTIMATORS = ("one_shot", "pilot", "one_step")
# Samples up to this size are too small for their errors to be comparable.
EXCLUDED_SAMPLE_SIZE = 500


def run_study(
    samples: Samples,
    taus: Sequence[float],
    true_slopes: float | Mapping[str, float],
    output: str,
) -> DataFrame:
    """Publish each sample's ``slopes``, then publish and return ``relative_errors`` by size, quantile level and layout.

    An estimator's relative error is null unless it can be computed for every term.
    """
    slopes = publish(compare_estimators(samples, taus), f"{output}/slopes")
    filtered_df = slopes.withColumnRenamed("n_rows", "sample_size").filter(
        F.col("sample_size") > EXCLUDED_SAMPLE_SIZE
    )
    beta_columns = {
        estimator: f"beta_{estimator}"
        for estimator in ("global", *APPROXIMATE_ESTIMATORS)
    }
    estimates = unpivot_methods(
        filtered_df, [*CONDITION_COLUMNS, "term"], beta_columns, "estimator", "estimate"
    )
    has_all_terms = F.col("n_terms") == len(samples.design.formula.measures)
    errors = relative_efficiency(estimator_mse(estimates, true_slopes))
    masked_errors = errors.withColumn(
        "relative_mse", F.when(has_all_terms, F.col("relative_mse"))
    )
    pivoted_df = pivot_methods(
        masked_errors,
        [*CONDITION_COLUMNS, "n_runs"],
        APPROXIMATE_ESTIMATORS,
        "estimator",
        "relative_mse",
    )
    return publish(pivoted_df, f"{output}/relative_errors")


def deduplicate_estimates(estimates: DataFrame) -> DataFrame:
    """Deduplicate logged estimates by run, quantile level, layout, estimator and term."""
    return estimates.dropDuplicates(["run_id", "tau", "layout", "estimator", "term"])


def summarize_log(
    estimates: DataFrame, true_slopes: float | Mapping[str, float], output: str
) -> DataFrame:
    """Return relative errors for previously logged slopes, and publish them pivoted to one column per estimator."""
    deduped_df = deduplicate_estimates(
        estimates.filter(F.col("sample_size") > EXCLUDED_SAMPLE_SIZE)
    )
    errors = checkpoint(
        relative_efficiency(estimator_mse(deduped_df, true_slopes)).drop("n_runs")
    )
    pivoted_df = pivot_methods(
        errors, CONDITION_COLUMNS, APPROXIMATE_ESTIMATORS, "estimator", "relative_mse"
    )
    publish(pivoted_df, f"{output}/relative_errors")
    return errors
