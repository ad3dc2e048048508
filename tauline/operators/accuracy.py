"""Accuracy metrics that compare estimators against known coefficients over repeated runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tauline.functions import sql

CONDITION_COLUMNS = ("sample_size", "tau", "layout")


def estimator_mse(
    estimates: DataFrame,
    ground_truth: float | Mapping[str, float],
    conditions: Sequence[str] = CONDITION_COLUMNS,
) -> DataFrame:
    """Compute the mean squared error ``mse`` of ``estimate`` per condition, ``estimator`` and ``term``.

    ``ground_truth`` is a single value for all terms, or a mapping from term name to value. ``n_runs`` counts the
    non-null estimates, and ``n_failed`` counts the nulls.
    """
    if isinstance(ground_truth, Mapping):
        true_value = f"map({', '.join(f'{sql.text(t)}, {sql.double_literal(v)}' for t, v in ground_truth.items())})[term]"
    else:
        true_value = sql.double_literal(ground_truth)
    errors = estimates.withColumn("error", F.expr(f"estimate - {true_value}"))
    aggs = [
        "count(estimate) AS n_runs",
        "count_if(estimate IS NULL) AS n_failed",
        "avg(error * error) AS mse",
    ]
    return errors.groupBy(*conditions, "estimator", "term").agg(*map(F.expr, aggs))


def relative_efficiency(
    mse: DataFrame,
    baseline: str = "global",
    conditions: Sequence[str] = CONDITION_COLUMNS,
) -> DataFrame:
    """Compute the MSE ratio to the baseline, averaged over terms, per condition and non-baseline ``estimator``.

    Terms whose baseline MSE is missing or zero are skipped. ``n_terms`` counts the remaining terms, and
    ``n_runs`` is the maximum run count across the estimator's terms.
    """
    is_baseline = F.col("estimator") == baseline
    baseline_mse = F.max(F.when(is_baseline, F.col("mse"))).over(
        Window.partitionBy(*conditions, "term")
    )
    ratios = mse.withColumn("ratio", F.try_divide("mse", baseline_mse)).filter(
        ~is_baseline & (F.col("n_runs") > 0)
    )
    aggs = [
        "avg(ratio) AS relative_mse",
        "count(ratio) AS n_terms",
        "max(n_runs) AS n_runs",
    ]
    return ratios.groupBy(*conditions, "estimator").agg(*map(F.expr, aggs))
