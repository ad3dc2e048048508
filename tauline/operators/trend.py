"""Least-squares linear trends and the transfer-time report built on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.plans.ordering import top_k_per_group

# Each log contains one warm-up probe followed by the probes used to fit the trend.
PROBES_PER_LOG = 9


def linear_trend(
    df: DataFrame,
    x: Column,
    y: Column,
    keys: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Regress y on x per group, returning ``n_points`` (non-null pairs), ``slope`` and ``intercept``.

    The coefficients are null with fewer than two distinct x values. ``extra_aggs`` are computed in the same pass.
    """
    paired_x = F.when(y.isNotNull(), x)
    has_distinct_x = F.min(paired_x) < F.max(paired_x)
    return df.groupBy(*keys).agg(
        F.count(paired_x).alias("n_points"),
        F.when(has_distinct_x, F.regr_slope(y, x)).alias("slope"),
        F.when(has_distinct_x, F.regr_intercept(y, x)).alias("intercept"),
        *extra_aggs,
    )


def with_predictions(trends: DataFrame, x_values: Mapping[str, float]) -> DataFrame:
    """Add a prediction column for each named value in ``x_values``."""
    return trends.withColumns(
        {name: F.col("intercept") + F.col("slope") * x for name, x in x_values.items()}
    )


def transfer_time_trend(timings: DataFrame, sizes: Mapping[str, float]) -> DataFrame:
    """Regress ``seconds`` on ``sample_size`` per log, adding warm-up ``overhead`` and predicted times for ``sizes``."""
    probes = top_k_per_group(timings, PROBES_PER_LOG, ["line_no"], ["file_id"])
    overhead = F.expr(
        "max(IF(place = 1, seconds, NULL)) - max(IF(place = 2, seconds, NULL)) AS overhead"
    )
    warm_seconds = F.expr("IF(place > 1, seconds, NULL)")
    return with_predictions(
        linear_trend(
            probes, F.col("sample_size"), warm_seconds, ["file_id"], [overhead]
        ),
        sizes,
    )
