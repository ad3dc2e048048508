"""Kernel bandwidths for estimating the density of residuals at zero."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.functions.distributions import normal_density, normal_quantile
from tauline.plans.joins import join_null_safe
from tauline.plans.quantiles import interpolated_quantiles

# The interquartile range of the standard normal distribution, as approximated in both bandwidth rules.
NORMAL_IQR = 1.34

BandwidthRule = Callable[[DataFrame], DataFrame]


def residual_spread(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``residual`` statistics per group: ``n_rows``, ``std_dev``, exact ``q1`` and ``q3``, and ``iqr``.

    ``std_dev`` is the sample standard deviation of the residuals, and ``response_std_dev`` is the population
    standard deviation of ``y``. The input is scanned three times, so it should be cached.
    """
    moments = map(
        F.expr,
        ["stddev_samp(residual) AS std_dev", "stddev_pop(y) AS response_std_dev"],
    )
    quartiles = interpolated_quantiles(residuals, "residual", [0.25, 0.75], keys)
    spread = join_null_safe(quartiles, residuals.groupBy(*keys).agg(*moments), keys)
    return spread.selectExpr(
        "*", "quantiles[0] AS q1", "quantiles[1] AS q3", "q3 - q1 AS iqr"
    ).drop("quantiles")


def silverman(spread: DataFrame) -> DataFrame:
    """Add Silverman's rule-of-thumb ``bandwidth`` to :func:`residual_spread` output; null if ``n_rows`` is below 2."""
    bandwidth = f"0.9D * least(std_dev, iqr / {NORMAL_IQR}D) * pow(n_rows, -0.2D)"
    return spread.selectExpr("*", f"IF(n_rows > 1, {bandwidth}, NULL) AS bandwidth")


def hall_sheather(spread: DataFrame) -> DataFrame:
    """Add the Hall and Sheather (1988) ``bandwidth`` to :func:`residual_spread` output that has a ``tau`` column.

    ``half_width`` is on the probability scale, and the ``spread`` column converts it to the response's units. The
    bandwidth is null if ``tau +- half_width`` falls outside (0, 1).
    """
    curvature = f"1.5D * pow({normal_density('_z')}, 2) / (2 * _z * _z + 1)"
    factors = spread.selectExpr("*", f"{normal_quantile('tau')} AS _z").selectExpr(
        "* EXCEPT (_z)",
        f"cbrt(try_divide({NormalDist().inv_cdf(0.975) ** 2}D * {curvature}, n_rows)) AS half_width",
        f"least(response_std_dev, iqr / {NORMAL_IQR}D) AS spread",
    )
    width = (
        f"{normal_quantile('tau + half_width')} - {normal_quantile('tau - half_width')}"
    )
    return factors.selectExpr("*", f"spread * ({width}) AS bandwidth")


BANDWIDTH_RULES: dict[str, BandwidthRule] = {
    "hall_sheather": hall_sheather,
    "silverman": silverman,
}
