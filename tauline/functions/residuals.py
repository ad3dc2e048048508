"""Column expressions for quantile regression residuals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fit passes exactly through some rows, whose residuals are then floating-point noise. Anything
# smaller than this counts as zero, so that no result depends on the sign of that noise.
ZERO_RESIDUAL_TOLERANCE = 1e-9


def is_below(residual: Column) -> Column:
    """Check whether the response is below the fitted quantile."""
    return residual <= -ZERO_RESIDUAL_TOLERANCE


def check_loss(residual: Column, tau: Column | float) -> Column:
    """Compute the check (pinball) loss ``e * (tau - [e < 0])`` that quantile regression minimises."""
    return F.greatest(residual * tau, residual * (tau - 1))
