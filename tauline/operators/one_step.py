"""One-step estimator: fit a small pilot sample exactly, then correct the estimate with one full scan.

    beta = beta_pilot + inverse(G) s / f

G, s and f are the ``gram``, ``score`` and ``density`` of ``sums.score_sums``. Because they are additive,
the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.functions.matrices import inverse, unpack
from tauline.operators.bandwidth import BandwidthRule, hall_sheather, residual_spread
from tauline.operators.exact_fit import TaskLimits, count_terms, fit_exact
from tauline.operators.sums import LABELS, named_sums, residuals_by_model, score_entries
from tauline.plans.chunks import Model
from tauline.plans.joins import join_null_safe
from tauline.plans.materialize import cached, materialize_models
from tauline.plans.sizes import GroupSizes
from tauline.plans.totals import finalize_models

STEP_SCHEMA = """
    beta array<double>, beta_start array<double>, n_rows bigint, density double, loss double, gram array<double>
"""


def fit_pilot(
    pilot: DataFrame,
    taus: Sequence[float],
    keys: Sequence[str] = (),
    sizes: GroupSizes | None = None,
    rule: BandwidthRule = hall_sheather,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Fit each group's pilot sample exactly and return a model table with ``n_pilot``, ``rank`` and ``bandwidth``.

    ``rule`` computes the bandwidth. The pilot may be read several times, so it should be checkpointed.
    """
    sizes = sizes or GroupSizes.count(pilot, keys)
    fits = fit_exact(pilot, taus, keys, sizes, limits)
    model_keys = [*keys, "tau"]

    def with_bandwidth(fits_with_spread: DataFrame) -> DataFrame:
        models = rule(fits_with_spread).withColumnRenamed("n_rows", "n_pilot")
        return materialize_models(
            models.select(*model_keys, "beta", "bandwidth", "n_pilot", "rank"), keys
        )

    if sizes.largest <= limits.most_rows(count_terms(pilot)):
        return with_bandwidth(fits.select("*", "spread.*").drop("spread"))
    fits = materialize_models(fits.select(*model_keys, "beta", "rank"), keys)
    with cached(residuals_by_model(pilot, fits, keys)) as residuals:
        return with_bandwidth(
            join_null_safe(fits, residual_spread(residuals, model_keys), model_keys)
        )


def one_step_update(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = (),
    labels: Sequence[str] = LABELS,
    zero_is_below: bool = False,
) -> DataFrame:
    """Apply a one-step correction to each model using its group's rows. See :func:`apply_correction` for the output."""
    return apply_correction(
        score_entries(df, models, keys, labels, zero_is_below), models, keys, labels
    )


def apply_correction(
    entries: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = (),
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Replace ``beta`` with the corrected estimate computed from the models' ``sums.score_entries``.

    The old coefficients become ``beta_start``, and ``n_rows``, ``density`` and ``loss`` refer to them. Only
    ``free`` terms are updated. The new ``beta`` is null if their ``gram`` submatrix is singular or the density is zero.
    """

    def update_model(model: Model, totals: np.ndarray) -> Model:
        sums = named_sums(model, totals)
        gram_inverse = (
            inverse(unpack(sums["gram"]), model.get("free"))
            if sums["density"]
            else None
        )
        beta = (
            None
            if gram_inverse is None
            else model["beta"] + gram_inverse @ sums["score"] / sums["density"]
        )
        return sums | {"beta_start": model["beta"], "beta": beta}

    return finalize_models(entries, models, update_model, STEP_SCHEMA, keys, labels)


def iterate_updates(
    df: DataFrame,
    models: DataFrame,
    n_steps: int,
    keys: Sequence[str] = (),
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Return each model's ``beta`` and ``loss`` after ``step_no`` full steps, from 0 to ``n_steps``.

    A single scan computes both the current step's loss and the next update.
    """
    history = []
    for step_no in range(n_steps + 1):
        models = one_step_update(df, models, keys, labels)
        history.append(
            models.withColumns({"step_no": F.lit(step_no), "beta": F.col("beta_start")})
        )
    return reduce(DataFrame.unionByName, history).drop("beta_start")
