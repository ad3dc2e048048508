"""End-to-end one-step quantile regression, from raw columns to coefficients and their covariance."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.operators.bandwidth import BANDWIDTH_RULES
from tauline.operators.design import Design, PreparedDesign
from tauline.operators.exact_fit import IN_PLACE_LIMITS, fit_exact, validate_taus
from tauline.operators.inference import with_covariance, with_sandwich_variance
from tauline.operators.one_step import fit_pilot, one_step_update
from tauline.operators.prepare import Formula
from tauline.operators.sampling import (
    DEFAULT_SEED,
    pilot_size_sql,
    pilot_sizes,
    sample_bernoulli,
    sample_fixed_size,
)
from tauline.operators.statistics import (
    group_scales,
    profile_columns,
    standardize_by_group,
)
from tauline.operators.sums import collinearity
from tauline.plans.joins import join_null_safe, lookup_join
from tauline.plans.materialize import checkpoint, run_concurrently
from tauline.plans.sizes import GroupSizes

logger = logging.getLogger(__name__)

# Minimum row count and bandwidth required to fit a group.
MIN_GROUP_ROWS = 60
MIN_BANDWIDTH = 1e-9


class UnfittableError(ValueError):
    """Raised when the model is not identifiable from the data. The message gives the cause."""


@dataclass(frozen=True)
class Pilot:
    """Settings for pilot sampling and bandwidth selection.

    Without a ``fraction``, the sample has about ``sqrt(N) * ln(N)`` rows, so it stays small as the table grows.
    """

    fraction: float | None = None
    seed: int = DEFAULT_SEED
    bandwidth_rule: str = "hall_sheather"

    def draw(self, complete_df: DataFrame, n_rows: int) -> tuple[DataFrame, GroupSizes]:
        """Sample a table of ``n_rows`` rows and return the checkpointed pilot sample and its size."""
        if not n_rows:
            raise UnfittableError("no row has usable values in all model columns")
        if self.fraction is None:
            sizes = GroupSizes.one_group(complete_df.sparkSession, n_rows)
            return checkpoint(
                sample_fixed_size(complete_df, sizes=sizes, seed=self.seed)
            ), pilot_sizes(sizes)
        sample_df = checkpoint(sample_bernoulli(complete_df, self.fraction, self.seed))
        return sample_df, GroupSizes.count(sample_df)


@dataclass(frozen=True)
class Fit:
    """Fitted models with their design, design matrix (``rows``) and ``pilot`` sample.

    ``preparation`` holds the newly computed side tables, or None if a saved design was used.
    """

    design: Design
    preparation: PreparedDesign | None
    rows: DataFrame
    pilot: DataFrame
    models: DataFrame


def initialize_fit(
    df: DataFrame,
    model: Formula | Design,
    taus: Sequence[float],
    pilot: Pilot = Pilot(),
) -> Fit:
    """Fit all quantile levels on one pilot sample. A formula is prepared on ``df`` first; a design is used as is."""
    taus = validate_taus(taus)
    if isinstance(model, Design):
        design, preparation, complete_df = model, None, model.formula.complete_rows(df)
        sample_df, sizes = pilot.draw(complete_df, complete_df.count())
    else:
        complete_df = model.complete_rows(df)
        statistics, counts = profile_columns(
            complete_df, model.numeric_columns, model.categories
        )
        preparation, (sample_df, sizes) = run_concurrently(
            df.sparkSession,
            lambda: PreparedDesign.from_profile(model, statistics, counts),
            lambda: pilot.draw(complete_df, statistics.first().row_count),
        )
        design = preparation.design
    if constant_measures := [
        measure for measure, scale in design.scales.items() if not scale.std_dev
    ]:
        raise UnfittableError(
            f"these measures are constant: {', '.join(constant_measures)}"
        )
    pilot_matrix = design.matrix(sample_df)
    models = fit_pilot(
        pilot_matrix, taus, sizes=sizes, rule=BANDWIDTH_RULES[pilot.bandwidth_rule]
    )
    if not models.filter(f"rank < {len(design.terms)}").isEmpty():
        dependent_terms = ", ".join(_find_dependent_terms(pilot_matrix, design))
        logger.warning(
            "the pilot cannot identify these terms, so their correction starts from 0: %s",
            dependent_terms,
        )
    return Fit(design, preparation, design.matrix(complete_df), pilot_matrix, models)


def correct_fit(fit: Fit) -> Fit:
    """Apply the one-step update over all rows, keeping ``beta_pilot``. Raises ``UnfittableError`` on failure."""
    models = one_step_update(fit.rows, fit.models).withColumnRenamed(
        "beta_start", "beta_pilot"
    )
    if (beta_rows := models.select("beta").collect()) and all(
        row.beta for row in beta_rows
    ):
        return replace(fit, models=models)
    if dependent_terms := _find_dependent_terms(fit.rows, fit.design):
        raise UnfittableError(
            f"these terms are constant or depend on earlier ones: {', '.join(dependent_terms)}"
        )
    raise UnfittableError(
        "the pilot is too small, or fits too exactly, to give a bandwidth at every level"
    )


def quantile_regression(
    df: DataFrame,
    model: Formula | Design,
    taus: Sequence[float],
    pilot: Pilot = Pilot(),
) -> Fit:
    """Run the pilot fit, one-step update and covariance estimation for every quantile level in ``taus``.

    The table is scanned six times regardless of the number of quantiles: for statistics, for category levels, twice
    for the pilot, for the update, and for the density at the final estimate. Only samples and sums are shuffled.
    """
    fit = initialize_fit(df, model, taus, pilot)
    pilot_models = with_sandwich_variance(fit.pilot, fit.models).withColumnRenamed(
        "variance", "variance_pilot"
    )
    return replace(
        fit,
        models=with_covariance(
            fit.rows, correct_fit(replace(fit, models=pilot_models)).models
        ),
    )


def exact_regression(
    df: DataFrame, formula: Formula, taus: Sequence[float]
) -> tuple[PreparedDesign, DataFrame]:
    """Prepare the design and fit the models that minimize the loss over all complete rows."""
    taus = validate_taus(taus)
    complete_df = formula.complete_rows(df)
    preparation = PreparedDesign.fit(complete_df, formula)
    sizes = GroupSizes.one_group(df.sparkSession, preparation.n_rows)
    return preparation, fit_exact(
        preparation.design.matrix(complete_df),
        taus,
        sizes=sizes,
        limits=IN_PLACE_LIMITS,
    )


def column_importance(df: DataFrame, formula: Formula, tau: float) -> DataFrame:
    """Return ``n_terms`` and the minimum loss with and without those terms, for each measure and category.

    The exact fits share the same rows, levels and scans. The result is empty if there are no complete rows.
    """
    complete_df = formula.complete_rows(df)
    columns = [*formula.measures, *formula.categories]
    preparation = PreparedDesign.fit(complete_df, formula)
    design = preparation.design
    sizes = GroupSizes.one_group(df.sparkSession, preparation.n_rows)
    term_indices = [
        [i for i, term in enumerate(design.terms) if term.column == column]
        for column in columns
    ]
    fits = fit_exact(
        design.matrix(complete_df),
        [tau],
        sizes=sizes,
        limits=IN_PLACE_LIMITS,
        variants=[*term_indices, []],
    )
    full_model_loss = fits.filter(F.col("variant") == len(columns)).selectExpr(
        "loss AS loss_full"
    )
    return lookup_join(
        fits.filter(F.col("variant") < len(columns)), full_model_loss, []
    ).select(
        F.lit(columns)[F.col("variant")].alias("column_name"),
        F.lit([len(indices) for indices in term_indices])[F.col("variant")].alias(
            "n_terms"
        ),
        "loss_full",
        F.col("loss").alias("loss_without"),
        "n_rows",
    )


def regression_by_group(
    df: DataFrame,
    formula: Formula,
    taus: Sequence[float],
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a one-step model per group, each with its own ``scales`` and pilot sample. Categories are not supported.

    The table is scanned five times regardless of the number of groups. A group that is too small, or whose pilot
    cannot identify the model, gets null coefficients without affecting the other groups.
    """
    if formula.categories:
        raise ValueError("models per group take measures only")
    taus = validate_taus(taus)
    complete_df = formula.complete_rows(df, keys)
    design = Design.of(replace(formula, standardize=False))
    groups = GroupSizes.of(group_scales(complete_df, formula.measures, keys))
    eligible = groups.at_least(MIN_GROUP_ROWS)

    def build_design_matrix(rows: DataFrame) -> DataFrame:
        scaled = (
            standardize_by_group(rows, formula.measures, keys, eligible.table)
            if formula.standardize
            else rows
        )
        return design.matrix(scaled, keys)

    pilot_matrix = checkpoint(
        build_design_matrix(sample_fixed_size(complete_df, keys, eligible, seed))
    )
    pilot_models = fit_pilot(pilot_matrix, taus, keys, pilot_sizes(eligible))
    valid_models = pilot_models.filter(
        (F.col("rank") == len(design.terms)) & (F.col("bandwidth") >= MIN_BANDWIDTH)
    )
    design_matrix = build_design_matrix(complete_df)
    updated = one_step_update(design_matrix, valid_models, keys).filter(
        "beta IS NOT NULL"
    )
    fitted = with_covariance(design_matrix, updated, keys).select(
        *keys,
        "tau",
        "beta",
        F.col("beta_start").alias("beta_pilot"),
        "bandwidth",
        "variance",
        "covariance",
        "loss",
    )
    group_tau_grid = groups.table.withColumns(
        {"n_pilot": F.expr(pilot_size_sql()), "tau": F.explode(F.lit(taus))}
    )
    return join_null_safe(group_tau_grid, fitted, [*keys, "tau"], "left")


def _find_dependent_terms(design_matrix: DataFrame, design: Design) -> list[str]:
    return [
        row.term
        for row in collinearity(design_matrix, design.names).collect()
        if row.dependent
    ]
