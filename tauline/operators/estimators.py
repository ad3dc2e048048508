"""Compare the global, one-shot, pilot and one-step estimators on a whole table or per group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.operators.bandwidth import silverman
from tauline.operators.blocks import (
    assign_contiguous_blocks,
    contiguous_block_sizes,
    row_sum,
)
from tauline.operators.design import Design, explode_terms, build_unscaled_design
from tauline.operators.exact_fit import IN_PLACE_LIMITS, fit_exact
from tauline.operators.one_step import fit_pilot, one_step_update
from tauline.operators.sampling import (
    DEFAULT_SEED,
    pilot_size,
    pilot_sizes,
    sample_fixed_size,
)
from tauline.operators.screening import ConvergenceError
from tauline.operators.sums import score_sums
from tauline.plans.joins import join_null_safe, lookup_join
from tauline.plans.materialize import checkpoint, run_concurrently
from tauline.plans.ordering import number_rows
from tauline.plans.sizes import GroupSizes

# Below this row count, the blocks and the pilot sample are too small to fit a model.
MIN_SAMPLE_ROWS = 200
# Tolerance for floating-point differences between two ways of summing the same loss.
LOSS_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Samples:
    """Complete-case regression samples, one per value of ``keys``, ordered by the unique ``row_key``."""

    table: DataFrame
    design: Design
    row_key: str
    keys: Sequence[str]
    sizes: GroupSizes

    @classmethod
    def of(
        cls,
        df: DataFrame,
        response: str,
        covariates: Sequence[str],
        row_key: str,
        keys: Sequence[str] = (),
        min_rows: int = MIN_SAMPLE_ROWS,
    ) -> Samples:
        """Count the complete rows in each sample and drop samples with fewer than ``min_rows``."""
        design = build_unscaled_design(response, covariates)
        complete_df = design.formula.complete_rows(df, [*keys, row_key])
        sizes = GroupSizes.count(complete_df, keys)
        if sizes.smallest < min_rows:
            complete_df = lookup_join(
                complete_df,
                sizes.table.filter(F.col("n_rows") < min_rows),
                keys,
                "anti",
            )
        return cls(complete_df, design, row_key, keys, sizes.at_least(min_rows))

    @property
    def rows(self) -> DataFrame:
        return self.design.matrix(self.table, self.keys)

    def slopes(self, models_df: DataFrame, array_columns: Sequence[str]) -> DataFrame:
        """Apply ``design.explode_terms`` and filter out the intercept."""
        return explode_terms(models_df, self.design.names, array_columns).filter(
            "term_no > 0"
        )


def global_slopes(samples: Samples, taus: Sequence[float]) -> DataFrame:
    """Return the slopes of the exact fit on all rows of each sample."""
    fits_df = fit_exact(samples.rows, taus, samples.keys, samples.sizes)
    return samples.slopes(fits_df, ["beta"]).select(
        *samples.keys, "tau", "term", "beta"
    )


def one_shot_average(
    samples: Samples, taus: Sequence[float], n_blocks: int = 10
) -> DataFrame:
    """Compute an exact fit for each contiguous block and return the unweighted mean of the slopes.

    ``layout`` is ``given`` for rows ordered by row key and ``sorted`` for rows ordered by covariate sum.
    The latter shows the effect of partitioning rows non-randomly across machines.
    """
    sort_keys = F.create_map(
        F.lit("given"),
        F.lit(0.0),
        F.lit("sorted"),
        row_sum(samples.design.formula.measures),
    )
    layouts_df = samples.table.select(
        "*", F.explode(sort_keys).alias("layout", "_sort_key")
    )
    group_keys = [*samples.keys, "layout"]
    blocks_df = assign_contiguous_blocks(
        layouts_df,
        ["_sort_key", samples.row_key],
        n_blocks,
        group_keys,
        samples.sizes.largest,
    )
    sizes = contiguous_block_sizes(samples.sizes, n_blocks)
    sizes = replace(
        sizes,
        table=sizes.table.withColumn("layout", F.explode(F.lit(["given", "sorted"]))),
    )
    fits_df = fit_exact(
        samples.design.matrix(blocks_df, [*group_keys, "block_id"]),
        taus,
        [*group_keys, "block_id"],
        sizes,
    )
    grouped_slopes = samples.slopes(fits_df, ["beta"]).groupBy(
        *group_keys, "tau", "term"
    )
    return grouped_slopes.agg(
        F.avg("beta").alias("beta"), F.count("*").alias("n_blocks")
    )


def one_step_slopes(
    samples: Samples, taus: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the pilot slopes and their one-step update, holding the pilot intercept fixed.

    This variant suits centred covariates. It uses Silverman's bandwidth and treats zero residuals as negative.
    """
    keys = samples.keys
    sampled_df = sample_fixed_size(
        samples.table, keys, samples.sizes, seed, [samples.row_key]
    )
    pilot_df = checkpoint(samples.design.matrix(sampled_df, keys))
    pilot_fits_df = fit_pilot(
        pilot_df, taus, keys, pilot_sizes(samples.sizes), silverman
    )
    fixed_intercept_df = pilot_fits_df.withColumn(
        "free", F.expr("sequence(1, size(beta) - 1)")
    )
    updated_df = one_step_update(
        samples.rows, fixed_intercept_df, keys, zero_is_below=True
    )
    estimates_df = updated_df.withColumns(
        {"beta_pilot": F.col("beta_start"), "pilot_intercept": F.expr("beta_start[0]")}
    )
    return samples.slopes(estimates_df, ["beta", "beta_pilot"]).select(
        *keys,
        "tau",
        "term",
        "beta",
        "beta_pilot",
        "pilot_intercept",
        "bandwidth",
        "n_rows",
        "n_pilot",
    )


def compare_estimators(
    samples: Samples,
    taus: Sequence[float],
    n_blocks: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all four estimates, with one row per sample, ``tau``, ``layout`` and slope ``term``.

    Only the one-shot average depends on the layout, so the other three are computed once.
    """
    global_df, one_shot_df, one_step_df = run_concurrently(
        samples.table.sparkSession,
        lambda: checkpoint(
            global_slopes(samples, taus).withColumnRenamed("beta", "beta_global")
        ),
        lambda: checkpoint(
            one_shot_average(samples, taus, n_blocks).withColumnRenamed(
                "beta", "beta_one_shot"
            )
        ),
        lambda: checkpoint(
            one_step_slopes(samples, taus, seed).withColumnRenamed(
                "beta", "beta_one_step"
            )
        ),
    )
    join_keys = [*samples.keys, "tau", "term"]
    estimate_columns = [
        "beta_global",
        "beta_one_shot",
        "beta_pilot",
        "pilot_intercept",
        "bandwidth",
        "beta_one_step",
    ]
    return join_null_safe(
        join_null_safe(one_shot_df, global_df, join_keys), one_step_df, join_keys
    ).select(
        *samples.keys, "tau", "layout", "term", "n_rows", "n_pilot", *estimate_columns
    )


def pilot_size_sensitivity(
    complete_df: DataFrame,
    design: Design,
    n_rows: int,
    tau: float,
    factors: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the losses of the pilot, one-step and exact fits over all ``n_rows`` rows.

    Returns one row per ``factor``, a multiplier of the default pilot size. Pilot samples are nested, so they share
    one draw and two scans. A pilot containing all rows is equivalent to the exact fit and has the same loss.
    """
    spark = complete_df.sparkSession
    design_df = design.matrix(complete_df)
    sizes = GroupSizes.one_group(spark, n_rows)

    def compute_pilot_losses() -> DataFrame:
        largest_pilot_df = design.matrix(
            sample_fixed_size(complete_df, sizes=sizes, seed=seed, factor=max(factors)),
            ["draw"],
        )
        numbered_df = number_rows(
            largest_pilot_df,
            ["draw", "y"],
            largest_group=pilot_sizes(sizes, max(factors)).largest,
        )
        exploded_df = numbered_df.withColumn("factor", F.explode(F.lit(list(factors))))
        pilots_df = checkpoint(
            exploded_df.filter(f"row_no <= factor * {pilot_size(n_rows)}L")
        )
        labels = ["factor", "tau"]
        updated_df = one_step_update(
            design_df, fit_pilot(pilots_df, [tau], ["factor"]), labels=labels
        )
        losses_df = score_sums(
            design_df, updated_df.withColumnRenamed("loss", "loss_pilot"), labels=labels
        )
        return losses_df.selectExpr(
            "factor", "n_pilot", "loss_pilot", "loss AS loss_one_step"
        )

    losses_df, exact_df = run_concurrently(
        spark,
        compute_pilot_losses,
        lambda: fit_exact(design_df, [tau], sizes=sizes, limits=IN_PLACE_LIMITS),
    )
    comparison_df = lookup_join(
        losses_df, exact_df.selectExpr("loss AS loss_global"), []
    )
    if not comparison_df.filter(
        f"least(loss_pilot, loss_one_step) < loss_global - {LOSS_TOLERANCE}"
    ).isEmpty():
        raise ConvergenceError(
            "a cheaper estimator has a lower loss than the exact fit"
        )
    clamped_losses = {
        name: f"IF({name} < loss_global, loss_global, {name})"
        for name in ("loss_pilot", "loss_one_step")
    }
    return comparison_df.withColumns(
        {name: F.expr(loss) for name, loss in clamped_losses.items()}
    )
