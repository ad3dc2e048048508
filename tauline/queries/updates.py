"""Queries that update the saved price models on the current listings and expose each intermediate result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline.functions import matrices
from tauline.jobs import daily_update, refresh
from tauline.listings import CATEGORICAL_FEATURES, NUMERIC_FEATURES, MEDIAN
from tauline.operators import bandwidth, blocks, inference, one_step, scoring, sums
from tauline.operators.design import explode_terms, explode_term_pairs
from tauline.operators.prepare import INTERCEPT, drop_incomplete
from tauline.queries import ingest
from tauline.queries.categories import EMBEDDING_WIDTH
from tauline.queries.tables import (
    load_complete_feed,
    load_complete_listings,
    resolve_output_dir,
    load_price_models,
    table,
)

# P-values below this threshold add no information and are reported as 0.
SMALLEST_P_VALUE = 1e-10
# Scores within this tolerance of zero are floating-point cancellation error.
ZERO_SCORE = 1e-6
# The half-width of a 95% confidence interval, in standard errors.
INTERVAL_ERRORS = 1.96


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median model's Gram matrix over the listings, with one row per pair of terms."""
    design_df, _, term_names = _load_model_inputs(spark, data_dir, MEDIAN)
    pairs = explode_term_pairs(
        sums.gram_matrix(design_df, len(term_names)), term_names, "gram"
    )
    return pairs.selectExpr("term_i", "term_j", "gram AS total")


def gram_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower triangle of the Gram matrix of the valid embeddings."""
    gram = sums.gram_matrix(
        table(spark, data_dir, "embeddings"), EMBEDDING_WIDTH, "embedding"
    )
    pairs = gram.selectExpr("*", f"explode(sequence(0, {EMBEDDING_WIDTH - 1})) AS i")
    total = matrices.entry("gram", "i", "j").alias("total")
    return pairs.selectExpr("*", "explode(sequence(0, i)) AS j").select(
        "i", "j", total, "n_rows"
    )


def quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's per-term score (negative loss subgradient) on the current listings."""
    design_df, models, term_names = _load_model_inputs(spark, data_dir)
    return explode_terms(
        sums.score_sums(design_df, models), term_names, ["score"]
    ).selectExpr(
        "tau",
        "term",
        f"IF(abs(score) <= {ZERO_SCORE}, 0D, score) AS score",
        "n_below AS n_negative",
        "n_rows",
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each saved model's residual density at zero, which determines its step size and standard errors."""
    return scoring.residual_density(
        table(spark, data_dir, "listings"), load_price_models(spark, data_dir)
    )


def block_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-block partial sums for the median update. Listings without a numeric ID go to block 0."""
    median_model = load_price_models(spark, data_dir, MEDIAN)
    complete_listings = load_complete_listings(spark, data_dir, ["listing_id"])
    n_blocks = blocks.block_count(complete_listings.count())
    numeric_id = F.expr(
        r"IF(listing_id RLIKE '\\A\\d{1,18}\\z', bigint(listing_id), 0)"
    )
    design_df = median_model.design.matrix(
        blocks.assign_round_robin_blocks(complete_listings, numeric_id, n_blocks),
        ["block_id"],
    )
    components = sums.score_sums(
        design_df,
        median_model.for_each(spark.range(n_blocks).toDF("block_id")),
        ["block_id"],
    )
    return components.filter("n_rows > 0").select(
        "block_id", "n_rows", "gram", "score", "kernel_sum"
    )


def residual_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation and exact quartiles of each saved model's residuals."""
    return _compute_residual_spread(spark, data_dir).select(
        "tau", "n_rows", "std_dev", "q1", "q3", "iqr"
    )


def bandwidth_silverman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's residual spread and Silverman bandwidth, or nulls for fewer than two listings."""
    stat_exprs = [
        f"IF(n_rows > 1, {name}, NULL) AS {name}"
        for name in ("std_dev", "q1", "q3", "iqr", "bandwidth")
    ]
    return bandwidth.silverman(_compute_residual_spread(spark, data_dir)).selectExpr(
        "tau", "n_rows", *stat_exprs
    )


def bandwidth_hall_sheather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Hall-Sheather bandwidth from each saved model's residuals, as the fitting job does."""
    bandwidths = bandwidth.hall_sheather(_compute_residual_spread(spark, data_dir))
    return bandwidths.select("tau", "n_rows", "half_width", "spread", "bandwidth")


def one_step_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved coefficients after one Newton-type step over all current listings."""
    design_df, models, term_names = _load_model_inputs(spark, data_dir)
    updated = explode_terms(
        one_step.one_step_update(design_df, models), term_names, ["beta_start", "beta"]
    )
    return updated.select("tau", "term", "beta_start", "beta", "density", "n_rows")


def multi_step_update(
    spark: SparkSession, data_dir: str, n_steps: int = 5
) -> DataFrame:
    """Iterate the one-step update and return the median model's coefficients and loss at each step."""
    design_df, models, term_names = _load_model_inputs(spark, data_dir, MEDIAN)
    steps = one_step.iterate_updates(design_df, models, n_steps)
    return explode_terms(steps, term_names, ["beta"]).select(
        "step_no", "term", "beta", "loss"
    )


def coefficient_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and asymptotic covariance of each pair of updated median coefficients."""
    models, term_names = _update_with_covariance(spark, data_dir, MEDIAN)
    pairs = explode_term_pairs(models, term_names, "covariance")
    return pairs.selectExpr(
        "term_i", "term_j", "covariance", "n_rows * covariance AS asymptotic_covariance"
    )


def coefficient_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test of each updated coefficient against zero."""
    models, term_names = _update_with_covariance(spark, data_dir)
    t_tests = inference.with_t_tests(
        explode_terms(models, term_names, ["beta", "variance"]), SMALLEST_P_VALUE
    )
    return t_tests.select("tau", "term", "beta", "std_error", "t_value", "p_value")


def quantile_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each term's effect differs across price quantiles, with a t-test per pair of updated models."""
    models, term_names = _update_with_covariance(spark, data_dir)
    return inference.effect_differences(models, term_names, SMALLEST_P_VALUE).filter(
        F.col("term") != INTERCEPT
    )


def fitted_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable listing's updated median price, 95% confidence interval and leverage."""
    median_model = load_price_models(spark, data_dir, MEDIAN)
    listings = table(spark, data_dir, "listings")
    design_df = median_model.matrix(listings)
    updated_model = (
        inference.with_covariance(
            design_df, one_step.one_step_update(design_df, median_model.table(spark))
        )
        .first()
        .asDict()
    )
    scorable = median_model.design.matrix(
        drop_incomplete(listings, NUMERIC_FEATURES + CATEGORICAL_FEATURES),
        ["listing_id"],
    )
    return inference.with_fitted_errors(scorable, updated_model).selectExpr(
        "listing_id",
        "exp(fitted) AS fitted_price",
        "std_error",
        f"exp(fitted - {INTERVAL_ERRORS}D * std_error) AS lower_price",
        f"exp(fitted + {INTERVAL_ERRORS}D * std_error) AS upper_price",
        "leverage",
    )


def refresh_price_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the listings, update every current model, and save those whose loss decreases."""
    output = resolve_output_dir(spark, output)
    saved_models = load_price_models(spark, data_dir)
    merged = ingest.merge_listing_feed(spark, data_dir, output)
    feed_version = merged.selectExpr("zeroifnull(bit_xor(xxhash64(feed_id)))").first()[
        0
    ]
    refreshed = refresh.refresh_models(
        merged, saved_models, feed_version, f"{output}/models"
    )
    terms = explode_terms(refreshed, saved_models.design.names, ["beta"])
    return terms.select(
        "tau",
        "term",
        "from_model_id",
        "beta",
        "loss_saved",
        "loss_candidate",
        "accepted",
        "n_rows",
    )


def sandwich_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sandwich standard errors and t-tests on the current listings, without updating the saved coefficients."""
    saved_models = load_price_models(spark, data_dir)
    listings = table(spark, data_dir, "listings")
    bandwidths = bandwidth.hall_sheather(
        scoring.residual_spread_by_model(listings, saved_models)
    ).select("model_id", "bandwidth")
    models = saved_models.with_bandwidths(dict(bandwidths.collect())).table(spark)
    models_with_variance = inference.with_sandwich_variance(
        saved_models.matrix(listings), models
    )
    terms = explode_terms(
        models_with_variance, saved_models.design.names, ["beta", "variance"]
    )
    return inference.with_t_tests(terms, SMALLEST_P_VALUE).select(
        "tau", "term", "beta", "std_error", "p_value"
    )


def incremental_daily_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Store partial sums for the listings and each feed day, and return the median coefficients after each day.

    The listings are read only if their sums are missing from ``output``. The feed is filtered to ``days``. By default
    it is read from the last stored day onward, since that day may have been incomplete.
    """
    median_model = load_price_models(spark, data_dir, MEDIAN)
    sums_dir = f"{resolve_output_dir(spark, output)}/sums"
    stored_days = daily_update.get_stored_days(spark, median_model, sums_dir)
    if None not in stored_days:
        daily_update.store_base_sums(
            table(spark, data_dir, "listings"), median_model, sums_dir
        )
    feed = load_complete_feed(spark, data_dir, ["received_at"]).withColumn(
        "day", F.to_date("received_at")
    )
    if first_day := min(days) if days else max(stored_days - {None}, default=None):
        feed = feed.filter(f"received_at >= TIMESTAMP_NTZ '{first_day}'")
    if days is not None:
        feed = feed.filter(F.col("day").isin(list(days)))
    daily_update.store_daily_sums(feed.distinct(), median_model, sums_dir)
    terms = explode_terms(
        daily_update.compute_daily_models(spark, median_model, sums_dir),
        median_model.design.names,
        ["beta"],
    )
    return terms.selectExpr("day AS received_on", "term", "beta", "density", "n_rows")


def _load_model_inputs(
    spark: SparkSession, data_dir: str, taus: Sequence[float] | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the listings' design matrix, the current models as a DataFrame, and the term names."""
    saved_models = load_price_models(spark, data_dir, taus)
    return (
        saved_models.matrix(table(spark, data_dir, "listings")),
        saved_models.table(spark),
        saved_models.design.names,
    )


def _compute_residual_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.residual_spread_by_model(
        table(spark, data_dir, "listings"), load_price_models(spark, data_dir)
    )


def _update_with_covariance(
    spark: SparkSession, data_dir: str, taus: Sequence[float] | None = None
) -> tuple[DataFrame, list[str]]:
    design_df, models, term_names = _load_model_inputs(spark, data_dir, taus)
    return (
        inference.with_covariance(
            design_df, one_step.one_step_update(design_df, models)
        ),
        term_names,
    )
