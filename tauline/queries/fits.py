"""Queries that fit quantile regression models from scratch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline.jobs import clean, fit
from tauline.listings import (
    EXPORT_FORMAT,
    NUMERIC_PRICE_MODEL,
    MEDIAN,
    PRICE_MODEL,
    SCHEMA,
    TAUS,
)
from tauline.operators import estimators, regression, scoring
from tauline.operators.design import Design, PreparedDesign, explode_terms
from tauline.operators.exact_fit import TaskLimits, fit_exact
from tauline.operators.inference import with_sandwich_variance, with_t_tests
from tauline.operators.model_set import ModelSet
from tauline.operators.prepare import Formula, project_columns
from tauline.operators.records import coefficient_table, build_model_records
from tauline.operators.regression import Pilot
from tauline.plans.joins import lookup_join
from tauline.plans.materialize import run_concurrently, staged
from tauline.queries.ingest import csv_scan_typed
from tauline.queries.tables import (
    load_complete_feed,
    load_complete_listings,
    listing_archives,
    resolve_output_dir,
    table,
)

OUTER_TAUS = (0.1, 0.5, 0.9)
SELLER_MODEL = Formula("price", ["mileage", "horsepower", "year"], standardize=False)
LINE_VALUE_MODEL = Formula("line_value", ["l_quantity", "l_discount"])
# A loss below this tolerance indicates a perfect fit and is reported as 0.
ZERO_LOSS = 1e-8


def fit_price_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tau: float = 0.5,
    pilot_fraction: float | None = None,
) -> DataFrame:
    """Fit a log price quantile with a pilot fit and one-step correction, test the coefficients, and save the model."""
    listings = table(spark, data_dir, "listings")
    return _coefficient_report(
        fit.fit_and_save(
            listings,
            PRICE_MODEL,
            [tau],
            resolve_output_dir(spark, output),
            Pilot(pilot_fraction),
        )
    )


def fit_with_saved_preparation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the median model with the saved statistics and levels, so that it stays comparable with earlier models."""
    saved_design = Design.load(
        PRICE_MODEL,
        table(spark, data_dir, "saved_stats"),
        table(spark, data_dir, "saved_levels"),
    )
    listings = table(spark, data_dir, "listings")
    return _coefficient_report(
        fit.fit_and_save(
            listings, saved_design, MEDIAN, resolve_output_dir(spark, output)
        )
    )


def quantile_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    taus: Sequence[float] = TAUS,
) -> DataFrame:
    """Fit and save the price model at several quantiles with no extra scans. A restart skips completed quantiles."""
    return _coefficient_report(
        fit.sweep(
            table(spark, data_dir, "listings"),
            PRICE_MODEL,
            taus,
            resolve_output_dir(spark, output),
        )
    )


def fit_without_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the median price model with one coefficient per body type instead of an intercept."""
    formula = replace(PRICE_MODEL, categories=["body_type"], intercept=False)
    fitted = regression.quantile_regression(
        load_complete_listings(spark, data_dir), formula, MEDIAN
    )
    terms = explode_terms(
        fitted.models, fitted.design.names, ["beta", "beta_pilot", "variance"]
    )
    return with_t_tests(terms).select(
        "term", "beta", "beta_pilot", "std_error", "bandwidth", "n_rows", "n_pilot"
    )


def pilot_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model exactly on the pilot sample, giving the initial estimates for the one-step correction."""
    initial_fit = regression.initialize_fit(
        table(spark, data_dir, "listings"), PRICE_MODEL, TAUS
    )
    return explode_terms(initial_fit.models, initial_fit.design.names, ["beta"]).select(
        "tau", "term", "beta", "bandwidth", "n_pilot"
    )


def pilot_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sandwich standard errors and t-tests for the median pilot fit, using only the pilot sample."""
    initial_fit = regression.initialize_fit(
        table(spark, data_dir, "listings"), PRICE_MODEL, MEDIAN
    )
    terms = explode_terms(
        with_sandwich_variance(initial_fit.pilot, initial_fit.models),
        initial_fit.design.names,
        ["beta", "variance"],
    )
    return with_t_tests(terms).select(
        "term", "beta", "std_error", "t_value", "p_value", "n_pilot"
    )


def fit_each_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a median model on the numeric features of each cleaned CSV file. Unfittable files get nulls."""
    listings = staged(
        project_columns(
            csv_scan_typed(spark, data_dir), ["file_id", *NUMERIC_PRICE_MODEL.columns]
        )
    )
    records = fit.fit_each_and_save(
        listings,
        NUMERIC_PRICE_MODEL,
        MEDIAN,
        "file_id",
        resolve_output_dir(spark, output),
    )
    return coefficient_table(records).selectExpr(
        "model_id AS file_id",
        "term",
        "beta",
        "beta_pilot",
        "std_error",
        "bandwidth",
        "n_rows",
        "n_pilot",
    )


def global_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model exactly on all complete listings, as a benchmark for the cheaper estimators."""
    preparation, fits = regression.exact_regression(
        table(spark, data_dir, "listings"), PRICE_MODEL, OUTER_TAUS
    )
    return explode_terms(fits, preparation.design.names, ["beta"]).select(
        "tau", "term", "beta", "loss", "n_rows"
    )


def column_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-column importance for feature selection: the exact median model's loss without each feature."""
    losses = regression.column_importance(
        table(spark, data_dir, "listings"), PRICE_MODEL, 0.5
    )
    return losses.withColumns(
        {
            c: F.expr(f"IF({c} < {ZERO_LOSS}, 0D, {c})")
            for c in ("loss_full", "loss_without")
        }
    )


def grouped_fits(
    spark: SparkSession, data_dir: str, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Fit an exact median model of log price on mileage, horsepower and year per seller, regardless of group size."""
    complete_listings = SELLER_MODEL.complete_rows(
        table(spark, data_dir, "listings"), ["sp_id"]
    )
    fits = fit_exact(
        Design.of(SELLER_MODEL).matrix(complete_listings, ["sp_id"]),
        MEDIAN,
        ["sp_id"],
        limits=limits,
    )
    slopes = [
        f"beta[{index}] AS beta_{feature}"
        for index, feature in enumerate(SELLER_MODEL.measures, start=1)
    ]
    loss = f"IF(loss < {ZERO_LOSS}, 0D, loss) AS loss"
    return fits.selectExpr("sp_id", "n_rows", loss, "beta[0] AS intercept", *slopes)


def archives_to_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean any unprocessed archives, then fit and save an exact median model on the numeric features."""
    output = resolve_output_dir(spark, output)
    clean.clean_archives(
        listing_archives(spark, data_dir), EXPORT_FORMAT, f"{output}/intake"
    )
    listings = staged(
        project_columns(
            clean.read_clean_rows(spark, f"{output}/intake", SCHEMA),
            NUMERIC_PRICE_MODEL.columns,
        )
    )
    records = fit.fit_exactly_and_save(listings, NUMERIC_PRICE_MODEL, MEDIAN, output)
    return coefficient_table(records).select("term", "beta", "loss", "n_rows")


def pilot_size_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pilot and one-step fits with the exact median fit at 1x, 2x and 4x the pilot sample size."""
    complete_listings = load_complete_listings(spark, data_dir)
    preparation = PreparedDesign.fit(complete_listings, PRICE_MODEL)
    return estimators.pilot_size_sensitivity(
        complete_listings, preparation.design, preparation.n_rows, 0.5, [1, 2, 4]
    )


def holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the listings, then evaluate coverage and loss on feed rows with unseen listing IDs."""
    listings = table(spark, data_dir, "listings")
    responses = load_complete_listings(spark, data_dir).select(
        PRICE_MODEL.y().alias("y")
    )
    fitted, baselines, holdout = run_concurrently(
        spark,
        lambda: regression.correct_fit(
            regression.initialize_fit(listings, PRICE_MODEL, OUTER_TAUS)
        ),
        lambda: scoring.fit_constant_baselines(responses, OUTER_TAUS),
        lambda: _find_unseen_listings(
            load_complete_feed(spark, data_dir, ["listing_id"]), listings
        ),
    )
    metrics = scoring.validate(
        holdout, ModelSet.from_fit(fitted.design, fitted.models), baselines
    )
    return metrics.selectExpr(
        "tau", f"{fitted.preparation.n_rows}L AS n_train", "* EXCEPT (tau)"
    )


def line_value_median_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a median regression of log order line value on quantity and discount."""
    pilot_config = Pilot(bandwidth_rule="silverman")
    fitted = regression.correct_fit(
        regression.initialize_fit(
            _load_order_lines(spark, data_dir), LINE_VALUE_MODEL, MEDIAN, pilot_config
        )
    )
    terms = explode_terms(fitted.models, fitted.design.names, ["beta_pilot", "beta"])
    return terms.select("term", "beta_pilot", "beta", "bandwidth", "n_rows", "n_pilot")


def quantile_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log line value at each quartile, with the return flag as a categorical feature, and test the coefficients."""
    formula = replace(LINE_VALUE_MODEL, categories=["l_returnflag"])
    fitted = regression.quantile_regression(
        _load_order_lines(spark, data_dir), formula, [0.25, 0.5, 0.75]
    )
    return _coefficient_report(build_model_records(fitted.models, fitted.design))


def _find_unseen_listings(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Return distinct feed rows whose ID is not in ``listings``. Feed IDs are the lookup side, as ``listings`` is larger."""
    feed_with_id = feed.filter("listing_id IS NOT NULL")
    matched_ids = lookup_join(
        listings.select("listing_id"),
        feed_with_id.select("listing_id").distinct(),
        ["listing_id"],
        "semi",
    )
    return lookup_join(
        feed_with_id, matched_ids.distinct(), ["listing_id"], "anti"
    ).distinct()


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    value = F.expr(
        "double(l_extendedprice) * double(l_quantity) * (1 - double(l_discount))"
    )
    return table(spark, data_dir, "lineitem").withColumn("line_value", value)


def _coefficient_report(records: DataFrame) -> DataFrame:
    return coefficient_table(records).drop("model_id", "loss")
