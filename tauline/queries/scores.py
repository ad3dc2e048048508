"""Queries for price model persistence, comparison, scoring and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.listings import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    MEDIAN,
    PRICE_MODEL,
    TAUS,
)
from tauline.operators import records, scoring
from tauline.operators.design import Design
from tauline.operators.model_set import ModelSet
from tauline.operators.prepare import drop_incomplete
from tauline.queries.tables import (
    resolve_output_dir,
    load_price_models,
    side_tables,
    table,
)
from tauline.sources.model_store import load_models, save_models


def model_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each saved model to the model store with its statistics and levels, then return the reloaded terms."""
    models_dir = f"{resolve_output_dir(spark, output)}/models"
    saved_design = Design.load(PRICE_MODEL, *side_tables(spark, data_dir))
    save_models(
        records.with_design_metadata(
            table(spark, data_dir, "saved_models"), saved_design
        ),
        models_dir,
    )
    return records.term_definitions(load_models(spark, models_dir))


def coefficients_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest models' coefficients and p-values by quantile level."""
    return records.coefficients_by_quantile(
        table(spark, data_dir, "saved_models"), TAUS
    )


def predict_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's fitted median price, log-scale residual and a flag for prices below the fit."""
    scored_df = scoring.predict_residuals(
        table(spark, data_dir, "listings"), load_price_models(spark, data_dir, MEDIAN)
    )
    return scored_df.selectExpr(
        "listing_id",
        "price",
        "fitted",
        "exp(fitted) AS fitted_price",
        "residual",
        "is_below",
    )


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict five price quantiles for each scorable listing and flag quantile crossing."""
    models = load_price_models(spark, data_dir, TAUS)
    scorable_df = drop_incomplete(
        table(spark, data_dir, "listings"), NUMERIC_FEATURES + CATEGORICAL_FEATURES
    )
    return scoring.quantile_bands(scorable_df, models).select(
        "listing_id", *scoring.band_column_names(models), "crossed"
    )


def quantile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage (the fraction of prices below each fitted quantile) and mean loss per make."""
    residuals_df = load_price_models(spark, data_dir).residuals(
        table(spark, data_dir, "listings"), ["make_name"]
    )
    calibration_df = scoring.calibration(residuals_df, ["make_name"])
    return calibration_df.select(
        "tau", "make_name", "n_rows", "n_below", "coverage", "loss"
    )


def model_check_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved model versions by check loss on the current listings, with the best constant as the baseline."""
    model_batches = ModelSet.in_batches(
        table(spark, data_dir, "saved_models"),
        *side_tables(spark, data_dir),
        PRICE_MODEL,
    )
    return scoring.rank_models(table(spark, data_dir, "listings"), model_batches)


def underpriced_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` listings per make priced furthest below their fitted 10% quantile (bargains or typos)."""
    p10_model = load_price_models(spark, data_dir, [0.1])
    underpriced_df = scoring.top_k_below_quantile(
        table(spark, data_dir, "listings"), p10_model, "make_name", "listing_id", k
    )
    return underpriced_df.selectExpr(
        "make_name", "place", "listing_id", "price", "floor AS floor_price", "ratio"
    )


def approx_residual_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the median model's log-price residuals per seller."""
    residuals_df = load_price_models(spark, data_dir, MEDIAN).residuals(
        table(spark, data_dir, "listings"), ["sp_id"]
    )
    return scoring.approx_residual_quartiles(residuals_df, ["sp_id"])
