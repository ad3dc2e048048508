"""Data profiling queries for exploring the listings before model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline.functions import sql, text
from tauline.listings import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PRICE_MODEL,
    STRING_COLUMNS,
    TAUS,
)
from tauline.operators import blocks, prepare, profile, statistics, trend
from tauline.operators.records import percent
from tauline.queries.ingest import whitespace_table_scan
from tauline.queries.tables import load_complete_listings, resolve_output_dir, table
from tauline.sources.versions import publish, read_latest

PRICE_BINS = 500
# Number of values transferred by the one-shot and one-step estimators for a 44-term model on 117 blocks.
TRANSFER_SIZES = {"seconds_one_shot": 44, "seconds_one_step": 231_749}


def missing_value_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings with a missing or invalid value per model column, and those recovered by dropping it."""
    listings_df = table(spark, data_dir, "listings")
    return profile.missing_value_attrition(
        listings_df, PRICE_MODEL.columns, PRICE_MODEL.positive_columns
    )


def describe_columns(
    spark: SparkSession, data_dir: str, output: str | None = None, reuse: bool = False
) -> DataFrame:
    """Compute and save the feature scaling statistics. With ``reuse``, load the saved statistics instead."""
    stats_dir = f"{resolve_output_dir(spark, output)}/statistics"
    if reuse:
        return read_latest(spark, stats_dir, statistics.STATISTICS_SCHEMA)
    return publish(
        statistics.describe_columns(
            load_complete_listings(spark, data_dir), PRICE_MODEL.numeric_columns
        ),
        stats_dir,
    )


def stats_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the column statistics and read them back from storage."""
    output = resolve_output_dir(spark, output)
    describe_columns(spark, data_dir, output)
    return describe_columns(spark, data_dir, output, reuse=True)


def stale_statistics_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift in the complete listings relative to the saved statistics."""
    saved_stats_df = table(spark, data_dir, "saved_stats")
    return profile.statistics_drift(
        load_complete_listings(spark, data_dir),
        saved_stats_df,
        PRICE_MODEL.numeric_columns,
    )


def skewness_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and log-scale skewness and kurtosis of price and numeric features to help choose transformations."""
    return profile.skewness_kurtosis(
        table(spark, data_dir, "listings"), PRICE_MODEL.numeric_columns
    )


def price_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms, skewness and kurtosis of price and log price to motivate the log transform."""
    prices_df = prepare.log_response(
        load_complete_listings(spark, data_dir), "price", "log_price"
    )
    bins_df = profile.histograms(prices_df, {"price": PRICE_BINS, "log_price": None})
    return bins_df.withColumnRenamed("column_name", "scale")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric feature histograms over all listings to expose sentinel values such as a mileage of 999999."""
    return profile.histograms(
        table(spark, data_dir, "listings"), dict.fromkeys(NUMERIC_FEATURES)
    ).drop("skewness", "kurtosis")


def price_quantiles_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quantiles per level of each categorical feature, as a baseline for model evaluation."""
    quantiles_df = profile.quantiles_by_level(
        load_complete_listings(spark, data_dir), "price", CATEGORICAL_FEATURES, TAUS
    )
    price_exprs = [
        f"quantiles[{index}] AS price_{percent(tau)}" for index, tau in enumerate(TAUS)
    ]
    return quantiles_df.selectExpr("column_name", "level_name", "n_rows", *price_exprs)


def row_and_block_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete listings and the 10,000-row blocks needed to hold them."""
    return blocks.row_and_block_count(load_complete_listings(spark, data_dir))


def table_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and byte sizes for 10%, 20%, ..., 100% samples of the listings, to size a pilot sample."""
    row_key = F.struct("_metadata.file_name", "_metadata.row_index")
    return profile.table_footprint(
        table(spark, data_dir, "listings"), range(10, 101, 10), row_key=row_key
    )


def format_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data size per seller, in bytes and as a human-readable string."""
    listings_df = table(spark, data_dir, "listings")
    sizes_df = listings_df.groupBy("sp_id").agg(
        F.expr(f"sum({sql.row_bytes(listings_df.schema)}) AS n_bytes")
    )
    return sizes_df.withColumn("size_text", text.format_bytes(F.col("n_bytes")))


def approx_level_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column to identify candidates for encoding."""
    return profile.approx_level_cardinality(
        table(spark, data_dir, "listings"), STRING_COLUMNS
    )


def approx_frequent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the levels of each string column that occur in roughly 1% or more of listings."""
    return profile.approx_frequent_levels(
        table(spark, data_dir, "listings"), STRING_COLUMNS
    )


def transfer_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress transfer time on row count per timing log, and report first-run overhead and two predicted times."""
    return trend.transfer_time_trend(
        whitespace_table_scan(spark, data_dir), TRANSFER_SIZES
    )


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of price on mileage per make and predict the price at 50,000 miles."""
    trends_df = trend.linear_trend(
        load_complete_listings(spark, data_dir),
        F.col("mileage"),
        F.col("price"),
        ["make_name"],
    )
    return trend.with_predictions(trends_df, {"price_at_50000": 50_000})
