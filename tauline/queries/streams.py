"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output`` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tauline.listings import EXPORT_FORMAT, MEDIAN, PRICE_MODEL
from tauline.queries.tables import resolve_output_dir, load_price_models, read_stream
from tauline.sources.versions import read_latest
from tauline.streaming import feed
from tauline.streaming.cleaning import clean_stream
from tauline.streaming.runs import run_available_now


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming raw export lines and quarantine malformed records."""
    output = resolve_output_dir(spark, output)
    run_available_now(
        *clean_stream(read_stream(spark, data_dir, "raw_lines"), EXPORT_FORMAT, output)
    )
    return spark.read.parquet(f"{output}/clean")


def stream_score_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each incoming listing as low, fair or high against its fitted 10% to 90% price band."""
    output = resolve_output_dir(spark, output)
    models = load_price_models(spark, data_dir, [0.1, 0.5, 0.9])
    run_available_now(
        feed.score_stream(
            read_stream(spark, data_dir, "listing_feed"), models, "listing_id", output
        )
    )
    return spark.read.parquet(f"{output}/scores")


def stream_one_step_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the one-step median estimate over all listings received so far."""
    output = resolve_output_dir(spark, output)
    median_model = load_price_models(spark, data_dir, MEDIAN)
    run_available_now(
        feed.one_step_stream(
            read_stream(spark, data_dir, "listing_feed"), median_model, output
        )
    )
    return read_latest(spark, f"{output}/coefficients").drop("tau")


def stream_daily_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track coverage (the fraction of incoming prices below each fitted quantile) by scrape date."""
    output = resolve_output_dir(spark, output)
    feed_df = read_stream(spark, data_dir, "listing_feed").selectExpr(
        "*", "date(scraped_at) AS scraped_on"
    )
    run_available_now(
        feed.coverage_stream(
            feed_df, load_price_models(spark, data_dir), "scraped_on", output
        )
    )
    return read_latest(spark, f"{output}/coverage")


def stream_column_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the saved scaling statistics from incoming listings so they do not go stale."""
    output = resolve_output_dir(spark, output)
    run_available_now(
        feed.statistics_stream(
            read_stream(spark, data_dir, "listing_feed"), PRICE_MODEL, output
        )
    )
    return read_latest(spark, f"{output}/statistics")
