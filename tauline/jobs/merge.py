"""Upsert a feed of new and changed listings into the observation table.

Ingestion cost depends only on the batch size: its latest row per listing is appended to a log. The full
table is rewritten when the merged table is published. The merge selects the latest row regardless of its
position in the log, so batches can arrive out of order or be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline.listings import FEED_SCHEMA
from tauline.plans.joins import split_duplicate_keys, bloom_anti_join
from tauline.plans.materialize import literal_table
from tauline.plans.ordering import top_k_per_group
from tauline.sources.versions import (
    list_committed_versions,
    next_version_path,
    publish,
    read_all,
)


def get_latest_observations(feed: DataFrame) -> DataFrame:
    """Return the latest row per ``listing_id`` by ``scraped_at``, breaking ties by highest ``feed_id``.

    Listings with a single observation bypass the shuffle. ``feed`` is scanned several times, so it must be
    deterministic.
    """
    unique_df, duplicates_df = split_duplicate_keys(
        feed.filter("listing_id IS NOT NULL"), ["listing_id"]
    )
    latest_first = [F.desc("scraped_at"), F.desc("feed_id")]
    return unique_df.union(
        top_k_per_group(duplicates_df, 1, latest_first, ["listing_id"]).drop("place")
    )


def merge(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest feed row per ``listing_id`` into ``listings``, replacing all existing rows with that key."""
    unchanged_df = bloom_anti_join(
        listings, feed.filter("listing_id IS NOT NULL"), ["listing_id"]
    )
    latest_df = get_latest_observations(feed).select(
        *listings.columns, "feed_id", "scraped_at"
    )
    return unchanged_df.unionByName(latest_df, allowMissingColumns=True)


def ingest_batch(batch: DataFrame, output: str) -> None:
    """Append a feed batch to the log in ``output``. Rows with a null ``listing_id`` are quarantined."""
    version_path = next_version_path(batch.sparkSession, f"{output}/log")
    batch.filter("listing_id IS NULL").write.parquet(f"{version_path}/set_aside")
    get_latest_observations(batch).write.parquet(f"{version_path}/newest")


def publish_merged(listings: DataFrame, output: str) -> DataFrame:
    """Merge all logged batches into the original ``listings``, publish the result as ``merged``, and return it."""
    return publish(
        merge(listings, _read_log(listings.sparkSession, output, "newest")),
        f"{output}/merged",
    )


def read_quarantined_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the distinct feed rows quarantined for a null ``listing_id``."""
    return _read_log(spark, output, "set_aside").distinct()


def _read_log(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read a log table, or return an empty DataFrame with the feed schema if no batch has been committed."""
    if not list_committed_versions(spark, f"{output}/log", "newest"):
        return literal_table(spark, [], FEED_SCHEMA)
    return read_all(spark, f"{output}/log", table_name, FEED_SCHEMA, "newest")
