"""Ingest and export queries for listing archives, CSV files, logs and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tauline.jobs import clean, merge
from tauline.listings import EXPORT_FORMAT, SCHEMA
from tauline.operators import reshape
from tauline.plans.materialize import spread, staged
from tauline.queries.tables import listing_archives, resolve_output_dir, table
from tauline.sources import archives, csv_files, lines
from tauline.sources.versions import publish

TIMING_SCHEMA = "probe_no bigint, seconds double, sample_size bigint, byte_size bigint, n_tasks bigint"


def zip_line_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the zipped exports as numbered lines. Archives that cannot be read are listed in ``unreadable``."""
    chunks = staged(
        archives.unzip(listing_archives(spark, data_dir)), **archives.SMALL_ROW_GROUPS
    )
    publish(
        archives.unreadable_archives(chunks),
        f"{resolve_output_dir(spark, output)}/unreadable",
    )
    return archives.explode_lines(archives.drop_unreadable_text(chunks))


def clean_listing_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the zipped exports into 48-column CSV files and read the rows back as strings."""
    output = resolve_output_dir(spark, output)
    clean.clean_archives(listing_archives(spark, data_dir), EXPORT_FORMAT, output)
    string_schema = StructType(
        [StructField(column, StringType()) for column in EXPORT_FORMAT.columns]
    )
    return clean.read_clean_rows(spark, output, string_schema)


def archive_intake_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean any unprocessed archives and return the per-archive ingestion ledger."""
    output = resolve_output_dir(spark, output)
    clean.clean_archives(listing_archives(spark, data_dir), EXPORT_FORMAT, output)
    return clean.read_ledger(spark, output).drop("problem")


def csv_split_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each well-formed raw line into its 66 unquoted fields."""
    return lines.split_records(
        table(spark, data_dir, "raw_lines"), EXPORT_FORMAT.fields
    )


def quarantine_malformed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid (66-field) and malformed lines separately; return the malformed ones with a running count per file."""
    return clean.quarantine(
        table(spark, data_dir, "raw_lines"),
        len(EXPORT_FORMAT.header),
        resolve_output_dir(spark, output),
    )


def recover_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover listings that line-by-line cleaning drops because their description contains line breaks."""
    columns = ["vin", "description", "listing_id", "price"]
    return lines.multiline_records(
        table(spark, data_dir, "raw_lines"), EXPORT_FORMAT.fields, columns
    )


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of all cleaned CSV files into one typed table. Use ``csv_files.read_csv`` for file paths."""
    return lines.parse_csv_lines(spread(table(spark, data_dir, "clean_lines")), SCHEMA)


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the listings as CSV with a header, replacing any previous version, and read them back."""
    output = resolve_output_dir(spark, output)
    csv_files.publish_csv(
        spread(table(spark, data_dir, "listings")), output, EXPORT_FORMAT.clean_header
    )
    return csv_files.read_published_csv(spark, output, SCHEMA)


def whitespace_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the whitespace-delimited transfer timing logs into typed rows."""
    return lines.parse_whitespace_delimited(
        table(spark, data_dir, "timing_lines"), StructType.fromDDL(TIMING_SCHEMA)
    )


def merge_listing_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each half of the feed's received date range as a batch, then publish and return the merged listings."""
    output = resolve_output_dir(spark, output)
    feed = table(spark, data_dir, "listing_feed")
    received_date = F.to_date("received_at")
    min_date, max_date = feed.agg(F.min(received_date), F.max(received_date)).first()
    if min_date is not None:
        in_first_batch = received_date <= min_date + (max_date - min_date) // 2
        merge.ingest_batch(feed.filter(in_first_batch), output)
        merge.ingest_batch(feed.filter(~in_first_batch), output)
    return merge.publish_merged(table(spark, data_dir, "listings"), output)


def union_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the prices from the listings and the feed, labelling each row with its ``source``."""
    columns = ["listing_id", "make_name", "price"]
    sources = {
        name: table(spark, data_dir, name).select(columns)
        for name in ("listings", "listing_feed")
    }
    return reshape.union_labelled(sources, "source")
