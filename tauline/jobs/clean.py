"""Convert zipped exports to clean CSV files, with a log of skipped lines and a ledger of processed archives.

Archives are processed in batches. Each batch adds one version to the output directory, with the tables ``clean``,
``skipped`` and ``ledger``. The ledger is written last and commits the version. A restart therefore ignores
partial writes and reads only archives missing from the ledger, so every row is committed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tauline.operators.cleaning import ExportFormat, clean_lines
from tauline.plans.joins import lookup_join
from tauline.plans.materialize import run_concurrently, scratch_tables
from tauline.sources.archives import (
    SMALL_ROW_GROUPS,
    drop_unreadable_text,
    archive_id_predicate,
    explode_lines,
    unzip,
)
from tauline.sources.csv_files import read_written_csv, write_csv
from tauline.sources.lines import malformed_lines, with_field_count
from tauline.sources.versions import (
    list_committed_versions,
    next_version_path,
    publish,
    read_all,
)

ARCHIVES_PER_SLICE = 5000

LEDGER_SCHEMA = """
    archive_id bigint, file_name string, status string, n_lines bigint, n_kept bigint, n_bad bigint,
    first_bad_line bigint, problem string
"""
SKIPPED_SCHEMA = (
    "archive_id bigint, line_no bigint, field_count int, bad_so_far bigint, line string"
)


def clean_archives(
    archives: DataFrame,
    export: ExportFormat,
    output: str,
    archives_per_slice: int = ARCHIVES_PER_SLICE,
) -> None:
    """Clean archives not yet committed to ``output``. Unreadable archives are recorded in the ledger."""
    spark, pending_df = archives.sparkSession, archives.select("archive_id")
    if list_committed_versions(spark, output, "ledger"):
        pending_df = lookup_join(
            pending_df,
            read_ledger(spark, output).select("archive_id"),
            ["archive_id"],
            "anti",
        )
    while archive_ids := [
        row.archive_id
        for row in pending_df.orderBy("archive_id").take(archives_per_slice)
    ]:
        _clean_slice(archives.filter(archive_id_predicate(archive_ids)), export, output)
        pending_df = pending_df.filter(
            F.col("archive_id") > archive_ids[-1]
            if len(archive_ids) == archives_per_slice
            else "false"
        )
    if not list_committed_versions(spark, output, "ledger"):
        # With no input archives, commit an empty version so that readers get empty tables.
        _clean_slice(archives, export, output)


def _clean_slice(archives: DataFrame, export: ExportFormat, output: str) -> None:
    spark = archives.sparkSession
    version_path = next_version_path(spark, output)
    with scratch_tables(spark, **SMALL_ROW_GROUPS) as materialize:
        chunks = drop_unreadable_text(materialize(unzip(archives)))
        lines = explode_lines(chunks)
        run_concurrently(
            spark,
            lambda: write_csv(
                clean_lines(lines, export), f"{version_path}/clean", export.clean_header
            ),
            lambda: malformed_lines(
                lines, len(export.header), "archive_id"
            ).write.parquet(f"{version_path}/skipped"),
        )
        skipped_df = spark.read.schema(SKIPPED_SCHEMA).parquet(
            f"{version_path}/skipped"
        )
        _ledger(chunks, skipped_df).write.parquet(f"{version_path}/ledger")


def read_clean_rows(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Read the clean rows from all committed versions using ``schema``."""
    paths = [
        f"{version_path}/clean"
        for version_path in list_committed_versions(spark, output, "ledger")
    ]
    return read_written_csv(spark, paths, schema)


def read_skipped_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read lines skipped for a wrong field count, with their archive ID, line number and per-archive running count."""
    return read_all(spark, output, "skipped", SKIPPED_SCHEMA, "ledger")


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read one entry per archive. ``status`` is ``cleaned``, ``empty`` or ``unreadable``; counts exclude the header."""
    return read_all(spark, output, "ledger", LEDGER_SCHEMA, "ledger")


def quarantine(lines: DataFrame, n_fields: int, output: str) -> DataFrame:
    """Publish each non-header line to ``accepted`` or ``quarantine`` by field count, and return the quarantined lines."""
    accepted_df = (
        with_field_count(lines)
        .filter(F.col("field_count") == n_fields)
        .drop("field_count")
    )
    _, quarantined_df = run_concurrently(
        lines.sparkSession,
        lambda: publish(accepted_df, f"{output}/accepted"),
        lambda: publish(malformed_lines(lines, n_fields), f"{output}/quarantine"),
    )
    return quarantined_df


def _ledger(chunks: DataFrame, skipped_df: DataFrame) -> DataFrame:
    combined_df = chunks.drop("text").unionByName(
        skipped_df.select("archive_id", "line_no"), allowMissingColumns=True
    )
    totals = combined_df.groupBy("archive_id").agg(
        F.max("file_name").alias("file_name"),
        F.max("problem").alias("problem"),
        F.expr("greatest(sum(n_lines) - 1, 0) AS n_lines"),
        F.count("line_no").alias("n_bad"),
        F.min("line_no").alias("first_bad_line"),
    )
    status_expr = "CASE WHEN problem IS NOT NULL THEN 'unreadable' WHEN n_lines = 0 THEN 'empty' ELSE 'cleaned' END"
    entries = totals.selectExpr(
        "*", f"{status_expr} AS status", "n_lines - n_bad AS n_kept"
    )
    return entries.select(StructType.fromDDL(LEDGER_SCHEMA).names)
