"""Tests for query side outputs and for handling of empty input tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tauline.queries import fits, ingest, ingest_sql, streams, updates
from tauline.sources.versions import read_latest
from tests.compare import assert_matches_sql


def copy_with_empty_tables(
    source_dir: str, target_dir: Path, *empty_tables: str
) -> str:
    for path in Path(source_dir).glob("*.parquet"):
        pq.write_table(
            pq.read_table(path)[: 0 if path.stem in empty_tables else None],
            target_dir / path.name,
        )
    return str(target_dir)


def test_accepted_table_matches_well_formed_lines(spark, odd_dir, output):
    ingest.quarantine_malformed(spark, odd_dir, output)
    well_formed_sql = f"SELECT * FROM raw_lines SEMI JOIN {ingest_sql.WELL_FORMED} USING (file_id, line_no)"
    assert_matches_sql(
        read_latest(spark, f"{output}/accepted"), odd_dir, well_formed_sql
    )


def test_streaming_quarantine_matches_batch(spark, odd_dir, output):
    streams.stream_clean_lines(spark, odd_dir, output)
    malformed_sql = f"SELECT file_id, line_no, line, field_count FROM ({ingest_sql.QUARANTINE_MALFORMED})"
    assert_matches_sql(
        spark.read.parquet(f"{output}/quarantine"), odd_dir, malformed_sql
    )


def test_merging_empty_feed_leaves_listings_unchanged(spark, small_dir, tmp_path):
    input_dir = copy_with_empty_tables(small_dir, tmp_path, "listing_feed")
    assert_matches_sql(
        ingest.merge_listing_feed(spark, input_dir),
        input_dir,
        ingest_sql.MERGE_LISTING_FEED,
    )


@pytest.mark.parametrize(
    "query",
    [
        fits.column_importance,
        fits.global_fit,
        fits.grouped_fits,
        ingest.archive_intake_ledger,
        ingest.zip_line_scan,
    ],
)
def test_empty_input_returns_no_rows(spark, small_dir, tmp_path, query):
    assert (
        query(
            spark,
            copy_with_empty_tables(small_dir, tmp_path, "listings", "listing_archives"),
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (updates.one_step_update, "beta"),
        (updates.coefficient_pvalues, "p_value"),
        (updates.quantile_effect_tests, "p_value"),
        (updates.refresh_price_models, "loss_saved"),
    ],
)
def test_saved_terms_have_null_results_when_listings_are_empty(
    spark, small_dir, tmp_path, query, column
):
    rows = query(
        spark, copy_with_empty_tables(small_dir, tmp_path, "listings", "listing_feed")
    ).collect()
    assert {row[column] for row in rows} == {None}
