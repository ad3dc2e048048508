"""Tests that incremental and streaming output is unaffected by batching, ordering, duplicate delivery and restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tauline.jobs import daily_update, merge
from tauline.operators.design import Design
from tauline.operators.model_set import ModelSet, SavedModel
from tauline.operators.one_step import one_step_update
from tauline.operators.prepare import Formula
from tauline.queries import ingest_sql, streams, tables, updates
from tauline.sources.versions import read_latest
from tauline.streaming.feed import one_step_stream
from tauline.streaming.runs import run_available_now
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (streams.stream_clean_lines, "raw_lines"),
        (streams.stream_score_listings, "listing_feed"),
        (streams.stream_one_step_update, "listing_feed"),
        (streams.stream_daily_coverage, "listing_feed"),
        (streams.stream_column_statistics, "listing_feed"),
    ],
)
def test_stream_restarted_after_crash_matches_uninterrupted_run(
    spark, data_dir, tmp_path, output, query, source
):
    for lookup_path in Path(data_dir).glob("saved_*.parquet"):
        shutil.copyfile(lookup_path, tmp_path / lookup_path.name)
    (input_dir := tmp_path / f"{source}.parquet").mkdir()
    rows = pq.read_table(f"{data_dir}/{source}.parquet")
    early, late = np.array_split(np.random.default_rng(0).permutation(len(rows)), 2)
    redelivered = early[:200] if source == "listing_feed" else early[:0]

    pq.write_table(rows.take(early), input_dir / "early.parquet")
    query(spark, str(tmp_path), output)
    # Delete the checkpoint's commit files to simulate a crash just after the batch wrote its output.
    for commit_file in Path(output).glob("progress/*/commits/*"):
        commit_file.unlink()
    pq.write_table(rows.take(np.append(late, redelivered)), input_dir / "late.parquet")
    assert_same_rows(
        query(spark, str(tmp_path), output).collect(), query(spark, data_dir).collect()
    )


def test_streaming_one_step_update_matches_batch_for_single_feature_model(
    spark, small_dir, output
):
    design = Design.of(Formula("price", ["mileage"], standardize=False))
    models = ModelSet(design, [SavedModel(1, 0.5, 0.1, [10.0, -1e-6], [0, 1])])
    run_available_now(
        one_step_stream(
            tables.read_stream(spark, small_dir, "listing_feed"), models, output
        )
    )
    design_df = models.matrix(tables.table(spark, small_dir, "listing_feed").distinct())
    batch_result = one_step_update(design_df, models.table(spark))
    stream_result = read_latest(spark, f"{output}/coefficients").select("term", "beta")
    assert_same_rows(
        stream_result.collect(), zip(design.names, batch_result.first().beta)
    )


def test_feed_ingestion_is_order_independent_and_idempotent(spark, odd_dir, output):
    feed = tables.table(spark, odd_dir, "listing_feed")
    for batch_id in (2, 0, 1, 2):
        merge.ingest_batch(feed.filter(F.pmod("feed_id", F.lit(3)) == batch_id), output)
    merged = merge.publish_merged(tables.table(spark, odd_dir, "listings"), output)
    assert_matches_sql(merged, odd_dir, ingest_sql.MERGE_LISTING_FEED)
    quarantined_ids = sorted(
        row.feed_id for row in merge.read_quarantined_rows(spark, output).collect()
    )
    assert (
        quarantined_ids
        == sorted({row.feed_id for row in feed.filter("listing_id IS NULL").collect()})
        != []
    )


def test_reprocessing_a_day_overwrites_its_sums(spark, small_dir, output):
    median_model = tables.load_price_models(spark, small_dir, [0.5])
    df = tables.load_complete_listings(spark, small_dir)
    for day, n_rows in (("2024-01-02", 10), ("2024-01-01", 700), ("2024-01-02", 30)):
        daily_update.store_daily_sums(
            df.limit(n_rows).withColumn("day", F.to_date(F.lit(day))),
            median_model,
            output,
        )
    daily_models = (
        daily_update.compute_daily_models(spark, median_model, output)
        .orderBy("day")
        .collect()
    )
    assert [model.n_rows for model in daily_models] == [700, 730]


def test_daily_update_does_not_reread_listings_or_completed_days(
    spark, small_dir, tmp_path, output
):
    feed = pq.read_table(f"{small_dir}/listing_feed.parquet").sort_by("received_at")
    day = feed["received_at"].cast("date32")
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    incremental_feed = feed.filter(pc.greater_equal(day, day[len(feed) // 2 - 1]))
    for input_dir, rows in (
        (first_dir, feed[: len(feed) // 2]),
        (second_dir, incremental_feed),
    ):
        input_dir.mkdir()
        pq.write_table(rows, input_dir / "listing_feed.parquet")
        for lookup_path in Path(small_dir).glob("saved_*.parquet"):
            shutil.copyfile(lookup_path, input_dir / lookup_path.name)
    shutil.copyfile(f"{small_dir}/listings.parquet", first_dir / "listings.parquet")
    updates.incremental_daily_update(spark, str(first_dir), output)
    expected = updates.incremental_daily_update(spark, small_dir).collect()
    for days in (None, [day[-1].as_py()]):
        assert_same_rows(
            updates.incremental_daily_update(
                spark, str(second_dir), output, days
            ).collect(),
            expected,
        )
