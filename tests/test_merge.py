"""Tests that merging a feed shuffles few listings beyond those being updated."""

from __future__ import annotations

import pytest

from tauline.jobs import merge
from tauline.plans import joins
from tauline.queries import tables, updates
from tests.compare import assert_same_rows
from tests.frames import make_df, shuffle_write_bytes


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Disable broadcast lookups and record the input row count of each shuffled lookup join."""
    counts, salt_hot_keys = [], joins.salt_hot_keys

    def count_and_salt(df, lookup_df, keys):
        counts.append(df.count())
        return salt_hot_keys(df, lookup_df, keys)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "salt_hot_keys", count_and_salt)
    return counts


def test_unchanged_listings_are_not_shuffled(spark, shuffled):
    ids = [*map(str, range(4000)), "7", "3999", None, None]
    feed_keys = [str(n) for n in range(3900, 4100)]
    listings = make_df(spark, listing_id=ids, price=[1] * len(ids))
    feed = make_df(
        spark,
        listing_id=feed_keys,
        price=[2] * 200,
        feed_id=list(range(200)),
        scraped_at=[5] * 200,
    )
    expected = [(key, 1, None, None) for key in ids if key not in feed_keys] + [
        (key, 2, n, 5) for n, key in enumerate(feed_keys)
    ]
    assert_same_rows(merge.merge(listings, feed).collect(), expected)
    assert sum(shuffled) < 200


def test_refresh_shuffles_few_unchanged_listings(spark, small_dir, shuffled):
    listings, feed = (
        tables.table(spark, small_dir, name) for name in ("listings", "listing_feed")
    )
    assert updates.refresh_price_models(spark, small_dir).first().n_rows > 0
    assert (
        sum(shuffled)
        < listings.join(feed, "listing_id", "semi").count() + listings.count() / 20
    )


@pytest.mark.parametrize("max_words", [1, 2**20])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, max_words, key_type
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
    df = make_df(spark, key=[*range(600), 0, 1, None])
    keys_df = make_df(spark, key=[*range(0, 900, 2), 0, None]).selectExpr(
        f"CAST(key AS {key_type}) AS key"
    )
    assert_same_rows(
        joins.bloom_anti_join(df, keys_df, ["key"]).collect(),
        [(key,) for key in [1, *range(1, 600, 2)]],
    )


def test_only_records_with_duplicate_keys_are_shuffled(spark):
    # Synthetic options payload: 1 KB of hash digests, which does not compress.
    options = "array_join(transform(sequence(1, 8), n -> sha2(concat(id, '-', n), 512)), '') AS major_options"
    feed = spark.range(5000).selectExpr(
        "string(id % 4900) AS listing_id", options, "id AS feed_id", "5 AS scraped_at"
    )
    listings = make_df(spark, listing_id=["7", "old"], major_options=["none", "none"])
    bytes_before = shuffle_write_bytes(spark)
    merged = merge.merge(listings, feed).collect()
    assert shuffle_write_bytes(spark) - bytes_before < 5000 * 1024 / 5
    assert_same_rows(
        merged, [("old", "none", None, None), *feed.filter("feed_id >= 100").collect()]
    )


def test_bloom_filter_false_positive_rate_is_low_with_ten_million_keys(spark):
    _, candidates_df = joins.split_by_bloom_filter(
        spark.range(-50_000, 1000), spark.range(10_000_000), ["id"]
    )
    candidate_ids = [row.id for row in candidates_df.collect()]
    assert (
        set(range(1000)) <= set(candidate_ids)
        and len(candidate_ids) < 1000 + 50_000 / 100
    )


@pytest.mark.parametrize("max_words", [1, 2**20])
def test_split_keeps_rows_with_duplicate_keys_together(spark, monkeypatch, max_words):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
    keys = [*range(900), *range(300), None, None]
    unique, candidates = (
        part.collect()
        for part in joins.split_duplicate_keys(make_df(spark, key=keys), ["key"])
    )
    assert {row.key for row in unique} <= set(range(300, 900))
    assert_same_rows(unique + candidates, [(key,) for key in keys])
