"""Tests that sketches and samples stay within their error bounds and that reports handle degenerate columns."""

from __future__ import annotations

import math

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tauline.listings import DOUBLE_COLUMNS, STRING_COLUMNS
from tauline.operators import accuracy, prepare, profile, statistics
from tauline.queries import profiling
from tests import by_hand
from tests.frames import make_df


@pytest.fixture(scope="module")
def listings(odd_dir):
    return by_hand.read(odd_dir, "listings")


def test_level_cardinality(spark, odd_dir, listings):
    result = profiling.approx_level_cardinality(spark, odd_dir).collect()
    assert sorted(row.column_name for row in result) == sorted(STRING_COLUMNS)
    for column, n_values, n_levels in result:
        assert n_levels <= n_values == listings[column].count()
        assert n_levels == approx(listings[column].nunique(), rel=0.05)


def test_frequent_levels(spark, odd_dir, listings):
    estimated = {
        (column, level): n
        for column, level, n in profiling.approx_frequent_levels(
            spark, odd_dir
        ).collect()
    }
    exact = {
        (column, level): n
        for column in STRING_COLUMNS
        for level, n in listings[column].value_counts().items()
    }
    assert {key for key, n in exact.items() if n >= 0.01 * len(listings)} <= set(
        estimated
    )
    assert all(
        abs(n - exact[key]) <= 0.005 * len(listings) <= exact[key]
        for key, n in estimated.items()
    )


def test_footprint(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/listings.parquet")
    sizes = sum(8 * table[column].is_valid().to_numpy() for column in DOUBLE_COLUMNS)
    sizes += sum(
        pc.binary_length(table[column]).fill_null(0).to_numpy()
        for column in STRING_COLUMNS
    )
    result = sorted(profiling.table_footprint(spark, odd_dir).collect())
    assert [row.sample_pct for row in result] == list(range(10, 101, 10))
    for percent, n_rows, n_bytes, _ in result:
        fraction = percent / 100
        assert abs(n_rows - fraction * len(sizes)) <= 7 * math.sqrt(
            len(sizes) * fraction * (1 - fraction)
        )
        assert abs(n_bytes - fraction * sizes.sum()) <= 7 * math.sqrt(
            (sizes**2).sum() * fraction * (1 - fraction)
        )


def test_histogram_bins_are_right_closed(spark):
    df = make_df(
        spark, even=[0.0, 1.0, 2.0, 4.0, math.nan], flat=[3.0] * 5, void=[math.inf] * 5
    )
    bins = (
        profile.histograms(df, {"even": 4, "flat": 2, "void": None})
        .orderBy("column_name", "bin_no")
        .collect()
    )
    assert [(row.upper_edge, row.n_rows) for row in bins] == [
        (1, 2),
        (2, 1),
        (3, 0),
        (4, 1),
        (3, 5),
        (3, 0),
    ]
    assert bins[-1].skewness is None and bins[0].skewness > 0


def test_standardize_returns_null_for_constant_column(spark):
    df = make_df(spark, flat=[0.1] * 3, rising=[1, 2, 3])
    scales = statistics.get_column_scales(
        statistics.describe_columns(df, df.columns).collect(), df.columns
    )
    assert prepare.standardize(df, scales).collect() == [
        (None, -1),
        (None, 0),
        (None, 1),
    ]


def test_relative_efficiency_averages_per_term_mse_ratios(spark):
    estimates = make_df(
        spark,
        estimator=["global"] * 3 + ["pilot"] * 3,
        term=list("abcabc"),
        estimate=[2.0, 4.0, 0.0, 3.0, 4.0, 5.0],
    )
    mse = accuracy.estimator_mse(estimates, {"a": 1, "b": 2, "c": 0}, conditions=[])
    assert accuracy.relative_efficiency(mse, conditions=[]).collect() == [
        ("pilot", (4 + 1) / 2, 2, 1)
    ]
