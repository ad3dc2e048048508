from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tauline.ml import CategoryEncoder
from tauline.operators import encoding, levels
from tauline.operators.design import PreparedDesign
from tauline.operators.encoding import Encoding
from tauline.operators.levels import OTHERS
from tauline.operators.prepare import Formula
from tauline.operators.statistics import level_counts
from tauline.plans import ordering
from tauline.queries import categories
from tauline.sources.versions import read_latest
from tests import by_hand
from tests.compare import assert_same_rows
from tests.frames import make_df

LETTERS = list("a" * 50 + "b" * 20 + "c" * 12 + "d" * 8 + "e" * 6 + "f" * 4)


def dictionary_of(spark, values, keep_top):
    return levels.build_level_dictionary(
        level_counts(make_df(spark, c=values), ["c"]), keep_top
    )


@pytest.mark.parametrize(
    ("values", "keep_top", "order"),
    [
        (LETTERS, 0.5, ["a", "b", OTHERS, "c"]),
        (LETTERS, 0.9, ["a", "b", "c", OTHERS, "d"]),
        (LETTERS, 1.0, list("abcdef")),
        (list("tsrqponmlkjihgfedcba"), 0.15, [OTHERS, "a", "b", "c"]),
        (list("abcdefghijk"), 0.05, [OTHERS]),
        ([None] * 6 + ["a"] * 4, 1.0, [OTHERS, "a"]),
        ([OTHERS] * 9 + ["a"] * 10 + ["b", "c"], 0.5, [OTHERS, "a"]),
        ([5.0] * 4 + [0.5] * 3 + [math.nan, math.inf], 1.0, ["5.0", "0.5", OTHERS]),
    ],
    ids=[
        "half",
        "exactly at the threshold",
        "all",
        "ties",
        "none kept",
        "frequent null",
        "spelled so",
        "doubles",
    ],
)
def test_encoded_level_order(spark, values, keep_top, order):
    dictionary = dictionary_of(spark, values, keep_top).collect()
    indexed = sorted(
        (row for row in dictionary if row.status != "dropped"),
        key=lambda row: row.level_index,
    )
    assert [row.level_name for row in indexed] == order
    assert [row.term for row in indexed] == [f"c_{level}" for level in order[:-1]] + [
        None
    ]
    encoded = Encoding({"c": order}).assemble(make_df(spark, c=values), "x").collect()
    assert [sum(column) for column in zip(*(row.x for row in encoded))] == [
        row.row_count for row in indexed
    ]


def test_partitioned_ranking_produces_same_dictionary(spark, monkeypatch):
    values = [str(i**2 % 997) for i in range(3000)]
    expected = sorted(dictionary_of(spark, values, 0.5).collect())
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 10)
    assert sorted(dictionary_of(spark, values, 0.5).collect()) == expected


@pytest.mark.parametrize("inline_levels", [100, 1], ids=["literals", "joins"])
@pytest.mark.parametrize(
    ("keep_top", "expected"),
    [
        (
            0.5,
            [
                ("b", [0, 1, 0]),
                ("c", [0, 0, 0]),
                (OTHERS, [0, 0, 1]),
                (OTHERS, [0, 0, 1]),
            ],
        ),
        (
            1.0,
            [
                ("b", [0, 1, 0, 0, 0]),
                ("c", [0, 0, 1, 0, 0]),
                (OTHERS, [0] * 5),
                (OTHERS, [0] * 5),
            ],
        ),
    ],
)
def test_encodes_new_data_with_fitted_level_order(
    spark, monkeypatch, inline_levels, keep_top, expected
):
    monkeypatch.setattr(encoding, "INLINE_LEVELS", inline_levels)
    new_df = make_df(spark, id=[1, 2, 3, 4], c=["b", "c", "unseen", None])
    sparse_df = encoding.encode_sparse(
        new_df, dictionary_of(spark, LETTERS, keep_top), ["c"], drop_last=True
    )
    assert (
        sparse_df.orderBy("id").select("c", encoding.dense_indicators()).collect()
        == expected
    )


def test_arrays_and_vectors_expand_to_one_hot_columns(spark):
    encoder = Encoding({"c": ["a.b", "x `y`", OTHERS]})
    df = make_df(spark, c=["x `y`", "z"])
    one_hot_df = encoder.one_hot(df)
    assert one_hot_df.columns == ["c", "c_a.b", "c_x `y`", f"c_{OTHERS}"]
    assert one_hot_df.collect() == [("x `y`", 0, 1, 0), ("z", 0, 0, 1)]
    for assembled_df in (encoder.assemble(df, "x"), encoder.assemble_vector(df, "x")):
        expanded_df = encoding.expand_features(
            assembled_df, "x", encoder.indicator_names(drop_last=False)
        )
        assert (expanded_df.columns, expanded_df.collect()) == (
            one_hot_df.columns,
            one_hot_df.collect(),
        )


def test_high_cardinality_column_supports_sparse_and_dense_encoding_and_scoring(spark):
    df = spark.range(5000).selectExpr("id", "lpad(id, 4, '0') AS c", "1D AS y")
    sample_df = df.where("id % 999 = 0")
    model = CategoryEncoder(inputCols=["c"], keepTop=1.0, sparse=True).fit(df)
    sparse_rows = model.transform(sample_df).collect()
    assert all(
        (row.indicators.size, *row.indicators.indices) == (5000, row.id)
        for row in sparse_rows
    )
    dense_rows = model.transform(sample_df, {model.sparse: False}).collect()
    assert all(
        np.array_equal(row.indicators, np.arange(5000) == row.id) for row in dense_rows
    )
    design = PreparedDesign.fit(
        df, Formula("y", categories=["c"], keep_top=1.0, intercept=False)
    ).design
    assert all(
        row.fitted == row.id
        for row in design.predict(sample_df, {"fitted": range(5000)}).collect()
    )
    assert all(
        np.array_equal(row.features, np.arange(5000) == row.id)
        for row in design.matrix(sample_df, ["id"]).collect()
    )


def test_dense_encoding_matches_sparse_indices(spark, small_dir):
    sparse_rows, dense_rows = (
        categories.encode_categoricals(spark, small_dir, dense=dense).collect()
        for dense in (False, True)
    )
    assert_same_rows(
        [
            (row[0], len(row.indicators), np.flatnonzero(row.indicators).tolist())
            for row in dense_rows
        ],
        sparse_rows,
    )


@pytest.mark.parametrize("inline_levels", [encoding.INLINE_LEVELS, 1])
def test_encode_wide_categories_retains_all_listing_levels(
    spark, odd_dir, output, monkeypatch, inline_levels
):
    monkeypatch.setattr(encoding, "INLINE_LEVELS", inline_levels)
    listings = by_hand.read(odd_dir, "listings")
    feed = by_hand.read(odd_dir, "listing_feed").drop_duplicates("feed_id")
    feature_indices = {}
    for column in categories.WIDE_CATEGORIES:
        for _, level in sorted(
            (-count, level)
            for level, count in listings[column].fillna(OTHERS).value_counts().items()
        ):
            feature_indices[column, level] = len(feature_indices)
    expected = []
    for row in [
        *listings.assign(feed_id=None).to_dict("records"),
        *feed.to_dict("records"),
    ]:
        active = [
            feature_indices.get((c, row[c]), feature_indices.get((c, OTHERS)))
            for c in categories.WIDE_CATEGORIES
        ]
        listing_id = None if pd.isna(row["listing_id"]) else row["listing_id"]
        expected.append(
            (
                row["feed_id"],
                listing_id,
                len(feature_indices),
                [index for index in active if index is not None],
            )
        )
    assert_same_rows(
        categories.encode_wide_categories(spark, odd_dir, output).collect(), expected
    )
    for row in read_latest(spark, f"{output}/vectors").take(50):
        assert (row.features.size, row.features.indices.tolist()) == (
            row.n_features,
            row.active,
        )
