"""Tests that row-wise queries stay in the JVM, avoid shuffles, and use column pruning and predicate pushdown."""

from __future__ import annotations

import re

import pytest

from tauline.listings import PRICE_MODEL
from tauline.queries import categories, cleaning, preparation, scores
from tests.frames import explain_plan


@pytest.mark.parametrize(
    "query",
    [
        cleaning.strip_units,
        preparation.standardize,
        preparation.design_matrix,
        preparation.blocks_systematic,
        categories.lump_rare_levels,
        scores.predict_residuals,
        scores.price_bands,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Exchange|Join|Python|Arrow", explain_plan(query(spark, small_dir))
    )


def test_scan_prunes_columns_and_pushes_down_null_filters(spark, small_dir):
    plan = explain_plan(scores.quantile_calibration(spark, small_dir))
    assert set(
        re.findall(r"(\w+)#\d+", re.search(r"Scan parquet \nOutput.*", plan)[0])
    ) == set(PRICE_MODEL.columns)
    assert re.search(r"PushedFilters: \[IsNotNull", plan)


def test_top_k_report_applies_partial_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain_plan(scores.underpriced_listings(spark, small_dir)),
    )
