"""Tests that skew-safe plans match reference results on both code paths. Low thresholds force the large-table path."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pytest import approx

from tauline.operators import screening
from tauline.plans import joins, materialize, ordering, quantiles
from tests.compare import assert_same_rows
from tests.frames import make_df, explain_plan


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data in which half of the rows share one key and a third share one value."""
    rng = np.random.default_rng(0)
    key = rng.choice(
        np.array(["hot", "a", "b", None]), 3000, p=[0.5, 0.3, 0.001, 0.199]
    )
    value = np.where(rng.random(3000) < 1 / 3, 0.25, rng.standard_cauchy(3000))
    return pd.DataFrame({"key": key, "id": rng.permutation(3000), "value": value})


@pytest.fixture(params=["small", "large"])
def route(request, monkeypatch) -> str:
    if request.param == "large":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
        monkeypatch.setattr(ordering, "WINDOW_ROWS", 5)
    return request.param


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_null_safe_join(spark, skewed, route, how):
    df = make_df(spark, **skewed)
    lookup_df = make_df(spark, key=["hot", "hot", None, "absent"], note=[1, 2, 3, 4])
    joined = joins.lookup_join(df, lookup_df, ["key"], how)
    assert ("BroadcastHashJoin" in explain_plan(joined)) == (route == "small")
    assert_same_rows(
        joined.collect(),
        df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how)
        .drop(lookup_df.key)
        .collect(),
    )


def test_only_hot_keys_are_salted(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    salted, _ = joins.salt_hot_keys(
        make_df(spark, **skewed), make_df(spark, key=["hot"]), ["key"]
    )
    n_salts = dict(salted.groupBy("key").agg(F.count_distinct(joins.SALT)).collect())
    assert (
        n_salts["hot"] >= min(4, spark.sparkContext.defaultParallelism)
        and n_salts["b"] == 1
    )


def test_lookup_without_join_keys_is_inlined_as_literals(spark):
    df = spark.range(3)
    lookup_df = make_df(spark, total=[7])
    assert "Join" not in explain_plan(joins.lookup_join(df, lookup_df, []))
    assert {row.total for row in joins.lookup_join(df, lookup_df, []).collect()} == {7}
    for how, n_rows in {"inner": 0, "left": 3, "semi": 0, "anti": 3}.items():
        assert joins.lookup_join(df, lookup_df.limit(0), [], how).count() == n_rows


def test_row_numbers_and_running_totals(spark, skewed, route):
    df = make_df(spark, **skewed)
    order = [F.desc("value"), "id"]
    groups = skewed.sort_values(["value", "id"], ascending=[False, True]).groupby(
        "key", dropna=False
    )
    expected = skewed.assign(
        row_no=groups.cumcount() + 1,
        n_rows=groups.id.transform("size"),
        total=groups.id.cumsum(),
    )
    numbered_df = ordering.number_rows(df, order, ["key"], largest_group=3000).select(
        "id", "row_no", "n_rows"
    )
    totals_df = ordering.running_totals(
        df, {"total": F.col("id")}, order, ["key"], 3000
    ).select("id", "total")
    for result in (numbered_df, totals_df):
        assert_same_rows(result.collect(), expected[result.columns].values.tolist())


def test_quantiles_are_exact(spark, skewed, route):
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    df = make_df(spark, **skewed)
    methods = {
        "inverted_cdf": quantiles.discrete_quantiles,
        "linear": quantiles.interpolated_quantiles,
    }
    for method, quantile_fn in methods.items():
        result = quantile_fn(df, "value", probs, ["key"]).collect()
        assert len(result) == 4
        for key, n_rows, actual in result:
            values = skewed.value[
                skewed.key.isna() if key is None else skewed.key == key
            ]
            assert n_rows == len(values) and actual == approx(
                np.quantile(values, probs, method=method), rel=1e-12
            )


def test_order_statistics_distinguish_extreme_and_adjacent_doubles(spark, route):
    values = [
        -1.7e308,
        -1.0,
        -5e-324,
        0.0,
        5e-324,
        *(1 + np.arange(8) * 2.0**-52),
        1.7e308,
    ]
    df = make_df(spark, value=[*reversed(values), None, np.nan, np.inf])
    (result,) = quantiles.order_statistics(
        df, "value", [str(n + 1) for n in range(len(values))]
    ).collect()
    assert result["values"] == values


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['tauline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(screening.advance),
        cwd=tmp_path,
        check=True,
    )


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize.staged(spark.range(0, 3, 1, 1)).inputFiles()
    assert materialize.get_checkpoint_dir(spark).removeprefix("file:") in file


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize.get_checkpoint_dir(spark)
