from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tauline.functions.distributions import normal_quantile, two_sided_p_value
from tauline.operators import bandwidth, one_step, sums
from tauline.plans import chunks, joins
from tests import by_hand
from tests.frames import make_df, explain_plan


@pytest.fixture
def four_rows(spark):
    """Return four rows with residuals 1, -1, 0 and 2 under the ``start`` model."""
    return make_df(
        spark, y=[1.0, 0.0, 2.0, 5.0], features=[[1.0, float(x)] for x in range(4)]
    )


@pytest.fixture(params=["in SQL", "by matrix products"])
def start(spark, request, monkeypatch):
    if request.param == "by matrix products":
        monkeypatch.setattr(sums, "MAX_SQL_SUMS", 0)
    return make_df(spark, tau=[0.25], beta=[[0.0, 1.0]], bandwidth=[1.0])


def test_one_step_update_matches_hand_computed_values(four_rows, start):
    (model,) = sums.score_sums(four_rows, start).collect()
    assert (model.n_rows, model.n_below, model.gram, model.score) == (
        4,
        1,
        [4, 6, 14],
        [0, 0.5],
    )
    assert [model.kernel_sum, model.density, model.loss] == approx(
        [0.936875, 0.234219, 0.375], abs=1e-6
    )
    assert one_step.one_step_update(four_rows, start).first().beta == approx(
        [-0.640427, 1.426951], abs=1e-6
    )


def test_zero_is_below_treats_zero_residual_as_negative(four_rows, start):
    assert sums.score_sums(four_rows, start, zero_is_below=True).first().score == [
        -1,
        -1.5,
    ]


def test_only_free_coefficients_are_updated(four_rows, start):
    (model,) = one_step.one_step_update(
        four_rows, start.withColumn("free", F.lit([1]))
    ).collect()
    assert model.beta == approx([0, 1 + 0.5 / 14 / model.density])


@pytest.mark.parametrize("models_are", ["shipped", "shuffled"])
def test_grouped_update_matches_rows_to_models_by_key(spark, monkeypatch, models_are):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 1)
    if models_are == "shuffled":
        monkeypatch.setattr(chunks, "SHIPPED_CELLS", 0)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5000)
    rng = np.random.default_rng(0)
    group = np.maximum(rng.integers(-30, 40, 60_000), 0)
    x = rng.normal(size=(60_000, 3))
    y = rng.normal(size=60_000)
    models = make_df(
        spark,
        group=np.repeat(np.arange(-1, 30), 2),
        tau=[0.2, 0.7] * 31,
        beta=rng.normal(size=(62, 3)),
    )
    df = make_df(spark, group=group, y=y, features=x)
    updated = one_step.one_step_update(
        df, models.withColumn("bandwidth", F.lit(0.3)), ["group"]
    ).collect()
    assert len(updated) == 62
    for model in updated:
        mask = group == model.group
        assert model.n_rows == mask.sum()
        expected = (
            approx(by_hand.one_step(x[mask], y[mask], model.beta_start, model.tau, 0.3))
            if mask.any()
            else None
        )
        assert model.beta == expected


def test_partial_aggregation_runs_before_shuffle(four_rows, start):
    before_first_shuffle = explain_plan(sums.score_entries(four_rows, start)).split(
        ") Exchange"
    )[0]
    assert "partial_sum" in before_first_shuffle
    assert (") MapInArrow" in before_first_shuffle) == (sums.MAX_SQL_SUMS == 0)


def test_bandwidth_is_null_when_rule_does_not_apply(spark):
    residuals = make_df(
        spark,
        tau=[0.5, 0.01, 0.01, 0.01],
        y=[1.0, 1.0, 2.0, 4.0],
        residual=[0.0, 0.0, 1.0, 3.0],
    )
    spread = bandwidth.residual_spread(residuals, ["tau"])
    assert dict(bandwidth.silverman(spread).select("tau", "bandwidth").collect()) == {
        0.5: None,
        0.01: approx(by_hand.silverman([0, 1, 3])),
    }
    assert [row.bandwidth for row in bandwidth.hall_sheather(spread).collect()] == [
        None,
        None,
    ]


def test_student_t_p_values_match_reference_across_degrees_of_freedom(spark):
    cases = [
        (t, dof)
        for t in (0.0, -0.3, 2.0, 6.5)
        for dof in (1, 5, 800, 10**6, 10**6 + 1, 10**12)
    ]
    df = spark.createDataFrame(cases, "t double, degrees long")
    for t, dof, p_value in df.selectExpr(
        "*", two_sided_p_value("t", "degrees")
    ).collect():
        assert p_value == approx(by_hand.t_tail(t, dof), rel=1e-7, abs=0)
    assert by_hand.t_tail(2.0, 1) == approx(1 - 2 * math.atan(2) / math.pi)


def test_normal_quantile_is_null_outside_open_unit_interval(spark):
    actual = (
        spark.range(1).selectExpr(*map(normal_quantile, ["0.975", "0", "1.2"])).first()
    )
    assert list(actual) == [approx(1.959963984540054), None, None]


def test_p_values_are_accurate_to_ten_digits_across_degrees_of_freedom(spark):
    grid = spark.sql("SELECT explode(array(0D, 1e-7, 0.3, 2, 6, 30)) AS t")
    grid = grid.selectExpr(
        "t", "explode(array(1D, 2, 7, 999999, 1000001, 1e12)) AS degrees"
    )
    for t, dof, p_value in grid.selectExpr(
        "*", two_sided_p_value("t", "degrees")
    ).collect():
        assert p_value == approx(by_hand.t_tail(t, dof), rel=1e-10, abs=0)
