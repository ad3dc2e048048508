"""End-to-end tests of the estimator on synthetic data with known coefficients."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from pytest import approx
from tauline.ml import CategoryEncoder, QuantileRegression
from tauline.operators import regression
from tauline.operators.prepare import Formula
from tauline.operators.records import coefficient_table, get_latest_models
from tauline.operators.regression import UnfittableError
from tests.compare import assert_same_rows
from tests.frames import make_df

FORMULA = Formula("cost", ["a.b", "x 2"], ["kind"], log_response=False)


@pytest.fixture(scope="module")
def known() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    a = rng.normal(size=6000)
    b = rng.normal(size=6000)
    kind = rng.choice(["it's", "p/q"], 6000, p=[0.7, 0.3])
    cost = 1 + 2 * a + 3 * (kind == "it's") + rng.normal(size=6000)
    return pd.DataFrame({"a.b": a, "x 2": b, "kind": kind, "cost": cost})


@pytest.fixture(scope="module")
def table(spark, known):
    return make_df(spark, **known)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("fitted"))


def test_level_missing_from_pilot_is_logged_and_fit_succeeds(table, caplog):
    rare_level_df = table.withColumn(
        "kind", F.expr("IF(`x 2` = max(`x 2`) OVER (), 'rare', kind)")
    )
    (model,) = regression.quantile_regression(
        rare_level_df, FORMULA, [0.5]
    ).models.collect()
    assert "kind_p/q" in caplog.text and model.variance_pilot is None
    assert model.beta_pilot == approx([1, 2, 0, 3, 0], abs=0.3) and all(
        variance > 0 for variance in model.variance
    )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (lambda df: df.withColumn("x 2", F.lit(0.1)), "constant: x 2"),
        (
            lambda df: df.withColumn("x 2", F.expr("double(kind = 'p/q')")),
            "earlier ones: kind_it's",
        ),
        (lambda df: df.withColumn("cost", F.lit(np.nan)), "no row"),
        (lambda df: df.withColumn("cost", F.lit(0.0)), "bandwidth"),
    ],
    ids=["constant", "dependent", "empty", "no noise"],
)
def test_unfittable_model_raises_descriptive_error(table, change, message):
    with pytest.raises(UnfittableError, match=message):
        regression.quantile_regression(change(table), FORMULA, [0.5])


def test_grouped_one_step_fits_improve_on_pilot_and_have_nominal_coverage(spark):
    rng = np.random.default_rng(1)
    group = np.concatenate(
        [np.repeat(np.arange(200), 2000), [-1] * 59, [-2] * 500, [-3] * 500, [-4] * 500]
    )
    x = np.where(group == -2, 7.0, rng.normal(size=len(group)))
    cost = x + rng.normal(size=len(group)) * (group != -3)
    df = make_df(
        spark, group=group, x=np.where(group == -4, 1e307 * np.abs(x), x), cost=cost
    )
    formula = replace(FORMULA, measures=["x"], categories=[])
    models = regression.regression_by_group(df, formula, [0.5], ["group"]).collect()
    assert {model.group for model in models if model.beta is None} == {-1, -2, -3, -4}
    estimates = [
        (m.beta[1], m.beta_pilot[1], m.variance[1], m.scales[0].std_dev)
        for m in models
        if m.beta
    ]
    slope, pilot_slope, variance, true_slope = np.array(estimates).T
    assert np.mean((slope - true_slope) ** 2) < 0.4 * np.mean(
        (pilot_slope - true_slope) ** 2
    )
    assert (
        0.88 <= np.mean(np.abs(slope - true_slope) < 1.96 * np.sqrt(variance)) <= 0.99
    )


def test_pipeline_stages_save_and_load(table, output):
    encoder = CategoryEncoder(inputCols=["kind"], sparse=True)
    estimator = QuantileRegression(
        labelCol="cost", measureCols=["a.b"], categoryCols=["kind"], taus=[0.1, 0.9]
    )
    pipeline_model = Pipeline(stages=[encoder, estimator]).fit(table)
    pipeline_model.save(output)
    scored = PipelineModel.load(output).transform(table).toPandas()
    assert pipeline_model.stages[0].indicator_names == ["kind_it's", "kind_p/q"]
    assert pipeline_model.stages[1].summary.count() == 6
    assert [vector[0] for vector in scored.indicators] == list(scored.kind == "it's")
    assert scored.cost.between(scored.cost_10, scored.cost_90).mean() == approx(
        0.8, abs=0.02
    )
