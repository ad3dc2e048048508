"""Test the estimator study queries against an independent simplex solver."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tauline.operators.sampling import sample_fixed_size
from tauline.queries import study, tables
from tauline.queries.tables import COVARIATES
from tauline.sources.versions import read_latest
from tests import by_hand


@pytest.fixture(scope="module")
def samples(data_dir):
    pdf = by_hand.read(data_dir, "study_samples")
    return pdf.assign(one=1.0, given=0, sorted=sum(pdf[name] for name in COVARIATES))


def fit_exact(pdf: pd.DataFrame, tau: float) -> np.ndarray:
    return by_hand.simplex_fit(pdf[["one", *COVARIATES]], pdf.y, tau)


def one_shot(pdf: pd.DataFrame, layout: str, tau: float) -> np.ndarray:
    ordered = pdf.sort_values([layout, "row_id"])
    block_size = math.ceil(len(pdf) / 10)
    return np.mean(
        [
            fit_exact(ordered[start : start + block_size], tau)[1:]
            for start in range(0, len(pdf), block_size)
        ],
        axis=0,
    )


def check_one_step(
    actual: pd.DataFrame, pdf: pd.DataFrame, pilot_row_ids: pd.Series, tau: float
) -> None:
    pilot = pdf[pdf.row_id.isin(pilot_row_ids)]
    beta_pilot = fit_exact(pilot, tau)
    bandwidth = by_hand.silverman(
        by_hand.residuals(pilot[["one", *COVARIATES]], pilot.y, beta_pilot)
    )
    x = pdf[COVARIATES].values
    residuals = by_hand.residuals(pdf[["one", *COVARIATES]], pdf.y, beta_pilot)
    step = np.linalg.solve(x.T @ x, x.T @ (tau - (residuals <= 0))) / by_hand.density(
        residuals, bandwidth
    )
    assert set(actual.n_rows) == {len(pdf)} and set(actual.n_pilot) == {len(pilot)} == {
        by_hand.pilot_size(len(pdf))
    }
    assert actual.pilot_intercept.values == approx(beta_pilot[0])
    assert actual.beta_pilot.values == approx(beta_pilot[1:])
    assert actual.bandwidth.values == approx(bandwidth)
    assert actual.beta.values == approx(beta_pilot[1:] + step)


def pilot_ids(spark, data_dir, keys) -> pd.Series:
    samples_df = tables.table(spark, data_dir, "study_samples")
    return (
        sample_fixed_size(samples_df, keys=keys, row_key=["row_id"]).toPandas().row_id
    )


def test_one_shot_average(spark, data_dir, samples):
    result = study.one_shot_average(spark, data_dir).toPandas().sort_values("term")
    assert len(result) == 36 and set(result.n_blocks) == {10}
    for (layout, tau), actual in result.groupby(["layout", "tau"]):
        assert actual.beta.values == approx(one_shot(samples, layout, tau), abs=1e-9)


def test_one_step_slopes(spark, data_dir, samples):
    result = study.one_step_slopes(spark, data_dir).toPandas().sort_values("term")
    pilot_row_ids = pilot_ids(spark, data_dir, [])
    assert len(result) == 18
    assert result.beta_pilot[result.tau == 0.5].values == approx(
        1, abs=15 / math.sqrt(len(pilot_row_ids))
    )
    for tau, actual in result.groupby("tau"):
        check_one_step(actual, samples, pilot_row_ids, tau)


def test_compare_estimators(spark, data_dir, samples):
    result = study.compare_estimators(spark, data_dir).toPandas().sort_values("term")
    pilot_row_ids = pilot_ids(spark, data_dir, ["run_id"])
    assert len(result) == 36 * samples.run_id.nunique()
    for (run_id, layout, tau), actual in result.groupby(["run_id", "layout", "tau"]):
        run_samples = samples[samples.run_id == run_id]
        assert actual.beta_global.values == approx(
            fit_exact(run_samples, tau)[1:], abs=1e-9
        )
        assert actual.beta_one_shot.values == approx(
            one_shot(run_samples, layout, tau), abs=1e-9
        )
        check_one_step(
            actual.rename(columns={"beta_one_step": "beta"}),
            run_samples,
            pilot_row_ids,
            tau,
        )


def test_compare_estimators_skips_small_runs_and_allows_partial_last_block(
    spark, samples, tmp_path
):
    pdf = samples[:402].assign(run_id=[1] * 199 + [2] * 203)
    pdf.sample(frac=1, random_state=0).to_parquet(tmp_path / "study_samples.parquet")
    result = (
        study.compare_estimators(spark, str(tmp_path)).toPandas().sort_values("term")
    )
    assert set(result.run_id) == {2} and len(result) == 36
    for (layout, tau), actual in result.groupby(["layout", "tau"]):
        assert actual.beta_one_shot.values == approx(one_shot(pdf[199:], layout, tau))


def test_estimator_study_summary_matches_written_slopes(spark, data_dir, output):
    result = (
        study.estimator_study(spark, data_dir, output)
        .toPandas()
        .set_index(["sample_size", "tau", "layout"])
    )
    written_slopes = read_latest(spark, f"{output}/slopes").toPandas()
    conditions = written_slopes.query("n_rows > 500").groupby(
        ["n_rows", "tau", "layout"]
    )
    assert len(result) == len(conditions) > 0
    for condition, slopes in conditions:
        mse = (
            ((slopes.set_index("term").filter(like="beta_") - 1) ** 2)
            .groupby("term")
            .mean()
        )
        assert result.n_runs[condition] == slopes.run_id.nunique()
        for estimator in ("one_shot", "pilot", "one_step"):
            assert result[estimator][condition] == approx(
                (mse[f"beta_{estimator}"] / mse.beta_global).mean()
            )
