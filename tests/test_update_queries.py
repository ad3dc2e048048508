"""Test the saved-model update queries against NumPy reference implementations."""

from __future__ import annotations

from itertools import combinations
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tauline.jobs.refresh import refresh_models
from tauline.listings import PRICE_MODEL
from tauline.operators.model_set import ModelSet
from tauline.operators.scoring import rank_models
from tauline.queries import preparation, scores, streams, tables, updates
from tests import by_hand
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows(odd_dir):
    return by_hand.complete(by_hand.read(odd_dir, "listings"))


@pytest.fixture(scope="module")
def feed(odd_dir):
    return by_hand.complete(
        by_hand.read(odd_dir, "listing_feed").drop_duplicates("feed_id")
    )


@pytest.fixture(scope="module")
def models(odd_dir, rows):
    return by_hand.apply_current_models(odd_dir, rows)


def reference_one_step(model, beta=None):
    return by_hand.one_step(
        model.x,
        model.y,
        model.beta if beta is None else beta,
        model.tau,
        model.bandwidth,
    )


def in_term_order(result: pd.DataFrame, model) -> pd.DataFrame:
    assert sorted(result.term) == sorted(model.names)
    return result.set_index("term").loc[model.names]


def approx_p_values(p_values):
    return approx(np.where(p_values < 1e-10, 0, p_values), rel=1e-6)


def test_one_step_update(spark, odd_dir, models):
    result = updates.one_step_update(spark, odd_dir).toPandas()
    for tau, model in models.items():
        actual = in_term_order(result[result.tau == tau], model)
        assert list(actual.beta_start) == list(model.beta)
        assert actual.beta.values == approx(reference_one_step(model), abs=1e-10)
        assert actual.density.values == approx(
            by_hand.density(model.y - model.x @ model.beta, model.bandwidth)
        )
        assert set(actual.n_rows) == {len(model.y)}


def test_multi_step_update(spark, odd_dir, models):
    result = updates.multi_step_update(spark, odd_dir).toPandas()
    model = models[0.5]
    beta = model.beta
    assert set(result.step_no) == set(range(6))
    for _, step in result.groupby("step_no"):
        assert in_term_order(step, model).beta.values == approx(beta, abs=1e-10)
        assert step.loss.values == approx(by_hand.loss(model.x, model.y, beta, 0.5))
        beta = reference_one_step(model, beta)


def test_coefficient_covariance(spark, odd_dir, models):
    result = updates.coefficient_covariance(spark, odd_dir).toPandas()
    model = models[0.5]
    matrix = (
        result.pivot(index="term_i", columns="term_j", values="covariance")
        .loc[model.names, model.names]
        .values
    )
    assert matrix == approx(
        by_hand.covariance(
            model.x, model.y, reference_one_step(model), 0.5, model.bandwidth
        ),
        abs=1e-14,
    )
    assert (matrix == matrix.T).all()
    assert result.asymptotic_covariance.values == approx(
        result.covariance.values * len(model.y)
    )


def test_coefficient_pvalues(spark, odd_dir, models):
    result = updates.coefficient_pvalues(spark, odd_dir).toPandas()
    for tau, model in models.items():
        actual = in_term_order(result[result.tau == tau], model)
        beta = reference_one_step(model)
        std_error = np.sqrt(
            np.diag(by_hand.covariance(model.x, model.y, beta, tau, model.bandwidth))
        )
        assert actual.std_error.values == approx(std_error)
        assert actual.t_value.values == approx(beta / std_error)
        assert actual.p_value.values == approx_p_values(
            by_hand.t_tail(beta / std_error, len(model.y) - len(beta))
        )


def test_bandwidth_hall_sheather(spark, odd_dir, models):
    result = updates.bandwidth_hall_sheather(spark, odd_dir).toPandas().set_index("tau")
    for tau, model in models.items():
        expected = by_hand.hall_sheather(model.y, model.y - model.x @ model.beta, tau)
        assert result.bandwidth[tau] == approx(expected, rel=1e-10)
        z_low, z_high = (
            NormalDist().inv_cdf(tau + sign * result.half_width[tau])
            for sign in (-1, 1)
        )
        assert result.spread[tau] * (z_high - z_low) == approx(expected, rel=1e-10)


def test_sandwich_inference(spark, odd_dir, models):
    result = updates.sandwich_inference(spark, odd_dir).toPandas()
    for tau, model in models.items():
        actual = in_term_order(result[result.tau == tau], model)
        bandwidth = by_hand.hall_sheather(model.y, model.y - model.x @ model.beta, tau)
        std_error = by_hand.sandwich_std_error(
            model.x, model.y, model.beta, tau, bandwidth
        )
        assert actual.std_error.values == approx(std_error)
        assert actual.p_value.values == approx_p_values(
            by_hand.t_tail(model.beta / std_error, len(model.y) - len(model.beta))
        )


def test_incremental_daily_update_matches_full_recompute(spark, odd_dir, rows, feed):
    result = updates.incremental_daily_update(spark, odd_dir).toPandas()
    model = by_hand.apply_current_models(
        odd_dir, pd.concat([rows, feed], ignore_index=True)
    )[0.5]
    assert set(result.received_on) == set(feed.received_at.dt.date)
    for day, actual in result.groupby("received_on"):
        as_of_mask = np.append(
            np.ones(len(rows), bool), feed.received_at.dt.date <= day
        )
        expected = by_hand.one_step(
            model.x[as_of_mask], model.y[as_of_mask], model.beta, 0.5, model.bandwidth
        )
        assert in_term_order(actual, model).beta.values == approx(expected, abs=1e-10)
        assert set(actual.n_rows) == {as_of_mask.sum()}


def test_stream_one_step_update(spark, odd_dir, feed):
    model = by_hand.apply_current_models(odd_dir, feed)[0.5]
    actual = in_term_order(
        streams.stream_one_step_update(spark, odd_dir).toPandas(), model
    )
    assert actual.beta.values == approx(reference_one_step(model), abs=1e-10)
    assert set(actual.n_rows) == {len(feed)}


def test_approximate_quartiles_are_within_rank_error(spark, odd_dir, rows, models):
    residuals = models[0.5].y - models[0.5].x @ models[0.5].beta
    result = scores.approx_residual_quartiles(spark, odd_dir).collect()
    assert {row.sp_id for row in result} == set(rows.sp_id)
    for row in result:
        group_residuals = residuals[
            rows.sp_id.isna() if row.sp_id is None else rows.sp_id == row.sp_id
        ]
        assert row.n_rows == len(group_residuals) and row.q1 <= row.q2 <= row.q3
        for level, value in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (group_residuals < value - 1e-12).sum() <= (level + 0.001) * len(
                group_residuals
            ) + 1
            assert (group_residuals <= value + 1e-12).sum() >= (level - 0.001) * len(
                group_residuals
            ) - 1


def test_design_collinearity(spark, odd_dir, rows):
    x = by_hand.TermEncoder.fitted(rows).values(rows, drop_last=False)
    result = (
        preparation.design_collinearity(spark, odd_dir)
        .toPandas()
        .sort_values("term_no")
    )
    assert list(result.term) == list(x.columns)
    for row in result.itertuples():
        prev_cols = x.values[:, : row.term_no]
        col = x.values[:, row.term_no]
        unexplained = np.sum(
            (col - prev_cols @ np.linalg.lstsq(prev_cols, col, rcond=1e-10)[0]) ** 2
        ) / np.sum(col**2)
        assert (row.dependent, row.unexplained) == (
            (True, 0) if unexplained < 1e-8 else (False, approx(unexplained))
        )


def test_ranks_all_models_in_large_store(spark, small_dir):
    term_expr = "struct('Intercept' AS term, string(NULL) AS column_name, string(NULL) AS level_name, 9 + id / 300 AS beta)"
    models_df = spark.range(600).selectExpr(
        "id AS model_id",
        "0.25D + id % 2 / 2 AS tau",
        "1D AS bandwidth",
        f"array({term_expr}) AS terms",
    )
    batches = ModelSet.in_batches(
        models_df, *tables.side_tables(spark, small_dir), PRICE_MODEL
    )
    ranked = (
        rank_models(tables.table(spark, small_dir, "listings"), batches)
        .toPandas()
        .sort_values("model_id")
    )
    y = np.log(by_hand.complete(by_hand.read(small_dir, "listings")).price)
    losses = [
        by_hand.loss(np.ones((len(y), 1)), y, [9 + n / 300], 0.25 + n % 2 / 2)
        for n in range(600)
    ]
    assert ranked.loss.values == approx(losses)
    assert set(ranked.model_id[ranked.is_best]) == {
        2 * np.argmin(losses[parity::2]) + parity for parity in (0, 1)
    }


def test_quantile_effect_tests(spark, odd_dir, models):
    def compute_influence(model):
        density = by_hand.density(
            by_hand.residuals(model.x, model.y, reference_one_step(model)),
            model.bandwidth,
        )
        return pd.DataFrame(
            model.x @ np.linalg.inv(model.x.T @ model.x) / density, columns=model.names
        )

    expected = []
    for low, high in combinations([models[tau] for tau in sorted(models)], 2):
        infl_low, infl_high = compute_influence(low), compute_influence(high)
        differences = (
            pd.Series(reference_one_step(high), high.names)
            - pd.Series(reference_one_step(low), low.names)
        ).dropna()
        for term, difference in differences.drop("Intercept").items():
            covariance = low.tau * (1 - high.tau) * infl_low[term] @ infl_high[term]
            variance_sum = sum(
                m.tau * (1 - m.tau) * infl[term] @ infl[term]
                for m, infl in ((low, infl_low), (high, infl_high))
            )
            std_error = np.sqrt(variance_sum - 2 * covariance)
            p_value = float(
                by_hand.t_tail(
                    difference / std_error,
                    len(infl_low) - max(infl_low.shape[1], infl_high.shape[1]),
                )
            )
            expected.append(
                (
                    low.tau,
                    high.tau,
                    term,
                    difference,
                    covariance,
                    std_error,
                    p_value * (p_value >= 1e-10),
                )
            )
    assert_same_rows(updates.quantile_effect_tests(spark, odd_dir).collect(), expected)


def test_fitted_price_intervals(spark, odd_dir, models):
    model = models[0.5]
    scorable = by_hand.complete(by_hand.read(odd_dir, "listings").assign(price=1.0))
    x = by_hand.apply_current_models(odd_dir, scorable)[0.5].x
    beta = reference_one_step(model)
    std_error = np.sqrt(
        (x @ by_hand.covariance(model.x, model.y, beta, 0.5, model.bandwidth) * x).sum(
            axis=1
        )
    )
    leverage = (x @ np.linalg.inv(model.x.T @ model.x) * x).sum(axis=1)
    prices = np.exp(x @ beta + np.outer([0, -1.96, 1.96], std_error))
    expected = np.column_stack([prices[0], std_error, *prices[1:], leverage])[
        np.argsort(prices[0])
    ]
    result = (
        updates.fitted_price_intervals(spark, odd_dir)
        .toPandas()
        .sort_values("fitted_price")
    )
    assert np.allclose(result.drop(columns="listing_id"), expected, rtol=1e-8, atol=0)


def test_refresh_rejects_step_that_increases_loss(spark, small_dir, output):
    saved_models = tables.load_price_models(spark, small_dir, [0.5])
    wide_bandwidth_models = saved_models.with_bandwidths(
        {saved_models.models[0].model_id: 50.0}
    )
    (result,) = refresh_models(
        tables.table(spark, small_dir, "listings"), wide_bandwidth_models, 1, output
    ).collect()
    assert (
        result.loss_candidate > result.loss_saved
        and result.beta == saved_models.models[0].beta
    )
    assert not result.accepted and not Path(output).exists()
