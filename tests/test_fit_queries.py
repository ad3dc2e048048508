"""Tests for the model-fitting queries: formulas, optimality and the excess loss of approximate fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tauline.listings import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TAUS
from tauline.operators.exact_fit import TaskLimits
from tauline.operators.interior_point import minimise_check_loss
from tauline.operators.sampling import sample_fixed_size
from tauline.queries import fits, ingest, ingest_sql, tables
from tests import by_hand
from tests.compare import connect_duckdb


@pytest.fixture(scope="module")
def rows(odd_dir):
    return by_hand.complete(by_hand.read(odd_dir, "listings"))


@pytest.fixture(scope="module")
def terms(rows):
    return by_hand.TermEncoder.fitted(rows)


@pytest.fixture(scope="module")
def pilot(spark, odd_dir):
    return sample_fixed_size(tables.load_complete_listings(spark, odd_dir)).toPandas()


def verified_min_loss(x, y, tau) -> float:
    """Return the minimum loss, after independently verifying that the solver's solution is optimal."""
    beta = minimise_check_loss(np.asarray(x)[None], np.asarray(y)[None], [tau])[0].beta[
        0
    ]
    assert by_hand.is_optimal(x, y, beta, tau)
    return by_hand.loss(x, y, beta, tau)


def excess_loss_of_step(
    fit: pd.DataFrame, x: pd.DataFrame, y: pd.Series, tau: float = 0.5
) -> float:
    """Verify the one-step update in ``fit`` and return its relative excess loss in units of p / n_pilot."""
    assert sorted(fit.term) == sorted(x.columns)
    assert set(fit.n_rows) == {len(y)} and set(fit.n_pilot) == {
        by_hand.pilot_size(len(y))
    }
    x, y, (bandwidth,) = x[fit.term].values, y.values, set(fit.bandwidth)
    assert fit.beta.values == approx(
        by_hand.one_step(x, y, fit.beta_pilot.values, tau, bandwidth), abs=1e-9
    )
    if "std_error" in fit:
        assert fit.std_error.values == approx(
            np.sqrt(np.diag(by_hand.covariance(x, y, fit.beta, tau, bandwidth)))
        )
    if "p_value" in fit:
        assert fit.variance.values == approx(fit.std_error.values**2)
        assert fit.p_value.values == approx(
            by_hand.t_tail(fit.beta / fit.std_error, len(y) - len(fit))
        )
    return (
        (by_hand.loss(x, y, fit.beta, tau) / verified_min_loss(x, y, tau) - 1)
        * by_hand.pilot_size(len(y))
        / len(fit)
    )


def check_pilot(fit: pd.DataFrame, x: pd.DataFrame, y: pd.Series, tau: float) -> None:
    x = x[fit.term].values
    y = y.values
    beta = fit.beta_pilot.values
    bandwidth = by_hand.hall_sheather(y, y - x @ beta, tau)
    assert by_hand.is_optimal(x, y, beta, tau)
    if "bandwidth" in fit:
        assert fit.bandwidth.values == approx(bandwidth)
    if "p_value_pilot" in fit and np.linalg.matrix_rank(x) < len(beta):
        assert fit.p_value_pilot.isna().all()
    elif "p_value_pilot" in fit:
        t_values = beta / by_hand.sandwich_std_error(x, y, beta, tau, bandwidth)
        assert fit.p_value_pilot.values == approx(
            by_hand.t_tail(t_values, len(y) - len(beta))
        )


def test_fit_price_model(spark, odd_dir, rows, terms, pilot):
    fit = fits.fit_price_model(spark, odd_dir).toPandas()
    assert excess_loss_of_step(fit, terms.values(rows), np.log(rows.price)) <= 1 / 4
    check_pilot(fit, terms.values(pilot), np.log(pilot.price), 0.5)


def test_quantile_sweep(spark, odd_dir, rows, terms, pilot):
    result = fits.quantile_sweep(spark, odd_dir).toPandas()
    x = terms.values(rows)
    y = np.log(rows.price)
    assert set(result.tau) == set(TAUS)
    for tau, fit in result.groupby("tau"):
        assert excess_loss_of_step(fit, x, y, tau) <= 2
        assert by_hand.loss(x[fit.term], y, fit.beta, tau) < by_hand.loss(
            x[fit.term], y, fit.beta_pilot, tau
        )
        check_pilot(fit, terms.values(pilot), np.log(pilot.price), tau)


def test_fit_with_saved_preparation(spark, odd_dir, rows):
    fit = fits.fit_with_saved_preparation(spark, odd_dir).toPandas()
    assert (
        excess_loss_of_step(
            fit, by_hand.TermEncoder.saved(odd_dir).values(rows), np.log(rows.price)
        )
        <= 1 / 4
    )


def test_fit_without_intercept(spark, odd_dir, rows):
    x = (
        by_hand.TermEncoder.fitted(rows, ["body_type"])
        .values(rows, drop_last=False)
        .drop(columns="Intercept")
    )
    assert (
        excess_loss_of_step(
            fits.fit_without_intercept(spark, odd_dir).toPandas(), x, np.log(rows.price)
        )
        <= 1 / 4
    )


def test_pilot_fit_and_inference(spark, odd_dir, terms, pilot):
    x = terms.values(pilot)
    y = np.log(pilot.price)
    renames = {"beta": "beta_pilot", "p_value": "p_value_pilot"}
    for tau, fit in (
        fits.pilot_fit(spark, odd_dir).toPandas().rename(columns=renames).groupby("tau")
    ):
        check_pilot(fit, x, y, tau)
    check_pilot(
        fits.pilot_inference(spark, odd_dir).toPandas().rename(columns=renames),
        x,
        y,
        0.5,
    )


def test_fit_each_file(spark, odd_dir):
    typed_rows = by_hand.complete(
        connect_duckdb(odd_dir).sql(ingest_sql.CSV_SCAN_TYPED).df(), NUMERIC_FEATURES
    )
    result = fits.fit_each_file(spark, odd_dir).toPandas()
    assert set(result.file_id) == set(typed_rows.file_id)
    for file_id, file_rows in typed_rows.groupby("file_id"):
        x = by_hand.TermEncoder.fitted(file_rows, []).values(file_rows)
        assert (
            excess_loss_of_step(
                result[result.file_id == file_id], x, np.log(file_rows.price)
            )
            <= 3
        )


def test_line_value_fits(spark, odd_dir):
    line_items = by_hand.read(odd_dir, "lineitem").eval(
        "value = l_extendedprice * l_quantity * (1 - l_discount)"
    )

    def build_design(pdf: pd.DataFrame) -> pd.DataFrame:
        features = pdf[["l_quantity", "l_discount"]]
        return ((features - features.mean()) / features.std()).assign(Intercept=1.0)

    valid = line_items[np.isfinite(line_items.value) & (line_items.value > 0)]
    median_fit = fits.line_value_median_fit(spark, odd_dir).toPandas()
    assert (
        excess_loss_of_step(median_fit, build_design(valid), np.log(valid.value))
        <= 2 / 3
    )
    valid = valid.dropna(subset="l_returnflag")
    flags = {
        f"l_returnflag_{f}": (valid.l_returnflag == f) * 1.0
        for f in valid.l_returnflag.value_counts().index[:-1]
    }
    for tau, fit in fits.quantile_regression(spark, odd_dir).toPandas().groupby("tau"):
        assert (
            excess_loss_of_step(
                fit, build_design(valid).assign(**flags), np.log(valid.value), tau
            )
            <= 2
        )


def test_global_fit_is_optimal(spark, odd_dir, rows, terms):
    result = fits.global_fit(spark, odd_dir).toPandas()
    x = terms.values(rows)
    y = np.log(rows.price)
    assert len(result) == 3 * x.shape[1]
    for tau, fit in result.groupby("tau"):
        assert by_hand.is_optimal(x[fit.term], y, fit.beta, tau)
        assert fit.loss.values == approx(
            by_hand.loss(x[fit.term], y, fit.beta, tau), rel=1e-10
        )


def test_column_importance_matches_exact_drop_column_refit(spark, small_dir):
    listings = by_hand.complete(by_hand.read(small_dir, "listings"))
    encoder = by_hand.TermEncoder.fitted(listings)
    x = encoder.values(listings)
    y = np.log(listings.price)
    result = fits.column_importance(spark, small_dir).collect()
    assert sorted(row.column_name for row in result) == sorted(
        NUMERIC_FEATURES + CATEGORICAL_FEATURES
    )
    full_loss = verified_min_loss(x, y, 0.5)
    for column, *actual in result:
        dropped = (
            [f"{column}_{level}" for level in encoder.levels[column][:-1]]
            if column in CATEGORICAL_FEATURES
            else [column]
        )
        assert actual == approx(
            [
                len(dropped),
                full_loss,
                verified_min_loss(x.drop(columns=dropped), y, 0.5),
                len(y),
            ],
            rel=1e-9,
        )


@pytest.mark.parametrize(
    "limits",
    [TaskLimits(), TaskLimits(whole_group_rows=100)],
    ids=["whole", "large ones screened"],
)
def test_grouped_fits_are_optimal_for_every_seller(spark, odd_dir, limits):
    covariates = ["mileage", "horsepower", "year"]
    valid = by_hand.complete(by_hand.read(odd_dir, "listings"), covariates).assign(
        one=1.0
    )
    result = fits.grouped_fits(spark, odd_dir, limits).collect()
    assert {row.sp_id for row in result} == set(valid.sp_id)
    for sp_id, n_rows, loss, *beta in result:
        seller_rows = valid[
            valid.sp_id.isna() if sp_id is None else valid.sp_id == sp_id
        ]
        x = seller_rows[["one", *covariates]]
        y = np.log(seller_rows.price)
        assert n_rows == len(seller_rows) and loss == approx(
            by_hand.loss(x, y, beta, 0.5), abs=1e-9
        )
        assert by_hand.is_optimal(x, y, beta, 0.5) or loss == approx(
            by_hand.brute_force_min_loss(x, y, 0.5)
        )


def test_archives_to_model(spark, odd_dir, output):
    cleaned = ingest.clean_listing_archives(spark, odd_dir).toPandas()[
        ["price", *NUMERIC_FEATURES]
    ]
    valid = by_hand.complete(
        cleaned.apply(pd.to_numeric, errors="coerce"), NUMERIC_FEATURES
    )
    fit = fits.archives_to_model(spark, odd_dir, output).toPandas()
    x = by_hand.TermEncoder.fitted(valid, []).values(valid)[fit.term]
    y = np.log(valid.price)
    assert len(fit) == 16 and set(fit.n_rows) == {len(valid)}
    assert by_hand.is_optimal(x, y, fit.beta, 0.5)
    assert fit.loss.values == approx(by_hand.loss(x, y, fit.beta, 0.5))


def test_pilot_size_sensitivity(spark, odd_dir, rows, terms):
    x, y = terms.values(rows), np.log(rows.price)
    min_loss = verified_min_loss(x, y, 0.5)
    n_terms = x.shape[1]
    result = fits.pilot_size_sensitivity(spark, odd_dir).collect()
    assert sorted(row.factor for row in result) == [1, 2, 4]
    for row in result:
        assert row.n_pilot == min(row.factor * by_hand.pilot_size(len(y)), len(y))
        assert row.loss_global == approx(min_loss, rel=1e-10)
        assert (
            min_loss
            <= row.loss_one_step
            <= min_loss * (1 + n_terms / (3 * row.n_pilot))
        )
        assert min_loss <= row.loss_pilot <= min_loss * (1 + 3 * n_terms / row.n_pilot)


def test_holdout_validation(spark, odd_dir, rows):
    feed = by_hand.complete(
        by_hand.read(odd_dir, "listing_feed").drop_duplicates("feed_id")
    )
    holdout = feed[
        feed.listing_id.notna()
        & ~feed.listing_id.isin(by_hand.read(odd_dir, "listings").listing_id)
    ]
    result = fits.holdout_validation(spark, odd_dir).collect()
    assert sorted(row.tau for row in result) == [0.1, 0.5, 0.9]
    for row in result:
        train_quantile = np.quantile(np.log(rows.price), row.tau, method="inverted_cdf")
        assert (row.n_train, row.n_test) == (len(rows), len(holdout))
        baseline_loss = by_hand.loss(
            np.ones((len(holdout), 1)), np.log(holdout.price), [train_quantile], row.tau
        )
        assert row.baseline_loss == approx(baseline_loss)
        assert (
            row.loss <= 0.65 * row.baseline_loss and abs(row.coverage - row.tau) <= 0.2
        )
