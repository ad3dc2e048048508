from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tauline.operators.exact_fit import IN_PLACE_LIMITS, TaskLimits, fit_exact
from tauline.operators.interior_point import minimise_check_loss
from tauline.operators.one_step import fit_pilot
from tauline.operators.screening import (
    ConvergenceError,
    SearchState,
    advance,
    initialize_searches,
    screen,
)
from tauline.plans import chunks, joins
from tests import by_hand
from tests.frames import make_df

SMALL_TASK_LIMITS = TaskLimits(whole_group_rows=500)


def make_degenerate_problems(
    n_rows: int = 6000,
) -> dict[str | None, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(0)
    x = np.column_stack([np.ones(n_rows), rng.normal(size=(n_rows, 3))])
    y = x.sum(axis=1) + rng.standard_cauchy(n_rows)
    indices = np.arange(n_rows)
    indices_with_duplicates = np.where(indices % 3 == 0, 0, indices)
    return {
        None: (x, y),
        "copies": (x[indices_with_duplicates], y[indices_with_duplicates]),
        "one row": (x[indices * 0], y[indices * 0]),
        "half zero": (x, np.where(indices % 2, 0, rng.normal(size=n_rows))),
        "perfect": (x, x.sum(axis=1)),
        "rare term": (np.column_stack([x[:, :3], indices < 3]), y + 50 * (indices < 3)),
        "dependent": (np.column_stack([x[:, :2], 2 * x[:, 1], 0 * y]), y),
        "whole numbers": (np.rint(x), np.rint(y)),
        "raw units": (x * [1, 4e4, 3, 80] + [0, 5e4, 2020, 230], y),
        "sorted": (x[np.argsort(y)], np.sort(y)),
        "small": (x[:40], y[:40]),
        "fewer rows than terms": (x[:2], y[:2]),
    }


def make_tied_price_problem(
    seed: int, prices=(9995, 14995, 19995)
) -> tuple[np.ndarray, np.ndarray]:
    """Build a problem with three distinct prices; the highest is the median by a margin too small to detect by sampling."""
    rng, n_rows = np.random.default_rng(seed), 60_000
    features = [
        rng.integers(low, high, n_rows)
        for low, high in ((0, 200_000), (100, 400), (2005, 2021))
    ]
    return np.column_stack([np.ones(n_rows), *features]), np.log(
        np.repeat(prices, [12_000, 17_940, 30_060])
    )


def problems_to_df(spark, problems):
    groups = [name for name, (_, y) in problems.items() for _ in y]
    x, y = map(np.concatenate, zip(*problems.values()))
    return make_df(spark, group=groups, y=y, features=x)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=8),
    st.sampled_from([0.05, 0.25, 0.5, 0.9]),
)
def test_solver_matches_brute_force_vertex_enumeration(points, tau):
    x = np.array([(1.0, a, 2020.0 + b) for a, b, _ in points])
    y = np.array([float(c) for *_, c in points])
    (fit,) = minimise_check_loss(x[None], y[None], [tau])
    assert by_hand.loss(x, y, fit.beta[0], tau) == approx(
        by_hand.brute_force_min_loss(x, y, tau), abs=1e-8
    )
    assert fit.rank[0] == np.linalg.matrix_rank(x)


@pytest.mark.parametrize("tau", [0.002, 0.1, 0.5, 0.99])
def test_solver_matches_simplex_on_heavy_tails(tau):
    x, y = make_degenerate_problems(10_000)[None]
    assert minimise_check_loss(x[None], y[None], [tau])[0].beta[0] == approx(
        by_hand.simplex_fit(x, y, tau), abs=1e-9
    )


@pytest.mark.parametrize(
    ("side_tables", "limits"),
    [
        ("broadcast", SMALL_TASK_LIMITS),
        ("shuffled", SMALL_TASK_LIMITS),
        ("broadcast", IN_PLACE_LIMITS),
    ],
)
def test_groups_exceeding_task_limits_reach_minimum_loss(
    spark, monkeypatch, side_tables, limits
):
    if side_tables == "shuffled":
        monkeypatch.setattr(chunks, "SHIPPED_CELLS", 0)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2000)
    problems = make_degenerate_problems()
    result = fit_exact(
        problems_to_df(spark, problems), [0.1, 0.5], ["group"], limits=limits
    ).collect()
    assert (
        len(result)
        == len({(row.group, row.tau) for row in result})
        == 2 * len(problems)
    )
    for row in result:
        x, y = problems[row.group]
        min_loss = by_hand.loss(
            x, y, minimise_check_loss(x[None], y[None], [row.tau])[0].beta[0], row.tau
        )
        assert (row.n_rows, row.rank) == (len(y), np.linalg.matrix_rank(x)), row
        assert [row.loss, by_hand.loss(x, y, row.beta, row.tau)] == approx(
            [min_loss, min_loss], rel=1e-10, abs=1e-11
        ), row


def test_ungrouped_fit_matches_simplex_with_and_without_screening(spark):
    x, y = make_degenerate_problems()[None]
    for limits in (TaskLimits(), SMALL_TASK_LIMITS):
        (fit,) = fit_exact(
            make_df(spark, y=y, features=x), [0.9], limits=limits
        ).collect()
        residuals = by_hand.residuals(x, y, fit.beta)
        assert fit.beta == approx(by_hand.simplex_fit(x, y, 0.9), abs=1e-9)
        assert (residuals < 0).sum() <= 0.9 * len(y) and (
            residuals > 0
        ).sum() <= 0.1 * len(y)


def test_fits_large_table_when_ties_exceed_sample_size(spark):
    df = spark.range(600_000).selectExpr(
        "floor(id / 3001) / 100 AS y", "array(1D, sin(id), cos(3 * id)) AS features"
    )
    (fit,) = fit_exact(df, [0.5], limits=TaskLimits(sample_cells=1)).collect()
    assert fit.beta == approx([0.99, 0, 0], abs=1e-12)


@pytest.mark.parametrize(
    "problem",
    [*((seed,) for seed in range(20)), (0, (19994.998, 19994.999, 19995))],
    ids=str,
)
def test_screening_reaches_minimum_loss_with_tied_prices(spark, problem):
    x, y = make_tied_price_problem(*problem)
    problem_df = spark.sql(
        f"SELECT 0.5D AS tau, array() AS omitted, {len(y)} AS n_rows"
    )
    search = SearchState.of(
        initialize_searches(problem_df, x.shape[1], TaskLimits().sample_cells).first()
    )
    while not search.optimal and search.scans < TaskLimits().max_scans:
        partial_results = [
            pa.table(columns) for _, columns in screen(x, y, [vars(search)])
        ]
        search = advance(
            search, pa.concat_tables(partial_results, promote_options="default")
        )
    min_loss = by_hand.loss(
        x, y, minimise_check_loss(x[None], y[None], [0.5])[0].beta[0], 0.5
    )
    assert search.optimal and [
        search.loss,
        by_hand.loss(x, y, search.beta, 0.5),
    ] == approx([min_loss] * 2, abs=1e-11)


@pytest.mark.parametrize(
    "limits",
    [TaskLimits(), TaskLimits(whole_group_cells=1000)],
    ids=["whole", "too wide"],
)
def test_variants_match_fits_with_terms_omitted(spark, limits):
    x, y = make_degenerate_problems(2000)[None]
    fits_df = fit_exact(
        make_df(spark, y=y, features=x), [0.3], limits=limits, variants=[[], [1, 2]]
    )
    full, reduced = fits_df.orderBy("variant").collect()
    assert full.beta == approx(by_hand.simplex_fit(x, y, 0.3), abs=1e-9)
    assert reduced.beta == approx(
        np.insert(by_hand.simplex_fit(x[:, [0, 3]], y, 0.3), 1, [0, 0]), abs=1e-9
    )
    assert (full.spread is None) == (limits != TaskLimits())


@pytest.mark.parametrize(
    "limits", [TaskLimits(), SMALL_TASK_LIMITS], ids=["whole", "screened"]
)
def test_pilot_bandwidth_is_independent_of_task_limits(spark, limits):
    x, y = make_degenerate_problems()[None]
    (model,) = fit_pilot(
        make_df(spark, y=y, features=x), [0.25], limits=limits
    ).collect()
    assert model.n_pilot == len(y)
    assert model.bandwidth == approx(
        by_hand.hall_sheather(y, y - x @ by_hand.simplex_fit(x, y, 0.25), 0.25)
    )


def test_raises_convergence_error_when_optimality_is_unproven(spark):
    x, y = make_degenerate_problems()[None]
    with pytest.raises(ConvergenceError, match="0.5"):
        fit_exact(
            make_df(spark, y=y, features=x),
            [0.5],
            limits=TaskLimits(whole_group_rows=500, max_scans=1),
        )


def test_empty_input_returns_no_fits(spark):
    assert fit_exact(
        make_df(spark, y=[1.0], features=[[1.0]]).filter("y < 0"), [0.5]
    ).isEmpty()


@pytest.mark.parametrize("taus", [[], [0], [0.5, 1], [float("nan")]])
def test_rejects_quantiles_outside_open_unit_interval(spark, taus):
    with pytest.raises(ValueError, match="between 0 and 1"):
        fit_exact(make_df(spark, y=[1.0], features=[[1.0]]), taus)
