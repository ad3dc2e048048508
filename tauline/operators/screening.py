"""Exact quantile regression for groups too large for one task, such as a whole table.

The loss is linear in every row whose residual keeps its sign, so only the rows near the current fit are needed
individually (Portnoy and Koenker 1997). Each scan therefore sends the solver

* all rows within a ``radius`` of the fit,
* a weighted sample of the remaining rows, at a rate that decreases with distance, and
* one aggregate row that makes the gradient of the loss exact.

If the step is smaller than the radius, no other residual can have changed sign, which proves the solution optimal
for the whole group. Otherwise the next scan starts from that solution, ten or more times closer to the optimum.
Convergence typically takes three to six scans, and only the bounded samples are shuffled.

When more distinct rows lie exactly on the fit than a sample can hold, as with list prices, a small deterministic
*jitter* derived from the row's bytes is added to each response. This breaks the ties so the search can continue. The
result is snapped back to the original responses of the rows it interpolates, and is accepted only if one more full
scan finds no duality gap between its loss and the lower bound given by the jittered optimum's dual weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema

from tauline.functions.matrices import pack, scale_to_unit_diagonal, unpack
from tauline.operators.interior_point import check_loss, minimise_check_loss
from tauline.plans.chunks import Columns, Model, map_chunks, rows_as_bytes
from tauline.plans.joins import lookup_join
from tauline.plans.materialize import materialize_models
from tauline.plans.totals import merge_entries

UNBOUNDED = 1e100
MIN_ROWS_PER_TERM = 200
# Rounding tolerance and initial jitter, relative to the mean absolute response.
NOISE_TOLERANCE = 1e-12
JITTER = 1e-6
LABELS = ["tau", "variant"]


class ConvergenceError(ArithmeticError):
    """Raised when a fit is not proven optimal within the maximum number of scans."""


def fit_by_screening(
    rows: DataFrame, searches: DataFrame, keys: Sequence[str], max_scans: int
) -> DataFrame:
    """Run the searches from :func:`initialize_searches`, sharing scans until all have converged."""
    search_keys = [*keys, *LABELS]
    schema = searches.schema
    arrow_schema = to_arrow_schema(searches.schema)

    def solve(summary: pa.Table, search: pa.Table) -> pa.Table:
        (model,) = search.to_pylist()
        return pa.Table.from_pylist(
            [model | vars(advance(SearchState.of(model), summary))], arrow_schema
        )

    converged, n_active = [], searches.count()
    for _ in range(max_scans):
        active_rows = (
            lookup_join(rows, searches.select(*keys), keys, "semi", computed=True)
            if keys
            else rows
        )
        entries = map_chunks(
            active_rows,
            searches,
            screen,
            "slot int, row binary, amount double",
            keys,
            LABELS,
        )
        # Aggregating on the serialized row also merges duplicates, so the solver receives each distinct row once.
        summaries = merge_entries(entries, [*search_keys, "row"])
        cogrouped = _group_by_search(summaries, search_keys, n_active).cogroup(
            _group_by_search(searches, search_keys, n_active)
        )
        searches = materialize_models(cogrouped.applyInArrow(solve, schema), keys)
        converged.append(
            searches.where("optimal").select(
                *search_keys, "n_rows", "beta", "loss", "rank"
            )
        )
        searches = searches.where("NOT optimal")
        if not (n_active := searches.count()):
            return reduce(DataFrame.union, converged)
    examples = [search.asDict() for search in searches.select(*search_keys).take(5)]
    raise ConvergenceError(f"no proven optimum after {max_scans} scans for {examples}")


def _group_by_search(
    df: DataFrame, search_keys: Sequence[str], n_searches: int
) -> GroupedData:
    """Group into enough partitions that long solves rarely share a task. Spark would otherwise coalesce by size."""
    n_partitions = min(
        8 * n_searches, 4 * df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(n_partitions, *search_keys).groupBy(*search_keys)


@dataclass(frozen=True)
class SearchState:
    """Solver state carried between scans for one group and quantile level."""

    tau: float
    omitted: Sequence[int]
    n_rows: int
    sample_rows: float
    scans: int
    beta: Sequence[float]
    loss: float | None
    rank: int | None
    optimal: bool
    # Flattened whitening matrix used to compute row leverage and step length.
    metric: Sequence[float] | None
    radius: float
    # Rows with an absolute residual of at most ``noise`` are ties and are all sent to the solver.
    noise: float
    jitter: float
    # Candidate fit to the original responses for the next scan to verify, once ``beta`` solves the jittered problem.
    landed: Sequence[float] | None

    @classmethod
    def of(cls, model: Model) -> SearchState:
        return cls(**{field.name: model[field.name] for field in fields(cls)})

    def leverage(self, x: np.ndarray) -> np.ndarray:
        """Return the maximum change in each row's residual for a unit step. The group mean is at most 1."""
        if self.metric is None:
            return np.ones(len(x))
        whitened = x @ np.reshape(self.metric, (x.shape[1], -1))
        return np.sqrt(np.einsum("ij,ij->i", whitened, whitened))

    def length(self, step: np.ndarray) -> float:
        """Return the norm of a coefficient step. No residual changes by more than this times its row's leverage."""
        return np.linalg.norm(
            np.linalg.solve(np.reshape(self.metric, (len(step), -1)), step)
        )

    def jittered(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the responses with any jitter applied. Duplicate rows get the same jitter."""
        if not self.jitter:
            return y
        hashes = np.zeros(len(y), np.uint64)
        for values in (*x.T, y, y):
            hashes = (hashes ^ values.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        return y + self.jitter * (hashes.view(np.int64) / 2**63)

    def pulls(self, residuals: np.ndarray) -> np.ndarray:
        """Return the subgradient of each row's loss, using zero for ties."""
        return np.where(np.abs(residuals) > self.noise, self.tau - (residuals < 0), 0)

    def chances(self, residuals: np.ndarray, leverage: np.ndarray) -> np.ndarray:
        """Return each row's inclusion probability: 1 within the radius, decreasing with distance beyond it."""
        distances = np.abs(residuals)
        proximity = np.full(
            len(residuals), UNBOUNDED if self.scans else self.sample_rows / self.n_rows
        )
        np.divide(self.radius, distances, out=proximity, where=distances > self.noise)
        return np.minimum(
            leverage * np.maximum(proximity, self.sample_rows / self.n_rows / 4), 1
        )


def initialize_searches(
    problems: DataFrame, n_terms: int, sample_cells: int
) -> DataFrame:
    """Add the initial search state. Every row starts as a tie, which makes the first sample uniform."""
    target_size = (
        f"greatest(8 * sqrt({n_terms} * n_rows), {20 * n_terms} / (tau * (1 - tau)))"
    )
    return problems.selectExpr(
        "*",
        f"greatest(least({target_size}, {sample_cells // n_terms}), {MIN_ROWS_PER_TERM * n_terms}) AS sample_rows",
        "0 AS scans",
        f"array_repeat(0D, {n_terms}) AS beta",
        "double(NULL) AS loss",
        "int(NULL) AS rank",
        "false AS optimal",
        "CAST(NULL AS array<double>) AS metric",
        "0D AS radius",
        "double('inf') AS noise",
        "0D AS jitter",
        "CAST(NULL AS array<double>) AS landed",
    )


def screen(
    x: np.ndarray, y: np.ndarray, group: list[Model]
) -> Iterator[tuple[Model, Columns]]:
    """Yield partial sums over all rows of one chunk, and its sampled rows with their weights.

    The sums do not depend on the draws, so it is safe for a retried task to sample different rows.
    """
    searches = [SearchState.of(model) for model in group]
    leverage = searches[0].leverage(x)
    # Reweighting by leverage converges to the Lewis weights (Cohen and Peng 2015), under which even a term
    # present in only a few rows is well sampled.
    reweighted = x / np.sqrt(np.maximum(leverage, 1 / UNBOUNDED))[:, None]
    gram = pack(reweighted.T @ reweighted)
    abs_response_sum = np.abs(y).sum()
    draws = np.random.default_rng(
        [zlib.crc32(y.tobytes() + gram.tobytes()), searches[0].scans]
    ).random(len(y))
    for model, search in zip(group, searches):
        residuals = search.jittered(x, y) - x @ search.beta
        probabilities = search.chances(residuals, leverage)
        sample_indices = np.flatnonzero(draws < probabilities)
        loss_sum = check_loss(residuals, search.tau).sum()
        scalars = [
            loss_sum,
            abs_response_sum,
            *_compute_loss_and_gap(search, x, y, residuals),
        ]
        sums = np.concatenate([scalars, search.pulls(residuals) @ x, gram])
        yield model, {
            "slot": np.arange(len(sums)),
            "row": [None] * len(sums),
            "amount": sums,
        }
        sample = rows_as_bytes(
            np.column_stack([y[sample_indices], x[sample_indices]])
        ).tolist()
        yield model, {
            "slot": np.full(len(sample_indices), -1),
            "row": sample,
            "amount": 1 / probabilities[sample_indices],
        }


def _compute_loss_and_gap(
    search: SearchState, x: np.ndarray, y: np.ndarray, jittered_residuals: np.ndarray
) -> tuple[float, float]:
    """Return the total loss of the candidate fit ``search.landed`` and an upper bound on its optimality gap.

    At the jittered optimum, dual weights in [tau - 1, tau] make the total subgradient zero, so the weighted sum of any
    fit's residuals is a lower bound on every fit's loss. A row's weight is its subgradient, or the worst case for a tie.
    """
    if search.landed is None:
        return 0.0, 0.0
    residuals = y - x @ search.landed
    losses = check_loss(residuals, search.tau)
    subgradients = search.pulls(jittered_residuals)
    return (
        losses.sum(),
        np.where(
            subgradients == 0, np.abs(residuals), losses - subgradients * residuals
        ).sum(),
    )


def advance(search: SearchState, summary: pa.Table) -> SearchState:
    """Solve the reduced problem for one scan, check optimality, and return the state for the next scan."""
    tau, n_terms = search.tau, len(search.beta)
    summary = summary.sort_by([("slot", "ascending"), ("row", "ascending")])
    sample = np.frombuffer(b"".join(summary["row"].drop_null().to_pylist())).reshape(
        -1, 1 + n_terms
    )
    weights, scalars, gradient, gram = np.split(
        summary["amount"].to_numpy(), np.cumsum([len(sample), 4, n_terms])
    )
    loss_sum, abs_response_sum, candidate_loss_sum, duality_gap = scalars
    if search.landed is not None and duality_gap <= search.noise * search.n_rows:
        return replace(
            search,
            beta=search.landed,
            loss=candidate_loss_sum / search.n_rows,
            optimal=True,
        )

    x = sample[:, 1:]
    y = sample[:, 0]
    term_mask = ~np.isin(np.arange(n_terms), search.omitted)
    residuals = search.jittered(x, y) - x @ search.beta
    gradient_correction = gradient - (weights * search.pulls(residuals)) @ x

    # The aggregate row's residual is large enough that it could only change sign if the loss fell below zero.
    aggregate_residual = 2 * loss_sum / tau if search.scans else 0.0
    reduced_x = np.vstack([x * weights[:, None], gradient_correction / tau])
    reduced_y = np.append(residuals * weights, aggregate_residual)
    (fit,) = minimise_check_loss(
        (reduced_x * term_mask)[None],
        reduced_y[None],
        [tau],
        near_zero=search.scans > 0,
    )
    step, fitted_deltas = fit.beta[0], x @ fit.beta[0]

    is_optimal = (
        search.scans > 0
        and search.length(step) <= search.radius
        and fit.residuals[0, -1] >= aggregate_residual / 4
    )
    loss_sum += (
        weights
        @ (check_loss(residuals - fitted_deltas, tau) - check_loss(residuals, tau))
        - gradient_correction @ step
    )
    next_state = replace(
        search,
        scans=search.scans + 1,
        beta=search.beta + step,
        loss=max(loss_sum, 0) / search.n_rows,
        rank=fit.rank[0],
        optimal=bool(is_optimal and not search.jitter),
        metric=_whitening_matrix(unpack(gram) / search.n_rows),
        noise=NOISE_TOLERANCE * (abs_response_sum / search.n_rows or 1),
        landed=None,
    )
    if search.landed is not None:
        # Reduce the jitter, which has reordered responses that differ by less than its magnitude.
        next_state = replace(next_state, jitter=search.jitter / 30)
    elif is_optimal and search.jitter:
        next_state = replace(
            next_state,
            landed=_snap_to_vertex(
                next_state, x * term_mask, y, residuals - fitted_deltas
            ),
        )
    sampled_once = weights * search.chances(residuals, search.leverage(x)) < 1.5
    return _update_radius(next_state, x, y, np.where(sampled_once, weights, 1))


def _snap_to_vertex(
    search: SearchState, x: np.ndarray, y: np.ndarray, jittered_residuals: np.ndarray
) -> np.ndarray:
    """Refit to the original responses of the rows closest to the jittered fit."""
    is_near = np.abs(jittered_residuals) <= max(
        2 * search.jitter, np.abs(jittered_residuals).min()
    )
    x = x[is_near]
    y = y[is_near]
    weights = search.noise / np.maximum(
        np.abs(jittered_residuals[is_near]), search.noise
    )
    (fit,) = minimise_check_loss(
        (x * weights[:, None])[None], ((y - x @ search.beta) * weights)[None], [0.5]
    )
    return search.beta + fit.beta[0]


def _whitening_matrix(second_moments: np.ndarray) -> np.ndarray:
    scaled, norms = scale_to_unit_diagonal(second_moments)
    eigenvalues, eigenvectors = np.linalg.eigh(scaled)
    return (
        eigenvectors
        / norms[:, None]
        / np.sqrt(np.maximum(eigenvalues, 1e-14) * len(scaled))
    ).ravel()


def _update_radius(
    search: SearchState, x: np.ndarray, y: np.ndarray, distinct_weights: np.ndarray
) -> SearchState:
    """Bisect for the largest radius whose sample is expected to hold ``sample_rows`` distinct rows.

    ``distinct_weights`` estimates how many distinct rows each row of the last sample represents. Any fit interpolates
    as many rows as it has terms, so only additional ties indicate that a substantial part of the group lies on it.
    """
    residuals = search.jittered(x, y) - x @ search.beta
    leverage = search.leverage(x)
    is_tied = np.abs(residuals) <= search.noise
    if (
        not search.jitter
        and np.sort(distinct_weights[is_tied])[: -len(search.beta)].sum()
        > search.sample_rows
    ):
        return _update_radius(
            replace(search, jitter=search.noise * JITTER / NOISE_TOLERANCE),
            x,
            y,
            distinct_weights,
        )
    lower, upper = 1 / UNBOUNDED, UNBOUNDED
    while upper > 1.01 * lower:
        radius = math.sqrt(lower * upper)
        probabilities = replace(search, radius=radius).chances(
            residuals[~is_tied], leverage[~is_tied]
        )
        lower, upper = (
            (lower, radius)
            if distinct_weights[~is_tied] @ probabilities > search.sample_rows
            else (radius, upper)
        )
    return replace(search, radius=lower)
