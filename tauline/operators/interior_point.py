"""Task-local solver for exact quantile regression: minimise the check loss over a bounded block of rows.

This is the primal-dual interior-point method of Portnoy and Koenker (1997) with Mehrotra's
predictor-corrector. It is vectorised over a batch of problems, so thousands of small groups need only a few
array operations. Zero-padded rows do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 200
GAP_TOLERANCE = 1e-9
ROUGH_GAP_PER_ROW = 0.03
RANK_TOLERANCE = 1e-11
# Matrix products are computed in blocks of this many elements so that each block fits in the CPU cache.
CACHED_CELLS = 40_000


class Solution(NamedTuple):
    """Fit results for a batch of problems at one quantile level."""

    beta: np.ndarray
    residuals: np.ndarray
    rank: np.ndarray


def check_loss(residuals: np.ndarray, tau: float) -> np.ndarray:
    """Return the check (pinball) loss ``e * (tau - [e < 0])`` of each residual."""
    return residuals * (tau - (residuals < 0))


def minimise_check_loss(
    x: np.ndarray, y: np.ndarray, taus: Sequence[float], near_zero: bool = False
) -> list[Solution]:
    """Solve each problem at each quantile level. ``x`` has shape (problems, rows, terms).

    A term that is linearly dependent on earlier terms gets a coefficient of 0. The solver is initialised with
    the least-squares fit, or with zeros if the caller knows the solution is ``near_zero``.
    """
    transform, rank = _orthonormalizer(x)
    basis = transform @ x.mT
    initial_beta = np.zeros(basis.shape[:2]) if near_zero else _project(basis, y)
    residuals = y - _linear_combination(basis, initial_beta)
    scale = _robust_scale(residuals)
    residuals /= scale
    solutions = []
    for tau in taus:
        delta = _snap_to_vertex(
            basis, residuals, _solve(basis, residuals, tau), tau, rank
        )
        beta = _linear_combination(transform, initial_beta + scale * delta)
        solutions.append(Solution(beta, y - _project(x, beta), rank))
    return solutions


def _project(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[:, :, None])[:, :, 0]


def _linear_combination(matrices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (weights[:, None, :] @ matrices)[:, 0, :]


def _orthonormalizer(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a transform that orthonormalises the terms, zeroing dependent ones, and each problem's rank."""
    _, n_rows, n_terms = x.shape
    column_norms = np.sqrt(np.einsum("bij,bij->bj", x, x))[:, None, :]
    column_norms[column_norms == 0] = 1
    r_factor = np.zeros((len(x), n_terms, n_terms))
    block_size = max(CACHED_CELLS // n_terms, 4 * n_terms)
    for start in range(0, n_rows, block_size):
        r_factor = np.linalg.qr(
            np.concatenate(
                [r_factor, x[:, start : start + block_size] / column_norms], axis=1
            ),
            mode="r",
        )
    # The R factor preserves the inner products of the normalised terms, so Gram-Schmidt can run on its columns.
    transform = np.tile(np.eye(n_terms), (len(x), 1, 1))
    for term in range(n_terms):
        previous = transform[:, :term]
        current = transform[:, term]
        for _ in range(2):
            current -= _linear_combination(
                previous,
                _project(
                    previous, _linear_combination(r_factor, _project(r_factor, current))
                ),
            )
        residual_norm = np.linalg.norm(
            _project(r_factor, current), axis=1, keepdims=True
        )
        current /= np.where(
            residual_norm
            > RANK_TOLERANCE * np.linalg.norm(current, axis=1, keepdims=True),
            residual_norm,
            np.inf,
        )
    return transform / column_norms, transform.any(axis=2).sum(axis=1)


def _robust_scale(residuals: np.ndarray) -> np.ndarray:
    """Return a positive scale for each problem that is robust to outliers and zero padding."""
    abs_residuals = np.abs(residuals)
    scale = np.maximum(
        np.quantile(abs_residuals, 0.75, axis=1), 1e-6 * abs_residuals.mean(axis=1)
    )
    return np.where(scale > 0, scale, 1.0)[:, None]


def _solve(basis: np.ndarray, y: np.ndarray, tau: float) -> np.ndarray:
    """Return the optimal coefficients, reducing large problems to the rows nearest an approximate fit.

    Most residual signs stabilise after a few iterations, so distant rows are summed by sign. This is exact if no sign flips.
    """
    _, n_terms, n_rows = basis.shape
    n_active = n_rows // 8
    if n_active < 1000 + 8 * n_terms:
        return _follow_central_path(basis, y, tau, GAP_TOLERANCE)
    approx_beta = _follow_central_path(
        basis, y, tau, ROUGH_GAP_PER_ROW * tau * (1 - tau) * n_rows
    )
    residuals = y - _linear_combination(basis, approx_beta)
    leverage = np.sqrt(np.einsum("bij,bij->bj", basis, basis))
    distance_order = np.argsort(
        np.divide(
            np.abs(residuals),
            leverage,
            out=np.full(y.shape, np.inf),
            where=leverage > 0,
        )
    )
    while True:
        active_indices, signs = distance_order[:, :n_active], np.where(
            residuals < 0, -1.0, 1.0
        )
        np.put_along_axis(signs, active_indices, 0, axis=1)
        sign_masks = np.stack([signs < 0, signs > 0], axis=2).astype(float)
        reduced_basis, reduced_y = (
            np.concatenate(
                [
                    np.take_along_axis(rows, active_indices[:, None, :], axis=2),
                    rows @ sign_masks,
                ],
                axis=2,
            )
            for rows in (basis, residuals[:, None, :])
        )
        delta = _follow_central_path(reduced_basis, reduced_y[:, 0], tau, GAP_TOLERANCE)
        if (
            signs * (residuals - _linear_combination(basis, delta))
        ).min() >= -GAP_TOLERANCE / n_rows:
            return approx_beta + delta
        n_active *= 3


def _follow_central_path(
    basis: np.ndarray, y: np.ndarray, tau: float, tolerance: float
) -> np.ndarray:
    """Return coefficients whose duality gap is within ``tolerance``, removing problems from the batch as they converge.

    Each residual is ``pos_part - neg_part``. Its dual weight lies in [0, 1], with ``slack = 1 - weight``. At the
    optimum ``pos_part * slack`` and ``neg_part * weight`` are zero, and ``basis @ weight`` equals ``target``.
    """
    result = np.zeros(basis.shape[:2])
    unsolved, beta = np.arange(len(basis)), result.copy()
    pos_part, neg_part = np.maximum(y, 0) + 1, np.maximum(-y, 0) + 1
    weight, slack = np.full(y.shape, 1 - tau), np.full(y.shape, tau)
    target = _project(basis, weight)
    for _ in range(MAX_ITERATIONS):
        converged = _duality_gap(pos_part, neg_part, weight, slack)[:, 0] <= tolerance
        if converged.any():
            result[unsolved[converged]] = beta[converged]
            if converged.all():
                return result
            unsolved, basis, target, beta, pos_part, neg_part, weight, slack = (
                values[~converged]
                for values in (
                    unsolved,
                    basis,
                    target,
                    beta,
                    pos_part,
                    neg_part,
                    weight,
                    slack,
                )
            )
        _take_newton_step(basis, tau, target, beta, pos_part, neg_part, weight, slack)
    raise ArithmeticError(
        f"the quantile fit at tau={tau} did not converge in {MAX_ITERATIONS} iterations"
    )


def _duality_gap(
    pos_part: np.ndarray, neg_part: np.ndarray, weight: np.ndarray, slack: np.ndarray
) -> np.ndarray:
    return (np.vecdot(pos_part, slack) + np.vecdot(neg_part, weight))[:, None]


def _take_newton_step(
    basis, tau, target, beta, pos_part, neg_part, weight, slack
) -> None:
    """Update the last five arguments in place with a predictor-corrector step that keeps them within bounds.

    The step drives the two complementarity products towards their initial ratio, ``tau : 1 - tau``. Targeting
    equal values stalls at extreme quantiles of heavy-tailed data.
    """
    pos_ratio = pos_part / slack
    neg_ratio = neg_part / weight
    scaling = 1 / (pos_ratio + neg_ratio)
    normal_matrix = _weighted_gram(basis, scaling)
    normal_matrix += (1e-15 * np.trace(normal_matrix, axis1=1, axis2=2) + 1e-100)[
        :, None, None
    ] * np.eye(normal_matrix.shape[1])

    def compute_direction(pos_rhs, neg_rhs):
        rhs = neg_rhs - pos_rhs
        d_beta = np.linalg.solve(
            normal_matrix,
            (_project(basis, scaling * rhs + weight) - target)[:, :, None],
        )[:, :, 0]
        d_weight = scaling * (rhs - _linear_combination(basis, d_beta))
        d_pos = pos_rhs + pos_ratio * d_weight
        d_neg = neg_rhs - neg_ratio * d_weight
        primal_step = _step_length(d_pos / pos_part, d_neg / neg_part)
        dual_step = _step_length(d_weight / weight, -d_weight / slack)
        return d_beta, d_pos, d_neg, d_weight, primal_step, dual_step

    _, d_pos, d_neg, d_weight, primal_step, dual_step = compute_direction(
        -pos_part, -neg_part
    )
    gap = _duality_gap(pos_part, neg_part, weight, slack)
    weight_update = dual_step * d_weight
    predicted_gap = _duality_gap(
        pos_part + primal_step * d_pos,
        neg_part + primal_step * d_neg,
        weight + weight_update,
        slack - weight_update,
    )
    barrier_param = (
        gap / scaling.shape[1] * np.maximum((predicted_gap / gap) ** 3, 1e-4)
    )
    d_beta, d_pos, d_neg, d_weight, primal_step, dual_step = compute_direction(
        (tau * barrier_param + d_pos * d_weight) / slack - pos_part,
        ((1 - tau) * barrier_param - d_neg * d_weight) / weight - neg_part,
    )
    beta += primal_step * d_beta
    pos_part += primal_step * d_pos
    neg_part += primal_step * d_neg
    weight += dual_step * d_weight
    slack -= dual_step * d_weight


def _weighted_gram(basis: np.ndarray, weights: np.ndarray) -> np.ndarray:
    block_size = max(CACHED_CELLS // basis.shape[1], 256)
    sqrt_weights = np.sqrt(weights)[:, None, :]
    blocks = (
        basis[:, :, i : i + block_size] * sqrt_weights[:, :, i : i + block_size]
        for i in range(0, basis.shape[2], block_size)
    )
    return sum(block @ block.mT for block in blocks)


def _step_length(*relative_changes: np.ndarray) -> np.ndarray:
    """Return the largest step length, capped at 1, that keeps every variable positive by a small margin."""
    min_change = np.minimum(
        *(changes.min(axis=1, keepdims=True) for changes in relative_changes)
    )
    return 0.995 / np.maximum(-min_change, 0.995)


def _snap_to_vertex(
    basis: np.ndarray, y: np.ndarray, beta: np.ndarray, tau: float, rank: np.ndarray
) -> np.ndarray:
    """Adjust the fit to interpolate its ``rank`` nearest rows exactly, unless that increases the loss.

    The loss can only increase when the optimum is not unique, in which case ``beta`` lies between optimal vertices.
    """
    residuals = y - _linear_combination(basis, beta)
    n_terms = basis.shape[1]
    nearest = np.argsort(
        np.where(basis.any(axis=1), np.abs(residuals), np.inf), axis=1
    )[:, :n_terms]
    rank_mask = np.arange(nearest.shape[1]) < rank[:, None]
    rows = (
        np.take_along_axis(basis, nearest[:, None, :], axis=2) * rank_mask[:, None, :]
    )
    delta = _linear_combination(
        np.linalg.pinv(rows, rtol=RANK_TOLERANCE),
        np.take_along_axis(residuals, nearest, axis=1),
    )
    loss_increase = (
        check_loss(residuals - _linear_combination(basis, delta), tau)
        - check_loss(residuals, tau)
    ).sum(axis=1, keepdims=True)
    return np.where(loss_increase <= GAP_TOLERANCE, beta + delta, beta)
