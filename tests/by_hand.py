"""Reference implementations of the model formulas in pandas and NumPy, sharing no logic with the library."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd

from tauline.listings import CATEGORICAL_FEATURES, DOUBLE_COLUMNS, NUMERIC_FEATURES

OTHERS = "000_OTHERS"


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def complete(
    listings: pd.DataFrame, covariates=(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
) -> pd.DataFrame:
    valid_masks = [
        np.isfinite(listings[c]) if c in DOUBLE_COLUMNS else listings[c].notna()
        for c in ["price", *covariates]
    ]
    return listings[np.logical_and.reduce(valid_masks) & (listings.price > 0)]


@dataclass
class TermEncoder:
    """Encodes listings as a design matrix using means, standard deviations and indexed category levels."""

    mean: pd.Series
    std_dev: pd.Series
    levels: dict[str, list[str]]

    @classmethod
    def fitted(
        cls, listings: pd.DataFrame, categorical_cols=CATEGORICAL_FEATURES
    ) -> TermEncoder:
        levels = {}
        for column in categorical_cols:
            values = listings[column].astype(str)
            counts = _sorted_value_counts(values)
            cutoff_tenths = 3 if column == "exterior_color" else 5
            frequent_levels = counts.index[
                (10 * counts.cumsum() <= cutoff_tenths * len(listings))
                | (10 * counts >= len(listings))
            ]
            levels[column] = list(
                _sorted_value_counts(
                    values.where(values.isin(frequent_levels), OTHERS)
                ).index
            )
        return cls(
            listings[NUMERIC_FEATURES].mean(), listings[NUMERIC_FEATURES].std(), levels
        )

    @classmethod
    def saved(cls, data_dir: str) -> TermEncoder:
        stats = read(data_dir, "saved_stats").set_index("column_name")
        levels_df = read(data_dir, "saved_levels").dropna().sort_values("level_index")
        levels = {
            column: list(levels_df.level_name[levels_df.column_name == column])
            for column in CATEGORICAL_FEATURES
        }
        return cls(stats["mean"], stats.std_dev, levels)

    def values(self, listings: pd.DataFrame, drop_last: bool = True) -> pd.DataFrame:
        x = {"Intercept": pd.Series(1.0, listings.index)}
        x |= {
            c: (listings[c] - self.mean[c]) / self.std_dev[c] for c in NUMERIC_FEATURES
        }
        for column, levels in self.levels.items():
            raw_levels = listings[column].astype(str)
            grouped_levels = raw_levels.where(raw_levels.isin(levels), OTHERS)
            x |= {
                f"{column}_{level}": (grouped_levels == level) * 1.0
                for level in (levels[:-1] if drop_last else levels)
            }
        return pd.DataFrame(x)


@dataclass
class AppliedModel:
    """A saved model with its design matrix ``x`` for a set of listings."""

    tau: float
    bandwidth: float
    names: list[str]
    beta: np.ndarray
    x: np.ndarray
    y: np.ndarray


def apply_current_models(
    data_dir: str, listings: pd.DataFrame
) -> dict[float, AppliedModel]:
    design_matrix = TermEncoder.saved(data_dir).values(listings, drop_last=False)
    y = np.log(listings.price.to_numpy())
    models_by_tau = {}
    for model in (
        read(data_dir, "saved_models")
        .sort_values(["saved_at", "model_id"])
        .itertuples()
    ):
        names = [term["term"] for term in model.terms]
        beta = np.array([term["beta"] for term in model.terms])
        models_by_tau[model.tau] = AppliedModel(
            model.tau, model.bandwidth, names, beta, design_matrix[names].to_numpy(), y
        )
    return models_by_tau


def pilot_size(n_rows: int) -> int:
    return round(math.sqrt(n_rows) * math.log(n_rows))


def residuals(x, y, beta) -> np.ndarray:
    e = np.asarray(y) - np.asarray(x) @ np.asarray(beta)
    return np.where(np.abs(e) < 1e-9, 0, e)


def loss(x, y, beta, tau) -> float:
    e = residuals(x, y, beta)
    return np.mean(e * (tau - (e < 0)))


def density(e, h) -> float:
    return np.mean(np.exp(-((e / h) ** 2) / 2)) / math.sqrt(2 * math.pi) / h


def one_step(x, y, beta, tau, h) -> np.ndarray:
    e = residuals(x, y, beta)
    return beta + np.linalg.solve(x.T @ x, x.T @ (tau - (e < 0))) / density(e, h)


def covariance(x, y, beta, tau, h) -> np.ndarray:
    return (
        tau
        * (1 - tau)
        * np.linalg.inv(x.T @ x)
        / density(residuals(x, y, beta), h) ** 2
    )


def sandwich_std_error(x, y, beta, tau, h) -> np.ndarray:
    e = residuals(x, y, beta)
    f = np.mean(np.maximum(0, 0.75 * (1 - (e / h) ** 2))) / h
    gram_inv = np.linalg.inv(x.T @ x)
    return np.sqrt(
        np.diag(
            gram_inv @ (x.T * (np.where(e > 0, tau, 1 - tau) / f) ** 2) @ x @ gram_inv
        )
    )


def silverman(e) -> float:
    return 0.9 * min(np.std(e, ddof=1), _iqr(e) / 1.34) * len(e) ** -0.2


def hall_sheather(y, e, tau) -> float:
    normal = NormalDist()
    z = normal.inv_cdf(tau)
    b = (
        len(e) ** (-1 / 3)
        * normal.inv_cdf(0.975) ** (2 / 3)
        * (1.5 * normal.pdf(z) ** 2 / (2 * z * z + 1)) ** (1 / 3)
    )
    return min(np.std(y), _iqr(e) / 1.34) * (
        normal.inv_cdf(tau + b) - normal.inv_cdf(tau - b)
    )


@np.vectorize
def t_tail(t: float, degrees: float) -> float:
    """Compute ``P(|T| > |t|)`` by quadrature. ``atan(T / sqrt(df))`` has density proportional to ``cos^(df - 1)``."""
    nodes, weights = _QUADRATURE

    def integrate_tail(start: float) -> float:
        half_width = (min(start + 12 / math.sqrt(degrees), math.pi / 2) - start) / 2
        angles = start + half_width * (nodes + 1)
        return (
            half_width
            * weights
            @ np.exp((degrees - 1) / 2 * np.log1p(-np.sin(angles) ** 2))
        )

    return integrate_tail(math.atan(abs(t) / math.sqrt(degrees))) / integrate_tail(0)


def is_optimal(x, y, beta, tau) -> bool:
    """Check whether subgradient weights in [tau - 1, tau] on zero-residual rows cancel the other rows' score."""
    x, e = np.asarray(x), residuals(x, y, beta)
    x = x / np.maximum(np.abs(x).max(axis=0), 1e-300)
    score = x[e != 0].T @ (tau - (e[e != 0] < 0))
    active_rows, counts = np.unique(x[e == 0], axis=0, return_counts=True)
    weights = np.linalg.lstsq(active_rows.T * counts, -score)[0]
    is_stationary = np.allclose((active_rows.T * counts) @ weights, -score, atol=1e-6)
    return is_stationary and bool(
        np.all((weights >= tau - 1 - 1e-6) & (weights <= tau + 1e-6))
    )


def brute_force_min_loss(x, y, tau) -> float:
    """Return the minimum mean loss of a tiny problem by fitting every subset of ``rank(x)`` rows."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    subsets = map(list, combinations(range(len(y)), np.linalg.matrix_rank(x)))
    return min(
        loss(x, y, np.linalg.lstsq(x[rows], y[rows], rcond=1e-12)[0], tau)
        for rows in subsets
    )


def simplex_fit(x, y, tau) -> np.ndarray:
    """Fit a quantile regression with the simplex method. Assumes the data is in general position."""
    x, y = np.asarray(x), np.asarray(y)
    basis = list(np.unique(x[:, -1], return_index=True)[1][: x.shape[1]])
    while True:
        basis_inv = np.linalg.inv(x[basis])
        beta = basis_inv @ y[basis]
        nonbasic = np.setdiff1d(np.arange(len(y)), basis)
        e = y[nonbasic] - x[nonbasic] @ beta
        directions = x[nonbasic] @ basis_inv
        score = (tau - (e < 0)) @ directions
        slopes = np.array([1 - tau - score, tau + score])
        side, leaving = np.unravel_index(slopes.argmin(), slopes.shape)
        if slopes[side, leaving] > -1e-10:
            return beta
        direction = directions[:, leaving] * (-1 if side else 1)
        step_sizes = np.where(e * direction > 0, e / direction, np.inf)
        order = np.argsort(step_sizes)
        basis[leaving] = nonbasic[
            order[
                np.searchsorted(
                    np.abs(direction[order]).cumsum(), -slopes[side, leaving]
                )
            ]
        ]


_QUADRATURE = np.polynomial.legendre.leggauss(200)


def _iqr(values) -> float:
    return np.ptp(np.quantile(values, [0.25, 0.75]))


def _sorted_value_counts(values: pd.Series) -> pd.Series:
    return (
        values.value_counts().sort_index().sort_values(ascending=False, kind="stable")
    )
