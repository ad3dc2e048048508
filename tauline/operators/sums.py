"""Aggregate statistics used to compute coefficient updates and standard errors.

A model table contains the group ``keys``, ``tau``, the coefficients ``beta`` and a ``bandwidth``.
``labels`` are the columns that identify a model within its group. An optional ``free`` array lists the indices
of the terms that a model estimates, so that models with different terms can share one design matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tauline.functions import sql
from tauline.functions.distributions import normal_density
from tauline.functions.matrices import pack, packed_size, unexplained_fractions, unpack
from tauline.functions.residuals import ZERO_RESIDUAL_TOLERANCE
from tauline.operators.interior_point import check_loss
from tauline.plans.chunks import Model, as_matrix, map_chunks, rechunk
from tauline.plans.materialize import literal_table
from tauline.plans.totals import (
    ENTRY_SCHEMA,
    merge_entries,
    finalize_models,
    sum_entries,
)

# Maximum number of sums in an aggregate that Spark compiles with whole-stage codegen.
MAX_SQL_SUMS = 100

LABELS = ("tau",)
SUMS_SCHEMA = """
    n_rows bigint, n_below bigint, kernel_sum double, density double, loss double, score array<double>,
    gram array<double>
"""


def gram_matrix(df: DataFrame, n_features: int, column: str = "features") -> DataFrame:
    """Return one row with ``n_rows`` and ``gram``, the packed ``sum(x x')`` of an array column.

    Rows are skipped if the array length is not ``n_features`` or any element is null, NaN or infinite.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 + packed_size(n_features))
        for chunk in rechunk(batches):
            vectors = chunk[0].filter(
                pc.equal(pc.list_value_length(chunk[0]), n_features)
            )
            x = as_matrix(vectors) if len(vectors) else np.zeros((0, n_features))
            x = x[np.isfinite(x).all(axis=1)]
            totals += np.append(len(x), pack(x.T @ x))
        yield pa.record_batch(
            {"slot": np.arange(len(totals), dtype=np.int32), "amount": totals}
        )

    zeros = df.sparkSession.range(0, 1 + packed_size(n_features), 1, 1).selectExpr(
        "int(id)", "0D"
    )
    entries = merge_entries(
        df.selectExpr(sql.name(column))
        .mapInArrow(aggregate_partition, ENTRY_SCHEMA)
        .union(zeros)
    )
    totals = entries.agg(
        F.expr("sort_array(collect_list(struct(slot, amount))).amount AS totals")
    )
    return totals.selectExpr(
        "bigint(totals[0]) AS n_rows",
        f"slice(totals, 2, {packed_size(n_features)}) AS gram",
    )


def collinearity(rows: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the fraction of each term's sum of squares left ``unexplained`` by the preceding terms.

    A term with a near-zero fraction is flagged ``dependent`` and is not used to explain later terms.
    """
    fractions = unexplained_fractions(
        unpack(gram_matrix(rows, len(terms)).first().gram)
    )
    report = zip(terms, range(len(terms)), fractions, fractions == 0)
    return literal_table(
        rows.sparkSession,
        report,
        "term string, term_no int, unexplained double, dependent boolean",
    )


def score_sums(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = (),
    labels: Sequence[str] = LABELS,
    zero_is_below: bool = False,
) -> DataFrame:
    """Add each model's aggregates over the rows of its group, using a single scan for all models.

    With residuals ``e = y - x.beta`` and the model's ``bandwidth`` h, the added columns are ``n_rows``,
    ``n_below``, ``gram = sum(x x')``, ``score = sum(x (tau - [e < 0]))``, ``kernel_sum = sum(phi(e / h))``,
    the residual ``density`` at zero and the mean check ``loss``. ``zero_is_below`` makes the condition ``e <= 0``.
    """
    entries = score_entries(rows, models, keys, labels, zero_is_below)
    return finalize_models(entries, models, named_sums, SUMS_SCHEMA, keys, labels)


def score_entries(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = (),
    labels: Sequence[str] = LABELS,
    zero_is_below: bool = False,
    with_gram: bool = True,
) -> DataFrame:
    """Return the mergeable entries of :func:`score_sums`, for jobs that persist or stream them.

    Use :func:`named_sums` to unpack them. A few narrow, ungrouped models use a single SQL aggregate; all other
    cases use matrix products. Disable ``with_gram`` if the Gram matrix is available from an earlier scan.
    """
    models = select_scan_columns(models, keys, labels).filter("beta IS NOT NULL")
    local = [] if keys else models.collect()
    if (
        local
        and with_gram * packed_size(len(local[0].beta))
        + len(local) * (4 + len(local[0].beta))
        <= MAX_SQL_SUMS
    ):
        return _score_entries_in_sql(
            rows, local, models.select(*labels).schema, zero_is_below, with_gram
        )

    def aggregate_chunk(
        x: np.ndarray, y: np.ndarray, group_models: list[Model]
    ) -> Iterator[np.ndarray]:
        gram = pack(x.T @ x) if with_gram else []
        for model in group_models:
            residuals = snapped_residuals(x, y, model)
            tau = model["tau"]
            bandwidth = model["bandwidth"]
            below = residuals <= 0 if zero_is_below else residuals < 0
            kernel_sum = (
                np.exp(-0.5 * (residuals / bandwidth) ** 2).sum()
                / math.sqrt(2 * math.pi)
                if bandwidth
                else 0
            )
            scalars = [
                len(y),
                below.sum(),
                kernel_sum,
                check_loss(residuals, tau).sum(),
            ]
            yield np.concatenate([scalars, (tau - below) @ x, gram])

    return sum_entries(rows, models, aggregate_chunk, keys, labels)


def _score_entries_in_sql(
    rows: DataFrame,
    models: Sequence[Row],
    labels: StructType,
    zero_is_below: bool,
    with_gram: bool,
) -> DataFrame:
    x = [f"x{i}" for i in range(len(models[0].beta))]
    gram = [
        f"sum({x[i]} * {x[j]})"
        for i in range(len(x))
        for j in range(i + 1)
        if with_gram
    ]
    residuals, vectors = [], []
    for n, model in enumerate(models):
        fitted = " + ".join(
            f"{term} * {sql.double_literal(beta)}" for term, beta in zip(x, model.beta)
        )
        residuals.append(f"y - ({fitted}) AS e{n}")
        e, tau = (
            f"IF(abs(e{n}) < {sql.double_literal(ZERO_RESIDUAL_TOLERANCE)}, 0D, e{n})",
            sql.double_literal(model.tau),
        )
        below = f"double({e} {'<=' if zero_is_below else '<'} 0)"
        kernel = (
            normal_density(f"{e} / {sql.double_literal(model.bandwidth)}")
            if model.bandwidth
            else "0D"
        )
        summands = [
            "1D",
            below,
            kernel,
            f"{e} * ({tau} - {below})",
            *(f"{term} * ({tau} - {below})" for term in x),
        ]
        vectors.append(
            sql.array([*(f"sum({summand})" for summand in summands), *gram], "double")
        )
    terms = rows.selectExpr(
        "y", *(f"features[{i}] AS {term}" for i, term in enumerate(x))
    )
    totals = terms.selectExpr(*x, *residuals).selectExpr(
        f"posexplode(array({', '.join(vectors)})) AS (n, amounts)"
    )
    label_structs = sql.records(
        ({label: model[label] for label in labels.names} for model in models),
        labels.toDDL(),
    )
    entries = totals.selectExpr(
        f"{label_structs}[n] AS model", "posexplode(amounts) AS (slot, amount)"
    )
    return entries.filter("amount IS NOT NULL").select("model.*", "slot", "amount")


def named_sums(model: Model, totals: np.ndarray) -> Model:
    """Unpack a model's aggregated entries into the columns of :func:`score_sums`."""
    n_terms = len(model["beta"] or ())
    totals = totals if len(totals) else np.zeros(4 + n_terms + packed_size(n_terms))
    (n_rows, n_below, kernel_sum, loss_sum), score, gram = np.split(
        totals, [4, 4 + n_terms]
    )
    return {
        "n_rows": int(n_rows),
        "n_below": int(n_below),
        "kernel_sum": kernel_sum,
        "density": (
            kernel_sum / (n_rows * model["bandwidth"])
            if n_rows and model["bandwidth"]
            else None
        ),
        "loss": loss_sum / n_rows if n_rows else None,
        "score": score,
        "gram": gram,
    }


def residuals_by_model(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = (),
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Return ``y`` and ``residual`` for every row under each model of its group."""

    def get_residuals(x: np.ndarray, y: np.ndarray, group_models: list[Model]):
        return (
            (model, {"y": y, "residual": y - x @ model["beta"]})
            for model in group_models
        )

    return map_chunks(
        rows,
        models.select(*keys, *labels, "beta"),
        get_residuals,
        "y double, residual double",
        keys,
        labels,
    )


def snapped_residuals(x: np.ndarray, y: np.ndarray, model: Model) -> np.ndarray:
    """Return the model's residuals, with floating-point noise set to zero."""
    residuals = y - x @ model["beta"]
    return np.where(np.abs(residuals) < ZERO_RESIDUAL_TOLERANCE, 0.0, residuals)


def select_scan_columns(
    models: DataFrame, keys: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Select the model table columns required for a scan."""
    return models.select(*dict.fromkeys([*keys, *labels, "tau", "beta", "bandwidth"]))
