"""Exact quantile regression for any number of groups of any size.

Group sizes are computed first. Small groups are shuffled once and solved in batches. Large groups stay in their
existing partitions and are fitted by ``screening``, so no task has to hold an entire large group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tauline.functions import sql
from tauline.operators.interior_point import Solution, check_loss, minimise_check_loss
from tauline.operators.screening import initialize_searches, fit_by_screening
from tauline.plans.chunks import rows_as_bytes
from tauline.plans.joins import lookup_join
from tauline.plans.materialize import scratch_tables
from tauline.plans.sizes import GroupSizes

SPREAD_TYPE = "struct<std_dev double, iqr double, response_std_dev double>"
PROBLEM_SCHEMA = "tau double, variant int, omitted array<int>"
FIT_SCHEMA = f"tau double, variant int, n_rows bigint, beta array<double>, loss double, rank int, spread {SPREAD_TYPE}"

# Small groups are padded by up to this factor, so that groups of similar size can be solved in one batch.
PADDING_FACTOR = 1.1
# Array elements per batch; larger batches no longer fit in the CPU cache.
MAX_BATCH_CELLS = 100_000


@dataclass(frozen=True)
class TaskLimits:
    """Per-task workload limits. They affect the execution strategy of a fit but not its loss."""

    whole_group_rows: int = 50_000
    whole_group_cells: int = 4_000_000
    sample_cells: int = 8_000_000
    max_scans: int = 40

    def most_rows(self, n_terms: int) -> int:
        """Return the maximum size of a group with ``n_terms`` terms that can be solved in a single task."""
        return min(self.whole_group_rows, self.whole_group_cells // (n_terms + 1))


# Limits for whole-table fits, which scan the existing partitions regardless of table size.
IN_PLACE_LIMITS = TaskLimits(whole_group_rows=0)


def count_terms(df: DataFrame) -> int:
    """Return the length of ``features`` from the design matrix metadata, falling back to reading the first row."""
    if term_names := df.schema["features"].metadata.get("terms"):
        return len(term_names)
    return (df.select(F.size("features")).first() or [1])[0]


def validate_taus(taus: Sequence[float]) -> list[float]:
    """The distinct quantile levels, each of which must lie strictly between 0 and 1."""
    if not len(taus) or not all(0 < tau < 1 for tau in taus):
        raise ValueError(
            f"quantile levels must lie strictly between 0 and 1, not {list(taus)}"
        )
    return list(dict.fromkeys(map(float, taus)))


def fit_exact(
    df: DataFrame,
    taus: Sequence[float],
    keys: Sequence[str] = (),
    sizes: GroupSizes | None = None,
    limits: TaskLimits = TaskLimits(),
    variants: Sequence[Sequence[int]] = ((),),
) -> DataFrame:
    """Minimise the check loss of ``y`` on ``features`` over all rows of each group, at each level in ``taus``.

    The result has the ``keys``, ``tau``, ``n_rows``, the coefficients ``beta``, their mean ``loss``, and the
    ``rank`` of the features. Linearly dependent terms are allowed; ``beta`` is then one of several optima. Groups
    solved in a single task also report the residual ``spread``, since the residuals are already in memory. Pass
    precomputed group ``sizes`` to avoid a scan.

    Each entry in ``variants`` lists the indices of terms to omit. All variants share the same scans, and the
    ``variant`` column holds their zero-based index.
    """
    problems = [
        {"tau": tau, "variant": variant, "omitted": list(omitted)}
        for tau, (variant, omitted) in product(validate_taus(taus), enumerate(variants))
    ]
    df = df.select(*keys, "y", "features")
    sizes = sizes or GroupSizes.count(df, keys)
    n_terms = count_terms(df)
    max_rows = limits.most_rows(n_terms)
    if sizes.largest <= max_rows:
        return _fit_small_groups(df, problems, keys)

    large_groups_df = sizes.at_least(max_rows + 1).table.select(*keys, "n_rows")
    problems_df = large_groups_df.selectExpr(
        "*", f"inline({sql.records(problems, PROBLEM_SCHEMA)})"
    )

    def fit_large_groups(large_rows_df: DataFrame) -> DataFrame:
        fits_df = fit_by_screening(
            large_rows_df,
            initialize_searches(problems_df, n_terms, limits.sample_cells),
            keys,
            limits.max_scans,
        )
        return fits_df.withColumn("spread", F.lit(None).cast(SPREAD_TYPE))

    if sizes.smallest > max_rows:
        return fit_large_groups(df)
    with scratch_tables(df.sparkSession) as stage:
        fits_df = fit_large_groups(
            stage(lookup_join(df, large_groups_df, keys, "semi", computed=True))
        )
    return fits_df.unionByName(
        _fit_small_groups(
            lookup_join(df, large_groups_df, keys, "anti", computed=True),
            problems,
            keys,
        )
    )


def _fit_small_groups(
    df: DataFrame, problems: Sequence[dict], keys: Sequence[str]
) -> DataFrame:
    """Fit groups known to be small enough for one task. Without grouping keys, each problem runs in its own task."""
    schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(FIT_SCHEMA).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_rows, task_problems = batch["n_rows"].to_numpy(), (
                problems if keys else [problems[batch["task"][0].as_py()]]
            )
            for group_indices, padded in _iter_padded_batches(batch["cells"], n_rows):
                key_columns = {key: batch[key].take(group_indices) for key in keys}
                x = padded[:, :, 1:]
                y = padded[:, :, 0]
                for variant, omitted in {
                    problem["variant"]: problem["omitted"] for problem in task_problems
                }.items():
                    taus = [
                        problem["tau"]
                        for problem in task_problems
                        if problem["variant"] == variant
                    ]
                    id_columns = key_columns | {"variant": [variant] * len(y)}
                    for tau, fit in zip(
                        taus,
                        minimise_check_loss(
                            x * ~np.isin(range(x.shape[2]), omitted), y, taus
                        ),
                    ):
                        yield pa.record_batch(
                            id_columns
                            | _build_fit_columns(fit, tau, y, n_rows[group_indices]),
                            arrow_schema,
                        )

    cells = F.flatten(F.collect_list(F.concat(F.array("y"), "features"))).alias("cells")
    groups_df = (
        (df.repartition(*keys) if keys else df)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), cells)
    )
    if not keys:
        groups_df = groups_df.withColumn(
            "task", F.explode(F.lit(list(range(len(problems)))))
        )
        groups_df = (
            groups_df.repartitionById(len(problems), "task")
            if len(problems) > 1
            else groups_df
        )
    return groups_df.where("n_rows > 0").mapInArrow(fit_batches, schema)


def _iter_padded_batches(
    cells: pa.ListArray, n_rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar-sized groups padded to equal length. Rows are sorted so shuffle order has no effect."""
    padded_sizes = np.ceil(
        PADDING_FACTOR ** (np.floor(np.log(n_rows) / math.log(PADDING_FACTOR)) + 1)
    ).astype(int)
    n_columns = len(cells[0]) // n_rows[0]
    for padded_size in np.unique(padded_sizes):
        bucket = np.flatnonzero(padded_sizes == padded_size)
        for group_indices in np.array_split(
            bucket,
            min(
                len(bucket),
                math.ceil(len(bucket) * padded_size * n_columns / MAX_BATCH_CELLS),
            ),
        ):
            padded = np.zeros((len(group_indices), padded_size, n_columns))
            for padded_group, group_index in zip(padded, group_indices):
                group = cells[group_index].values.to_numpy().reshape(-1, n_columns)
                padded_group[: len(group)] = group[np.argsort(rows_as_bytes(group))]
            yield group_indices, padded


def _build_fit_columns(
    fit: Solution, tau: float, y: np.ndarray, n_rows: np.ndarray
) -> dict[str, Sequence]:
    valid_mask = np.arange(y.shape[1]) < n_rows[:, None]
    sorted_residuals = np.sort(np.where(valid_mask, fit.residuals, np.inf))
    quartile_positions = (n_rows[:, None] - 1) * [0.25, 0.75]
    lower, upper = (
        np.take_along_axis(
            sorted_residuals, round_fn(quartile_positions).astype(int), axis=1
        )
        for round_fn in (np.floor, np.ceil)
    )
    std_dev = np.sqrt(
        np.var(fit.residuals, axis=1, where=valid_mask)
        * n_rows
        / np.maximum(n_rows - 1, 1)
    )
    iqr = np.ptp(lower + quartile_positions % 1 * (upper - lower), axis=1)
    return {
        "tau": np.full(len(y), tau),
        "n_rows": n_rows,
        "beta": list(fit.beta),
        "loss": check_loss(fit.residuals, tau).sum(axis=1) / n_rows,
        "rank": fit.rank,
        "spread": list(zip(std_dev, iqr, np.std(y, axis=1, where=valid_mask))),
    }
