"""Column statistics and level counts, for any number of columns in one scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tauline.functions import sql
from tauline.operators.prepare import Scale
from tauline.operators.reshape import column_name, stack
from tauline.plans.joins import lookup_join
from tauline.plans.materialize import checkpoint, run_concurrently, materialize_models

STATISTICS_SCHEMA = "column_name string, row_count bigint, mean double, std_dev double, min_value double, max_value double"


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column's finite values.

    Also supports streaming DataFrames, where a column's row appears once any input has arrived.
    """
    values = stack(
        df,
        {"value": [sql.finite_or_null(column) for column in columns]},
        padded=not df.isStreaming,
    )
    summary = values.groupBy("slot").agg(
        *map(F.expr, ["count(value) AS row_count", *_summary_aggregates("value")])
    )
    return summary.select(column_name(columns), "*").drop("slot")


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Eagerly compute ``n_rows`` per ``column_name`` and observed ``level_name``. Null counts as a level."""
    counts = (
        stack_levels(df, columns)
        .groupBy("slot", "level_name")
        .agg(F.count("*").alias("n_rows"))
    )
    return checkpoint(counts.select(column_name(columns), "level_name", "n_rows"))


def profile_columns(
    df: DataFrame, measures: Sequence[str], categories: Sequence[str]
) -> list[DataFrame]:
    """Compute the results of :func:`describe_columns` and :func:`level_counts` eagerly and concurrently.

    The measures use a single wide aggregate; only the categories are unpivoted.
    """
    values = df.selectExpr(
        *(f"{sql.finite_or_null(column)} AS v{n}" for n, column in enumerate(measures))
    )
    summary_structs = (
        _summary_struct_sql(column, f"v{n}") for n, column in enumerate(measures)
    )
    statistics = values.selectExpr(f"inline(array({', '.join(summary_structs)}))")
    category_df = df if categories else df.limit(0)
    return run_concurrently(
        df.sparkSession,
        lambda: materialize_models(statistics, []),
        lambda: level_counts(category_df, categories),
    )


def stack_levels(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into the string column ``level_name`` using ``reshape.stack``."""
    return stack(
        df,
        {"level_name": [sql.level_to_string(df.schema[column]) for column in columns]},
        id_columns,
    )


def get_column_statistics(statistics: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect the statistics rows for ``columns``. Raises ``ValueError`` if a column has duplicate rows."""
    rows = statistics.filter(F.col("column_name").isin(list(columns))).take(
        len(columns) + 1
    )
    if len({row.column_name for row in rows}) < len(rows):
        raise ValueError("the statistics describe a column more than once")
    return rows


def get_column_scales(
    statistics: Iterable[Row], columns: Sequence[str]
) -> dict[str, Scale]:
    """Return the scale of each column. Raises ``ValueError`` listing any columns missing from the statistics."""
    stats_by_column = {row.column_name: row for row in statistics}
    if missing := [column for column in columns if column not in stats_by_column]:
        raise ValueError(f"the statistics lack the columns {', '.join(missing)}")
    return {
        column: Scale(
            stats_by_column[column].mean or 0.0, stats_by_column[column].std_dev or None
        )
        for column in columns
    }


def standardize_by_group(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], scales: DataFrame
) -> DataFrame:
    """Standardize ``columns`` within each group using the precomputed :func:`group_scales`.

    A column is set to 0 in groups where it is constant or so large that its statistics overflow.
    """
    z_scores = (
        f"try_divide({sql.name(c)} - get(_means, {i}), get(_deviations, {i}))"
        for i, c in enumerate(columns)
    )
    scaled_exprs = {
        column: f"coalesce(nanvl({z}, 0D), 0D) AS {sql.name(column)}"
        for column, z in zip(columns, z_scores)
    }
    scale_lookup = scales.selectExpr(
        *sql.names(keys), "scales.mean AS _means", "scales.std_dev AS _deviations"
    )
    joined = lookup_join(df, scale_lookup, keys, computed=True)
    return joined.selectExpr(
        *(scaled_exprs.get(column, sql.name(column)) for column in df.columns)
    )


def group_scales(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and a ``scales`` array of per-column statistics for each group."""
    summary_structs = [
        _summary_struct_sql(column, sql.name(column)) for column in columns
    ]
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.expr(f"array({', '.join(summary_structs)}) AS scales"),
    )


def _summary_aggregates(value: str) -> list[str]:
    """Return SQL aggregates. ``std_dev`` is forced to 0 for constants, as merging partial sums can add rounding error."""
    return [
        f"avg({value}) AS mean",
        f"stddev_samp({value}) * int(min({value}) < max({value})) AS std_dev",
        f"double(min({value})) AS min_value",
        f"double(max({value})) AS max_value",
    ]


def _summary_struct_sql(column: str, value: str) -> str:
    return f"struct({sql.text(column)} AS column_name, count({value}) AS row_count, {', '.join(_summary_aggregates(value))})"
