"""Helpers to stack, union, pivot and unpivot DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.functions import sql


def stack(
    df: DataFrame,
    column_exprs: Mapping[str, Sequence[str]],
    id_columns: Sequence[str] = (),
    padded: bool = False,
) -> DataFrame:
    """Unpivot to one row per input row and ``slot``. ``column_exprs`` lists each output column's SQL by slot.

    Grouping the result by slot summarizes any number of columns with one small aggregate. ``padded`` adds a
    row of nulls to every slot, so that all slots appear even when the input is empty.
    """
    arrays = df.selectExpr(
        *sql.names(id_columns),
        *(
            f"{sql.array(exprs, 'void')} AS {name}"
            for name, exprs in column_exprs.items()
        ),
    )
    first, *others = column_exprs
    if padded:
        nulls = [
            f"array_repeat(NULL, {len(column_exprs[first])}) AS {name}"
            for name in column_exprs
        ]
        arrays = arrays.unionByName(
            df.sparkSession.range(0, 1, 1, 1).selectExpr(*nulls),
            allowMissingColumns=True,
        )
    exploded = arrays.selectExpr(
        *sql.names(id_columns), *others, f"posexplode_outer({first}) AS (slot, {first})"
    )
    return exploded.withColumns({name: F.expr(f"get({name}, slot)") for name in others})


def column_name(columns: Sequence[str]) -> Column:
    """Map a ``slot`` index to its column name. Applying this after aggregation keeps the grouping keys small."""
    return F.expr(f"{sql.array(map(sql.text, columns), 'string')}[slot] AS column_name")


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union all tables, keeping duplicates, and record each table's key in ``label_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()),
    )


def unpivot_methods(
    df: DataFrame,
    keys: Sequence[str],
    methods: Mapping[str, str],
    label_col: str = "method",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and method. ``methods`` maps each method to its source column."""
    renamed = df.select(
        *keys, *(F.col(column).alias(method) for method, column in methods.items())
    )
    return renamed.unpivot(list(keys), list(methods), label_col, value_col)


def pivot_methods(
    df: DataFrame,
    keys: Sequence[str],
    methods: Sequence[str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Pivot to one column per method, null where a method has no row. The inverse of :func:`unpivot_methods`."""
    columns = [
        F.max(F.when(F.col(label_col) == method, F.col(value_col))).alias(method)
        for method in methods
    ]
    return df.groupBy(*keys).agg(*columns)
