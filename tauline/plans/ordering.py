"""Row numbers and running totals over groups too large for one task.

A window function sorts each group in a single task. These functions range-partition the groups into buckets,
compute results within each bucket, and then add an offset from the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tauline.plans.joins import join_null_safe, lookup_join
from tauline.plans.materialize import staged

# Maximum number of rows that a single task should sort for a window.
WINDOW_ROWS = 1_000_000

PIECE = "_piece"


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group and the group size ``n_rows``.

    ``order_by`` must order each group's rows without ties. Pass a known upper bound on the group size
    as ``largest_group`` to use a plain window where that is safe.
    """
    if _fits_single_window(largest_group):
        ordered = Window.partitionBy(*keys).orderBy(*order_by)
        group = Window.partitionBy(*keys)
        return df.withColumns(
            {
                "row_no": F.row_number().over(ordered).cast("long"),
                "n_rows": F.count("*").over(group),
            }
        )
    bucketed = _assign_range_buckets(df, keys, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = staged(bucketed.withColumn("_position", F.monotonically_increasing_id()))
    bucket_sizes = indexed.groupBy(*keys, PIECE).agg(
        F.count("*").alias("_size"), F.max("_position").alias("_last")
    )
    offsets = bucket_sizes.select(
        *keys,
        PIECE,
        (F.sum("_size").over(_cumulative_window(keys, [PIECE])) - F.col("_last")).alias(
            "_offset"
        ),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("n_rows"),
    )
    numbered = lookup_join(indexed, offsets, [*keys, PIECE]).withColumn(
        "row_no", F.col("_position") + F.col("_offset")
    )
    return numbered.drop(PIECE, "_position", "_offset")


def running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum of each named measure, including the current row."""
    if _fits_single_window(largest_group):
        return df.withColumns(
            {
                name: F.sum(col).over(_cumulative_window(keys, order_by))
                for name, col in measures.items()
            }
        )
    return running_totals_by_bucket(
        staged(_assign_range_buckets(df, keys, order_by)),
        measures,
        order_by,
        keys,
        F.col(PIECE),
    )


def running_totals_by_bucket(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[Column | str],
    keys: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Like :func:`running_totals`, given size-bounded buckets whose ``bucket`` ID is non-decreasing in ``order_by``."""
    df = df.withColumn(PIECE, bucket)
    subtotals = df.groupBy(*keys, PIECE).agg(
        *(F.sum(col).alias(name) for name, col in measures.items())
    )
    offsets = [
        (F.sum(name).over(_cumulative_window(keys, [PIECE])) - F.col(name)).alias(
            f"_before_{name}"
        )
        for name in measures
    ]
    local_totals = df.withColumns(
        {
            name: F.sum(col).over(_cumulative_window([*keys, PIECE], order_by))
            for name, col in measures.items()
        }
    )
    joined = join_null_safe(
        local_totals, subtotals.select(*keys, PIECE, *offsets), [*keys, PIECE]
    )
    totals = joined.withColumns(
        {name: F.col(name) + F.col(f"_before_{name}") for name in measures}
    )
    return totals.drop(PIECE, *(f"_before_{name}" for name in measures))


def top_k_per_group(
    df: DataFrame, k: int, order_by: Sequence[Column | str], keys: Sequence[str]
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark pushes a small literal limit on a row number down below the shuffle, so a skewed group shuffles
    only ``k`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def _fits_single_window(largest_group: int | None) -> bool:
    return largest_group is not None and largest_group <= WINDOW_ROWS


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _assign_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign balanced range buckets. Spark resamples the bounds per job, so callers must materialize the result."""
    return df.repartitionByRange(*keys, *order_by).withColumn(
        PIECE, F.spark_partition_id()
    )
