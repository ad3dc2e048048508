"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all values of a group in one task. Here a histogram locates the narrow bucket
containing each target rank, and only the distinct values in those buckets are shuffled and sorted. The
input is read twice, or three times if a bucket needs refining, and is never fully shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tauline.functions import sql
from tauline.plans import ordering
from tauline.plans.joins import lookup_join
from tauline.plans.materialize import checkpoint

# Buckets per unit of ln(abs(value)). For any input, a coarse bucket contains at most 2^22 fine
# buckets, and a fine bucket at most 2^23 distinct doubles.
COARSE, FINE = 2**8, 2**30


def discrete_quantiles(
    df: DataFrame, value: str, levels: Sequence[float], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and a ``quantiles`` array of the values at ranks ``ceil(level * n_rows)``, per group."""
    ranks = [
        f"greatest(1, ceil({sql.decimal_literal(level)} * n_rows))" for level in levels
    ]
    return order_statistics(df, value, ranks, keys).withColumnRenamed(
        "values", "quantiles"
    )


def interpolated_quantiles(
    df: DataFrame, value: str, levels: Sequence[float], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and a ``quantiles`` array interpolated at ranks ``1 + (n_rows - 1) * level``, per group."""
    ranks = [f"(1 + (n_rows - 1) * {sql.double_literal(level)})" for level in levels]
    bounds = order_statistics(
        df,
        value,
        [f"{func}{rank}" for rank in ranks for func in ("floor", "ceil")],
        keys,
    )
    interpolated = [
        f"values[{2 * i}] + ({rank} - floor{rank}) * (values[{2 * i + 1}] - values[{2 * i}])"
        for i, rank in enumerate(ranks)
    ]
    return bounds.select(
        *keys, "n_rows", F.expr(sql.array(interpolated, "double")).alias("quantiles")
    )


def order_statistics(
    df: DataFrame, value: str, ranks: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and a ``values`` array of the values at the given ranks, per group.

    Ranks are 1-based SQL expressions over ``n_rows``. Null, NaN and infinite values are ignored,
    and groups with no finite values are omitted.
    """
    values = df.selectExpr(
        *sql.names(keys), f"double({sql.name(value)}) AS _value"
    ).filter(sql.is_finite("_value"))
    bucket = _log_bucket(COARSE)
    histogram = values.groupBy(*keys, bucket.alias("_bucket")).agg(_count())
    counts = _with_preceding_count(histogram, keys).withColumn(
        "n_rows", F.sum("_count").over(Window.partitionBy(*keys))
    )
    rank_array = sql.array((f"bigint({rank})" for rank in ranks), "bigint")
    rank_buckets = checkpoint(
        _select_rank_buckets(
            counts.selectExpr("*", f"posexplode({rank_array}) AS (_slot, _rank)")
        )
    )
    if not rank_buckets.filter(f"_count > {ordering.WINDOW_ROWS}").isEmpty():
        rank_buckets = checkpoint(
            _refine_buckets(values, rank_buckets, keys, bucket, _log_bucket(FINE))
        )
        bucket = _log_bucket(FINE)
    rank_values = _refine_buckets(values, rank_buckets, keys, bucket, F.col("_value"))
    value_array = F.expr(
        "sort_array(collect_list(struct(_slot, _bucket)))._bucket AS values"
    )
    return rank_values.groupBy(*keys, "n_rows").agg(value_array)


def _count() -> Column:
    return F.expr("count(*) AS _count")


def _log_bucket(resolution: int) -> Column:
    """Return a log-scale bucket ID, non-decreasing in the value. The log of any positive double exceeds -746."""
    return F.expr(
        f"IF(_value = 0, 0L, bigint(sign(_value)) * floor((ln(abs(_value)) + 746) * {resolution}))"
    )


def _refine_buckets(
    values: DataFrame,
    rank_buckets: DataFrame,
    keys: Sequence[str],
    outer: Column,
    inner: Column,
) -> DataFrame:
    """Count values per ``inner`` bucket within each rank's ``outer`` bucket, and keep the one containing the rank."""
    parents = rank_buckets.selectExpr(
        *sql.names(keys), "_bucket AS _outer", "n_rows", "_slot", "_rank"
    )
    matched = lookup_join(
        values.withColumn("_outer", outer), parents, [*keys, "_outer"], computed=True
    )
    group_cols = [*keys, "n_rows", "_slot", "_rank"]
    return _select_rank_buckets(
        _with_preceding_count(
            matched.groupBy(*group_cols, inner.alias("_bucket")).agg(_count()),
            group_cols,
        )
    )


def _with_preceding_count(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    cumulative_count = F.sum("_count").over(
        Window.partitionBy(*group_cols).orderBy("_bucket")
    )
    return counts.withColumn("_before", cumulative_count - F.col("_count"))


def _select_rank_buckets(buckets: DataFrame) -> DataFrame:
    """Keep the bucket containing each rank, and make the rank relative to the start of that bucket."""
    return buckets.withColumn("_rank", F.expr("_rank - _before")).filter(
        "_rank >= 1 AND _rank <= _count"
    )
