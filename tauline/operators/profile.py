"""Data profiling reports that guide modelling choices: missing values, distributions and table size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tauline.functions import sql
from tauline.functions.text import format_bytes
from tauline.operators.reshape import column_name, stack
from tauline.operators.sampling import (
    DEFAULT_SEED,
    sampled_copies_sql,
    row_hash_sql,
    mark_frequent,
)
from tauline.operators.statistics import stack_levels, get_column_statistics
from tauline.plans.joins import lookup_join
from tauline.plans.materialize import checkpoint
from tauline.plans.quantiles import discrete_quantiles

# Population skewness and kurtosis of ``value``. This is Pearson (non-excess) kurtosis, 3 for a normal distribution.
_SHAPE_AGGREGATES = (
    "IF(min(value) < max(value), skewness(value), NULL) AS skewness",
    "IF(min(value) < max(value), kurtosis(value) + 3, NULL) AS kurtosis",
)


def missing_value_attrition(
    df: DataFrame, columns: Sequence[str], positive_columns: Sequence[str] = ()
) -> DataFrame:
    """Count missing or invalid values per column. ``n_only`` counts rows where it is the only invalid listed column."""
    flags = [
        f"NOT {sql.is_usable(df.schema[c], c in positive_columns)} AS bad_{n}"
        for n, c in enumerate(columns)
    ]
    slots = range(len(columns))
    flagged = df.selectExpr(*flags).selectExpr(
        "*", " + ".join(f"int(bad_{n})" for n in slots) + " AS n_bad"
    )
    rows = [
        [sql.text(columns[n]), f"count_if(bad_{n})", f"count_if(bad_{n} AND n_bad = 1)"]
        for n in slots
    ]
    return flagged.selectExpr(
        sql.explode_rows(rows, "column_name, n_unusable, n_only"),
        "count(*) AS n_rows",
        "count_if(n_bad = 0) AS n_complete",
    )


def skewness_kurtosis(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute skewness and kurtosis of each column's finite values on the ``raw`` and ``log`` (positive only) scales."""
    finite_exprs = [sql.finite_or_null(column) for column in columns]
    grouped = stack(
        df,
        {"value": finite_exprs + [f"ln({value})" for value in finite_exprs]},
        padded=True,
    ).groupBy("slot")
    return grouped.agg(
        F.count("value").alias("n_values"), *map(F.expr, _SHAPE_AGGREGATES)
    ).select(
        column_name([*columns, *columns]),
        F.expr(f"IF(slot < {len(columns)}, 'raw', 'log') AS scale"),
        "n_values",
        "skewness",
        "kurtosis",
    )


def histograms(df: DataFrame, n_bins: Mapping[str, int | None]) -> DataFrame:
    """Compute an equal-width histogram per column, including empty bins, with skewness and kurtosis on every row.

    Bins are right-closed, and the first also includes the minimum. A bin count of None uses Sturges'
    rule. All columns are processed in two scans.
    """
    columns = list(n_bins)
    values = stack(
        df, {"value": [sql.finite_or_null(column) for column in columns]}
    ).filter("value IS NOT NULL")
    agg_exprs = [
        "count(*) AS n",
        "min(value) AS lo",
        "max(value) - min(value) AS span",
        *_SHAPE_AGGREGATES,
    ]
    stats_by_slot = {
        row.slot: row.asDict()
        for row in values.groupBy("slot").agg(*map(F.expr, agg_exprs)).collect()
    }
    for slot, stats in stats_by_slot.items():
        stats["k"] = n_bins[columns[slot]] or (stats["n"] - 1).bit_length() + 1

    def build_stat_lookup(stat: str) -> str:
        return f"array({', '.join(sql.double_literal(stats_by_slot.get(slot, {}).get(stat)) for slot in range(len(columns)))})[slot]"

    k = build_stat_lookup("k")
    lo = build_stat_lookup("lo")
    span = build_stat_lookup("span")
    bin_no = F.expr(
        f"int(least(greatest(ceil(try_divide({k} * (value - {lo}), {span})), 1), {k})) AS bin_no"
    )
    slots = df.sparkSession.range(0, len(columns), 1, 1).toDF("slot")
    all_bins = slots.selectExpr("slot", f"explode(sequence(1, int({k})))", "0L")
    counts = (
        values.groupBy("slot", bin_no).count().union(all_bins).groupBy("slot", "bin_no")
    )
    return counts.agg(F.sum("count").alias("n_rows")).select(
        column_name(columns),
        "bin_no",
        F.expr(f"{lo} + (bin_no - 1) * {span} / {k} AS lower_edge"),
        F.expr(f"{lo} + bin_no * {span} / {k} AS upper_edge"),
        "n_rows",
        *(
            F.expr(f"{build_stat_lookup(stat)} AS {stat}")
            for stat in ("skewness", "kurtosis")
        ),
    )


def table_footprint(
    df: DataFrame,
    percents: Sequence[int],
    seed: int = DEFAULT_SEED,
    row_key: Column | None = None,
) -> DataFrame:
    """Return the row count and logical size in bytes of nested, deterministic samples of the table.

    With a unique ``row_key`` this is a single aggregation. Without one, duplicate rows are included or excluded together,
    unless they are frequent enough to skew a sample; those rows are identified first and sampled proportionally.
    """
    row_hash = (
        F.expr(row_hash_sql(df.columns, seed))
        if row_key is None
        else F.xxhash64(F.lit(seed), row_key)
    )
    row_sizes = df.select(
        row_hash.alias("_hash"),
        F.expr(f"{sql.row_bytes(df.schema)} AS size"),
        F.lit(1).alias("count"),
    )
    if row_key is None:
        min_count = max(math.isqrt(df.count()) // 4, 2)
        candidates = (
            mark_frequent(row_sizes, str(min_count))
            .filter("_frequent")
            .groupBy("_hash", "size")
            .count()
        )
        heavy_hitters = checkpoint(candidates.filter(F.col("count") >= min_count))
        row_sizes = lookup_join(
            row_sizes, heavy_hitters.select("_hash"), ["_hash"], "anti", computed=True
        ).union(heavy_hitters)
    sample_counts = {
        percent: sampled_copies_sql("count", "_hash", f"{percent} / 100")
        for percent in percents
    }
    rows = [
        [str(percent), f"zeroifnull(sum({n}))", f"zeroifnull(sum({n} * size))"]
        for percent, n in sample_counts.items()
    ]
    totals = row_sizes.selectExpr(sql.explode_rows(rows, "sample_pct, n_rows, n_bytes"))
    return totals.withColumn("size_text", format_bytes(F.col("n_bytes")))


def statistics_drift(
    df: DataFrame, saved_stats: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each column's drift from its saved statistics, in units of the saved standard deviation."""

    def build_drift_exprs(baseline: Row) -> list[str]:
        value = sql.name(baseline.column_name)
        std_dev = sql.double_literal(baseline.std_dev)
        return [
            sql.text(baseline.column_name),
            f"{baseline.row_count}L",
            "count(*)",
            f"try_divide(avg({value}) - {sql.double_literal(baseline.mean)}, {std_dev})",
            f"try_divide(stddev_samp({value}), {std_dev})",
            f"count_if({value} < {sql.double_literal(baseline.min_value)} OR {value} > {sql.double_literal(baseline.max_value)})",
        ]

    output_columns = (
        "column_name, saved_count, current_count, mean_shift, spread_ratio, n_outside"
    )
    return df.selectExpr(
        sql.explode_rows(
            map(build_drift_exprs, get_column_statistics(saved_stats, columns)),
            output_columns,
        )
    )


def quantiles_by_level(
    df: DataFrame, value_column: str, categories: Sequence[str], taus: Sequence[float]
) -> DataFrame:
    """Return ``n_rows`` and the exact, non-interpolated ``quantiles`` of ``value_column`` per category and level."""
    quantiles = discrete_quantiles(
        stack_levels(df, categories, [value_column]),
        value_column,
        taus,
        ["slot", "level_name"],
    )
    return quantiles.select(
        column_name(categories), "level_name", "n_rows", "quantiles"
    )


def approx_level_cardinality(
    df: DataFrame, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Return each column's non-null count (``n_values``) and HyperLogLog distinct count estimate (``n_levels``).

    Values are hashed first because the sketch would skip the empty string.
    """
    rows = []
    for column in columns:
        level = sql.level_to_string(df.schema[column])
        sketch = (
            f"hll_sketch_agg(IF({level} IS NULL, NULL, xxhash64({level})), {precision})"
        )
        rows.append(
            [
                sql.text(column),
                f"count({level})",
                f"least(hll_sketch_estimate({sketch}), count({level}))",
            ]
        )
    return df.selectExpr(sql.explode_rows(rows, "column_name, n_values, n_levels"))


def approx_frequent_levels(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return all levels with at least ``min_share`` of the rows, and none with less than half that share.

    Each task keeps one fixed-size frequent-items sketch per column, so the long tail is never shuffled.
    The error in ``n_rows`` is less than ``min_share / 5`` of the total row count.
    """
    sketch_args = f"{int(2 / min_share)}, {int(20 / min_share)}"
    sketches = ", ".join(
        f"approx_top_k({sql.level_to_string(df.schema[column])}, {sketch_args})"
        for column in columns
    )
    top_levels = df.selectExpr(
        "count(*) AS total", f"posexplode(array({sketches})) AS (slot, top)"
    )
    candidates = top_levels.selectExpr(
        "slot", "total", "inline(top) AS (level_name, n_rows)"
    )
    frequent_levels = candidates.filter(
        f"level_name IS NOT NULL AND n_rows >= {sql.double_literal(0.75 * min_share)} * total"
    )
    return frequent_levels.select(column_name(columns), "level_name", "n_rows")
