"""Select which levels of a categorical column are encoded as separate terms.

All functions take the output of ``statistics.level_counts``. Cardinality may grow with the table, so
levels stay in DataFrames and are ranked without moving a whole column into a single partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tauline.functions import sql
from tauline.plans.ordering import top_k_per_group, number_rows, running_totals

# Catch-all level for rare and missing values.
OTHERS = "000_OTHERS"
# A level with at least this share of the rows is always kept.
ALWAYS_KEEP_MIN_SHARE = 0.1


def cumulative_share(counts: DataFrame) -> DataFrame:
    """Return each level's rank (``place``) by descending frequency, with its ``share`` and ``running_share`` of rows."""
    ranked, _ = _rank(counts)
    shares = ["n_rows / total AS share", "running_rows / total AS running_share"]
    return ranked.selectExpr("column_name", "place", "level_name", "n_rows", *shares)


def top_k_levels(counts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null levels of each column, with their share of all rows."""
    counts, _ = _with_totals(counts)
    top_levels = top_k_per_group(
        counts.filter("level_name IS NOT NULL"),
        k,
        _frequency_order("n_rows"),
        ["column_name"],
    )
    return top_levels.selectExpr(
        "column_name", "place", "level_name", "n_rows", "n_rows / total AS share"
    )


def flag_kept_levels(counts: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return one row per level and ``keep_top`` threshold, with the level's rank (``place``) and a ``kept`` flag."""
    ranked, _ = _rank(counts)
    threshold_rows = [
        [sql.double_literal(share), _is_kept_sql(sql.decimal_literal(share))]
        for share in thresholds
    ]
    return ranked.selectExpr(
        "column_name",
        "level_name",
        "place",
        "n_rows",
        sql.explode_rows(threshold_rows, "keep_top, kept"),
    )


def select_top_levels(counts: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return the kept levels, dropped level count and lumped row count for each column and ``keep_top`` threshold.

    Kept levels are collected into one array. If it could be very large, use the long-format :func:`flag_kept_levels`.
    """
    return (
        flag_kept_levels(counts, thresholds)
        .groupBy("column_name", "keep_top")
        .agg(
            F.expr(
                "sort_array(collect_list(IF(kept, struct(place, level_name), NULL))).level_name AS kept_levels"
            ),
            F.expr("count_if(NOT kept AND level_name IS NOT NULL) AS n_dropped"),
            F.expr("sum(IF(kept, 0, n_rows)) AS lumped_rows"),
        )
    )


def build_level_dictionary(
    counts: DataFrame,
    keep_top: float | Mapping[str, float],
    drop_last: bool = True,
    others_label: str = OTHERS,
) -> DataFrame:
    """Build a lookup table of every level with its ``row_count``, ``status``, ``level_index`` and ``term``.

    A level is ``kept`` if its inclusive cumulative share is at most ``keep_top``, or if it covers at least 10%
    of the rows. Other levels and null are ``dropped`` and merged into one ``lumped`` level named ``others_label``.
    Kept and lumped levels are indexed from 0 by descending count. With ``drop_last``, the highest index is the
    baseline and has no term.
    """
    ranked, max_cardinality = _rank(counts)
    flagged = ranked.selectExpr(
        "column_name",
        "level_name",
        "n_rows",
        f"{_is_kept_sql(_threshold_sql(keep_top))} AS kept",
    )
    label_sql = sql.text(others_label)
    encoded = flagged.groupBy(
        "column_name", F.expr(f"IF(kept, level_name, {label_sql}) AS level_name")
    ).agg(
        F.sum("n_rows").alias("row_count"),
        F.expr("IF(bool_and(kept), 'kept', 'lumped') AS status"),
    )
    has_term = "row_no < n_rows" if drop_last else "true"
    indexed = number_rows(
        encoded, _frequency_order("row_count"), ["column_name"], max_cardinality
    ).selectExpr(
        *encoded.columns,
        "int(row_no - 1) AS level_index",
        f"IF({has_term}, concat(column_name, '_', level_name), NULL) AS term",
    )
    dropped = flagged.filter(
        f"NOT kept AND level_name IS DISTINCT FROM {label_sql}"
    ).selectExpr(
        "column_name", "level_name", "n_rows AS row_count", "'dropped' AS status"
    )
    return indexed.unionByName(dropped, allowMissingColumns=True)


def find_dropped_levels(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the levels in ``counts`` that have no index in ``dictionary``, including null."""
    return counts.join(
        dictionary.filter("level_index IS NOT NULL"),
        ["column_name", "level_name"],
        "anti",
    )


def level_drift(
    counts: DataFrame, dictionary: DataFrame, others_label: str = OTHERS
) -> DataFrame:
    """Compare each encoded level's share in new data with its share when ``dictionary`` was built.

    ``n_unseen`` counts the rows whose raw value does not appear in the dictionary.
    """
    current = counts.join(dictionary, ["column_name", "level_name"], "left").selectExpr(
        "column_name",
        f"IF(level_index IS NULL, {sql.text(others_label)}, level_name) AS level_name",
        "n_rows",
        "IF(row_count IS NULL, n_rows, 0) AS n_unseen",
        "0L AS n_saved",
    )
    saved = dictionary.filter("level_index IS NOT NULL").selectExpr(
        "column_name", "level_name", "0L", "0L", "row_count"
    )
    sums = [F.sum(column).alias(column) for column in ("n_rows", "n_unseen", "n_saved")]
    encoded = current.union(saved).groupBy("column_name", "level_name").agg(*sums)
    column_window = Window.partitionBy("column_name")
    return encoded.select(
        "column_name",
        "level_name",
        "n_rows",
        F.try_divide("n_rows", F.sum("n_rows").over(column_window)).alias("share"),
        F.zeroifnull(
            F.try_divide("n_saved", F.sum("n_saved").over(column_window))
        ).alias("saved_share"),
        "n_unseen",
    )


def _frequency_order(count_column: str) -> list[Column]:
    return [F.desc(count_column), F.asc_nulls_last("level_name")]


def _with_totals(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return the counts with each column's ``total`` added, and the maximum cardinality of any column."""
    column_stats = (
        counts.groupBy("column_name").agg(F.sum("n_rows"), F.count("*")).collect()
    )
    map_entries = ", ".join(
        f"{sql.text(column)}, {total}L" for column, total, _ in column_stats
    )
    total = F.expr(
        f"map({map_entries})[column_name]" if column_stats else "bigint(NULL)"
    )
    return counts.withColumn("total", total), max(
        (n_levels for _, _, n_levels in column_stats), default=0
    )


def _rank(counts: DataFrame) -> tuple[DataFrame, int]:
    counts, max_cardinality = _with_totals(counts)
    increments = {"place": F.lit(1), "running_rows": F.col("n_rows")}
    return (
        running_totals(
            counts,
            increments,
            _frequency_order("n_rows"),
            ["column_name"],
            max_cardinality,
        ),
        max_cardinality,
    )


def _threshold_sql(keep_top: float | Mapping[str, float]) -> str:
    if not isinstance(keep_top, Mapping):
        return sql.decimal_literal(keep_top)
    cases = " ".join(
        f"WHEN {sql.text(column)} THEN {sql.decimal_literal(share)}"
        for column, share in keep_top.items()
    )
    return f"CASE column_name {cases} ELSE raise_error(concat('keep_top lacks the column ', column_name)) END"


def _is_kept_sql(threshold: str) -> str:
    is_frequent = f"n_rows >= {sql.decimal_literal(ALWAYS_KEEP_MIN_SHARE)} * total"
    return f"(level_name IS NOT NULL AND (running_rows <= {threshold} * total OR {is_frequent}))"
