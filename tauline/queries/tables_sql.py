"""Shared SQL fragments and helpers for the DuckDB queries."""

from __future__ import annotations

from collections.abc import Iterable

from tauline.listings import CATEGORICAL_FEATURES, DOUBLE_COLUMNS, NUMERIC_FEATURES


def format_columns(template: str, columns: Iterable, separator: str = ", ") -> str:
    """Substitute each column for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(column) for column in columns)


def usable(column: str) -> str:
    if column == "price":
        return "coalesce(isfinite(price) AND price > 0, false)"
    return (
        f"coalesce(isfinite({column}), false)"
        if column in DOUBLE_COLUMNS
        else f"({column} IS NOT NULL)"
    )


def level(column: str) -> str:
    return (
        f"CASE WHEN isfinite({column}) THEN CAST({column} AS VARCHAR) END"
        if column in DOUBLE_COLUMNS
        else column
    )


def unpivot_levels(
    source: str, columns: Iterable[str] = CATEGORICAL_FEATURES, keep: str = ""
) -> str:
    """Build SQL that unpivots ``columns`` of ``source`` into ``column_no``, ``column_name`` and ``level_name``."""
    return " UNION ALL ".join(
        f"SELECT {keep} {index} AS column_no, '{column}' AS column_name, {level(column)} AS level_name FROM {source}"
        for index, column in enumerate(columns)
    )


def unpivot_values(source: str, columns: Iterable[str], keep: str = "") -> str:
    """Build SQL that unpivots numeric ``columns`` of ``source`` into ``column_name`` and the value ``v``."""
    return format_columns(
        f"SELECT {keep} '{{0}}' AS column_name, {{0}} AS v FROM {source}",
        columns,
        " UNION ALL ",
    )


IS_SCORABLE = " AND ".join(map(usable, NUMERIC_FEATURES + CATEGORICAL_FEATURES))
IS_COMPLETE = f"{IS_SCORABLE} AND {usable('price')}"
COMPLETE_CTE = f"complete AS MATERIALIZED (SELECT * FROM listings WHERE {IS_COMPLETE})"
DEDUPLICATED_FEED = "(SELECT DISTINCT ON (feed_id) * FROM listing_feed)"
LATEST_MODELS = """
    (SELECT * FROM saved_models QUALIFY row_number() OVER (PARTITION BY tau ORDER BY saved_at DESC, model_id DESC) = 1)
"""
CHECK_LOSS = "e * (tau - CAST(e < 0 AS DOUBLE))"


def scoring_ctes(source: str = "listings", models: str = LATEST_MODELS) -> str:
    """Build CTEs that score ``source`` with the saved models.

    ``observed`` adds row numbers, ``term_values`` holds the value ``x`` per scorable row and model term,
    ``fits`` holds the ``fitted`` value per row and model, and ``residuals`` holds complete rows with residual ``e``.
    """
    return f"""
    observed AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {source}),
    scorable AS MATERIALIZED (SELECT * FROM observed WHERE {IS_SCORABLE}),
    terms AS (
        SELECT model_id, tau, bandwidth, generate_subscripts(terms, 1) AS term_no, unnest(terms, recursive := true)
        FROM {models}
    ),
    cells AS (
        SELECT row_no, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS lumped, 1e0 AS z FROM scorable
        UNION ALL
        SELECT row_no, column_name, NULL, (v - mean) / std_dev
        FROM ({unpivot_values("scorable", NUMERIC_FEATURES, "row_no,")}) JOIN saved_stats USING (column_name)
        UNION ALL
        SELECT row_no, column_name, CASE WHEN level_index IS NULL THEN '000_OTHERS' ELSE level_name END, NULL
        FROM ({unpivot_levels("scorable", keep="row_no,")}) LEFT JOIN saved_levels USING (column_name, level_name)
    ),
    term_values AS (
        SELECT row_no, terms.*, coalesce(z, CAST(lumped = level_name AS DOUBLE)) AS x
        FROM cells JOIN terms ON cells.column_name IS NOT DISTINCT FROM terms.column_name
    ),
    fits AS (SELECT row_no, model_id, tau, bandwidth, fsum(x * beta) AS fitted FROM term_values GROUP BY ALL),
    residuals AS (
        SELECT *, ln(CASE WHEN price > 0 THEN price END) AS y, y - fitted AS e
        FROM fits JOIN scorable USING (row_no) WHERE {usable("price")}
    )
    """
