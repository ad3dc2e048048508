"""DuckDB SQL equivalents of the profiling queries."""

from __future__ import annotations

from tauline.listings import (
    DOUBLE_COLUMNS,
    NUMERIC_FEATURES,
    PRICE_MODEL,
    STRING_COLUMNS,
)
from tauline.queries.ingest_sql import WHITESPACE_TABLE_SCAN
from tauline.queries.tables_sql import (
    COMPLETE_CTE,
    format_columns,
    unpivot_levels,
    usable,
    unpivot_values,
)

_NUMERIC = PRICE_MODEL.numeric_columns
_SHAPE_AGGREGATES = """
    CASE WHEN min(v) < max(v) THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS skewness,
    CASE WHEN min(v) < max(v) THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 END AS kurtosis
"""


def statistics_query(source: str) -> str:
    aggregates = "count(*) AS row_count, avg({0}) AS mean, stddev_samp({0}) AS std_dev, min({0}) AS min_value, max({0})"
    return format_columns(
        f"SELECT '{{0}}' AS column_name, {aggregates} AS max_value FROM {source}",
        _NUMERIC,
        " UNION ALL ",
    )


def _histogram_bins(n_bins: str) -> str:
    """Build CTEs that bin the values ``v`` in ``vals`` for each ``column_name``."""
    return f"""
    ranges AS (SELECT column_name, min(v) AS lo, max(v) AS hi, CAST({n_bins} AS INTEGER) AS k FROM vals GROUP BY 1),
    counts AS (
        SELECT column_name, CASE WHEN hi = lo THEN 1 ELSE least(greatest(ceil(k * (v - lo) / (hi - lo)), 1), k) END
               AS bin_no, count(*) AS n
        FROM vals JOIN ranges USING (column_name) GROUP BY 1, 2
    ),
    bins AS (
        SELECT column_name, CAST(bin_no AS INTEGER) AS bin_no, lo + (bin_no - 1) * (hi - lo) / k AS lower_edge,
               lo + bin_no * (hi - lo) / k AS upper_edge, coalesce(n, 0) AS n_rows
        FROM (SELECT *, unnest(range(1, k + 1)) AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no)
    )
    """


MISSING_VALUE_ATTRITION = f"""
    WITH flagged AS MATERIALIZED (
        SELECT *, {" + ".join(f"CAST(NOT {usable(c)} AS INTEGER)" for c in PRICE_MODEL.columns)} AS n_bad FROM listings
    )
""" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) FILTER (NOT {usable(column)}) AS n_unusable,
           count(*) FILTER (NOT {usable(column)} AND n_bad = 1) AS n_only, count(*) AS n_rows,
           count(*) FILTER (n_bad = 0) AS n_complete
    FROM flagged
    """ for column in PRICE_MODEL.columns
)

DESCRIBE_COLUMNS = f"WITH {COMPLETE_CTE} {statistics_query('complete')}"
STATS_STORE = DESCRIBE_COLUMNS

STALE_STATISTICS_CHECK = f"""
    WITH {COMPLETE_CTE}
    SELECT column_name, row_count AS saved_count, count(v) AS current_count, (avg(v) - mean) / std_dev AS mean_shift,
           stddev_samp(v) / std_dev AS spread_ratio, count(*) FILTER (v < min_value OR v > max_value) AS n_outside
    FROM saved_stats LEFT JOIN ({unpivot_values("complete", _NUMERIC)}) USING (column_name)
    GROUP BY column_name, row_count, mean, std_dev
"""

SKEWNESS_KURTOSIS = f"""
    WITH finite AS (SELECT column_name, CASE WHEN isfinite(v) THEN v END AS v FROM ({unpivot_values("listings", _NUMERIC)})),
    scaled AS (
        SELECT column_name, 'raw' AS scale, v FROM finite
        UNION ALL SELECT column_name, 'log', ln(CASE WHEN v > 0 THEN v END) FROM finite
    )
    SELECT column_name, scale, count(v) AS n_values, {_SHAPE_AGGREGATES}
    FROM (SELECT *, v - avg(v) OVER (PARTITION BY column_name, scale) AS d FROM scaled) GROUP BY 1, 2
"""

PRICE_SHAPE_REPORT = f"""
    WITH {COMPLETE_CTE},
    vals AS (
        SELECT 'price' AS column_name, price AS v FROM complete UNION ALL SELECT 'log_price', ln(price) FROM complete
    ),
    shapes AS (
        SELECT column_name, {_SHAPE_AGGREGATES}
        FROM (SELECT *, v - avg(v) OVER (PARTITION BY column_name) AS d FROM vals) GROUP BY 1
    ),
    {_histogram_bins("CASE WHEN column_name = 'price' THEN 500 ELSE ceil(log2(count(*)) + 1) END")}
    SELECT column_name AS scale, * EXCLUDE (column_name) FROM bins JOIN shapes USING (column_name)
"""

HISTOGRAM = f"""
    WITH vals AS (SELECT * FROM ({unpivot_values("listings", NUMERIC_FEATURES)}) WHERE isfinite(v)),
    {_histogram_bins("ceil(log2(count(*)) + 1)")}
    SELECT * FROM bins
"""

PRICE_QUANTILES_BY_LEVEL = f"""
    WITH {COMPLETE_CTE}
    SELECT column_name, level_name, n_rows,
           {format_columns("prices[({0} * n_rows + 99) // 100] AS price_{0}", (10, 25, 50, 75, 90))}
    FROM (
        SELECT column_name, level_name, count(*) AS n_rows, list(price ORDER BY price) AS prices
        FROM ({unpivot_levels("complete", keep="price,")}) GROUP BY 1, 2
    )
"""

ROW_AND_BLOCK_COUNT = f"""
    WITH {COMPLETE_CTE} SELECT count(*) AS n_rows, CAST(ceil(count(*) / 10000) AS BIGINT) AS n_blocks FROM complete
"""

FORMAT_BYTES = f"""
    SELECT sp_id, n_bytes,
           CASE WHEN n_bytes < 1e3 THEN printf('%.2f bytes', n_bytes / 1)
                WHEN n_bytes < 1e6 THEN printf('%.2f KB', n_bytes / 1000)
                WHEN n_bytes < 1e9 THEN printf('%.2f MB', n_bytes / 1000 / 1000)
                WHEN n_bytes < 1e12 THEN printf('%.2f GB', n_bytes / 1000 / 1000 / 1000)
                WHEN n_bytes < 1e15 THEN printf('%.2f TB', n_bytes / 1000 / 1000 / 1000 / 1000) END AS size_text
    FROM (
        SELECT sp_id, CAST({format_columns("8 * count({0})", DOUBLE_COLUMNS, " + ")}
                           + {format_columns("coalesce(sum(strlen({0})), 0)", STRING_COLUMNS, " + ")} AS BIGINT) AS n_bytes
        FROM listings GROUP BY 1
    )
"""

TRANSFER_TIME_TREND = f"""
    WITH probes AS (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place FROM ({WHITESPACE_TABLE_SCAN})
    ),
    lines AS (
        SELECT file_id, count(x) AS n_points,
               CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(seconds, x) END AS slope,
               CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(seconds, x) END AS intercept,
               max(seconds) FILTER (place = 1) - max(seconds) FILTER (place = 2) AS overhead
        FROM (SELECT *, CASE WHEN place BETWEEN 2 AND 9 AND seconds IS NOT NULL THEN sample_size END AS x FROM probes)
        GROUP BY 1
    )
    SELECT *, intercept + 44 * slope AS seconds_one_shot, intercept + 231749 * slope AS seconds_one_step FROM lines
"""

LINEAR_TREND = f"""
    WITH {COMPLETE_CTE}
    SELECT make_name, count(*) AS n_points,
           CASE WHEN count(DISTINCT mileage) > 1 THEN regr_slope(price, mileage) END AS slope,
           CASE WHEN count(DISTINCT mileage) > 1 THEN regr_intercept(price, mileage) END AS intercept,
           intercept + 50000 * slope AS price_at_50000
    FROM complete GROUP BY 1
"""
