"""DuckDB SQL equivalents of the categorical feature queries."""

from __future__ import annotations

from tauline.listings import CATEGORICAL_FEATURES
from tauline.queries.tables_sql import (
    COMPLETE_CTE,
    DEDUPLICATED_FEED,
    IS_COMPLETE,
    format_columns,
    unpivot_levels,
)


def _ranked_cte(source: str) -> str:
    return f"""
    ranked AS (
        SELECT *, row_number() OVER w AS place, sum(n_rows) OVER w AS running,
               sum(n_rows) OVER (PARTITION BY column_name) AS total
        FROM (SELECT *, count(*) AS n_rows FROM ({unpivot_levels(source)}) GROUP BY ALL)
        WINDOW w AS (PARTITION BY column_name ORDER BY n_rows DESC, level_name NULLS LAST)
    )
    """


def _is_kept(threshold_tenths: str) -> str:
    return f"(level_name IS NOT NULL AND (10 * running <= {threshold_tenths} * total OR 10 * n_rows >= total))"


def encoding_ctes(source: str) -> str:
    """Build the CTEs that fit the level dictionary on ``source`` and apply it.

    ``indexed`` holds the kept and lumped levels; ``coded`` holds each numbered row's level for each feature.
    """
    return f"""
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {source}),
    {_ranked_cte("numbered")},
    judged AS (
        SELECT *, {_is_kept("CASE WHEN column_name = 'exterior_color' THEN 3 ELSE 5 END")} AS kept,
               CASE WHEN kept THEN level_name ELSE '000_OTHERS' END AS lumped
        FROM ranked
    ),
    indexed AS (
        SELECT *, CAST(row_number() OVER w - 1 AS INTEGER) AS level_index, lead(lumped) OVER w IS NULL AS is_last,
               CAST(row_number() OVER (ORDER BY column_no, row_count DESC, lumped) - 1 AS INTEGER) AS feature_no
        FROM (
            SELECT column_no, column_name, lumped, CAST(sum(n_rows) AS BIGINT) AS row_count, bool_and(kept) AS all_kept
            FROM judged GROUP BY ALL
        )
        WINDOW w AS (PARTITION BY column_no ORDER BY row_count DESC, lumped)
    ),
    coded AS (
        SELECT row_no, listing_id, i.*
        FROM ({unpivot_levels("numbered", keep="row_no, listing_id,")}) l
        JOIN judged j ON l.column_no = j.column_no AND l.level_name IS NOT DISTINCT FROM j.level_name
        JOIN indexed i ON i.column_no = j.column_no AND i.lumped = j.lumped
    ),
    dense AS (
        SELECT row_no, listing_id,
               coalesce(list(CAST(c.lumped = i.lumped AS DOUBLE) ORDER BY i.feature_no) FILTER (NOT i.is_last), [])
               AS indicators
        FROM coded c JOIN indexed i USING (column_no) GROUP BY ALL
    )
    """


LEVEL_COUNTS = f"SELECT column_name, level_name, count(*) AS n_rows FROM ({unpivot_levels('listings')}) GROUP BY ALL"

CUMULATIVE_SHARE = f"""
    WITH {_ranked_cte("listings")}
    SELECT column_name, place, level_name, n_rows, n_rows / total AS share, running / total AS running_share FROM ranked
"""

TOP_K_LEVELS = f"""
    SELECT column_name,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level_name) AS INTEGER) AS place,
           level_name, count(*) AS n_rows, count(*) / (SELECT count(*) FROM listings) AS share
    FROM ({unpivot_levels("listings", [*CATEGORICAL_FEATURES, "city", "model_name", "sp_id", "trim_name"])})
    WHERE level_name IS NOT NULL GROUP BY column_name, level_name QUALIFY place <= 5
"""

SELECT_TOP_LEVELS = f"""
    WITH {_ranked_cte("listings")}
    SELECT column_name, tenths / 10 AS keep_top,
           coalesce(list(level_name ORDER BY place) FILTER (kept), []) AS kept_levels,
           count(level_name) FILTER (NOT kept) AS n_dropped,
           CAST(coalesce(sum(n_rows) FILTER (NOT kept), 0) AS BIGINT) AS lumped_rows
    FROM (SELECT *, {_is_kept("tenths")} AS kept FROM (SELECT *, unnest([3, 5, 9, 10]) AS tenths FROM ranked))
    GROUP BY column_name, tenths
"""

DROPPED_LEVELS = f"""
    SELECT * FROM ({LEVEL_COUNTS}) c WHERE NOT EXISTS (
        FROM saved_levels s WHERE s.column_name = c.column_name AND s.level_name = c.level_name AND level_index >= 0
    )
"""

LEVEL_DICTIONARY = f"""
    WITH {COMPLETE_CTE}, {encoding_ctes("complete")}
    SELECT column_name, lumped AS level_name, row_count, CASE WHEN all_kept THEN 'kept' ELSE 'lumped' END AS status,
           level_index, CASE WHEN NOT is_last THEN column_name || '_' || lumped END AS term
    FROM indexed
    UNION ALL
    SELECT column_name, level_name, n_rows, 'dropped', NULL, NULL FROM judged WHERE level_name != lumped
"""
ENCODING_STORE = LEVEL_DICTIONARY

LUMP_RARE_LEVELS = f"""
    WITH {encoding_ctes("listings")}
    SELECT listing_id, {format_columns("max(lumped) FILTER (column_name = '{0}') AS {0}", CATEGORICAL_FEATURES)},
           list(level_index ORDER BY column_no) AS level_indexes
    FROM coded GROUP BY row_no, listing_id
"""

INDEX_LEVELS = f"""
    WITH {encoding_ctes("listings")}
    SELECT listing_id, {format_columns("max(level_index) FILTER (column_name = '{0}') AS {0}_index", CATEGORICAL_FEATURES)}
    FROM coded GROUP BY row_no, listing_id
"""

ENCODE_CATEGORICALS = f"""
    WITH {encoding_ctes("listings")}
    SELECT listing_id, (SELECT CAST(count(*) AS INTEGER) FROM indexed) AS n_features,
           list(feature_no ORDER BY column_no) AS active
    FROM coded GROUP BY row_no, listing_id
"""

ASSEMBLE_FEATURES = (
    f"WITH {encoding_ctes('listings')} SELECT listing_id, indicators FROM dense"
)

EXPAND_FEATURES = f"""
    SELECT vec_id, {format_columns("CAST(embedding[{0} + 1] AS DOUBLE) AS embedding_{0}", range(64))} FROM embeddings
"""

_SAVED_LEVEL = "CASE WHEN level_index IS NULL THEN '000_OTHERS' ELSE level_name END"

APPLY_SAVED_ENCODING = f"""
    WITH feed AS MATERIALIZED {DEDUPLICATED_FEED},
    lumped AS (
        SELECT feed_id, listing_id, column_no, column_name, {_SAVED_LEVEL} AS lumped
        FROM ({unpivot_levels("feed", keep="feed_id, listing_id,")}) LEFT JOIN saved_levels USING (column_name, level_name)
    ),
    terms AS (SELECT * FROM saved_levels QUALIFY level_index < max(level_index) OVER (PARTITION BY column_name))
    SELECT feed_id, listing_id, list(CAST(lumped = level_name AS DOUBLE) ORDER BY column_no, level_index) AS indicators
    FROM lumped JOIN terms USING (column_name) GROUP BY ALL
"""

LEVEL_DRIFT = f"""
    WITH feed AS MATERIALIZED (SELECT * FROM {DEDUPLICATED_FEED} WHERE {IS_COMPLETE}),
    seen AS (
        SELECT column_name, {_SAVED_LEVEL} AS level_name, count(*) AS n, count(*) FILTER (row_count IS NULL) AS unseen
        FROM ({unpivot_levels("feed")}) LEFT JOIN saved_levels USING (column_name, level_name) GROUP BY 1, 2
    ),
    saved AS (
        SELECT column_name, level_name, row_count / sum(row_count) OVER (PARTITION BY column_name) AS old_share
        FROM saved_levels WHERE level_index IS NOT NULL
    )
    SELECT column_name, level_name, coalesce(n, 0) AS n_rows, n_rows / (SELECT nullif(count(*), 0) FROM feed) AS share,
           coalesce(old_share, 0) AS saved_share, coalesce(unseen, 0) AS n_unseen
    FROM seen FULL JOIN saved USING (column_name, level_name)
"""
