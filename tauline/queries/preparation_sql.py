"""DuckDB SQL equivalents of the preparation queries."""

from __future__ import annotations

from tauline.listings import NUMERIC_FEATURES, PRICE_MODEL
from tauline.queries.categories_sql import encoding_ctes
from tauline.queries.tables_sql import COMPLETE_CTE, format_columns

_MODEL_COLUMNS = format_columns("{0}", PRICE_MODEL.columns)
_SCALED = "CASE WHEN min({0}) OVER () < max({0}) OVER () THEN ({0} - avg({0}) OVER ()) / stddev_samp({0}) OVER () END"

PROJECT_COLUMNS = f"SELECT {_MODEL_COLUMNS} FROM listings"
DROP_INCOMPLETE = (
    f"WITH {COMPLETE_CTE} SELECT listing_id, {_MODEL_COLUMNS} FROM complete"
)
LOG_RESPONSE = """
    SELECT listing_id, price, ln(CASE WHEN isfinite(price) AND price > 0 THEN price END) AS log_price FROM listings
"""
ADD_INTERCEPT = f"WITH {COMPLETE_CTE} SELECT 1e0 AS Intercept, {format_columns('{0}', NUMERIC_FEATURES)} FROM complete"
STANDARDIZE = f"""
    WITH {COMPLETE_CTE} SELECT listing_id, ln(price) AS log_price, {format_columns(_SCALED + " AS {0}", NUMERIC_FEATURES)} FROM complete
"""

DESIGN_MATRIX = f"""
    WITH {COMPLETE_CTE}, {encoding_ctes("complete")}
    SELECT numbered.listing_id, ln(price) AS y,
           [1e0, {format_columns(f"coalesce({_SCALED}, 0)", NUMERIC_FEATURES)}] || indicators AS features
    FROM numbered JOIN dense USING (row_no)
"""

BLOCKS_SYSTEMATIC = """
    SELECT row_id, (row_id % n_blocks + n_blocks) % n_blocks AS block_id, n_blocks
    FROM (SELECT row_id, CAST(ceil(count(*) OVER () / 10000) AS BIGINT) AS n_blocks FROM study_samples)
"""

BLOCKS_CONTIGUOUS = """
    SELECT row_id, row_number() OVER (ORDER BY row_id) AS row_no,
           CAST(ceil(row_no / ceil(count(*) OVER () / 10)) AS BIGINT) AS block_id
    FROM study_samples
"""

ORDER_BY_ROW_SUM = """
    SELECT row_id, x1 + x2 + x3 + x4 + x5 + x6 AS row_sum, row_number() OVER (ORDER BY row_sum, row_id) AS row_no
    FROM study_samples
"""
