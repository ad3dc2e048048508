"""DuckDB SQL equivalents of the streaming jobs' output after all available input is processed."""

from tauline.queries.cleaning_sql import CLEAN_LISTINGS
from tauline.queries.profiling_sql import statistics_query
from tauline.queries.scores_sql import CALIBRATION_METRICS, bands_subquery
from tauline.queries.tables_sql import (
    DEDUPLICATED_FEED,
    IS_COMPLETE,
    scoring_ctes,
    usable,
)

STREAM_CLEAN_LINES = CLEAN_LISTINGS

STREAM_SCORE_LISTINGS = f"""
    WITH {scoring_ctes(DEDUPLICATED_FEED)}
    SELECT feed_id, listing_id, price, price_10, price_50, price_90,
           CASE WHEN price_50 IS NULL THEN 'unscorable' WHEN NOT {usable("price")} THEN 'no_price'
                WHEN price < price_10 THEN 'low' WHEN price > price_90 THEN 'high' ELSE 'fair' END AS verdict
    FROM observed LEFT JOIN {bands_subquery((10, 50, 90))} USING (row_no)
"""

STREAM_DAILY_COVERAGE = f"""
    WITH {scoring_ctes(DEDUPLICATED_FEED)}
    SELECT CAST(scraped_at AS DATE) AS scraped_on, tau, {CALIBRATION_METRICS} FROM residuals GROUP BY 1, 2
"""

STREAM_COLUMN_STATISTICS = f"""
    WITH feed AS MATERIALIZED (SELECT * FROM {DEDUPLICATED_FEED} WHERE {IS_COMPLETE})
    SELECT * FROM ({statistics_query("feed")}) WHERE row_count > 0
"""
