"""DuckDB SQL equivalents of the scoring queries."""

from __future__ import annotations

from collections.abc import Iterable

from tauline.listings import PRICE_MODEL
from tauline.queries.tables_sql import (
    CHECK_LOSS,
    LATEST_MODELS,
    format_columns,
    scoring_ctes,
    usable,
)

_PERCENTS = (10, 25, 50, 75, 90)
CALIBRATION_METRICS = f"""
    count(*) AS n_rows, count(*) FILTER (e <= -1e-9) AS n_below, n_below / n_rows AS coverage, avg({CHECK_LOSS}) AS loss
"""


def bands_subquery(percentiles: Iterable[int]) -> str:
    price_exprs = format_columns(
        "exp(max(fitted) FILTER (tau = {0} / 100)) AS price_{0}", percentiles
    )
    return f"(SELECT row_no, {price_exprs} FROM fits GROUP BY 1)"


MODEL_STORE = """
    SELECT model_id, term, 'model_' || tau || strftime(saved_at, '_%Y%m%d-%H.%M.%S') AS model_name, tau, bandwidth,
           CAST(place - 1 AS INTEGER) AS term_no, beta, p_value, mean, std_dev, level_index
    FROM (SELECT *, generate_subscripts(terms, 1) AS place, unnest(terms, recursive := true) FROM saved_models) t
    LEFT JOIN saved_stats s ON s.column_name = t.column_name AND t.level_name IS NULL
    LEFT JOIN saved_levels l ON l.column_name = t.column_name AND l.level_name = t.level_name
"""

COEFFICIENTS_BY_QUANTILE = f"""
    SELECT term, {format_columns("max(beta) FILTER (tau = {0} / 100) AS beta_{0}", _PERCENTS)},
           {format_columns("max(p_value) FILTER (tau = {0} / 100) AS p_value_{0}", _PERCENTS)}
    FROM (SELECT tau, unnest(terms, recursive := true) FROM {LATEST_MODELS}) GROUP BY term
"""

PREDICT_RESIDUALS = f"""
    WITH {scoring_ctes()}
    SELECT listing_id, price, fitted, exp(fitted) AS fitted_price,
           ln(CASE WHEN {usable("price")} THEN price END) - fitted AS residual, residual <= -1e-9 AS is_below
    FROM observed LEFT JOIN (SELECT * FROM fits WHERE tau = 0.5) USING (row_no)
"""

PRICE_BANDS = f"""
    WITH {scoring_ctes()}
    SELECT listing_id, {format_columns("price_{0}", _PERCENTS)},
           price_10 > price_25 OR price_25 > price_50 OR price_50 > price_75 OR price_75 > price_90 AS crossed
    FROM observed JOIN {bands_subquery(_PERCENTS)} USING (row_no)
"""

QUANTILE_CALIBRATION = f"WITH {scoring_ctes()} SELECT tau, make_name, {CALIBRATION_METRICS} FROM residuals GROUP BY 1, 2"

MODEL_CHECK_LOSS = f"""
    WITH {scoring_ctes(models="saved_models")},
    constants AS (
        SELECT model_id, list(y ORDER BY y)[CAST(ceil(tau * count(*)) AS BIGINT)] AS best
        FROM residuals GROUP BY model_id, tau
    ),
    losses AS (
        SELECT model_id, tau, count(*) AS n_rows, avg({CHECK_LOSS}) AS loss,
               avg((y - best) * (tau - CAST(y < best AS DOUBLE))) AS baseline_loss
        FROM residuals JOIN constants USING (model_id) GROUP BY 1, 2
    )
    SELECT *, 1 - loss / nullif(baseline_loss, 0) AS pseudo_r1,
           row_number() OVER (PARTITION BY tau ORDER BY loss, model_id DESC) = 1 AS is_best
    FROM losses
"""

UNDERPRICED_LISTINGS = f"""
    WITH {scoring_ctes(f"(SELECT DISTINCT listing_id, {format_columns('{0}', PRICE_MODEL.columns)} FROM listings)")}
    SELECT make_name, CAST(row_number() OVER w AS INTEGER) AS place, listing_id, price, floor_price, ratio
    FROM (SELECT *, exp(fitted) AS floor_price, price / floor_price AS ratio FROM residuals WHERE tau = 0.1)
    WHERE ratio < 1
    WINDOW w AS (PARTITION BY make_name ORDER BY CAST(ratio AS DECIMAL(18, 12)), listing_id NULLS LAST, price)
    QUALIFY place <= 10
"""
