"""DuckDB SQL equivalents of the update queries that do not require matrix inversion."""

from __future__ import annotations

from tauline.queries.tables_sql import LATEST_MODELS, scoring_ctes

_MEDIAN_MODEL = f"(SELECT * FROM {LATEST_MODELS} WHERE tau = 0.5)"
_KERNEL = "exp(-((e / bandwidth) ^ 2) / 2) / sqrt(2 * pi())"
_SCORE = "sum(x * (tau - CAST(e <= -1e-9 AS DOUBLE)))"
_TERMS_WITH_RESIDUALS = """
    term_values JOIN (SELECT row_no, model_id, listing_id, e FROM residuals) USING (row_no, model_id)
"""

GRAM_MATRIX = f"""
    WITH {scoring_ctes(models=_MEDIAN_MODEL)}, used AS MATERIALIZED (SELECT row_no, term, x FROM {_TERMS_WITH_RESIDUALS})
    SELECT a.term AS term_i, b.term AS term_j, sum(a.x * b.x) AS total
    FROM used a JOIN used b USING (row_no) GROUP BY ALL
"""

GRAM_MATRIX_WIDE = """
    WITH elements AS (
        SELECT vec_id, CAST(generate_subscripts(embedding, 1) - 1 AS INTEGER) AS place,
               CAST(unnest(embedding) AS DOUBLE) AS x
        FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64
    )
    SELECT a.place AS i, b.place AS j, sum(a.x * b.x) AS total, count(*) AS n_rows
    FROM elements a JOIN elements b USING (vec_id) WHERE a.place >= b.place GROUP BY ALL
"""

QUANTILE_SCORE = f"""
    WITH {scoring_ctes()}
    SELECT tau, term, CASE WHEN abs({_SCORE}) > 1e-6 THEN {_SCORE} ELSE 0 END AS score,
           count(*) FILTER (e <= -1e-9) AS n_negative, count(*) AS n_rows
    FROM {_TERMS_WITH_RESIDUALS} GROUP BY tau, term
"""

RESIDUAL_DENSITY = f"""
    WITH {scoring_ctes()}
    SELECT tau, bandwidth, count(*) AS n_rows, sum({_KERNEL}) AS kernel_sum,
           kernel_sum / (n_rows * bandwidth) AS density
    FROM residuals GROUP BY tau, bandwidth
"""

BLOCK_COMPONENTS = f"""
    WITH {scoring_ctes(models=_MEDIAN_MODEL)},
    used AS MATERIALIZED (
        SELECT *,
               CASE WHEN regexp_full_match(listing_id, '[0-9]{{1,18}}') THEN TRY_CAST(listing_id AS BIGINT) ELSE 0 END
               % (SELECT (count(*) + 9999) // 10000 FROM residuals) AS block_id
        FROM {_TERMS_WITH_RESIDUALS}
    ),
    products AS (
        SELECT a.block_id, a.term_no AS i, b.term_no AS j, sum(a.x * b.x) AS total
        FROM used a JOIN used b USING (row_no) WHERE a.term_no >= b.term_no GROUP BY ALL
    ),
    scores AS (SELECT block_id, term_no, count(*) AS n, {_SCORE} AS s, sum({_KERNEL}) AS k FROM used GROUP BY 1, 2)
    SELECT block_id, n_rows, gram, score, kernel_sum
    FROM (SELECT block_id, list(total ORDER BY i, j) AS gram FROM products GROUP BY 1)
    JOIN (
        SELECT block_id, max(n) AS n_rows, list(s ORDER BY term_no) AS score, max(k) AS kernel_sum
        FROM scores GROUP BY 1
    ) USING (block_id)
"""

RESIDUAL_SPREAD = f"""
    WITH {scoring_ctes()}
    SELECT tau, count(*) AS n_rows, stddev_samp(e) AS std_dev, quantile_cont(e, 0.25) AS q1,
           quantile_cont(e, 0.75) AS q3, q3 - q1 AS iqr
    FROM residuals GROUP BY tau
"""

BANDWIDTH_SILVERMAN = f"""
    SELECT *, 0.9 * least(std_dev, iqr / 1.34) * pow(n_rows, -0.2) AS bandwidth FROM ({RESIDUAL_SPREAD})
"""
