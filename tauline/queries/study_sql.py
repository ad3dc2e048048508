"""DuckDB SQL equivalents of the queries over logged estimates."""

ESTIMATOR_MSE = """
    SELECT sample_size, tau, layout, estimator, term, count(estimate) AS n_runs,
           count(*) - count(estimate) AS n_failed, avg((estimate - 1) ^ 2) AS mse
    FROM (SELECT DISTINCT ON (run_id, layout, estimator, term) * FROM study_estimates) GROUP BY ALL
"""

RELATIVE_EFFICIENCY = f"""
    WITH errors AS (SELECT * FROM ({ESTIMATOR_MSE}) WHERE sample_size > 500 AND n_runs > 0)
    SELECT sample_size, tau, layout, other.estimator, avg(other.mse / exact.mse) AS relative_mse,
           count(exact.mse) AS n_terms
    FROM errors other
    LEFT JOIN (SELECT * FROM errors WHERE estimator = 'global' AND mse > 0) exact USING (sample_size, tau, layout, term)
    WHERE other.estimator != 'global' GROUP BY ALL
"""

UNPIVOT_METHODS = f"""
    SELECT sample_size, tau, layout, method, max(relative_mse) FILTER (estimator = method) AS value
    FROM (SELECT *, unnest(['one_shot', 'pilot', 'one_step']) AS method FROM ({RELATIVE_EFFICIENCY})) GROUP BY ALL
"""
