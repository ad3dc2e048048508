"""Model records: each row holds a fitted model and all the metadata needed to score new data."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tauline.functions import sql
from tauline.functions.distributions import two_sided_p_value
from tauline.operators.design import Design
from tauline.operators.prepare import Formula
from tauline.operators.statistics import STATISTICS_SCHEMA
from tauline.plans.ordering import top_k_per_group

TERMS_TYPE = "array<struct<term string, column_name string, level_name string, beta double, p_value double>>"
LEVELS_SCHEMA = (
    "column_name string, level_name string, row_count bigint, level_index int"
)
RECORD_SCHEMA = f"""
    model_id bigint, model_name string, tau double, saved_at timestamp_ntz, bandwidth double, terms {TERMS_TYPE},
    statistics array<struct<{STATISTICS_SCHEMA}>>, levels array<struct<{LEVELS_SCHEMA}>>, settings string,
    n_rows bigint, n_pilot bigint, loss double, beta_pilot array<double>, p_value_pilot array<double>,
    variance array<double>, covariance array<double>
"""


def build_model_records(
    models: DataFrame, design: Design, settings: Mapping[str, object] | None = None
) -> DataFrame:
    """Build records for newly fitted models. Fields that the fitting method does not produce are null.

    Existing ``model_id`` and ``statistics`` columns, such as those from a per-file fit, are preserved.
    """
    now = sql.text(datetime.now(UTC).replace(tzinfo=None).isoformat(sep=" "))
    terms_sql = sql.records(
        (term._asdict() for term in design.terms),
        "name string, column string, level string",
    )

    def compute_p_values(
        beta_column: str, variance_column: str, count_column: str
    ) -> Column:
        if variance_column not in models.columns:
            return F.lit(None).cast("array<double>")
        p_value = two_sided_p_value(
            "try_divide(b, sqrt(v))", f"{count_column} - {len(design.terms)}"
        )
        return F.expr(
            f"zip_with({beta_column}, {variance_column}, (b, v) -> {p_value})"
        )

    defaults = {
        "model_id": F.expr(sql.stable_id(now, "tau")),
        "saved_at": F.expr(f"TIMESTAMP_NTZ {now}"),
        "p_value": compute_p_values("beta", "variance", "n_rows"),
        "p_value_pilot": compute_p_values("beta_pilot", "variance_pilot", "n_pilot"),
        "terms": F.expr(terms_sql),
    }
    with_defaults = models.withColumns(
        {name: value for name, value in defaults.items() if name not in models.columns}
    )
    terms = F.expr(
        "transform(terms, (t, i) -> struct(t.name, t.column, t.level, get(beta, i), get(p_value, i)))"
    )
    return with_design_metadata(
        with_defaults.withColumn("terms", terms), design, settings
    )


def with_design_metadata(
    models: DataFrame, design: Design, settings: Mapping[str, object] | None = None
) -> DataFrame:
    """Convert models that have ``model_id``, ``tau``, ``saved_at`` and ``terms`` to the full record schema.

    This adds the design's statistics, levels and formula, and a name like ``model_0.25_20240829-10.09.25``.
    """
    timestamp_sql = "translate(substr(string(saved_at), 1, 19), ' :-', '-.')"
    defaults = {
        "model_name": F.expr(
            f"concat('model_', format_number(tau, '0.{'#' * 30}'), '_', {timestamp_sql})"
        ),
        "statistics": F.expr(
            sql.records((row.asDict() for row in design.statistics), STATISTICS_SCHEMA)
        ),
        "levels": F.expr(
            sql.records((row.asDict() for row in design.levels), LEVELS_SCHEMA)
        ),
        "settings": F.lit(serialize_settings(design.formula, settings)),
    }
    with_defaults = models.withColumns(
        {name: value for name, value in defaults.items() if name not in models.columns}
    )
    return with_defaults.selectExpr(
        *(
            f"CAST({field.name if field.name in with_defaults.columns else 'NULL'} AS {field.dataType.simpleString()}) "
            f"AS {field.name}"
            for field in StructType.fromDDL(RECORD_SCHEMA)
        )
    )


def serialize_settings(
    formula: Formula, settings: Mapping[str, object] | None = None
) -> str:
    """Serialize the formula and settings to JSON for a record's ``settings`` column."""
    return json.dumps({"formula": asdict(formula), **(settings or {})}, sort_keys=True)


def get_latest_models(records: DataFrame) -> DataFrame:
    """Return the most recently saved model for each ``tau``, breaking ties by highest ``model_id``."""
    return top_k_per_group(
        records, 1, [F.desc("saved_at"), F.desc("model_id")], ["tau"]
    ).drop("place")


def coefficient_table(records: DataFrame) -> DataFrame:
    """Return one row per model and term, with the final and pilot estimates and their p-values."""
    return _explode_terms(records).selectExpr(
        "model_id",
        "tau",
        "entry.term",
        "entry.beta",
        "get(beta_pilot, term_no) AS beta_pilot",
        "get(variance, term_no) AS variance",
        "sqrt(get(variance, term_no)) AS std_error",
        "entry.p_value",
        "get(p_value_pilot, term_no) AS p_value_pilot",
        "bandwidth",
        "n_rows",
        "n_pilot",
        "loss",
    )


def term_definitions(records: DataFrame) -> DataFrame:
    """Return one row per model and term, with scaling statistics for measures and the level index for indicators."""
    measure_filter = (
        "s -> s.column_name = entry.column_name AND entry.level_name IS NULL"
    )
    indicator_filter = (
        "l -> l.column_name = entry.column_name AND l.level_name = entry.level_name"
    )
    return (
        _explode_terms(records)
        .withColumn("scale", F.expr(f"get(filter(statistics, {measure_filter}), 0)"))
        .selectExpr(
            "model_id",
            "entry.term",
            "model_name",
            "tau",
            "bandwidth",
            "term_no",
            "entry.beta",
            "entry.p_value",
            "scale.mean",
            "scale.std_dev",
            f"get(filter(levels, {indicator_filter}), 0).level_index AS level_index",
        )
    )


def coefficients_by_quantile(records: DataFrame, taus: Sequence[float]) -> DataFrame:
    """Pivot the latest models to one row per term, with ``beta_<percent>`` and ``p_value_<percent>`` per quantile."""
    terms = (
        get_latest_models(records)
        .filter(F.col("tau").isin(list(taus)))
        .selectExpr("tau", "inline(terms)")
    )
    pivot_exprs = [
        F.expr(
            f"max(IF(tau = {sql.double_literal(tau)}, {column}, NULL)) AS {sql.name(f'{column}_{percent(tau)}')}"
        )
        for column in ("beta", "p_value")
        for tau in taus
    ]
    return terms.groupBy("term").agg(*pivot_exprs)


def percent(tau: float) -> str:
    """Format a quantile level as a percentage for column names, e.g. ``25`` for 0.25."""
    return f"{100 * tau:g}"


def _explode_terms(records: DataFrame) -> DataFrame:
    return records.selectExpr("*", "posexplode(terms) AS (term_no, entry)")
