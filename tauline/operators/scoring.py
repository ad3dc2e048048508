"""Scoring and evaluation of saved models. All row processing runs in the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.functions import sql
from tauline.functions.distributions import normal_density
from tauline.functions.residuals import check_loss, is_below
from tauline.operators.bandwidth import residual_spread
from tauline.operators.model_set import ModelSet
from tauline.operators.prepare import is_complete
from tauline.operators.records import percent
from tauline.plans.materialize import cached, checkpoint, literal_table
from tauline.plans.ordering import top_k_per_group
from tauline.plans.quantiles import discrete_quantiles


def predict_residuals(df: DataFrame, model: ModelSet) -> DataFrame:
    """Add ``fitted``, ``residual`` and ``is_below`` columns for a single model. No rows are dropped."""
    formula = model.formula
    y = F.when(
        is_complete(df, [formula.response], formula.positive_columns), formula.y()
    )
    scored = model.with_fitted(df, ["fitted"]).withColumn(
        "residual", y - F.col("fitted")
    )
    return scored.withColumn("is_below", is_below(F.col("residual")))


def band_column_names(models: ModelSet) -> list[str]:
    """Return the names of the columns added by :func:`quantile_bands`, such as ``price_25``."""
    return [
        f"{models.formula.response}_{percent(model.tau)}" for model in models.models
    ]


def quantile_bands(df: DataFrame, models: ModelSet) -> DataFrame:
    """Add each fitted quantile on the original response scale, and a ``crossed`` flag for quantile crossing."""
    names = band_column_names(models)
    bands = models.with_fitted(df, names)
    if models.formula.log_response:
        bands = bands.withColumns({name: F.exp(sql.name(name)) for name in names})
    crossing_conditions = [
        f"{lower} > {upper}"
        for lower, upper in zip(sql.names(names), sql.names(names[1:]))
    ]
    return bands.withColumn(
        "crossed", F.expr(" OR ".join(crossing_conditions) or "false")
    )


def calibration(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_below``, ``coverage`` (fraction below the fit) and mean ``loss`` per group and ``tau``."""
    n_below = F.count_if(is_below(F.col("residual")))
    return residuals.groupBy(*keys, "tau").agg(
        F.count("*").alias("n_rows"),
        n_below.alias("n_below"),
        (n_below / F.count("*")).alias("coverage"),
        _mean_loss("residual").alias("loss"),
    )


def residual_density(df: DataFrame, models: ModelSet) -> DataFrame:
    """Compute the Gaussian ``kernel_sum`` and the residual ``density`` at zero for each model."""
    rows = []
    for n, model in enumerate(models.models):
        kernel = normal_density(f"residual_{n} / {sql.double_literal(model.bandwidth)}")
        rows.append(
            [
                sql.double_literal(model.tau),
                sql.double_literal(model.bandwidth),
                "count(*)",
                f"zeroifnull(sum({kernel}))",
            ]
        )
    by_model = models.residual_columns(df).selectExpr(
        sql.explode_rows(rows, "tau, bandwidth, n_rows, kernel_sum")
    )
    return by_model.withColumn(
        "density", F.expr("try_divide(kernel_sum, n_rows * bandwidth)")
    )


def residual_spread_by_model(df: DataFrame, models: ModelSet) -> DataFrame:
    """Eagerly compute ``bandwidth.residual_spread`` for each model, reading the wide table only once."""
    with cached(models.residual_columns(df)) as residuals:
        spread_df = residual_spread(models.stacked(residuals), ["model_id"])
        spreads = {row.model_id: row.asDict() for row in spread_df.collect()}
    schema = spread_df.withColumn("tau", F.lit(0.0)).schema.toNullable()
    rows = [
        {"n_rows": 0} | spreads.get(model.model_id, {}) | model._asdict()
        for model in models.models
    ]
    return literal_table(
        df.sparkSession,
        ([row.get(name) for name in schema.names] for row in rows),
        schema,
    )


def fit_constant_baselines(
    responses: DataFrame, taus: Sequence[float]
) -> dict[float, float | None]:
    """Return the loss-minimizing constant for each tau, which is that quantile of the ``y`` column."""
    quantile_row = discrete_quantiles(responses, "y", taus).first()
    return (
        dict(zip(taus, quantile_row.quantiles)) if quantile_row else dict.fromkeys(taus)
    )


def rank_models(df: DataFrame, batches: Iterable[ModelSet]) -> DataFrame:
    """Compare each model's mean ``loss`` with the constant baseline and flag the best per ``tau`` as ``is_best``.

    The table is scanned once for each batch of models.
    """
    baselines: dict[float, float | None] = {}
    schema = (
        "model_id bigint, tau double, n_rows bigint, loss double, baseline_loss double"
    )
    losses = literal_table(df.sparkSession, [], schema)
    for models in batches:
        with cached(models.residual_columns(df)) as residuals:
            if new_taus := sorted(
                {model.tau for model in models.models} - set(baselines)
            ):
                baselines |= fit_constant_baselines(residuals, new_taus)
            by_model = models.stacked(residuals).groupBy("model_id", "tau")
            losses = losses.union(
                checkpoint(by_model.agg(F.count("*"), *_loss_aggregates(baselines)))
            )
    return losses.selectExpr(
        "*",
        "1 - try_divide(loss, baseline_loss) AS pseudo_r1",
        "row_number() OVER (PARTITION BY tau ORDER BY loss, model_id DESC) = 1 AS is_best",
    )


def validate(
    test_df: DataFrame, models: ModelSet, baselines: Mapping[float, float | None]
) -> DataFrame:
    """Compute ``n_test``, ``coverage``, ``loss`` and the constant ``baseline_loss`` per ``tau`` on the test set."""
    all_taus = models.table(test_df.sparkSession).select("tau")
    by_tau = (
        models.residuals(test_df)
        .unionByName(all_taus, allowMissingColumns=True)
        .groupBy("tau")
    )
    coverage_aggregates = map(
        F.expr, ["count(residual) AS n_test", "avg(double(residual < 0)) AS coverage"]
    )
    return by_tau.agg(*coverage_aggregates, *_loss_aggregates(baselines))


def top_k_below_quantile(
    df: DataFrame, model: ModelSet, key: str, row_id: str, k: int
) -> DataFrame:
    """Return the ``k`` rows per ``key`` with the lowest ``ratio`` (below 1) of response to fitted quantile, ``floor``.

    Rows are deduplicated on ``row_id`` and all model columns.
    """
    formula, (quantile_model,) = model.formula, model.models
    fitted = model.design.predict(
        formula.complete_rows(df, [row_id, key]), {"floor": quantile_model.beta}
    )
    if formula.log_response:
        fitted = fitted.withColumn("floor", F.exp("floor"))
    below_quantile = (
        fitted.withColumn("ratio", F.try_divide(formula.response, "floor"))
        .filter("ratio < 1")
        .distinct()
    )
    return top_k_per_group(
        below_quantile, k, ["ratio", F.asc_nulls_last(row_id), formula.response], [key]
    )


def approx_residual_quartiles(
    residuals: DataFrame, keys: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Compute ``n_rows`` and ``q1`` to ``q3`` per group, using a mergeable sketch with rank error ``1 / accuracy``."""
    sketch = F.percentile_approx("residual", [0.25, 0.5, 0.75], accuracy).alias("q")
    grouped = residuals.groupBy(*keys).agg(F.count("*").alias("n_rows"), sketch)
    return grouped.selectExpr(
        *sql.names(keys), "n_rows", "q[0] AS q1", "q[1] AS q2", "q[2] AS q3"
    )


def _mean_loss(residual_expr: str) -> Column:
    return F.avg(check_loss(F.expr(residual_expr), F.col("tau")))


def _loss_aggregates(baselines: Mapping[float, float | None]) -> list[Column]:
    cases = " ".join(
        f"WHEN {sql.double_literal(tau)} THEN {sql.double_literal(value)}"
        for tau, value in baselines.items()
    )
    return [
        _mean_loss("residual").alias("loss"),
        _mean_loss(f"y - CASE tau {cases} END").alias("baseline_loss"),
    ]
