"""Incremental daily model updates from stored sums, without rescanning historical rows.

The sums used by a one-step update are additive, so they are stored once per day (about p^2 / 2 values). The
coefficients as of any day are then computed from their running totals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tauline.operators.model_set import ModelSet
from tauline.operators.one_step import apply_correction
from tauline.operators.sums import score_entries
from tauline.plans.materialize import checkpoint
from tauline.sources.versions import list_committed_versions, publish, read_upserted

# The sums of the base table are stored under a null day.
SUMS_SCHEMA = "day date, model_id bigint, slot int, amount double"
_MODEL_KEYS = ["model_id"]


def store_base_sums(df: DataFrame, models: ModelSet, sums_path: str) -> None:
    """Upsert the sums for the base table, to which the daily increments are added."""
    entries = score_entries(
        models.matrix(df), models.table(df.sparkSession), labels=_MODEL_KEYS
    )
    publish(entries.selectExpr("date(NULL) AS day", "*"), sums_path)


def store_daily_sums(df: DataFrame, models: ModelSet, sums_path: str) -> None:
    """Upsert the sums for each ``day`` in ``df``."""
    days = checkpoint(df.select("day").distinct())
    publish(
        score_entries(
            models.matrix(df, ["day"]), models.for_each(days), ["day"], _MODEL_KEYS
        ),
        sums_path,
    )


def get_stored_days(
    spark: SparkSession, models: ModelSet, sums_path: str
) -> set[date | None]:
    """Return the days that have stored sums for all given models. None represents the base table."""
    if not list_committed_versions(spark, sums_path):
        return set()
    model_counts = (
        _read_stored_sums(spark, models, sums_path)
        .filter("slot = 0")
        .groupBy("day")
        .count()
    )
    return {
        day
        for day, n_models in model_counts.collect()
        if n_models == len(models.models)
    }


def compute_daily_models(
    spark: SparkSession, models: ModelSet, sums_path: str
) -> DataFrame:
    """Compute one-step model updates for each stored ``day``, using the base table and all days through that day."""
    sums_df = _read_stored_sums(spark, models, sums_path)
    running_total = F.sum("amount").over(
        Window.partitionBy("model_id", "slot").orderBy(F.asc_nulls_first("day"))
    )
    cumulative_df = sums_df.withColumn("amount", running_total).filter(
        "day IS NOT NULL"
    )
    days = sums_df.filter("day IS NOT NULL AND slot = 0").select("day").distinct()
    return apply_correction(cumulative_df, models.for_each(days), ["day"], _MODEL_KEYS)


def _read_stored_sums(
    spark: SparkSession, models: ModelSet, sums_path: str
) -> DataFrame:
    sums_df = read_upserted(spark, sums_path, ["day", "model_id", "slot"], SUMS_SCHEMA)
    return sums_df.filter(
        F.col("model_id").isin([model.model_id for model in models.models])
    )
