"""Schemas and readers for the input tables. Each is a Parquet file or directory named ``<name>.parquet``.

* ``listing_archives``: zipped raw exports, one per row.
* ``raw_lines``, ``clean_lines``, ``timing_lines``: numbered lines from raw exports, cleaned CSV files and
  transfer timing logs.
* ``listings``: the typed observation table. It has no primary key and may contain duplicate rows.
* ``listing_feed``: new and updated listings. A ``feed_id`` may arrive late or be redelivered as an exact duplicate.
* ``saved_stats``, ``saved_levels``, ``saved_models``: scaling statistics, levels and models from previous fits.
* ``study_samples``, ``study_estimates``: regression samples with true slopes of 1, and previously logged estimates.
* ``lineitem``, ``embeddings``: order line items and high-dimensional vectors, on which some queries reuse the operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline import listings
from tauline.operators.estimators import Samples
from tauline.operators.model_set import ModelSet
from tauline.operators.records import LEVELS_SCHEMA, TERMS_TYPE, get_latest_models
from tauline.operators.statistics import STATISTICS_SCHEMA
from tauline.plans.materialize import new_staging_path, spread
from tauline.session import apply_recommended_settings
from tauline.sources.lines import LINES_SCHEMA

COVARIATES = ["x1", "x2", "x3", "x4", "x5", "x6"]
STREAM_BATCH_BYTES_PER_CORE = 128 * 2**20

SCHEMAS = {
    "listing_archives": "archive_id bigint, file_name string, content binary",
    "raw_lines": LINES_SCHEMA,
    "clean_lines": LINES_SCHEMA,
    "timing_lines": LINES_SCHEMA,
    "listings": listings.SCHEMA,
    "listing_feed": listings.FEED_SCHEMA,
    "study_samples": f"row_id bigint, run_id bigint, {' double, '.join(COVARIATES)} double, y double",
    "study_estimates": "run_id bigint, sample_size bigint, tau double, layout string, estimator string, "
    "term string, estimate double",
    "saved_stats": STATISTICS_SCHEMA,
    "saved_levels": LEVELS_SCHEMA,
    "saved_models": f"model_id bigint, tau double, saved_at timestamp_ntz, bandwidth double, terms {TERMS_TYPE}",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = apply_recommended_settings(spark).read
    return (reader.schema(SCHEMAS[name]) if name in SCHEMAS else reader).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream. The path is a glob pattern so that single-file tables are also accepted."""
    batch_bytes = spark.sparkContext.defaultParallelism * STREAM_BATCH_BYTES_PER_CORE
    reader = (
        apply_recommended_settings(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new staging path on the cluster's shared storage."""
    return output or new_staging_path(spark, "output")


def listing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and repartition the archives, which cost far more to process than their on-disk size suggests."""
    return spread(table(spark, data_dir, "listing_archives"))


def load_complete_listings(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Load the price model columns and ``extra_columns`` for listings with no missing or invalid model values."""
    return listings.PRICE_MODEL.complete_rows(
        table(spark, data_dir, "listings"), extra_columns
    )


def load_complete_feed(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Load complete feed listings with ``feed_id``. Redeliveries are exact duplicates, removable with ``distinct``."""
    return listings.PRICE_MODEL.complete_rows(
        table(spark, data_dir, "listing_feed"), ["feed_id", *extra_columns]
    )


def load_price_models(
    spark: SparkSession, data_dir: str, taus: Sequence[float] | None = None
) -> ModelSet:
    """Load the latest saved model for each quantile level, optionally filtered to ``taus``."""
    models_df = get_latest_models(table(spark, data_dir, "saved_models"))
    models_df = (
        models_df if taus is None else models_df.filter(F.col("tau").isin(list(taus)))
    )
    return ModelSet.from_tables(
        models_df, *side_tables(spark, data_dir), listings.PRICE_MODEL
    )


def side_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the scaling statistics and categorical levels used to fit the saved models."""
    return table(spark, data_dir, "saved_stats"), table(spark, data_dir, "saved_levels")


def study_samples(
    spark: SparkSession,
    data_dir: str,
    group_keys: Sequence[str] = (),
    min_rows: int = 1,
) -> Samples:
    """Load the study rows as a single regression sample, or as one sample per value of ``group_keys``."""
    return Samples.of(
        table(spark, data_dir, "study_samples"),
        "y",
        COVARIATES,
        "row_id",
        group_keys,
        min_rows,
    )
