"""Data preparation queries: design matrix construction, pilot sampling and block assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline.listings import NUMERIC_FEATURES, PRICE_MODEL
from tauline.operators import blocks, prepare, sampling, statistics, sums
from tauline.operators.design import Design, PreparedDesign
from tauline.queries.tables import COVARIATES, load_complete_listings, table

PILOT_FRACTION = 0.01
N_MACHINES = 10


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 29 model columns from all listings."""
    return prepare.project_columns(
        table(spark, data_dir, "listings"), PRICE_MODEL.columns
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and model columns of listings with no missing or invalid model values."""
    return load_complete_listings(spark, data_dir, ["listing_id"])


def log_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price and log price. The log is null unless the price is finite and positive."""
    return prepare.log_response(
        table(spark, data_dir, "listings").select("listing_id", "price"),
        "price",
        "log_price",
    )


def add_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend an intercept column to the numeric features of complete listings."""
    return prepare.add_intercept(
        prepare.project_columns(
            load_complete_listings(spark, data_dir), NUMERIC_FEATURES
        )
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log price and standardized numeric features (zero mean, unit variance) of complete listings."""
    complete_df = load_complete_listings(spark, data_dir, ["listing_id"])
    scales = statistics.get_column_scales(
        statistics.describe_columns(complete_df, NUMERIC_FEATURES).collect(),
        NUMERIC_FEATURES,
    )
    scaled_df = prepare.standardize(
        prepare.log_response(complete_df, "price", "log_price"), scales
    )
    return prepare.project_columns(
        scaled_df, ["listing_id", "log_price", *NUMERIC_FEATURES]
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete listing's log price and features. The ``features`` metadata lists the ``terms``."""
    complete_df = load_complete_listings(spark, data_dir, ["listing_id"])
    return PreparedDesign.fit(complete_df, PRICE_MODEL).design.matrix(
        complete_df, ["listing_id"]
    )


def design_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify terms, including reference levels, that are exactly or nearly collinear with earlier terms."""
    complete_df = load_complete_listings(spark, data_dir)
    fitted_design = PreparedDesign.fit(complete_df, PRICE_MODEL).design
    full_design = Design.of(
        PRICE_MODEL, fitted_design.statistics, fitted_design.levels, all_levels=True
    )
    return sums.collinearity(full_design.matrix(complete_df), full_design.names)


def sample_bernoulli(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible 1% Bernoulli sample of complete listings."""
    return sampling.sample_bernoulli(
        load_complete_listings(spark, data_dir, ["listing_id"]), PILOT_FRACTION, seed
    )


def sample_fixed_size(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible simple random sample of ``sqrt(N) * ln(N)`` study rows for the pilot fit."""
    samples_df = table(spark, data_dir, "study_samples")
    return sampling.sample_fixed_size(samples_df, seed=seed, row_key=["row_id"]).drop(
        "draw"
    )


def blocks_systematic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign study rows round-robin by ID to blocks of about 10,000 rows."""
    row_ids_df = table(spark, data_dir, "study_samples").select("row_id")
    return blocks.assign_round_robin_blocks(
        row_ids_df, F.col("row_id"), blocks.block_count(row_ids_df.count())
    )


def blocks_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split study rows into ten contiguous blocks, ordered by ID."""
    return blocks.assign_contiguous_blocks(
        table(spark, data_dir, "study_samples").select("row_id"), ["row_id"], N_MACHINES
    )


def order_by_row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank study rows by the sum of their covariates."""
    return blocks.order_by_row_sum(
        table(spark, data_dir, "study_samples"), COVARIATES, "row_id"
    )
