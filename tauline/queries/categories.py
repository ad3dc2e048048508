"""Queries that count, select and encode the levels of the listings' categorical features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline.listings import CATEGORICAL_FEATURES, KEEP_TOP
from tauline.operators import encoding, levels, statistics
from tauline.operators.encoding import Encoding, index_column
from tauline.operators.prepare import project_columns
from tauline.queries.tables import (
    load_complete_feed,
    load_complete_listings,
    resolve_output_dir,
    table,
)
from tauline.sources.versions import publish, read_latest

# High-cardinality string columns that are candidate categorical features.
WIDE_COLUMNS = ["city", "model_name", "sp_id", "trim_name"]
# Columns with up to thousands of levels, all of which are one-hot encoded.
WIDE_CATEGORIES = [
    "sp_id",
    "model_name",
    "trimid",
    "city",
    "exterior_color",
    "interior_color",
]
THRESHOLDS = (0.3, 0.5, 0.9, 1.0)
EMBEDDING_WIDTH = 64


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per level of each categorical feature, treating null as a level."""
    return statistics.level_counts(
        table(spark, data_dir, "listings"), CATEGORICAL_FEATURES
    )


def cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each feature's levels by descending frequency and compute their cumulative share of listings."""
    return levels.cumulative_share(level_counts(spark, data_dir))


def top_k_levels(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent values of each categorical feature and high-cardinality string column."""
    counts = statistics.level_counts(
        table(spark, data_dir, "listings"), CATEGORICAL_FEATURES + WIDE_COLUMNS
    )
    return levels.top_k_levels(counts, k)


def select_top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the levels kept and the rows lumped at each threshold, to help choose the number of features."""
    return levels.select_top_levels(level_counts(spark, data_dir), THRESHOLDS)


def dropped_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find levels in the listings that have no index in the saved dictionary and would therefore be lumped."""
    return levels.find_dropped_levels(
        level_counts(spark, data_dir), table(spark, data_dir, "saved_levels")
    )


def level_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None, reuse: bool = False
) -> DataFrame:
    """Build and save the price model's level dictionary from complete listings, or load it if ``reuse`` is set."""
    levels_dir = f"{resolve_output_dir(spark, output)}/levels"
    if reuse:
        return read_latest(spark, levels_dir)
    counts = statistics.level_counts(
        load_complete_listings(spark, data_dir), CATEGORICAL_FEATURES
    )
    return publish(levels.build_level_dictionary(counts, KEEP_TOP), levels_dir)


def encoding_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the level dictionary and read it back as a later run would."""
    output = resolve_output_dir(spark, output)
    level_dictionary(spark, data_dir, output)
    return level_dictionary(spark, data_dir, output, reuse=True)


def lump_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lump rare and missing values into one level, and return each listing's levels and their indexes."""
    indexed = encoding.index_levels(
        *_load_categories_and_dictionary(spark, data_dir), CATEGORICAL_FEATURES
    )
    return indexed.select(
        "listing_id",
        *CATEGORICAL_FEATURES,
        F.array(*map(index_column, CATEGORICAL_FEATURES)).alias("level_indexes"),
    )


def index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's level indexes, one column per feature, where 0 is the most frequent level."""
    return encoding.index_levels(
        *_load_categories_and_dictionary(spark, data_dir), CATEGORICAL_FEATURES
    ).drop(*CATEGORICAL_FEATURES)


def encode_categoricals(
    spark: SparkSession, data_dir: str, output: str | None = None, dense: bool = False
) -> DataFrame:
    """Fit the encoding on all listings, save its dictionary as ``levels``, and one-hot encode each listing.

    Return the active indices, or a dense array if ``dense`` is set.
    """
    categories = _load_categories(spark, data_dir)
    dictionary = publish(
        _build_dictionary(categories), f"{resolve_output_dir(spark, output)}/levels"
    )
    sparse = encoding.encode_sparse(categories, dictionary, CATEGORICAL_FEATURES).drop(
        *CATEGORICAL_FEATURES
    )
    return (
        sparse.select("listing_id", encoding.dense_indicators().alias("indicators"))
        if dense
        else sparse
    )


def encode_wide_categories(
    spark: SparkSession, data_dir: str, output: str | None = None, form: str = "places"
) -> DataFrame:
    """One-hot encode the listings and the feed using every seller, model, trim, city and colour in the listings.

    The dictionary is saved as ``levels`` and read back before use. Each row's sparse ML vector is published to
    ``vectors``. ``form`` sets the result format: ``places`` (active indices), ``vector`` or ``dense`` (an array).
    """
    dense_features = encoding.dense_indicators().alias("features")
    columns_by_form = {
        "places": ["n_features", "active"],
        "vector": ["features"],
        "dense": [dense_features],
    }
    if form not in columns_by_form:
        raise ValueError(
            f"the form must be one of {', '.join(columns_by_form)}, not {form}"
        )
    output = resolve_output_dir(spark, output)
    columns = ["listing_id", *WIDE_CATEGORIES]
    listings = project_columns(table(spark, data_dir, "listings"), columns)
    counts = statistics.level_counts(listings, WIDE_CATEGORIES)
    dictionary = publish(
        levels.build_level_dictionary(counts, 1.0, drop_last=False), f"{output}/levels"
    )
    feed = project_columns(
        table(spark, data_dir, "listing_feed"), ["feed_id", *columns]
    ).distinct()
    encoded = encoding.encode_sparse(
        feed.unionByName(listings, allowMissingColumns=True),
        dictionary,
        WIDE_CATEGORIES,
    )
    vectors = encoded.withColumn(
        "features", encoding.sparse_vector(F.col("active"), F.col("n_features"))
    )
    return publish(vectors.drop(*WIDE_CATEGORIES), f"{output}/vectors").select(
        "feed_id", "listing_id", *columns_by_form[form]
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode wheel system and body type with a named column per saved level, excluding the baselines."""
    columns = ["wheel_system", "body_type"]
    saved_encoding = Encoding.from_dictionary(
        table(spark, data_dir, "saved_levels"), columns
    )
    listings = table(spark, data_dir, "listings").select("listing_id", *columns)
    return saved_encoding.one_hot(listings, drop_last=True).drop(*columns)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each listing's indicators into one dense array, excluding each feature's baseline level."""
    categories, dictionary = _load_categories_and_dictionary(spark, data_dir)
    fitted_encoding = Encoding.from_dictionary(dictionary, CATEGORICAL_FEATURES)
    return fitted_encoding.assemble(categories, "indicators", drop_last=True).drop(
        *CATEGORICAL_FEATURES
    )


def expand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each embedding into 64 numbered columns."""
    embeddings = table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>")
    )
    return encoding.expand_features(embeddings, "embedding", EMBEDDING_WIDTH)


def apply_saved_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the feed with the saved dictionary, so that feature indices stay stable."""
    saved_encoding = Encoding.from_dictionary(
        table(spark, data_dir, "saved_levels"), CATEGORICAL_FEATURES
    )
    feed = project_columns(
        table(spark, data_dir, "listing_feed"),
        ["feed_id", "listing_id", *CATEGORICAL_FEATURES],
    ).distinct()
    return saved_encoding.assemble(feed, "indicators", drop_last=True).drop(
        *CATEGORICAL_FEATURES
    )


def level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each level's share of the feed with its saved share, to detect when the dictionary needs refitting."""
    feed = project_columns(
        load_complete_feed(spark, data_dir), ["feed_id", *CATEGORICAL_FEATURES]
    ).distinct()
    return levels.level_drift(
        statistics.level_counts(feed, CATEGORICAL_FEATURES),
        table(spark, data_dir, "saved_levels"),
    )


def _load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_columns(
        table(spark, data_dir, "listings"), ["listing_id", *CATEGORICAL_FEATURES]
    )


def _build_dictionary(categories: DataFrame) -> DataFrame:
    return levels.build_level_dictionary(
        statistics.level_counts(categories, CATEGORICAL_FEATURES),
        KEEP_TOP,
        drop_last=False,
    )


def _load_categories_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    categories = _load_categories(spark, data_dir)
    return categories, _build_dictionary(categories)
