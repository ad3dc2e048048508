"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline.functions import sql
from tauline.plans.ordering import top_k_per_group

MAX_CLASSES = 10_000


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return F.col(sql.name(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for n in count() if (name := f"_work_{n}") not in existing_names)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = temp_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small dictionary, returning null if it is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key) if entries else F.lit(None)


def shipped[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of bounded size and return a function that rebuilds it inside a task.

    Only the fields are broadcast, so the class does not have to be importable on executors.
    """
    broadcast_fields = spark.sparkContext.broadcast(vars(model))
    model_cls = type(model)
    return lambda: model_cls(**broadcast_fields.value)


def sample_per_class(
    examples: DataFrame, per_class: int, total: int
) -> tuple[DataFrame, dict]:
    """Return a bounded stratified sample of ``(label, item)`` rows, and the input row count for each label.

    Each label keeps the ``per_class`` distinct items with the lowest hashes, capped at an equal share of ``total``.
    ``place`` is their 1-based rank. The sample does not depend on row order or partitioning, and only about twice
    the sample size is shuffled.
    """
    counts = dict(examples.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"expected a label column, but found over {MAX_CLASSES} distinct values"
        )
    quota = max(1, min(per_class, total // max(len(counts), 1)))
    uniform_hash = F.shiftrightunsigned(F.xxhash64("item"), 1) / 2.0**63
    fraction = map_lookup(
        F.col("label"),
        {label: (2.0 * quota + 50) / n_rows for label, n_rows in counts.items()},
    )
    candidates = examples.filter(uniform_hash < fraction).distinct()
    return top_k_per_group(candidates, quota, [uniform_hash], ["label"]), counts
