"""Helpers that materialize DataFrames for reuse. All of them tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tauline-"))
    return configured_dir or sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage. Cheaper than staging for summaries and samples."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_models(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint a table with a few rows per group. Without ``keys`` it is small enough to be a local relation."""
    return (
        checkpoint(models)
        if keys
        else models.sparkSession.createDataFrame(models.toArrow(), models.schema)
    )


def staged(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to the checkpoint directory as Parquet and read it back. Preferred for full tables.

    The files are deleted when the application exits.
    """
    spark = df.sparkSession
    staging_dir = new_staging_path(spark, "staged")
    df.write.options(**options).parquet(staging_dir)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def scratch_tables(spark: SparkSession, **options: str) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame in the checkpoint directory, for jobs with several large steps.

    Each step's shuffle files are released once its table is written, so a job only needs disk space for its largest
    step. The tables are deleted when the context exits, so the job must :func:`checkpoint` anything it returns.
    """
    scratch_dir = new_staging_path(spark, "scratch")

    def stage(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.options(**options).parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        with setting(spark, SHUFFLE_CLEANUP, "true"):
            yield stage
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If contexts overlap, the first one entered restores it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        elif previous != value:
            spark.conf.set(key, previous)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has far too few partitions; otherwise return it as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 4 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few rows of settings or coefficients. Reading it triggers no Spark job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
