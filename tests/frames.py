"""Helpers for building small DataFrames and inspecting query plans."""

from __future__ import annotations

import contextlib
import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def make_df(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from named columns. A 2-D array becomes an array column.

    Checkpointing makes Spark process it in multiple tasks instead of inlining it in the plan as a local relation.
    """
    column_data = {
        name: list(v) if isinstance(v, np.ndarray) and v.ndim == 2 else v
        for name, v in columns.items()
    }
    return spark.createDataFrame(pa.table(column_data)).checkpoint()


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executors = context.statusStore().executorList(False)
    return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))
