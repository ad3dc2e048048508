"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline.plans.materialize import literal_table

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wa xi yo zü".split()


def random_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate ``n_words`` words of two to four random syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_partitioned_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a checkpointed DataFrame with three partitions."""
    return literal_table(spark, rows, schema).repartition(3).checkpoint()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_partitioned_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with output and temporary columns, and one that must pass through unchanged."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*names, "_work_0", "_WORK_1", "id", "count", "a.b"]
        }
    )


def classes_of(adjacency: np.ndarray) -> list[tuple[int, int]]:
    """Return each node's component id (smallest reachable node) and degree, by DFS on a symmetric adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(adjacency), dtype=bool)
    component_ids: dict[int, int] = {}
    for root in range(len(adjacency)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += np.flatnonzero(adjacency[node]).tolist()
    return [
        (component_ids[node], int(edges.sum())) for node, edges in enumerate(adjacency)
    ]
