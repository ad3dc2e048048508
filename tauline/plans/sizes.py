"""Per-group row counts, computed once and passed to the operators whose plans depend on them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline.plans.materialize import checkpoint, literal_table


@dataclass(frozen=True)
class GroupSizes:
    """A ``table`` of group keys and ``n_rows``, with lower and upper bounds on the group size."""

    table: DataFrame
    smallest: int
    largest: int

    @classmethod
    def count(cls, df: DataFrame, keys: Sequence[str] = ()) -> GroupSizes:
        """Eagerly count the rows in each group. Without keys, the whole table is one group."""
        if not keys:
            return cls.one_group(df.sparkSession, df.count())
        return cls.of(df.groupBy(*keys).agg(F.count("*").alias("n_rows")))

    @classmethod
    def one_group(cls, spark: SparkSession, n_rows: int) -> GroupSizes:
        """Build the sizes for an ungrouped table with a known row count."""
        return cls(
            literal_table(spark, [(n_rows,)] if n_rows else [], "n_rows bigint"),
            n_rows,
            n_rows,
        )

    @classmethod
    def of(cls, group_counts: DataFrame) -> GroupSizes:
        """Build the sizes by checkpointing a table with one row per group and ``n_rows``. Other columns are kept."""
        table = checkpoint(group_counts)
        ((smallest, largest),) = table.selectExpr(
            "min(n_rows)", "max(n_rows)"
        ).collect()
        return cls(table, smallest or 0, largest or 0)

    def at_least(self, min_rows: int) -> GroupSizes:
        """Filter to groups with at least ``min_rows`` rows."""
        return GroupSizes(
            self.table.filter(f"n_rows >= {min_rows}"),
            max(self.smallest, min_rows),
            self.largest,
        )
