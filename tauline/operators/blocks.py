"""Assign rows to blocks that simulate the distribution of data across machines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.functions import sql
from tauline.plans.ordering import number_rows
from tauline.plans.sizes import GroupSizes

ROWS_PER_BLOCK = 10_000


def block_count(n_rows: int, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """Return the number of blocks needed for ``n_rows`` rows, including a final partial block."""
    return -(-n_rows // rows_per_block)


def row_and_block_count(
    df: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return a single-row DataFrame with the row count ``n_rows`` and block count ``n_blocks``."""
    return df.selectExpr(
        "count(*) AS n_rows",
        f"(count(*) + {rows_per_block - 1}) DIV {rows_per_block} AS n_blocks",
    )


def assign_round_robin_blocks(
    df: DataFrame, row_number: Column, n_blocks: int
) -> DataFrame:
    """Assign rows round-robin by an integer ``row_number``, adding a zero-based ``block_id`` and ``n_blocks``."""
    block_id = F.pmod(row_number.cast("long"), F.lit(max(n_blocks, 1)))
    return df.withColumns(
        {"block_id": block_id, "n_blocks": F.lit(n_blocks).cast("long")}
    )


def assign_contiguous_blocks(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n_blocks: int,
    keys: Sequence[str] = (),
    max_group_size: int | None = None,
) -> DataFrame:
    """Split each ordered group into blocks of ``ceil(N / n_blocks)`` rows, adding 1-based ``row_no`` and ``block_id``.

    Only the last block can be smaller, whereas ``ntile`` would balance the block sizes.
    """
    block_id = F.expr(
        f"(row_no - 1) DIV ((n_rows + {n_blocks - 1}) DIV {n_blocks}) + 1"
    )
    return (
        number_rows(df, order_by, keys, max_group_size)
        .withColumn("block_id", block_id)
        .drop("n_rows")
    )


def contiguous_block_sizes(group_sizes: GroupSizes, n_blocks: int) -> GroupSizes:
    """Compute the block sizes that :func:`assign_contiguous_blocks` produces for the given group sizes."""
    block_size = f"((n_rows + {n_blocks - 1}) DIV {n_blocks})"
    blocks_df = group_sizes.table.selectExpr(
        "*", f"explode(sequence(1L, (n_rows - 1) DIV {block_size} + 1)) AS block_id"
    )
    sizes_df = blocks_df.withColumn(
        "n_rows", F.expr(f"least({block_size}, n_rows - (block_id - 1) * {block_size})")
    )
    return GroupSizes(
        sizes_df,
        max(group_sizes.smallest // n_blocks - n_blocks, 0),
        block_count(group_sizes.largest, n_blocks),
    )


def row_sum(columns: Sequence[str]) -> Column:
    """Cast the columns to double and sum them from left to right."""
    return F.expr(" + ".join(f"double({name})" for name in sql.names(columns)))


def order_by_row_sum(
    df: DataFrame,
    columns: Sequence[str],
    row_key: str,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the row key, ``keep_columns``, ``row_sum`` and ``row_no`` ranked by that sum (the least random layout)."""
    summed_df = df.select(row_key, *keep_columns, row_sum(columns).alias("row_sum"))
    return number_rows(summed_df, ["row_sum", row_key]).drop("n_rows")
