"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

A document that fits in the longest sequence is never split (Ding et al. 2024). Chunks are placed longest first, each
in the open bin, of any capacity, with the tightest fit. If none has room, a new bin is opened at the capacity with the
lowest estimated cost per token. Finally, each bin is resized to the cheapest capacity that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.llm.frames import column
from tauline.llm.pieces import PieceTokenizer
from tauline.plans.materialize import checkpoint

CAPACITIES = (512, 1024, 2048, 4096, 8192)
# Chunks are hash-partitioned into groups of about this size, each packed by a single task. Thousands of chunks give
# best fit enough choice that larger groups barely reduce padding.
GROUP_CHUNKS = 4096


def sequence_costs(
    capacities: Sequence[int] = CAPACITIES,
    overhead: float = 128,
    attention_tokens: float = 65_536,
) -> dict[int, float]:
    """Return the training cost, in tokens, of one sequence of each length.

    The cost is a fixed ``overhead``, a linear term and a quadratic attention term. The last two are equal at a length
    of ``attention_tokens``.
    """
    return {
        length: overhead + length * (1 + length / attention_tokens)
        for length in capacities
    }


def pack_documents(
    documents: DataFrame,
    tokenizer: PieceTokenizer,
    costs: Mapping[int, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run :func:`pack_sequences` on each text's token count plus one EOS token. Null and empty texts have no tokens."""
    text = column(text_col)
    return pack_sequences(
        documents, F.when(text != "", tokenizer.count(text) + 1), costs, id_col
    )


def pack_sequences(
    documents: DataFrame,
    n_tokens: Column,
    costs: Mapping[int, float] | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Pack each row's ``n_tokens`` into bins whose allowed capacities are the keys of ``costs``.

    Returns one row per chunk: the id, the chunk's ``token_start`` in its document, its ``n_tokens``, its ``bin_id``,
    that bin's ``capacity`` and the chunk's ``bin_offset``. A document that exceeds the maximum capacity is split into
    chunks of that size plus a remainder. Ties are broken by id and start offset, so the result does not depend on
    partitioning or row order.

    A row with a null or non-positive count produces one row with zero tokens and a null bin. Rows with null or
    duplicate ids are packed normally. Other columns are ignored, and empty input produces an empty result.
    """
    costs = dict(sorted((costs or sequence_costs()).items()))
    if min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError("lengths and their costs must be positive")
    max_length = max(costs)
    total = F.greatest(n_tokens.cast("long"), F.lit(0)).alias("total")
    lengths = checkpoint(
        documents.select(column(id_col).alias("id"), total)
        .groupBy("id", "total")
        .count()
    )
    n_groups = (
        lengths.selectExpr(f"sum(count * ceil(total / {max_length}))").first()[0] or 0
    ) // GROUP_CHUNKS + 1

    # Salt duplicate rows with a copy number so they spread across groups.
    salted = lengths.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {GROUP_CHUNKS})) AS first"
    ).selectExpr(
        "id",
        "total",
        f"explode(sequence(first, least(first + {GROUP_CHUNKS}, count) - 1)) AS copy",
    )
    chunks = salted.filter("total > 0").selectExpr(
        "*", f"explode(sequence(0L, total - 1, {max_length})) AS token_start"
    )
    chunks = chunks.selectExpr(
        "id",
        "token_start",
        f"least(total - token_start, {max_length}) AS n_tokens",
        f"pmod(xxhash64(id, total, copy, token_start), {n_groups}) AS group",
    )

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        ordered = group.sort_by(
            [
                ("n_tokens", "descending"),
                ("id", "ascending"),
                ("token_start", "ascending"),
            ]
        )
        bins, offsets, capacities = best_fit_decreasing(
            ordered["n_tokens"].to_pylist(), costs
        )
        bin_cols = {
            "bin_id": bins * n_groups + key[0].as_py(),
            "capacity": capacities[bins],
            "bin_offset": offsets,
        }
        return pa.table(
            {name: ordered[name] for name in ("id", "token_start", "n_tokens")}
            | bin_cols
        )

    null_bin_cols = [
        f"bigint(NULL) AS {name}" for name in ("bin_id", "capacity", "bin_offset")
    ]
    empty_docs = salted.filter("total = 0").selectExpr(
        "id", "0L AS token_start", "0L AS n_tokens", *null_bin_cols
    )
    packed = chunks.groupBy("group").applyInArrow(
        pack_group, empty_docs.schema.toNullable()
    )
    return packed.union(empty_docs).withColumnRenamed("id", id_col)


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's bin and offset, and each bin's capacity. ``sizes`` must be sorted in descending order."""
    sizes_asc = sizes[::-1]
    prefix_sums = [0, *accumulate(sizes_asc)]

    def cost_per_token(capacity: int, size: int, n_remaining: int) -> float:
        """Estimate a new bin's cost per token, counting only remaining chunks that fit alongside its first chunk."""
        free_space = capacity - size
        return costs[capacity] / (
            size
            + min(
                free_space,
                prefix_sums[bisect_right(sizes_asc, free_space, hi=n_remaining)],
            )
        )

    open_bins: list[tuple[int, int]] = []
    bins, offsets, bin_loads = [], [], []
    for n_remaining, size in zip(reversed(range(len(sizes))), sizes):
        if (best_fit := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            _, free_space = min(
                (cost_per_token(length, size, n_remaining), length)
                for length in costs
                if length >= size
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((length for length in costs if length >= load), key=costs.get)
        for load in bin_loads
    ]
    return np.array(bins), np.array(offsets), np.array(capacities)
