"""Blocked all-pairs comparison of items that share a join key, without materializing the item pairs as rows.

A similarity join indexes each *group* of items under several keys, and only items whose groups share a key can be
similar. Near-duplicates share dozens of keys, so a join on the keys would return each of their pairs dozens of times.
Instead, every group is bucketed by its most frequent key, which is almost always the same for near-duplicates, and
each bucket (``home``) is split into *blocks* of bounded size. The join on keys then pairs blocks rather than items.

A *tile* is a pair of blocks, or a block paired with itself. Every pair of items belongs to exactly one tile. A task
evaluates a tile as a matrix and returns one row per item: its number of links (matches) in the tile, and the smallest
node it is connected to.

Tiles can far outnumber blocks. Per-tile shuffles therefore run in sequential batches, or *waves*. Each wave frees its
shuffle files before the next starts, so disk usage scales with the number of blocks.

Aggregates are materialized by ``stage`` before they are joined. Adaptive query execution splits the skewed keys of a
join between materialized tables, but not when one side comes directly from an aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.llm.arrays import to_list_array
from tauline.llm.components import connected_components
from tauline.plans.joins import split_by_bloom_filter
from tauline.plans.materialize import Stage

BLOCK_ITEMS = 256
# A bucket with more blocks than this is treated as a hot key, whose tiles are worth pruning.
CROWD_BLOCKS = 16
# A wave may shuffle up to the size of its source table or these limits, whichever is larger.
WAVE_BYTES = 2**28
WAVE_PAIRS = 2**25
LINK_SCHEMA = "node long, reaches long, n_links long"

Comparison = Callable[[pa.Table, pa.Table], np.ndarray]


def find_shared_postings(postings: DataFrame, stage: Stage) -> DataFrame:
    """Return the postings ``(key, group, several)`` whose key has two or more items, with its frequency as ``crowd``.

    ``several`` indicates that the group itself has more than one item. Most keys have a single item, so a Bloom
    filter prunes their postings before the join.
    """
    key_counts = postings.groupBy("key").agg(
        F.sum(F.col("several").cast("int") + 1).alias("crowd")
    )
    key_counts = stage(key_counts.filter("crowd > 1"))
    _, candidates = split_by_bloom_filter(
        postings.drop("several"), key_counts, ["key"], stage
    )
    return candidates.join(key_counts, "key")


def assign_blocks(items: DataFrame, postings: DataFrame, stage: Stage) -> DataFrame:
    """Assign a ``block`` to each item ``(node, group, min_shared, stratum, load)`` that may have a link.

    An item can only link to one whose group has at least ``min_shared`` of its keys. Items from different strata
    never share a block, and ``load`` is the fraction of a block's capacity that an item's data uses.
    """
    buckets = postings.groupBy("group").agg(
        F.max(F.struct("crowd", "key")).key.alias("home"), F.count("*").alias("n")
    )
    bucketed = items.join(stage(buckets), "group").filter("n >= min_shared")
    bucketed = stage(bucketed.withColumn("home", F.xxhash64("home", "stratum")))
    n_blocks = F.ceil(F.sum(F.greatest("load", F.lit(1 / BLOCK_ITEMS))))
    with_counts = bucketed.join(
        stage(bucketed.groupBy("home").agg(n_blocks.alias("n_blocks"))), "home"
    )
    block, first_block = (
        F.xxhash64("home", F.pmod(salt, "n_blocks"))
        for salt in (F.xxhash64("node"), F.lit(0))
    )
    hub = F.when(F.col("n_blocks") > CROWD_BLOCKS, first_block)
    return with_counts.select(*items.columns, block.alias("block"), hub.alias("hub"))


def link_hot_keys(
    blocks: DataFrame,
    postings: DataFrame,
    find_links: Callable[[DataFrame, DataFrame], DataFrame],
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Connect most items of each hot key in linear time, for callers that need components but not link counts.

    ``find_links(blocks, tiles)`` compares each block of a hot key with that key's first block, the ``hub``. Returns
    those links and a new block assignment in which each large component has its own blocks. These blocks store the
    component id in ``clan`` and do not need to be compared with each other.
    """
    hub_tiles = blocks.filter("hub IS NOT NULL").selectExpr(
        "block AS guest", "hub AS host"
    )
    links = find_links(blocks, stage(hub_tiles.distinct()))
    components = connected_components(links.select("node", "reaches"), stage).toDF(
        "node", "clan"
    )
    large_components = (
        components.groupBy("clan").count().filter(F.col("count") >= BLOCK_ITEMS)
    )
    items = blocks.drop("block", "hub").join(
        components.join(stage(large_components), "clan", "semi"), "node", "left"
    )
    return links, stage(
        assign_blocks(
            items.withColumn("stratum", F.xxhash64("stratum", "clan")), postings, stage
        )
    )


def pair_blocks(
    blocks: DataFrame,
    postings: DataFrame,
    stage: Stage,
    size: str = "0",
    reach: str = "0",
) -> DataFrame:
    """Return the tiles ``(guest, host)`` whose blocks share enough keys for a link. ``host`` is the larger block.

    A shared key counts if, on each side, some posting's ``reach`` is at least the ``size`` of some posting on the
    other side. Both are SQL expressions over the columns of a posting and its item. Blocks from the same component
    (``clan``) are never joined.
    """
    aggs = [
        f"min({size}) AS size",
        f"max({reach}) AS reach",
        "min(min_shared) AS min_shared",
        "count(*) AS n_items",
    ]
    component_cols = ["clan"] if "clan" in blocks.columns else []
    probe = bounds = stage(
        postings.join(blocks, "group")
        .groupBy("key", "block", *component_cols)
        .agg(*map(F.expr, aggs))
    )
    join_condition = """
        a.key = b.key AND a.size <= b.reach AND b.size <= a.reach
        AND (a.block < b.block OR a.block = b.block AND a.n_items > 1)
    """
    if component_cols:
        key_components = bounds.selectExpr("key", "clan AS sought").distinct()
        probe = bounds.join(stage(key_components), "key").filter(
            "clan IS NULL OR clan IS DISTINCT FROM sought"
        )
        join_condition += " AND a.sought <=> b.clan"

    def build_wave_tiles(in_wave: Callable[[str], Column]) -> DataFrame:
        pairs = (
            probe.filter(in_wave("block"))
            .alias("a")
            .join(bounds.alias("b"), F.expr(join_condition))
        )
        tiles = pairs.groupBy(
            F.col("a.block").alias("low"), F.col("b.block").alias("high")
        ).agg(
            F.expr("count(*) >= min(greatest(a.min_shared, b.min_shared)) AS enough"),
            F.expr("max(a.n_items) > max(b.n_items) AS swap"),
        )
        return tiles.filter("enough").selectExpr(
            "IF(swap, high, low) AS guest", "IF(swap, low, high) AS host"
        )

    key_counts = bounds.groupBy("key").agg(F.count("*").alias("n"))
    n_bounds, n_pairs = key_counts.selectExpr(
        "zeroifnull(sum(n))", "zeroifnull(sum(n * (n + 1) DIV 2))"
    ).collect()[0]
    return _in_waves(build_wave_tiles, n_pairs / max(n_bounds, WAVE_PAIRS), stage)


def filter_paired_items(blocks: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the items whose block appears in a tile. ``travels`` flags blocks paired with a different block."""
    tile_blocks = tiles.selectExpr(
        "explode(array(guest, host)) AS block", "guest != host AS travels"
    )
    return blocks.join(
        tile_blocks.groupBy("block").agg(F.max("travels").alias("travels")), "block"
    )


def compare_tiles(
    tiles: DataFrame,
    items: DataFrame,
    compare: Comparison,
    stage: Stage,
    expand: Callable[[pa.Table], pa.Table] = lambda block: block,
) -> DataFrame:
    """Return one ``(node, reaches, n_links)`` row per item and tile in which the item has a link.

    ``items`` is the output of :func:`filter_paired_items`, with the number of ``copies`` each node represents and any
    columns ``compare`` needs to build the adjacency matrix between two blocks. A block is compared with itself in the
    task that groups it. For other tiles it is shuffled in compressed form, where a set of near-duplicates takes little
    more space than one of them. A ``guest`` block is shuffled once per tile, and a ``host`` block only once.
    ``expand`` converts a block to the format ``compare`` expects, for formats that are too large to shuffle.
    """

    def compare_and_serialize(block: pa.Table) -> pa.Table:
        expanded = expand(block)
        links = _compare_tile(compare, expanded, expanded).to_struct_array()
        packed = pa.array(
            [_serialize_block(block) if block["travels"][0].as_py() else None],
            pa.binary(),
        )
        return pa.table(
            {
                "block": block["block"][:1],
                "packed": packed,
                "links": to_list_array([0, len(links)], links),
            }
        )

    def compare_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_id = cached_block = None
        for batch in batches:
            for right_id, left, right in zip(
                batch["host"].to_pylist(), batch["left"], batch["right"]
            ):
                if right_id != cached_id:
                    cached_id = right_id
                    cached_block = expand(_deserialize_block(right))
                yield _compare_tile(
                    compare, expand(_deserialize_block(left)), cached_block
                )

    schema = f"block long, packed binary, links array<struct<{LINK_SCHEMA}>>"
    blocks = stage(items.groupBy("block").applyInArrow(compare_and_serialize, schema))
    packed = blocks.filter("packed IS NOT NULL").select("block", "packed")
    cross_block_tiles = tiles.filter("guest != host")

    def find_wave_links(in_wave: Callable[[str], Column]) -> DataFrame:
        left_blocks = cross_block_tiles.filter(in_wave("host")).join(
            packed.toDF("guest", "left"), "guest"
        )
        return left_blocks.join(packed.toDF("host", "right"), "host").mapInArrow(
            compare_pairs, LINK_SCHEMA
        )

    block_sizes = packed.selectExpr("block AS guest", "length(packed) AS size")
    block_stats = block_sizes.join(
        cross_block_tiles.groupBy("guest").agg(F.count("*").alias("n")), "guest", "left"
    )
    n_bytes, shuffle_bytes = block_stats.selectExpr(
        "zeroifnull(sum(size))", "zeroifnull(sum(size * n))"
    ).collect()[0]
    return blocks.select(F.inline("links")).union(
        _in_waves(find_wave_links, shuffle_bytes / max(n_bytes, WAVE_BYTES), stage)
    )


def assign_components(df: DataFrame, links: DataFrame, stage: Stage) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to a DataFrame with ``node`` and ``copies`` (duplicate count) columns."""
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("node", "reaches"), stage)
    joined = df.join(
        stage(link_counts.join(components, "node", "left")), "node", "left"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    return joined.withColumns(
        {"n_links": n_links, "component_id": F.coalesce("component_id", "node")}
    )


def _in_waves(
    part: Callable[[Callable[[str], Column]], DataFrame], load: float, stage: Stage
) -> DataFrame:
    """Compute a DataFrame in ``ceil(load)`` waves and union the results.

    ``part`` computes one wave. It receives a function that builds the wave's filter from a block id column name.
    """
    if load <= 1:
        return part(lambda _: F.lit(True))
    n_waves = math.ceil(load)

    def make_wave_filter(wave: int) -> Callable[[str], Column]:
        return lambda block: F.pmod(F.xxhash64(block), F.lit(n_waves)) == wave

    return reduce(
        DataFrame.union,
        [stage(part(make_wave_filter(wave))) for wave in range(n_waves)],
    )


def _serialize_block(block: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(block.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_block(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


def _compare_tile(
    compare: Comparison, left: pa.Table, right: pa.Table
) -> pa.RecordBatch:
    adjacency = compare(left, right)
    if left is right:
        adjacency = np.triu(adjacency, 1)
        adjacency |= adjacency.T
    nodes = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
    n_links = np.concatenate(
        [adjacency @ right["copies"].to_numpy(), left["copies"].to_numpy() @ adjacency]
    )
    if left is right:
        n_links[len(left) :] = 0
        np.fill_diagonal(adjacency, True)
    has_links = n_links > 0
    min_nodes = _propagate_min_node(adjacency, nodes)
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "reaches": min_nodes[has_links],
            "n_links": n_links[has_links],
        }
    )


def _propagate_min_node(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Propagate the minimum node id between the rows and columns of an adjacency matrix until convergence."""
    n_rows = len(adjacency)
    sentinel = np.iinfo(np.int64).max
    while True:
        row_labels = np.minimum(
            labels[:n_rows], np.where(adjacency, labels[n_rows:], sentinel).min(axis=1)
        )
        column_labels = np.minimum(
            labels[n_rows:], np.where(adjacency.T, row_labels, sentinel).min(axis=1)
        )
        new_labels = np.concatenate([row_labels, column_labels])
        if (new_labels == labels).all():
            return labels
        labels = new_labels
