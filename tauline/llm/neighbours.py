"""Maximum inner product search using randomly rotated binary codes (RaBitQ; Gao and Long 2024).

Each vector is centred, randomly rotated and quantized to its sign bits. Together with two scalar factors, these bits
give an unbiased estimate of any inner product and an error bound. A query computes exact inner products only for
vectors whose upper bound could still place them in the current top k.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.llm.arrays import flatten_list_array, to_list_array
from tauline.llm.frames import column, shipped, expand_struct
from tauline.llm.vectors import as_matrix, is_valid_vector, random_rotation
from tauline.plans.materialize import checkpoint, scratch_tables
from tauline.plans.ordering import top_k_per_group

QUERY_BITS = 4
MIN_CODE_BITS = 128
# Each task processes one index block and one query block, each with about this many vector components.
INDEX_BLOCK_CELLS = 2**20
QUERY_BLOCK_CELLS = 2**20

FOUND_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class Quantizer:
    """The centroid and rotation matrix. The rotation pads vectors to a multiple of 64 dimensions, one per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> pa.StructArray:
        """Return each vector's sign ``bits``, bias-correcting ``scale`` factor and standard ``error``."""
        rotated = (vectors - self.centre) @ self.rotation
        n_bits = self.rotation.shape[1]
        l2_norm = np.linalg.norm(rotated, axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        cosine = np.divide(
            l1_norm,
            l2_norm * math.sqrt(n_bits),
            out=np.ones_like(l2_norm),
            where=l2_norm > 0,
        )
        scale = l2_norm / (cosine * math.sqrt(n_bits))
        error = l2_norm * np.sqrt(np.maximum(cosine**-2 - 1, 0) / (n_bits - 1))
        words = _pack_bits(rotated > 0).view(np.int64)
        bits = to_list_array(np.arange(len(words) + 1) * words.shape[1], words.ravel())
        return pa.StructArray.from_arrays(
            [bits, scale, error], ["bits", "scale", "error"]
        )


class CodeBlock:
    """The binary codes of one index block, laid out for vectorized comparison with a query."""

    def __init__(self, quantizer: Quantizer, block: pa.Table) -> None:
        words = (
            flatten_list_array(block["bits"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(len(block), -1)
        )
        self.quantizer = quantizer
        self.words = words.T.copy()
        self.n_ones = np.bitwise_count(words).sum(axis=1)
        self.scale = block["scale"].to_numpy()
        self.error = block["error"].to_numpy()

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query's estimated inner product with each vector, and its standard error.

        The query is quantized to a few bits per dimension, so its product with a code takes only a few popcounts.
        """
        rotated = query @ self.quantizer.rotation
        low = rotated.min()
        step = np.ptp(rotated) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - low) / step).astype(np.uint8)
        quantized_dot = np.zeros(self.words.shape[1], np.uint32)
        for bit in reversed(range(QUERY_BITS)):
            quantized_dot *= 2
            for words, bit_plane in zip(self.words, _pack_bits(levels >> bit & 1)):
                quantized_dot += np.bitwise_count(words & bit_plane)
        signed_sum = (
            2 * (step * quantized_dot + low * self.n_ones) - (low + step * levels).sum()
        )
        return (
            query @ self.quantizer.centre + self.scale * signed_sum,
            np.linalg.norm(query) * self.error,
        )


@dataclass(frozen=True)
class OneBitIndex:
    """A vector index: a ``table`` of ``n_vectors`` rows with ``id``, ``vector`` and binary code, and its quantizer."""

    table: DataFrame
    n_vectors: int
    quantizer: Quantizer

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        seed: int = 0,
    ) -> OneBitIndex:
        """Build an index by quantizing all valid vectors relative to their centroid.

        A row is dropped if its id is null, or its vector is null, empty or zero, has a null or non-finite component,
        or does not have the most common dimension. Rows are deduplicated by id, keeping the greatest vector. Other
        columns are ignored, and empty input produces an index that returns no results.
        """
        with scratch_tables(embeddings.sparkSession) as stage:
            valid_df = stage(_select_valid_embeddings(embeddings, id_col, vector_col))
            length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
            dimension, n_vectors = length_counts.orderBy(
                F.desc("count"), "length"
            ).first() or (1, 0)
            valid_df, centroid = valid_df.filter(
                F.size("vector") == dimension
            ), np.zeros(dimension)
            for pos, mean in (
                valid_df.select(F.posexplode("vector"))
                .groupBy("pos")
                .avg("col")
                .collect()
            ):
                centroid[pos] = mean
            n_bits = max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64))
            quantizer = Quantizer(
                centroid,
                random_rotation(dimension, n_bits, np.random.default_rng(seed)),
            )
            get_quantizer = shipped(embeddings.sparkSession, quantizer)

            @F.arrow_udf("bits array<long>, scale double, error double")
            def encode(vectors: pa.Array) -> pa.Array:
                return get_quantizer().encode(as_matrix(vectors))

            return cls(
                checkpoint(expand_struct(valid_df, encode("vector"))),
                n_vectors,
                quantizer,
            )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        skip_own_id: bool = True,
        confidence: float = 2.5,
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query, as ``query_id``, ``rank``, id and ``score``.

        Scores are exact inner products in double precision, with ties broken by ascending id. A vector is reranked
        unless its estimate is more than ``confidence`` standard errors below the k-th score of its block. Queries
        are validated and deduplicated as in :meth:`build`, and invalid queries produce no rows.
        """
        if k < 1:
            raise ValueError("k must be positive")
        spark = queries.sparkSession
        dimension = len(self.quantizer.centre)
        query_df = checkpoint(
            _select_valid_embeddings(queries, id_col, vector_col).filter(
                F.size("vector") == dimension
            )
        )
        n_blocks = {
            "index_block": self.n_vectors * dimension // INDEX_BLOCK_CELLS + 1,
            "query_block": query_df.count() * dimension // QUERY_BLOCK_CELLS + 1,
        }
        get_quantizer = shipped(spark, self.quantizer)

        def group_by_tile(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
            df = df.withColumn(
                hash_col,
                F.pmod(F.xxhash64("id"), F.lit(n_blocks[hash_col])).cast("int"),
            )
            df = df.withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(n_blocks[replica_col] - 1))),
            )
            return df.groupBy(*n_blocks)

        def search_block(query_block: pa.Table, block: pa.Table) -> pa.Table:
            return _search_block(
                get_quantizer(), query_block, block, k, skip_own_id, confidence
            )

        tiles = group_by_tile(query_df, "query_block", "index_block").cogroup(
            group_by_tile(self.table, "index_block", "query_block")
        )
        tile_results = tiles.applyInArrow(
            search_block, "query_id long, ids array<long>, scores array<double>"
        )
        hits = tile_results.select(
            "query_id", F.inline(F.arrays_zip("ids", "scores")).alias("id", "score")
        )
        top_k = top_k_per_group(hits, k, [F.desc("score"), "id"], ["query_id"])
        return top_k.select(
            "query_id", F.col("place").alias("rank"), F.col("id").alias(id_col), "score"
        )


def _select_valid_embeddings(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = embeddings.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    valid_df = df.filter(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _search_block(
    quantizer: Quantizer,
    queries: pa.Table,
    block: pa.Table,
    k: int,
    skip_own_id: bool,
    confidence: float,
) -> pa.Table:
    """Return each query's top k in one block. The highest estimates are scored first to set the pruning threshold."""
    if not queries or not block:
        return FOUND_SCHEMA.empty_table()
    codes = CodeBlock(quantizer, block)
    ids = block["id"].to_numpy()
    vectors = as_matrix(block["vector"])
    shortlist_size, results = min(4 * k, len(ids)), []

    def rerank(
        candidates: np.ndarray, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = (
            candidates[ids[candidates] != query_id] if skip_own_id else candidates
        )
        scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort([ids[candidates], -scores])[:k]
        return ids[candidates[top_k]], scores[top_k]

    for query_id, query in zip(queries["id"].to_pylist(), as_matrix(queries["vector"])):
        estimate, error = codes.estimate(query)
        shortlist = np.argpartition(estimate, -shortlist_size)[-shortlist_size:]
        _, scores = rerank(shortlist, query_id, query)
        is_candidate = estimate + confidence * error >= (
            scores[-1] if len(scores) == k else -np.inf
        )
        is_candidate[shortlist] = True
        results.append(
            (query_id, *rerank(np.flatnonzero(is_candidate), query_id, query))
        )
    return pa.table([list(values) for values in zip(*results)], schema=FOUND_SCHEMA)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view(np.uint64)
