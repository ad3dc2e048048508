"""Near-duplicate detection for embeddings, using the spherical-cap filters of Becker et al. (2016).

A filter is a direction, and a vector passes it if their inner product exceeds the cap height. Similar vectors pass
many of the same filters, while unrelated ones rarely collide, provided there are billions of filters. A *product code*
makes this tractable: each direction concatenates one codeword from each of four codebooks of a few hundred random
codewords, so the filters that a vector passes can be enumerated without scanning the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.llm import tiles
from tauline.llm.frames import column
from tauline.llm.vectors import (
    as_matrix,
    is_valid_vector,
    random_rotation,
    normalize_rows,
)
from tauline.plans.materialize import checkpoint, scratch_tables

N_CODEBOOKS = 4
MIN_DIMENSION = 64
LIST_SIZE = 16
DECODE_BATCH_ROWS = 1024
TRIAL_PAIRS = 4096


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    miss_rate: float = 1e-5,
    seed: int = 0,
) -> DataFrame:
    """Link vectors of the same dimension (and ``label_col``, if given) with cosine similarity >= ``threshold``.

    Returns one row per integer id: ``n_links`` (the number of directly linked vectors), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether its id is the component id). Every link is verified
    in double precision. The false negative rate is about ``miss_rate`` for pairs exactly at the threshold, much lower
    for more similar pairs, and zero for exact duplicates.

    Vectors that are null, empty or zero, contain a null or non-finite element, or have a null label are never linked.
    Rows with a null id are dropped. Rows are deduplicated by id, keeping the valid vector that sorts last. Other
    columns are ignored, and empty input returns an empty result.
    """
    if not (0.7 <= threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "threshold must lie between 0.7 and 1, and miss_rate between 0 and 1"
        )
    vector = column(vector_col)
    label = column(label_col) if label_col else F.lit(0)
    point = F.when(
        is_valid_vector(vector) & label.isNotNull(),
        F.struct(vector.alias("vector"), label.alias("label")),
    )
    points = embeddings.select(
        column(id_col).cast("long").alias("id"), point.alias("point")
    ).filter("id IS NOT NULL")
    with scratch_tables(embeddings.sparkSession) as stage:
        deduplicated = stage(
            points.groupBy("id")
            .agg(F.max("point").alias("point"))
            .select("id", "point.*")
        )
        by_vector = deduplicated.filter("vector IS NOT NULL").groupBy("vector", "label")
        nodes = by_vector.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        nodes = stage(
            nodes.withColumn("stratum", F.xxhash64("label", F.size("vector")))
        )

        filters = SphericalCapFilters.planned(nodes.count(), threshold, miss_rate, seed)
        matches = nodes.select("node", "stratum", "vector").mapInArrow(
            filters.passed, SphericalCapFilters.SCHEMA
        )
        postings = matches.selectExpr(
            "xxhash64(stratum, code, direction) AS key",
            "node AS group",
            "false AS several",
        )
        shared_postings = stage(tiles.find_shared_postings(stage(postings), stage))
        node_metadata = nodes.selectExpr(
            "node", "node AS group", "1 AS min_shared", "stratum", "0D AS load"
        )
        blocks = stage(tiles.assign_blocks(node_metadata, shared_postings, stage))
        block_pairs = stage(tiles.pair_blocks(blocks, shared_postings, stage))
        items = tiles.filter_paired_items(
            blocks.select("block", "node"), block_pairs
        ).join(nodes.drop("label"), "node")
        links = stage(
            tiles.compare_tiles(
                block_pairs, items, partial(_compare_cosine, threshold), stage
            )
        )

        id_to_node = deduplicated.join(nodes, ["vector", "label"], "left")
        id_to_node = id_to_node.selectExpr(
            "id", "coalesce(node, id) AS node", "coalesce(copies, 1) AS copies"
        )
        components = tiles.assign_components(id_to_node, links, stage).withColumn(
            "kept", F.col("id") == F.col("component_id")
        )
        return checkpoint(
            components.select(
                F.col("id").alias(id_col), "n_links", "component_id", "kept"
            )
        )


@dataclass(frozen=True)
class SphericalCapFilters:
    """``n_codes`` independent product codes with ``n_words`` per codebook. Tasks rebuild them from the seed."""

    SCHEMA = "node long, stratum long, code long, direction long"

    n_words: int
    n_codes: int
    seed: int

    @classmethod
    def planned(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> SphericalCapFilters:
        """Choose a codebook size that makes random collisions rare, and enough codes to meet ``miss_rate``.

        The miss rate of a single code is estimated on random vector pairs exactly at the threshold.
        """
        n_words = max(256, math.ceil((100_000 * n_vectors) ** (1 / N_CODEBOOKS)))
        anchors, orthogonal = np.random.default_rng(seed).standard_normal(
            (2, TRIAL_PAIRS, MIN_DIMENSION)
        )
        anchors = normalize_rows(anchors)
        orthogonal = normalize_rows(
            orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        code = ProductCode(MIN_DIMENSION, n_words, (seed, 0))
        collisions = set(zip(*code.decode(anchors))) & set(
            zip(*code.decode(neighbours))
        )
        code_miss_rate = (TRIAL_PAIRS - len({pair for pair, _ in collisions}) + 1) / (
            TRIAL_PAIRS + 2
        )
        return cls(
            n_words, math.ceil(math.log(miss_rate) / math.log(code_miss_rate)), seed
        )

    def passed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row for each filter that each vector passes."""
        codes_by_dim: dict[int, list[ProductCode]] = {}
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in pc.unique(dims).to_pylist():
                if dim not in codes_by_dim:
                    codes_by_dim[dim] = [
                        ProductCode(dim, self.n_words, (self.seed, n))
                        for n in range(self.n_codes)
                    ]
                dim_batch = batch.filter(pc.equal(dims, dim))
                unit_vectors = normalize_rows(as_matrix(dim_batch["vector"]))
                for code_idx, code in enumerate(codes_by_dim[dim]):
                    rows, directions = code.decode(unit_vectors)
                    node_columns = {
                        name: dim_batch[name].take(rows) for name in ("node", "stratum")
                    }
                    yield pa.record_batch(
                        node_columns
                        | {
                            "code": np.full(len(rows), code_idx),
                            "direction": directions,
                        }
                    )


class ProductCode:
    """A set of ``n_words ** N_CODEBOOKS`` random unit directions and their cap height.

    Decoded lists grow rapidly as the height falls, so it is calibrated for 10% of random vectors to pass at least
    ``LIST_SIZE`` filters.
    """

    def __init__(self, dimension: int, n_words: int, seed: tuple[int, int]) -> None:
        rng = np.random.default_rng([*seed, dimension])
        subspace_dim = math.ceil(max(dimension, MIN_DIMENSION) / N_CODEBOOKS)
        self.rotation = random_rotation(dimension, N_CODEBOOKS * subspace_dim, rng)
        codewords = normalize_rows(
            rng.standard_normal((N_CODEBOOKS * n_words, subspace_dim))
        ) / math.sqrt(N_CODEBOOKS)
        self.codebooks = codewords.reshape(N_CODEBOOKS, n_words, subspace_dim)
        scores, _ = self._ranked_words(
            normalize_rows(rng.standard_normal((256, N_CODEBOOKS * subspace_dim)))
        )
        self.height = float(np.quantile(_kth_largest_score(scores), 0.9))

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and direction id for every filter that each unit vector passes.

        If a vector would pass fewer than ``LIST_SIZE`` filters, its cap height is lowered until it passes that many,
        since it might otherwise get no candidates.
        """
        starts = range(0, len(unit_vectors), DECODE_BATCH_ROWS)
        decoded = [
            self._decode(
                unit_vectors[start : start + DECODE_BATCH_ROWS] @ self.rotation, start
            )
            for start in starts
        ]
        return tuple(map(np.concatenate, zip(*decoded)))

    def _decode(
        self, rotated: np.ndarray, row_offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate combinations of one codeword per codebook, pruning those that cannot reach the cap height."""
        scores, codeword_ids = self._ranked_words(rotated)
        score_gaps = scores[:, :, :1] - scores
        slack = (
            scores[:, :, 0].sum(axis=0)
            - np.minimum(self.height, _kth_largest_score(scores))
            + 1e-12
        )
        rows = np.arange(len(rotated))
        directions = np.zeros(len(rotated), np.int64)
        for gaps, ids in zip(score_gaps, codeword_ids):
            n_feasible = np.count_nonzero(gaps.min(axis=0) <= slack.max())
            branches, ranks = np.nonzero(gaps[rows, :n_feasible] <= slack[:, None])
            rows = rows[branches]
            slack = slack[branches] - gaps[rows, ranks]
            directions = directions[branches] * ids.shape[1] + ids[rows, ranks]
        return row_offset + rows, directions

    def _ranked_words(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the codeword inner products in descending order, and their indices, per codebook and vector."""
        scores = rotated.reshape(len(rotated), N_CODEBOOKS, -1).transpose(
            1, 0, 2
        ) @ self.codebooks.transpose(0, 2, 1)
        codeword_ids = np.argsort(-scores, axis=2)
        return np.take_along_axis(scores, codeword_ids, axis=2), codeword_ids


def _kth_largest_score(scores: np.ndarray) -> np.ndarray:
    """Return each vector's inner product with its k-th nearest direction, where k is ``LIST_SIZE``."""
    top_k = scores[0, :, :LIST_SIZE]
    for codebook_scores in scores[1:, :, :LIST_SIZE]:
        top_k = np.sort(
            (top_k[:, :, None] + codebook_scores[:, None, :]).reshape(len(top_k), -1),
            axis=1,
        )[:, -LIST_SIZE:]
    return top_k[:, 0]


def _compare_cosine(threshold: float, left: pa.Table, right: pa.Table) -> np.ndarray:
    if left["stratum"][0] != right["stratum"][0]:
        return np.zeros((len(left), len(right)), bool)
    return (
        normalize_rows(as_matrix(left["vector"]))
        @ normalize_rows(as_matrix(right["vector"])).T
        >= threshold
    )
