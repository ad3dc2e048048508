from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tauline.llm import cap_filters, neighbours, queries, tiles
from tauline.llm.vectors import random_rotation, normalize_rows
from tests.llm.corpus import classes_of, make_partitioned_df, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def make_clustered_vectors(dimension: int) -> np.ndarray:
    """Generate clusters with cosine similarity near 0.98, exact duplicates and unrelated vectors of varying norm."""
    rng = np.random.default_rng(dimension)
    centroids = np.repeat(
        rng.standard_normal((40, dimension)), [90, *[2, 3, 5] * 13], axis=0
    )
    clustered = centroids + 0.14 * rng.standard_normal(centroids.shape)
    vectors = np.vstack(
        [
            clustered * rng.uniform(0.5, 2, (len(clustered), 1)),
            rng.standard_normal((100, dimension)),
        ]
    )
    return rng.permutation(np.vstack([vectors, vectors[:1].repeat(30, axis=0)]))


@pytest.mark.parametrize(("dimension", "block_items"), [(64, 256), (3, 8)])
def test_near_duplicate_components_match_brute_force(
    spark, monkeypatch, dimension, block_items
):
    monkeypatch.setattr(tiles, "BLOCK_ITEMS", block_items)
    vectors = make_clustered_vectors(dimension)
    labels = np.arange(len(vectors)) % 5 // 4
    df = make_partitioned_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result = sorted(
        cap_filters.find_near_duplicate_vectors(df, label_col="label").collect()
    )
    adjacency = (
        normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    assert [(row.component_id, row.n_links) for row in result] == classes_of(adjacency)
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)


def test_decode_returns_exactly_the_codewords_above_threshold():
    code = cap_filters.ProductCode(10, n_words=9, seed=(1, 0))
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((50, 10)))
    scores = (
        unit_vectors
        @ code.rotation
        @ np.array(
            [np.concatenate(codewords) for codewords in product(*code.codebooks)]
        ).T
    )
    thresholds = np.minimum(
        code.height, np.sort(scores, axis=1)[:, -cap_filters.LIST_SIZE]
    )
    assert set(zip(*code.decode(unit_vectors))) == set(
        zip(*np.nonzero(scores >= thresholds[:, None]))
    )


def test_invalid_vectors_have_no_near_duplicates(spark):
    rows = [(n, vector, 1) for n, vector in enumerate(INVALID_EMBEDDINGS * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (30, None, 1),
        (31, [1e300, 2e300], 1),
    ]
    df = with_conflicting_columns(
        make_partitioned_df(spark, rows, SCHEMA), "vector", "node", "kept"
    )
    result = cap_filters.find_near_duplicate_vectors(df, label_col="label").collect()
    singletons = [(n, 0, n, True) for n in [*range(12), 20, 21, 22]]
    assert sorted(result) == [*singletons, (30, 1, 30, True), (31, 1, 30, False)]


def test_estimates_are_unbiased_with_calibrated_errors():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((4000, 50)) * rng.uniform(0.2, 3, (4000, 1)) + 1
    quantizer = neighbours.Quantizer(
        vectors.mean(axis=0), random_rotation(50, 128, rng)
    )
    query = rng.standard_normal(50)
    codes = neighbours.CodeBlock(
        quantizer, pa.Table.from_struct_array(quantizer.encode(vectors))
    )
    estimate, std_error = codes.estimate(query)
    z_scores = (estimate - vectors @ query) / std_error
    assert abs(z_scores.mean()) < 0.25 and 0.8 < z_scores.std() < 1.2
    assert std_error.mean() < 0.6 * (vectors @ query).std()


def test_multi_block_search_has_high_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "INDEX_BLOCK_CELLS", 50_000)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_CELLS", 2000)
    vectors = np.vstack(
        [
            make_clustered_vectors(32),
            np.random.default_rng(1).standard_normal((4000, 32)),
        ]
    )
    df = make_partitioned_df(
        spark, ((n, vector, 0) for n, vector in enumerate(vectors.tolist())), SCHEMA
    )
    result = (
        neighbours.OneBitIndex.build(df).search(df.filter("vec_id % 20 = 0")).collect()
    )
    assert recall(result, vectors) > 0.99


def test_search_query_has_high_recall_and_exact_scores(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(result_df.collect(), np.array([row.embedding for row in rows])) > 0.99


def recall(results: list, vectors: np.ndarray) -> float:
    """Check scores and ranking, then return recall@20 with every 20th vector as a query."""
    scores = {n: (vectors * vectors[n]).sum(axis=1) for n in range(0, len(vectors), 20)}
    assert [row[:2] for row in sorted(results)] == list(product(scores, range(1, 21)))
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        row.score == pytest.approx(scores[row.query_id][row.vec_id], rel=1e-12)
        for row in results
    )
    ground_truth = {
        (n, vec_id)
        for n in scores
        for vec_id in [m for m in np.argsort(-scores[n], kind="stable") if m != n][:20]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_search_excludes_invalid_vectors_and_breaks_ties_by_id(spark):
    rows = [(n, vector, 1) for n, vector in enumerate(INVALID_EMBEDDINGS)] + [
        (9, [1.0, 1.0, 1.0], 1),
        (None, [9.0, 9.0], 1),
    ]
    rows += [
        (10, [1.0, 0.0], None),
        (12, [2.0, 1.0], 1),
        (11, [2.0, 1.0], 1),
        (11, [2.0, 1.0], 1),
    ]
    df = with_conflicting_columns(
        make_partitioned_df(spark, rows, SCHEMA), "vector", "score", "rank"
    )
    result_df = neighbours.OneBitIndex.build(df).search(
        df.filter(F.col("vec_id") <= 11)
    )
    assert sorted(result_df.collect()) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (11, 1, 12, 5.0),
        (11, 2, 10, 2.0),
    ]


def test_empty_input_returns_empty_result(spark):
    empty_df = make_partitioned_df(spark, [], SCHEMA)
    assert cap_filters.find_near_duplicate_vectors(empty_df).collect() == []
    assert (
        neighbours.OneBitIndex.build(empty_df)
        .search(make_partitioned_df(spark, [(1, [1.0], 1)], SCHEMA))
        .collect()
        == []
    )
