from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from tauline.llm import jaccard, queries, tiles
from tauline.llm.components import connected_components
from tauline.plans.materialize import get_checkpoint_dir
from tests.llm.corpus import (
    classes_of,
    documents,
    random_text,
    make_partitioned_df,
    with_conflicting_columns,
)


def brute_force_components(
    texts: list[str | None], n_words: int, threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    """Return each text's id, shingle count, component id and degree by comparing all pairs."""
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + n_words])
                for i in range(max(len(words) - n_words + 1, bool(words)))
            }
        )
    adjacency = np.array(
        [
            [
                bool(a) and 100 * len(a & b) >= threshold_pct * len(a | b)
                for b in shingle_sets
            ]
            for a in shingle_sets
        ]
    )
    return [
        (n, len(shingle_sets[n]), *node_stats)
        for n, node_stats in enumerate(classes_of(adjacency))
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def families() -> list[str | None]:
    """Generate near-duplicates on both sides of any threshold, an edit chain, low-vocabulary texts and edge cases."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(random_text(seed, 30 + 25 * seed), rng.randint(0, 4), rng)
        for seed in range(6)
        for _ in range(25)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(40)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one\xa0two",
        "É",
        "é",
        "x" * 30,
        "x" * 29 + "y",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("n_words", "percent", "block_items"), [(3, 90, 256), (5, 80, 4), (1, 50, 7)]
)
def test_link_counts_and_components_match_brute_force(
    spark, monkeypatch, n_words, percent, block_items
):
    monkeypatch.setattr(tiles, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(jaccard, "OVERLAP_COLUMNS", 50)
    result_df = jaccard.jaccard_join(
        documents(spark, families()), n_words, percent / 100
    )
    assert sorted(result_df.collect()) == brute_force_components(
        families(), n_words, percent
    )


def test_connects_large_cluster_without_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ITEMS", 4)
    tile_counts = []
    compare_tiles = tiles.compare_tiles

    def compare_tiles_spy(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return compare_tiles(tiles_df, *args)

    monkeypatch.setattr(tiles, "compare_tiles", compare_tiles_spy)
    texts = [f"{random_text(0, 40)} end{n}" for n in range(400)]
    # Each of these meets the similarity threshold only with the cluster member it extends.
    texts += [f"{texts[n]} {random_text(n, 4)}" for n in range(1, 400, 100)]
    result_df = jaccard.jaccard_join(documents(spark, texts), 3, 0.9, count_links=False)
    assert sorted(result_df.collect()) == [
        row[:3] for row in brute_force_components(texts, 3, 90)
    ]
    assert (
        result_df.filter("component_id = 0").count() == len(texts)
        and sum(tile_counts) < 1000
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    ten_words = " ".join("abcdefghij")
    long_text = random_text(1, 60_000)
    texts = [
        ten_words,
        ten_words[:-2],
        ten_words[:-4],
        long_text,
        long_text + " end",
        long_text[:300_000] + random_text(2, 9000),
    ]
    result = sorted(jaccard.jaccard_join(documents(spark, texts), 1, 0.9).collect())
    assert [row.component_id for row in result] == [0, 0, 2, 3, 3, 5]
    assert result == brute_force_components(texts, 1, 90)


def test_large_sets_match_at_threshold_when_differing_shingles_sort_first(spark):
    texts = []
    for pair, extra_counts in enumerate(
        [(0, 100), (0, 101), (50, 50), (50, 51), (3, 97), (4, 97)]
    ):
        shared_words = [f"{pair}-{n}" for n in range(900)]
        for side, n_extra in enumerate(extra_counts):
            texts.append(
                " ".join(
                    shared_words
                    + [f"a-very-long-word-{pair}-{side}-{n}" for n in range(n_extra)]
                )
            )
    result = sorted(jaccard.jaccard_join(documents(spark, texts), 1, 0.9).collect())
    assert [row.n_links for row in result] == [1, 1, 0, 0] * 3
    assert result == brute_force_components(texts, 1, 90)


def test_shingles_and_prefixes_are_not_on_disk_during_comparison(spark, monkeypatch):
    stored_columns = set()
    compare_tiles = tiles.compare_tiles

    def compare_tiles_spy(*args):
        for file in Path(urlparse(get_checkpoint_dir(spark)).path).glob(
            "scratch-*/*/*.parquet"
        ):
            stored_columns.update(pq.read_schema(file).names)
        return compare_tiles(*args)

    monkeypatch.setattr(tiles, "compare_tiles", compare_tiles_spy)
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(
            spark, [random_text(1, 200), random_text(1, 201), random_text(2, 200)]
        )
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]
    assert "block" in stored_columns and not stored_columns & {"shingles", "prefix"}


def test_batched_tile_processing_preserves_all_links(spark, monkeypatch):
    for name, value in {"BLOCK_ITEMS": 4, "WAVE_BYTES": 1, "WAVE_PAIRS": 1}.items():
        monkeypatch.setattr(tiles, name, value)
    loads, run_in_batches = [], tiles._in_waves

    def record_load(part, load, stage):
        loads.append(load)
        return run_in_batches(part, load, stage)

    monkeypatch.setattr(tiles, "_in_waves", record_load)
    texts = [f"{random_text(0, 50)} {random_text(n + 1, 1 + n % 8)}" for n in range(24)]
    assert sorted(
        jaccard.jaccard_join(documents(spark, texts)).collect()
    ) == brute_force_components(texts, 5, 80)
    assert len(loads) == 2 and min(loads) > 1


def test_removes_near_duplicates_and_duplicate_ids(spark):
    a, b = random_text(1, 80), random_text(2, 80)
    rows = [
        (4, a),
        (4, a),
        (7, a + " more"),
        (9, a),
        (None, a),
        (5, b),
        (1, None),
        (2, None),
        (2, None),
        (3, ""),
    ]
    df = with_conflicting_columns(
        make_partitioned_df(spark, rows, "doc_id long, text string"),
        "component_id",
        "text_hash",
        "size",
    )
    deduplicated_df = jaccard.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [(4, a), (None, a), (5, b), (1, None), (2, None), (3, "")]
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_id_with_conflicting_texts_is_treated_as_one_document(spark):
    a, b = random_text(1, 80), random_text(2, 80)
    df = make_partitioned_df(
        spark, [(1, a), (1, b), (2, a), (3, b), (None, a)], "doc_id long, text string"
    )
    result = sorted(
        jaccard.jaccard_join(with_conflicting_columns(df, "n_links", "node")).collect()
    )
    assert [row.component_id for row in result] in ([1, 1, 3], [1, 2, 1])


def test_empty_input_returns_empty_result(spark):
    assert jaccard.jaccard_join(documents(spark, [])).collect() == []


def test_connected_components_on_long_shuffled_path_and_star(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    result = dict(
        connected_components(
            make_partitioned_df(spark, edges, "x long, y long")
        ).collect()
    )
    assert result == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_similar_documents_query_matches_brute_force(spark, small_dir):
    texts = [
        row.text
        for row in spark.read.parquet(f"{small_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ]
    expected = [row[:3] for row in brute_force_components(texts, 3, 90)]
    assert sorted(queries.similar_documents(spark, small_dir).collect()) == expected
