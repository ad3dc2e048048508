from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tauline.llm import queries, repeats
from tauline.llm.arrays import sliding_uint64_view
from tauline.llm.suffix_arrays import (
    SuffixArrayShard,
    build_lcp_array,
    build_suffix_array,
)
from tests.llm.corpus import (
    documents,
    random_text,
    make_partitioned_df,
    with_conflicting_columns,
)

PIECES = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=70).map(bytes),
    min_size=1,
    max_size=5,
)


def reference_remove_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text by brute-force counting of every window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[offset : offset + window])
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            if window_counts[hash(data[offset : offset + window])] > 1:
                removed_mask[offset : offset + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed_mask.tolist().__getitem__
            )
            if is_removed
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def assert_matches_reference(spark, texts, window):
    rows = sorted(
        repeats.remove_repeated_substrings(documents(spark, texts), window).collect(),
        key=lambda row: row.doc_id,
    )
    assert [
        (row.removed_spans, row.kept_bytes) for row in rows
    ] == reference_remove_repeats(texts, window)


@given(PIECES)
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_naive_sort(segments):
    text = b"\0".join(segments) + bytes(16)
    suffixes = [
        segment[offset:] for segment in segments for offset in range(len(segment) + 1)
    ]
    suffix_lengths = np.array([len(suffix) for suffix in suffixes])
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), suffix_lengths)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    expected_lcp = [
        len(os.path.commonprefix([suffixes[a], suffixes[b]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(
        sliding_uint64_view(text), suffix_lengths, suffix_array
    ).tolist() == [0, *expected_lcp]


@given(PIECES, PIECES, st.integers(1, 12))
@settings(deadline=None)
def test_merged_shards_find_same_repeats_as_single_shard(
    left_segments, right_segments, window
):
    left = SuffixArrayShard(left_segments, window)
    right = SuffixArrayShard(right_segments, window)
    right.merge(left, len(right_segments))
    assert [*left.repeated, *right.repeated] == [
        *SuffixArrayShard(left_segments + right_segments, window).repeated
    ]


@pytest.mark.parametrize("window", [1, 14, 400])
def test_handles_overlaps_boundaries_and_edge_case_texts(spark, window):
    rng = random.Random(window)
    passage = "".join(random.Random(0).choices("cdefgh", k=window))
    short_passage = passage[::-1][1:]
    texts = [
        None,
        "",
        "z" * window,
        "y" * (window + 1),
        "xw" * 900,
        f"<{passage}>",
        f"[{passage}]",
        f"({short_passage})",
    ]
    texts += [
        f"!{short_passage}?",
        "q" * (window // 2 + 1),
        "q" * (window // 2 + 1),
        random_text(1, 90) * 2,
    ]
    assert_matches_reference(
        spark, texts + ["".join(rng.choices("ab", k=200)) for _ in range(20)], window
    )


def test_long_text_is_searched_without_truncation(spark):
    long_text = random_text(2, 40_000)
    assert_matches_reference(
        spark,
        [long_text + long_text[1000:1500], long_text[60_000:68_000], "a" * 200_000],
        400,
    )


def test_frequent_passage_is_split_into_bounded_groups_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "PIECES_PER_ANCHOR", 12)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 300)
    rng, passage = random.Random(3), random_text(3, 8)
    contexts = ["".join(rng.choices("abc", k=30)) for _ in range(600)]
    texts = [
        prefix + passage[rng.randrange(12) :] + suffix
        for prefix, suffix in zip(contexts[::2], contexts[1::2])
    ]
    assert_matches_reference(spark, texts, 60)


def test_kept_text_drops_partial_utf8_characters(spark):
    passage = random_text(4, 20)
    result_df = repeats.remove_repeated_substrings(
        documents(spark, [f"1é{passage}é2", f"3ĩ{passage}è4"]), 50
    ).orderBy("doc_id")
    assert [(row.kept_bytes, row.kept_text) for row in result_df.collect()] == [
        (b"1\xc3\xa92", "12"),
        (b"3\xc4\xa84", "34"),
    ]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    a = random_text(5, 30)
    b = random_text(6, 30)
    c = random_text(7, 30)
    df = make_partitioned_df(
        spark,
        [(1, a), (1, a), (1, b), (None, c), (None, None)],
        "doc_id long, text string",
    )
    rows = repeats.remove_repeated_substrings(
        with_conflicting_columns(df, "kept_text", "edges", "id_hash", "start"), 50
    ).collect()
    assert Counter((row.doc_id, row.kept_text) for row in rows) == {
        (1, ""): 2,
        (1, b): 1,
        (None, c): 1,
        (None, ""): 1,
    }
    assert {(row["a.b"], row.edges, row["_work_0"]) for row in rows} == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeated_substrings(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference(spark, small_dir):
    texts = [
        row.text
        for row in spark.read.parquet(f"{small_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, reference_remove_repeats(texts, 400)
        )
    ]
    assert [
        row[1:]
        for row in queries.repeated_passages(spark, small_dir)
        .orderBy("doc_id")
        .collect()
    ] == expected
