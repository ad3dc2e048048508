from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tauline.llm import packing, queries, training_order
from tauline.llm.__main__ import main
from tauline.sources.versions import read_latest
from tests.llm.corpus import (
    documents,
    random_text,
    make_partitioned_df,
    with_conflicting_columns,
)

COSTS = {8: 10.0, 16: 18.0, 32: 40.0}


def reference_bin_packing(
    sizes: list[int], costs: dict[int, float]
) -> tuple[list[int], list[int]]:
    """Return each item's bin and each bin's final capacity, using a naive best-fit scan."""
    capacities, used, assignments = [], [], []
    for i, size in enumerate(sizes):
        candidates = [
            (capacities[b] - used[b], b)
            for b in range(len(used))
            if capacities[b] - used[b] >= size
        ]
        if not candidates:
            estimated_fill = {
                c: min(c, size + sum(s for s in sizes[i + 1 :] if s <= c - size))
                for c in costs
                if c >= size
            }
            capacities.append(
                min(estimated_fill, key=lambda c: costs[c] / estimated_fill[c])
            )
            used.append(0)
        assignments.append(min(candidates)[1] if candidates else len(used) - 1)
        used[assignments[-1]] += size
    return assignments, [min(c for c in costs if c >= total) for total in used]


def check_bin_utilization(chunks: list, costs: dict[int, float]) -> float:
    """Assert that every bin is contiguous and minimally sized, then return the fraction of total capacity used."""
    bins = defaultdict(list)
    for chunk in sorted(
        (chunk for chunk in chunks if chunk.n_tokens),
        key=lambda chunk: chunk.bin_offset,
    ):
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        *offsets, total = accumulate(
            (chunk.n_tokens for chunk in bin_chunks), initial=0
        )
        assert [chunk.bin_offset for chunk in bin_chunks] == offsets
        assert {chunk.capacity for chunk in bin_chunks} == {
            min(length for length in costs if length >= total)
        }
    return sum(chunk.n_tokens for chunk in chunks) / sum(
        bin_chunks[0].capacity for bin_chunks in bins.values()
    )


@given(
    st.lists(st.integers(1, 32), min_size=1, max_size=40).map(
        lambda sizes: sorted(sizes, reverse=True)
    )
)
@settings(deadline=None)
def test_best_fit_decreasing_matches_reference(sizes):
    assignments, _, capacities = packing.best_fit_decreasing(sizes, COSTS)
    assert (assignments.tolist(), capacities.tolist()) == reference_bin_packing(
        sizes, COSTS
    )


def test_bin_capacity_is_chosen_by_cost_then_shrunk_to_fit():
    assert packing.best_fit_decreasing([8] * 4, COSTS)[2].tolist() == [16, 16]
    assert packing.best_fit_decreasing([8] * 4, COSTS | {32: 33.0})[2].tolist() == [32]
    assert packing.best_fit_decreasing([6, 6, 6], {12: 14.0, 16: 16.0})[2].tolist() == [
        12,
        12,
    ]


def test_packs_each_token_of_edge_case_rows_once_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "GROUP_CHUNKS", 200)
    rng = random.Random(0)
    rows = (
        [(doc_id, rng.randint(1, 50)) for doc_id in range(600)]
        + [(7000, 5)] * 450
        + [(None, 3), (-1, 1000)]
    )
    df = with_conflicting_columns(
        make_partitioned_df(
            spark, rows + [(-2, 0), (-3, None), (-4, -9)], "doc_id long, n long"
        ),
        "bin_id",
    )
    chunks = packing.pack_sequences(df, F.col("n"), COSTS).collect()
    packed_tokens = Counter(
        (c.doc_id, token)
        for c in chunks
        for token in range(c.token_start, c.token_start + c.n_tokens)
    )
    assert packed_tokens == Counter(
        (doc_id, token) for doc_id, n_tokens in rows for token in range(n_tokens)
    )
    assert (
        all(chunk.token_start % 32 == 0 for chunk in chunks)
        and check_bin_utilization(chunks, COSTS) > 0.95
    )
    assert sorted(chunk.doc_id for chunk in chunks if chunk.bin_id is None) == [
        -4,
        -3,
        -2,
    ]
    assert Counter(
        packing.pack_sequences(df.repartition(7), F.col("n"), COSTS).collect()
    ) == Counter(chunks)
    assert packing.pack_sequences(df.limit(0), F.col("n")).collect() == []


def test_packing_query_has_high_bin_utilization(spark, data_dir, tokenizer):
    chunks = queries.packed_sequences(spark, data_dir).collect()
    token_count_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        F.sum(tokenizer.count(F.col("text")) + 1)
    )
    assert sum(chunk.n_tokens for chunk in chunks) == token_count_df.first()[0]
    assert check_bin_utilization(chunks, packing.sequence_costs()) > 0.98


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permute_returns_valid_permutation(size):
    assert sorted(training_order.permute(np.arange(size), size, key=-5)) == list(
        range(size)
    )


def test_permutations_are_uncorrelated_across_keys_and_support_random_access():
    indices = np.arange(20_000)
    perm_a, perm_b = (
        training_order.permute(indices, len(indices), key) for key in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, perm_a, perm_b, np.roll(perm_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    assert (
        training_order.permute(indices[77:99], len(indices), 1) == perm_a[77:99]
    ).all()


def test_shards_store_full_stream_at_fixed_stride_and_resume_from_any_slot(
    spark, tokenizer, tmp_path
):
    rows = [
        (None, "first"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(0, 3000)),
    ]
    rows += [(n, random_text(n, n)) for n in range(5, 40)]
    df = with_conflicting_columns(
        make_partitioned_df(spark, rows, "doc_id long, text string"), "slot", "origin"
    )
    options = {"sequence_length": 50, "sequences_per_shard": 20, "key": 3}
    output = str(tmp_path / "a")
    index = sorted(
        training_order.write_training_shards(df, tokenizer, output, **options).collect()
    )
    sequences = list(training_order.read_sequences(output))

    assert (
        [row.slot for row in index]
        == list(range(len(sequences)))
        != [row.sequence_no for row in index]
    )
    in_stream_order = sorted(index, key=lambda row: row.sequence_no)
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in in_stream_order]
    )
    doc_offsets = np.append(0, np.flatnonzero(stream == tokenizer.end_id) + 1)
    assert tokenizer.model().decode(stream, doc_offsets) == [
        text for _, text in rows if text
    ] and doc_offsets[-1] == len(stream)
    shards = [path.read_bytes() for path in sorted(Path(output).glob("shard-*"))]
    assert all(
        hashlib.sha256(shards[r.shard][r.byte_offset :][:100]).hexdigest() == r.sha256
        for r in index
    )
    for slot in (20, 47, len(index)):
        assert np.array_equal(
            list(training_order.read_sequences(output, slot)), sequences[slot:]
        )

    rerun_index_df = training_order.write_training_shards(
        df.repartition(5), tokenizer, str(tmp_path / "b"), **options
    )
    assert sorted(rerun_index_df.collect()) == index
    with pytest.raises(FileExistsError):
        training_order.write_training_shards(df, tokenizer, output)


def test_empty_input_writes_no_shards(spark, tokenizer, output):
    assert (
        training_order.write_training_shards(
            documents(spark, []), tokenizer, output
        ).collect()
        == []
    )
    assert list(training_order.read_sequences(output)) == []


def test_training_shards_query_writes_every_token(spark, small_dir, tokenizer):
    token_count_df = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        F.sum(tokenizer.count(F.col("text")) + 1)
    )
    assert (
        queries.training_shards(spark, small_dir).select(F.sum("n_tokens")).first()[0]
        == token_count_df.first()[0]
    )


def test_cli_publishes_index_alongside_shards(spark, small_dir, output):
    main(["training_shards", "--data", small_dir, "--output", output])
    n_written = len(list(training_order.read_sequences(f"{output}/files")))
    assert read_latest(spark, f"{output}/result").count() == n_written > 0
