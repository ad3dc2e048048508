"""Exact substring deduplication with sharded suffix arrays.

A *window* is a substring of ``min_length`` bytes. If a window occurs at two or more positions in the corpus, every
occurrence is removed. Merging every pair of shards would take quadratic time, so text is partitioned to co-locate
equal windows:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of some shorter length. Equal windows share
   an anchor, as do most adjacent windows. A *piece* is the text covered by a run of windows with the same anchor.
2. An anchor that occurs once cannot belong to a duplicate, so only the other pieces are fetched. Identical pieces
   are deduplicated into one row with a count.
3. When too many distinct pieces share an anchor, they are split again using longer, more selective substrings.
   This bounds the size of every group, regardless of how many documents share a passage.
4. Each task batches its pieces, sorted by anchor, into shards and builds their suffix arrays. Duplicates within a
   shard are found from the longest common prefixes of adjacent suffixes, and duplicates across shards that share
   an anchor are found by binary search.

Hashes are only used to partition the text. Window equality is always checked byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    ranges,
    iter_rows,
    iter_text_chunks,
)
from tauline.llm.frames import (
    column,
    let,
    temp_column_name,
    text_or_empty,
    expand_struct,
)
from tauline.llm.suffix_arrays import SuffixArrayShard
from tauline.plans.joins import lookup_join
from tauline.plans.materialize import Stage, checkpoint, scratch_tables, spread

SHARD_BYTES = 2**18
PIECES_PER_ANCHOR = 1024

# Anchors for long texts are computed in fixed-size slabs. The low bits of each hash store its offset within the slab.
SLAB_BITS = 16
MAX_LENGTH = 2 ** (SLAB_BITS - 1)

ROW_KEY = ["id_hash", "text_hash"]
RUN_SCHEMA = "id_hash long, text_hash long, copies long, start int, anchor long, n_windows int, periodic boolean"


class Piece(NamedTuple):
    """A deduplicated piece. The row key and ``start`` identify its location only when ``copies`` is 1."""

    anchor: int
    text: bytes
    copies: int
    id_hash: int
    text_hash: int
    start: int


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    Returns every input row with three additional columns, replacing any existing columns of the same name:

    * ``removed_spans``: the maximal removed spans in order, as ``(start, end)`` byte offsets with an exclusive end;
    * ``kept_bytes``: the remaining bytes, concatenated;
    * ``kept_text``: the remaining bytes as text, excluding partial characters at span boundaries.

    Matches may overlap or occur within one document, but never cross document boundaries. All occurrences are removed,
    so no tie-breaking is needed. Each row is a document, even with a null id, and duplicate rows count as repeats.
    Null text is treated as empty, long texts are never truncated, and empty input produces empty output.
    """
    if not 1 <= min_length <= MAX_LENGTH:
        raise ValueError(f"min_length must lie between 1 and {MAX_LENGTH}")
    data = text_or_empty(text_col).cast("binary")
    id_hash = F.xxhash64(column(id_col))
    text_hash = F.xxhash64(data)
    keyed_texts = documents.select(
        id_hash.alias("id_hash"), text_hash.alias("text_hash"), data.alias("text")
    )
    temp_col = temp_column_name(documents)
    removals = _find_removal_boundaries(keyed_texts, min_length).select(
        F.struct("*").alias(temp_col)
    )
    joined = documents.join(
        removals,
        (id_hash == removals[temp_col].id_hash)
        & (text_hash == removals[temp_col].text_hash),
        "left",
    )
    edges = F.coalesce(F.col(temp_col).edges, F.array().cast("array<int>"))
    return expand_struct(
        joined, let(data, lambda text: _remove_spans(text, edges))
    ).drop(temp_col)


def _find_removal_boundaries(keyed_texts: DataFrame, window: int) -> DataFrame:
    """Return the sorted ``edges`` (start, end, start, ...) of the byte spans to remove for each affected row key.

    The suffix arrays report which candidate windows are unique; the rest are duplicates. A unique window has exactly
    one source row, so results never need to be joined back to the many rows that share a common piece.
    """
    with scratch_tables(keyed_texts.sparkSession) as stage:
        full_texts = spread(keyed_texts).withColumns(
            {"copies": F.lit(1).cast("long"), "start": F.lit(0)}
        )
        first_length, *longer_lengths = _anchor_lengths(window)
        runs = stage(
            full_texts.mapInArrow(Winnower(window, first_length).runs, RUN_SCHEMA)
        )
        anchor_counts = runs.groupBy("anchor").agg(
            F.sum(F.col("periodic").cast("int") + 1).alias("n")
        )
        # Materialize the aggregate first so adaptive query execution can split this join's skewed partitions.
        candidate_runs = stage(
            runs.join(
                stage(anchor_counts.filter("n > 1").select("anchor")), "anchor", "semi"
            )
            .groupBy(*ROW_KEY)
            .agg(F.collect_set(F.struct("anchor", "start", "n_windows")).alias("runs"))
        )
        run_pieces = let(
            F.col("text"),
            lambda text: F.transform("runs", partial(_piece, text, window)),
        )
        pieces = keyed_texts.join(candidate_runs, ROW_KEY).select(
            *ROW_KEY, F.lit(1).alias("copies"), F.inline(run_pieces)
        )
        unique_edges = (
            _split_skewed_groups(pieces, window, longer_lengths, stage)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_find_unique_windows, window, SHARD_BYTES),
                "id_hash long, text_hash long, edge int",
            )
        )
        candidate_edges = candidate_runs.select(*ROW_KEY, F.inline("runs")).selectExpr(
            *ROW_KEY, "explode(array(start, start + n_windows)) AS edge"
        )
        # Unique runs lie within candidate runs, so a duplicate run starts or ends wherever the edge count is odd.
        duplicate_edges = (
            candidate_edges.union(unique_edges)
            .groupBy(*ROW_KEY, "edge")
            .count()
            .filter("count % 2 = 1")
        )
        edges_by_row = duplicate_edges.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_list("edge")).alias("edges")
        )
        return checkpoint(
            edges_by_row.withColumn(
                "edges", _to_byte_boundaries(F.col("edges"), window)
            )
        )


def _piece(text: Column, window: int, run: Column) -> Column:
    run_text = F.substring(text, run.start + 1, run.n_windows + window - 1)
    return F.struct(
        run.anchor.alias("anchor"), run.start.alias("start"), run_text.alias("text")
    )


def _anchor_lengths(window: int) -> list[int]:
    """Return substring lengths from a third of the window to the full window. Each step shortens runs by a factor of 6."""
    lengths = [max(window // 3, 1)]
    while lengths[-1] < window:
        lengths.append(window - (window - lengths[-1]) // 6)
    return lengths


def _split_skewed_groups(
    pieces: DataFrame, window: int, anchor_lengths: list[int], stage: Stage
) -> DataFrame:
    """Deduplicate pieces and repeatedly split those in anchor groups larger than ``PIECES_PER_ANCHOR``."""
    finished_parts, distinct_pieces = [], stage(_deduplicate_pieces(pieces))
    for length in anchor_lengths:
        skewed_anchors = checkpoint(
            distinct_pieces.groupBy("anchor")
            .count()
            .filter(F.col("count") > PIECES_PER_ANCHOR)
        )
        if skewed_anchors.isEmpty():
            break
        finished_parts.append(
            lookup_join(
                distinct_pieces, skewed_anchors, ["anchor"], "anti", computed=True
            )
        )
        skewed_pieces = lookup_join(
            distinct_pieces, skewed_anchors, ["anchor"], "semi", computed=True
        )
        split_pieces = skewed_pieces.mapInArrow(
            Winnower(window, length).pieces, f"{RUN_SCHEMA}, text binary"
        )
        distinct_pieces = stage(_deduplicate_pieces(split_pieces))
    return reduce(
        DataFrame.union,
        [part.select(*Piece._fields) for part in [*finished_parts, distinct_pieces]],
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    location_aggs = [F.min(name).alias(name) for name in [*ROW_KEY, "start"]]
    return pieces.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


class Winnower:
    """Splits texts into runs of windows that have the same anchor (winnowing, Schleimer et al. 2003)."""

    def __init__(self, window: int, length: int) -> None:
        self.window = window
        self.length = length
        self.n_choices = window - length + 1

    def runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per run in each text."""
        return (runs for runs, _ in self._cut(batches))

    def pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of runs along with the text each run covers."""
        return (
            runs.append_column("text", pa.array(texts, pa.binary()))
            for runs, texts in self._cut(batches)
        )

    def _cut(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Iterator[bytes]]]:
        powers = np.cumprod(np.full(2**SLAB_BITS, GOLDEN_GAMMA))
        inverses = (
            np.cumprod(
                np.full(2**SLAB_BITS, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
            )
            * GOLDEN_GAMMA
        )
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                slab_runs = [
                    self._cut_slab(
                        text[base : base + 2**SLAB_BITS], row, base, powers, inverses
                    )
                    for row, text in enumerate(texts)
                    for base in range(
                        0, len(text) - self.window + 1, 2**SLAB_BITS - self.window + 1
                    )
                ]
                if not slab_runs:
                    continue
                row, start, anchor, n_windows, periodic = map(
                    np.concatenate, zip(*slab_runs)
                )
                *source_cols, offset = (
                    batch[rows].select([*ROW_KEY, "copies", "start"]).take(row).columns
                )
                absolute_start = (offset.to_numpy() + start).astype(np.int32)
                runs = pa.record_batch(
                    [
                        *source_cols,
                        absolute_start,
                        anchor,
                        n_windows.astype(np.int32),
                        periodic,
                    ],
                    [*ROW_KEY, "copies", "start", "anchor", "n_windows", "periodic"],
                )
                yield runs, (
                    texts[i][pos : pos + n + self.window - 1]
                    for i, pos, n in zip(row, start, n_windows)
                )

    def _cut_slab(
        self, slab: bytes, row: int, base: int, powers: np.ndarray, inverses: np.ndarray
    ) -> tuple:
        """Split a slab into runs. A ``periodic`` run contains its anchor more than once, so it may repeat internally."""
        prefix_sums = np.zeros(len(slab) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(slab, np.uint8) * powers[: len(slab)], out=prefix_sums[1:]
        )
        hashes = prefix_sums[self.length :] - prefix_sums[: -self.length]
        hashes *= inverses[: len(hashes)]
        minimizers = hashes.view(np.int64) & -(2**SLAB_BITS) | np.arange(len(hashes))
        covered = 1
        while step := min(covered, self.n_choices - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        starts = np.flatnonzero(run_start_mask(minimizers >> SLAB_BITS))
        ends = np.append(starts[1:], len(minimizers))
        if (ends - starts).max() > self.n_choices:
            n_parts = (ends - starts - 1) // self.n_choices + 1
            starts = np.repeat(starts, n_parts) + self.n_choices * ranges(0, n_parts)
            ends = np.append(starts[1:], len(minimizers))
        first = minimizers[starts]
        return (
            np.full(len(starts), row),
            base + starts,
            first >> SLAB_BITS,
            ends - starts,
            first != minimizers[ends - 1],
        )


def _find_unique_windows(
    window: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find a partition's unique windows shard by shard. Each shard stays in memory until its last anchor group ends."""
    pending: list[tuple[SuffixArrayShard, list[Piece]]] = []
    for pieces in _batch_into_shards(map(Piece._make, iter_rows(batches)), shard_bytes):
        shard, first_anchor = (
            SuffixArrayShard([piece.text for piece in pieces], window),
            pieces[0].anchor,
        )
        while pending and pending[0][1][-1].anchor != first_anchor:
            yield _unique_window_boundaries(*pending.pop(0))
        for earlier_shard, _ in pending:
            shard.merge(
                earlier_shard, sum(piece.anchor == first_anchor for piece in pieces)
            )
        pending.append((shard, pieces))
    yield from (_unique_window_boundaries(*entry) for entry in pending)


def _batch_into_shards(
    pieces: Iterable[Piece], shard_bytes: int
) -> Iterator[list[Piece]]:
    shard, size = [], 0
    for piece in pieces:
        shard.append(piece)
        size += len(piece.text) + 1
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _unique_window_boundaries(
    shard: SuffixArrayShard, pieces: list[Piece]
) -> pa.RecordBatch:
    piece_metadata = np.array(
        [
            (piece.copies, piece.id_hash, piece.text_hash, piece.start)
            for piece in pieces
        ]
    )
    piece_indices, starts, ends = shard.unique_runs()
    copies, id_hash, text_hash, offset = piece_metadata[np.tile(piece_indices, 2)].T
    edges = (offset + np.concatenate([starts, ends])).astype(np.int32)
    return pa.record_batch(
        [values[copies == 1] for values in (id_hash, text_hash, edges)],
        [*ROW_KEY, "edge"],
    )


def _to_byte_boundaries(edges: Column, window: int) -> Column:
    """Convert ranges of window starts to byte span boundaries, merging overlapping or adjacent spans."""

    def borders_gap(byte_edges: Column, edge: Column, i: Column) -> Column:
        has_gap = F.when(i % 2 == 0, F.get(byte_edges, i - 1) < edge).otherwise(
            edge < F.get(byte_edges, i + 1)
        )
        return F.coalesce(has_gap, F.lit(True))

    extended_edges = F.transform(edges, lambda edge, i: edge + i % 2 * (window - 1))
    return let(
        extended_edges,
        lambda byte_edges: F.filter(
            byte_edges, lambda edge, i: borders_gap(byte_edges, edge, i)
        ),
    )


def _remove_spans(data: Column, edges: Column) -> Column:
    char_aligned_edges = F.transform(
        edges, lambda edge, i: _align_to_char_boundary(data, edge, i % 2 * 2 - 1)
    )
    return F.struct(
        _boundaries_to_spans(edges).alias("removed_spans"),
        _bytes_outside_spans(data, edges).cast("binary").alias("kept_bytes"),
        _bytes_outside_spans(data, char_aligned_edges).alias("kept_text"),
    )


def _boundaries_to_spans(edges: Column) -> Column:
    starts = F.filter(edges, lambda _, i: i % 2 == 0)
    ends = F.filter(edges, lambda _, i: i % 2 == 1)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _bytes_outside_spans(data: Column, edges: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, which may not be valid UTF-8."""
    gaps = let(
        F.concat(F.array(F.lit(0)), edges, F.array(F.length(data))),
        _boundaries_to_spans,
    )
    segments = F.transform(
        gaps,
        lambda gap: F.substring(data, gap.start + 1, gap.end - gap.start).cast(
            "string"
        ),
    )
    return F.array_join(segments, "")


def _align_to_char_boundary(data: Column, offset: Column, direction: Column) -> Column:
    """Move a byte offset in steps of ``direction`` until it reaches a UTF-8 character boundary."""

    def step(pos: Column, _: Column) -> Column:
        is_continuation_byte = F.substring(data, pos + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        return F.when(is_continuation_byte, pos + direction).otherwise(pos)

    return F.aggregate(F.array_repeat(F.lit(0), 3), offset, step)
