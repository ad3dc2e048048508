"""Word shingle sets, sorted by corpus-wide frequency with the rarest shingles first."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tauline.llm.arrays import (
    run_start_mask,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
)
from tauline.llm.words import WHITESPACE_TABLE, hash_ngrams, split_words

SKETCH_BUCKETS = 2**20
SKETCH_SLICES = 2**10


@dataclass(frozen=True)
class ShingleEncoder:
    """Encodes texts as sorted arrays of 64-bit shingle keys.

    From high to low bits, a key packs the shingle's corpus frequency (estimated by a fixed-size sketch), its length
    rank (longest first) and 56 bits of its hash. Shingles least likely to be shared by chance therefore sort first.
    Any ordering yields the same matching pairs, but this one produces few false-positive candidates.
    """

    n_words: int
    commonness: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, n_words: int) -> ShingleEncoder:
        """Fit an encoder by counting shingles in ``text``. Buckets within twice the mean count rank as equally rare."""

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(SKETCH_BUCKETS, np.int64)
            for batch in batches:
                for _, chunk in iter_text_chunks(batch["text"]):
                    shingles = hash_ngrams(
                        split_words(chunk, WHITESPACE_TABLE).hashes, range(n_words)
                    )
                    np.add.at(counts, _sketch_bucket(shingles), 1)
            if counts.any():
                yield _to_slice_batch(range(SKETCH_SLICES), counts)

        def sum_counts(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counts = sum(
                flatten_list_array(batch["cells"])[0]
                .reshape(len(batch), -1)
                .sum(axis=0)
                for batch in batches
            )
            yield _to_slice_batch([key[0].as_py()], counts)

        schema = "slice long, cells array<long>"
        totals = (
            texts.select("text")
            .mapInArrow(count_shingles, schema)
            .groupBy("slice")
            .applyInArrow(sum_counts, schema)
            .toArrow()
        )
        counts = (
            flatten_list_array(totals.sort_by("slice")["cells"].combine_chunks())[0]
            if totals
            else np.ones(SKETCH_BUCKETS)
        )
        return cls(
            n_words,
            np.log2(np.clip(counts / (counts.mean() + 1), 1, 2**15)).astype(np.uint8),
        )

    def sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's distinct keys, ascending. Fewer than ``n_words`` words, if any, form a single shingle."""
        words = split_words(texts, WHITESPACE_TABLE)
        n = self.n_words
        hashes = hash_ngrams(words.hashes, range(n))
        ends = lengths_to_offsets(words.lengths)
        length_rank = 15 - np.minimum((ends[n:] - ends[:-n]) * 5 // (4 * n), 15)
        rank = self.commonness[_sketch_bucket(hashes)] * 16 + length_rank - 128
        keys = rank << 56 | (hashes >> np.uint64(8)).view(np.int64)
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            if end - start >= n:
                sorted_keys = np.sort(keys[start : end - n + 1])
                yield sorted_keys[run_start_mask(sorted_keys)]
            elif end > start:
                yield hash_ngrams(words.hashes[start:end], range(end - start)).view(
                    np.int64
                )
            else:
                yield keys[:0]


def _sketch_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (SKETCH_BUCKETS - 1)


def _to_slice_batch(slice_ids: Sequence[int], counts: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(slice_ids) + 1) * (SKETCH_BUCKETS // SKETCH_SLICES)
    return pa.record_batch(
        [pa.array(slice_ids), to_list_array(offsets, counts)], ["slice", "cells"]
    )
