"""Vectorized 64-bit hashing of words and n-grams for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tauline.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    ranges,
)

LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps the given ASCII separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITESPACE_TABLE = build_translation_table(string.whitespace)
PUNCTUATION_TABLE = build_translation_table(string.whitespace + string.punctuation)


class HashedWords(NamedTuple):
    """The hash and byte length of every word in order, and the offsets at which each text's words start."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: Sequence[bytes], translation_table: bytes) -> HashedWords:
    """Split UTF-8 texts into words and hash them, using a table from :func:`build_translation_table`."""
    joined = (b" " + b" ".join(texts) + b" " * 8).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    chunks = sliding_uint64_view(joined)

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[offsets] & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
            + bytes_left.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_index = np.repeat(long_words, n_extra_chunks)
    chunk_offset = 8 * ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_index,
        hash_chunks(
            starts[word_index] + chunk_offset, lengths[word_index] - chunk_offset
        ),
    )
    return HashedWords(
        hashes,
        lengths,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def hash_ngrams(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash every complete n-gram. Element i combines the words at ``i + offset`` for the ascending ``offsets``."""
    count = max(len(word_hashes) - offsets[-1], 0)
    hashes = np.full(count, offsets[-1], np.uint64)
    for offset in offsets:
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)
