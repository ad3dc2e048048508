"""Suffix arrays for detecting duplicate fixed-length windows in a shard of text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tauline.llm.arrays import run_start_mask, sliding_uint64_view, lengths_to_offsets

# Two ranks and a position are packed into one 64-bit sort key, which limits a shard to 2 MB.
POSITION_BITS = 21
POSITION_MASK = 2**POSITION_BITS - 1
SYMBOL_BITS = 9
INITIAL_DEPTH = 4
KASAI_LANE = 32


def build_suffix_array(data: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007).

    Suffix i has ``suffix_lengths[i]`` bytes followed by a terminator that sorts before every byte and every later
    terminator. Suffixes that match up to the current depth form a group, ranked by its position in the array. Each
    pass sorts only the groups that still have ties, by the rank of the suffix ``depth`` bytes ahead.
    """
    n = len(suffix_lengths)
    if n > POSITION_MASK:
        raise ValueError(f"a shard holds at most {POSITION_MASK} bytes")
    positions = np.arange(n)
    symbols = np.zeros(n, np.int64)
    for offset in range(INITIAL_DEPTH):
        symbols = symbols << SYMBOL_BITS | (
            data[offset : offset + n].astype(np.int16) + 1
        ) * (suffix_lengths > offset)
    keys = np.sort(symbols << POSITION_BITS | positions)
    suffix_array = keys & POSITION_MASK
    symbols = keys >> POSITION_BITS
    is_group_start = run_start_mask(symbols) | (symbols & (2**SYMBOL_BITS - 1) == 0)
    rank = np.empty(n, np.int32)
    suffixes = suffix_array
    depth = INITIAL_DEPTH
    while True:
        group = np.maximum.accumulate(positions * is_group_start)
        rank[suffixes] = group
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if not len(tied):
            return suffix_array
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = np.sort(
            (group[tied] << POSITION_BITS | rank[suffixes + depth]) << POSITION_BITS
            | suffixes
        )
        suffix_array[positions] = suffixes = keys & POSITION_MASK
        is_group_start = run_start_mask(keys >> POSITION_BITS)
        depth *= 2


def build_lcp_array(
    uint64_view: np.ndarray, suffix_lengths: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix and its sorted predecessor (Kasai et al., 2001).

    In text order, the LCP drops by at most one from one suffix to the next, so each comparison resumes from that
    lower bound. The text is split into short lanes that are scanned together with vectorized operations.
    """
    n = len(suffix_array)
    predecessor = np.empty(n, np.int64)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    max_lcp = np.minimum(suffix_lengths, suffix_lengths[predecessor])
    max_lcp[suffix_array[0]] = 0
    lcp = np.empty(n, np.int64)
    min_lcp = np.zeros(n // KASAI_LANE + 1, np.int64)
    for step in range(KASAI_LANE):
        pos = np.arange(step, n, KASAI_LANE)
        lcp[pos] = lane_lcp = common_prefix_lengths(
            uint64_view,
            pos,
            uint64_view,
            predecessor[pos],
            min_lcp[: len(pos)],
            max_lcp[pos],
        )
        min_lcp = np.maximum(lane_lcp - 1, 0)
    return lcp[suffix_array]


def common_prefix_lengths(
    left: np.ndarray,
    left_pos: np.ndarray,
    right: np.ndarray,
    right_pos: np.ndarray,
    min_lcp: np.ndarray,
    max_lcp: np.ndarray,
) -> np.ndarray:
    """Compute LCP lengths of suffix pairs, from ``min_lcp`` up to ``max_lcp``, comparing eight bytes at a time."""
    lcp = min_lcp.copy()
    active = np.flatnonzero(lcp < max_lcp)
    while len(active):
        n_matched = lcp[active]
        diff_bits = (
            left[left_pos[active] + n_matched] ^ right[right_pos[active] + n_matched]
        )
        lcp[active] = n_matched = n_matched + (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        active = active[(diff_bits == 0) & (n_matched < max_lcp[active])]
    return np.minimum(lcp, max_lcp)


class SuffixArrayShard:
    """Pieces of text indexed by a single suffix array. Windows and matches never cross piece boundaries.

    ``repeated[i]`` is true if the window at position i has also been found at another position, and
    ``offsets`` holds the start offset of each piece.
    """

    def __init__(self, pieces: Sequence[bytes], window: int) -> None:
        text = b"\0".join(pieces) + bytes(16)
        self.window = window
        self.data = np.frombuffer(text, np.uint8)
        self.octets = sliding_uint64_view(text)
        self.offsets = lengths_to_offsets([len(piece) + 1 for piece in pieces])
        suffix_lengths = np.repeat(
            self.offsets[1:] - 1, np.diff(self.offsets)
        ) - np.arange(self.offsets[-1])
        suffix_array = build_suffix_array(self.data, suffix_lengths)
        matches_previous = (
            build_lcp_array(self.octets, suffix_lengths, suffix_array) >= window
        )
        self.starts_window = suffix_lengths >= window
        self.repeated = np.zeros(len(suffix_array), bool)
        self.repeated[
            suffix_array[matches_previous | np.roll(matches_previous, -1)]
        ] = True
        self.distinct_windows = suffix_array[
            self.starts_window[suffix_array] & ~matches_previous
        ]

    def merge(self, other: SuffixArrayShard, n_pieces: int) -> None:
        """Binary search ``other`` for the windows of the first ``n_pieces`` pieces, and mark matches in both shards."""
        probes = self.distinct_windows[self.distinct_windows < self.offsets[n_pieces]]
        low = np.zeros_like(probes)
        high = np.full_like(probes, len(other.distinct_windows))
        lcp_low = np.zeros_like(probes)
        lcp_high = np.zeros_like(probes)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            probe_pos = probes[active]
            other_pos = other.distinct_windows[middle]
            min_lcp = np.minimum(lcp_low[active], lcp_high[active])
            lcp = common_prefix_lengths(
                self.octets,
                probe_pos,
                other.octets,
                other_pos,
                min_lcp,
                np.full_like(probe_pos, self.window),
            )
            is_match = lcp == self.window
            self.repeated[probe_pos[is_match]] = other.repeated[other_pos[is_match]] = (
                True
            )
            is_greater = self.data[probe_pos + lcp] > other.data[other_pos + lcp]
            low[active[is_greater]], lcp_low[active[is_greater]] = (
                middle[is_greater] + 1,
                lcp[is_greater],
            )
            high[active[~is_greater]], lcp_high[active[~is_greater]] = (
                middle[~is_greater],
                lcp[~is_greater],
            )
            active = active[~is_match & (low[active] < high[active])]

    def unique_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece index and the piece-relative start and end offsets of each run of unique windows."""
        edges = np.flatnonzero(
            np.diff(self.starts_window & ~self.repeated, prepend=False)
        )
        piece_indices = np.searchsorted(self.offsets, edges[::2], side="right") - 1
        return (
            piece_indices,
            edges[::2] - self.offsets[piece_indices],
            edges[1::2] - self.offsets[piece_indices],
        )
