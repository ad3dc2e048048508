"""Viterbi segmentation using an Aho-Corasick automaton over the pieces of a vocabulary.

The automaton reads each byte once. Its state identifies the longest piece ending at that byte, and *output links*
lead to every shorter match, so the best segmentation of each prefix is computed without rescanning the text.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tauline.llm.arrays import lengths_to_offsets

NO_PIECE = -1
# Strings up to this length are processed in a vectorized batch. Longer ones are rare and faster to process one by one.
LANE_BYTES = 128


@dataclass(frozen=True)
class PieceAutomaton:
    """A state-by-byte transition table, each state's longest match, and each piece's output link, length and score."""

    moves: np.ndarray
    longest: np.ndarray
    output_links: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray

    @classmethod
    def build(
        cls, pieces: Mapping[bytes, int], lengths: np.ndarray, scores: np.ndarray
    ) -> PieceAutomaton:
        """Build the automaton from a mapping of piece bytes to ids, which must include all 256 single bytes.

        Failure links are compiled into the transition table.
        """
        children: list[dict[int, int]] = [{}]
        piece_by_state = {}
        for piece_bytes, piece in pieces.items():
            state = 0
            for byte in piece_bytes:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
            piece_by_state[state] = piece

        transitions = np.zeros((len(children), 256), np.min_scalar_type(len(children)))
        longest = np.full(len(children), NO_PIECE)
        output_links = np.full(len(scores), NO_PIECE)
        queue = deque([(0, 0)])
        while queue:
            state, failure = queue.popleft()
            transitions[state], longest[state] = transitions[
                failure
            ], piece_by_state.get(state, longest[failure])
            if state in piece_by_state:
                output_links[piece_by_state[state]] = longest[failure]
            for byte, child in children[state].items():
                queue.append((child, transitions[state, byte]))
                transitions[state, byte] = child
        return cls(transitions, longest, output_links, lengths, scores)

    def segment(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-scoring segmentation of each string in ``data``, as flattened piece ids and offsets.

        Ties are broken in favour of the longer last piece.
        """
        starts, sizes = offsets[:-1], np.diff(offsets)
        last_piece = np.empty(len(data), np.int32)
        lanes = np.flatnonzero(sizes <= LANE_BYTES)
        lanes = lanes[np.argsort(-sizes[lanes].astype(np.int16), kind="stable")]
        self._relax_lanes(data, starts[lanes], sizes[lanes], last_piece)
        for i in np.flatnonzero(sizes > LANE_BYTES):
            byte_range = slice(offsets[i], offsets[i + 1])
            last_piece[byte_range] = self._relax_alone(data[byte_range])

        is_piece_end = np.zeros(len(data), bool)
        ends = offsets[1:]
        while len(active := np.flatnonzero(ends > starts)):
            starts, ends = starts[active], ends[active]
            is_piece_end[ends - 1] = True
            ends = ends - self.lengths[last_piece[ends - 1]]
        return last_piece[is_piece_end], lengths_to_offsets(is_piece_end)[offsets]

    def _relax_lanes(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        last_piece: np.ndarray,
    ) -> None:
        """Run the Viterbi forward pass on strings sorted longest first, writing backpointers to ``last_piece``."""
        n_active = np.cumsum(np.bincount(sizes)[::-1])[::-1]
        step_offsets = lengths_to_offsets(n_active)
        best_scores = np.zeros(step_offsets[-1])
        states = np.zeros(len(starts), np.int64)
        for step, n in enumerate(n_active[1:], start=1):
            positions = starts[:n] + (step - 1)
            lanes = np.arange(n)
            states = self.moves[states[:n], data[positions]]
            best_pieces = pieces = self.longest[states]
            step_scores = best_scores[step_offsets[step] : step_offsets[step + 1]]
            step_scores[:] = (
                best_scores[step_offsets[step - self.lengths[pieces]] + lanes]
                + self.scores[pieces]
            )
            while len(
                linked := np.flatnonzero(
                    (pieces := self.output_links[pieces]) != NO_PIECE
                )
            ):
                lanes, pieces = lanes[linked], pieces[linked]
                path_scores = (
                    best_scores[step_offsets[step - self.lengths[pieces]] + lanes]
                    + self.scores[pieces]
                )
                improved = np.flatnonzero(path_scores > step_scores[lanes])
                step_scores[lanes[improved]], best_pieces[lanes[improved]] = (
                    path_scores[improved],
                    pieces[improved],
                )
            last_piece[positions] = best_pieces

    def _relax_alone(self, data: np.ndarray) -> list[int]:
        transitions, longest, links, lengths, scores = map(
            memoryview,
            (self.moves, self.longest, self.output_links, self.lengths, self.scores),
        )
        best_scores = [0.0] + [-np.inf] * len(data)
        last_piece = [NO_PIECE] * len(data)
        state = 0
        for end, byte in enumerate(data.tobytes(), start=1):
            state = transitions[state, byte]
            piece = longest[state]
            while piece != NO_PIECE:
                if (
                    path_score := best_scores[end - lengths[piece]] + scores[piece]
                ) > best_scores[end]:
                    best_scores[end], last_piece[end - 1] = path_score, piece
                piece = links[piece]
        return last_piece
