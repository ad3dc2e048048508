"""Lossless text encoding and decoding with a SentencePiece vocabulary.

Text is segmented into the pieces with the highest total score, as in SentencePiece's unigram models. The scores of a
BPE model are merge ranks, which are treated as frequency ranks under Zipf's law. The BPE model can still decode the
resulting ids, although its own merges may segment a word differently.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tauline.llm.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    ranges,
    iter_text_chunks,
)
from tauline.llm.frames import shipped
from tauline.llm.piece_automaton import PieceAutomaton

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
BYTE_FALLBACK_PENALTY = 10.0
# Texts are encoded in chunks of this size, and each distinct word is segmented once per chunk.
ENCODE_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class PieceModel(PieceAutomaton):
    """A vocabulary's automaton, plus the lookup tables needed to encode and decode text.

    ``spellings`` holds the concatenated bytes of all pieces. ``joins`` flags the byte bigrams that occur within a
    piece. ``prefix`` is prepended to every non-empty text, and ``end_id`` is the EOS token that ends a document.
    """

    spellings: np.ndarray
    joins: np.ndarray
    prefix: bytes
    end_id: int

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offset of each text.

        Texts are pre-tokenized by splitting at byte bigrams that occur in no piece, since no token can span them.
        The resulting fragments are roughly word-sized and are deduplicated before segmentation.
        """
        prefixed = [text and self.prefix + text for text in texts]
        joined = b"".join(prefixed)
        text_starts = lengths_to_offsets([len(text) for text in prefixed])
        if not joined:
            return np.zeros(0, np.int32), text_starts
        is_split = np.ones(len(joined) + 1, bool)
        is_split[1:-1] = ~self.joins.take(
            np.ndarray(len(joined) - 1, ">u2", joined, strides=(1,))
        )
        is_split[text_starts] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(joined)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        _, dict_offsets, dict_data = fragments.dictionary.buffers()
        dict_offsets = np.frombuffer(
            dict_offsets, np.int64, len(fragments.dictionary) + 1
        )
        ids, offsets = self.segment(
            np.frombuffer(dict_data, np.uint8, dict_offsets[-1]), dict_offsets
        )
        indices = fragments.indices.to_numpy()
        counts = np.diff(offsets).take(indices)
        return (
            ids[ranges(offsets.take(indices), counts)],
            lengths_to_offsets(counts)[np.searchsorted(splits, text_starts)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence to text. Ids with no text are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        in_vocab = (ids >= 0) & (ids < len(self.lengths))
        ids = np.where(in_vocab, ids, 0).astype(np.int64)
        lengths = self.lengths[ids] * in_vocab
        joined = self.spellings[
            ranges(lengths_to_offsets(self.lengths)[ids], lengths)
        ].tobytes()
        bounds = lengths_to_offsets(lengths)[offsets].tolist()
        return [
            joined[a:b].removeprefix(self.prefix).decode(errors="replace")
            for a, b in zip(bounds, bounds[1:])
        ]


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model with byte fallback, by default from the ``TOKENIZER_DIR`` directory.

    Only its pieces and scores are used. Text is not normalised, and a literal U+2581 is encoded as byte tokens.
    """
    processor = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    ids = range(processor.get_piece_size())
    fallback = {
        bytes.fromhex(processor.id_to_piece(n)[3:5]): n
        for n in ids
        if processor.is_byte(n)
    }
    if len(fallback) < 256:
        raise ValueError(
            "the model needs byte fallback, so that any text can be encoded"
        )
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = [
        n for n in ids if not any(is_special(n) for is_special in special_checks)
    ]
    pieces = {
        processor.id_to_piece(n).replace(SPACE_MARKER, " ").encode(): n
        for n in normal_ids
    }

    normal_scores = np.array([processor.get_score(n) for n in normal_ids])
    if (normal_scores == np.round(normal_scores)).all():
        frequency = 1 / (10 + np.argsort(np.argsort(-normal_scores, kind="stable")))
        normal_scores = np.log(frequency / frequency.sum())
    scores = np.full(len(ids), normal_scores.min() - BYTE_FALLBACK_PENALTY)
    scores[normal_ids] = normal_scores
    # Round to multiples of a power of two so that sums are exact and ties do not depend on where a sum starts.
    scores = np.round(scores * 2**20) / 2**20

    bigram_mask = np.zeros((256, 256), bool)
    bigram_mask[
        tuple(zip(*{pair for piece in pieces for pair in zip(piece, piece[1:])}))
    ] = True
    bytes_by_id = dict.fromkeys(ids, b"") | {
        n: piece for piece, n in [*fallback.items(), *pieces.items()]
    }
    return PieceModel(
        **vars(
            PieceAutomaton.build(
                fallback | pieces,
                np.array([len(piece) for piece in bytes_by_id.values()]),
                scores,
            )
        ),
        spellings=np.frombuffer(b"".join(bytes_by_id.values()), np.uint8),
        joins=bigram_mask.ravel(),
        prefix=(
            b" "
            if processor.encode("a", out_type=str)[0].startswith(SPACE_MARKER)
            else b""
        ),
        end_id=processor.eos_id(),
    )


class PieceTokenizer:
    """Tokenizer column functions for a single vocabulary, which is broadcast once.

    Each value is processed independently and without truncation, so duplicate rows, other columns and empty tables
    need no special handling. Null input returns null, and an empty string has no token ids.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        model = load_piece_model(path)
        self.model = shipped(spark, model)
        self.n_ids = len(model.scores)
        self.end_id = model.end_id

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Ties between segmentations are broken in favour of the longer last piece."""
        get_model = self.model

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            encoded = (
                get_model().encode(chunk)
                for _, chunk in iter_text_chunks(texts, ENCODE_CHUNK_BYTES)
            )
            return pa.concat_arrays(
                [to_list_array(offsets, ids) for ids, offsets in encoded]
            )

        return F.when(text.isNotNull(), encode_pieces(text))

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of ``token_ids`` and whether they decode back to the text, using a single Python worker."""
        get_model = self.model

        def check_round_trip(chunk: list[bytes]) -> pa.StructArray:
            ids, offsets = get_model().encode(chunk)
            matches = [
                decoded.encode() == original
                for decoded, original in zip(get_model().decode(ids, offsets), chunk)
            ]
            return pa.StructArray.from_arrays(
                [to_list_array(offsets, ids), matches], ["token_ids", "round_trip"]
            )

        @F.arrow_udf("token_ids array<int>, round_trip boolean")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            checked = pa.concat_arrays(
                [
                    check_round_trip(chunk)
                    for _, chunk in iter_text_chunks(texts, ENCODE_CHUNK_BYTES)
                ]
            )
            return pa.StructArray.from_arrays(
                checked.flatten(), fields=checked.type, mask=texts.is_null()
            )

        return encode_and_decode(text)

    def count(self, text: Column) -> Column:
        """Count the tokens in the text, which is cheaper than returning their ids."""
        get_model = self.model

        @F.arrow_udf("long")
        def count_pieces(texts: pa.Array) -> pa.Array:
            encoded = (
                get_model().encode(chunk)
                for _, chunk in iter_text_chunks(texts, ENCODE_CHUNK_BYTES)
            )
            return pa.array(
                np.concatenate([np.diff(offsets) for _, offsets in encoded])
            )

        return F.when(text.isNotNull(), count_pieces(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, skipping null, control and unknown ids."""
        get_model = self.model

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            batches = (
                flatten_list_array(id_lists[start : start + 128])
                for start in range(0, len(id_lists), 128)
            )
            return pa.concat_arrays(
                [pa.array(get_model().decode(*batch), pa.string()) for batch in batches]
            )

        return F.when(ids.isNotNull(), decode_pieces(ids))
