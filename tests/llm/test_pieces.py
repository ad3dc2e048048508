from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tauline.llm import pieces, queries
from tauline.llm.arrays import lengths_to_offsets
from tests.llm.corpus import (
    documents,
    random_text,
    make_partitioned_df,
    with_conflicting_columns,
)

FRAGMENTS = [
    "the",
    " ",
    "    ",
    "ing",
    "inter",
    "é",
    "▁",
    "\n",
    "<s>",
    "<0x41>",
    "漢字",
    "🙂",
    "a" * 70,
    "=" * 33,
    "\0",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    return pieces.load_piece_model()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary(model) -> dict[bytes, int]:
    offsets = lengths_to_offsets(model.lengths)
    return {
        model.spellings[offsets[n] : offsets[n + 1]].tobytes(): n
        for n in np.argsort(model.scores)
    }


def brute_force_tokenize(
    data: bytes, vocabulary: dict[bytes, int], scores: np.ndarray
) -> list[int]:
    best = [(0.0, [])]
    for end in range(1, len(data) + 1):
        candidates = [
            (start, vocabulary[data[start:end]])
            for start in range(end)
            if data[start:end] in vocabulary
        ]
        start, token_id = max(
            candidates,
            key=lambda candidate: best[candidate[0]][0] + scores[candidate[1]],
        )
        best.append((best[start][0] + scores[token_id], [*best[start][1], token_id]))
    return best[-1][1]


@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
@example(texts=["a" * 300 + " internationalisation", "", "thethe" * 40])
@settings(deadline=None)
def test_encode_finds_optimal_segmentation_and_round_trips(
    model, library, vocabulary, texts
):
    ids, offsets = model.encode([text.encode() for text in texts])
    ids_per_text = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    prefixed_texts = [(text and " " + text).encode() for text in texts]
    assert ids_per_text == [
        brute_force_tokenize(data, vocabulary, model.scores) for data in prefixed_texts
    ]
    assert (
        model.decode(ids, offsets)
        == texts
        == [library.decode(text_ids) for text_ids in ids_per_text]
    )


def test_encode_matches_sentencepiece_on_plain_text(model, library):
    text = "The people of this city would like to know more about their history."
    assert model.encode([text.encode()])[0].tolist() == library.encode(text)


def test_edge_case_and_long_texts_round_trip(spark, tokenizer):
    texts = [
        None,
        "",
        " ",
        "  two\tspaces ",
        "▁",
        "same",
        "same",
        random_text(0, 400_000),
        "a" * 100_000,
    ]
    text, ids = F.col("text"), F.col("ids")
    df = with_conflicting_columns(documents(spark, texts), "ids").withColumn(
        "ids", tokenizer.encode(text)
    )
    rows = (
        df.orderBy("doc_id")
        .select(tokenizer.decode(ids), F.array_size(ids), tokenizer.count(text))
        .collect()
    )
    assert [row[0] for row in rows] == texts
    assert [row[1] for row in rows] == [row[2] for row in rows] and [
        row[1] for row in rows[:2]
    ] == [None, 0]
    round_trip_rows = (
        df.orderBy("doc_id").select(tokenizer.encode_checked(text).round_trip).collect()
    )
    assert [row[0] for row in round_trip_rows] == [None] + [True] * 8
    assert documents(spark, []).select(tokenizer.encode(text)).collect() == []


def test_decode_skips_special_and_invalid_ids(spark, tokenizer, library):
    df = make_partitioned_df(
        spark, [([1, None, *library.encode("fine"), -4, 10**6, 2],)], "ids array<int>"
    )
    assert df.select(tokenizer.decode(F.col("ids"))).first()[0] == "fine"


def test_query_round_trips_every_document(spark, small_dir):
    rows = queries.piece_round_trip(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )
