"""Compare the exact corpus queries with their reference SQL on the sample tables plus synthetic edge-case rows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tauline.llm import queries, queries_sql
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    documents, embeddings = (
        pq.read_table(f"{small_dir}/{name}.parquet")
        for name in ("documents", "embeddings")
    )
    text = max(documents["text"].to_pylist(), key=len)
    vector = embeddings["embedding"][0].as_py()
    texts = [
        None,
        "",
        " ",
        "Two words",
        "two\tWORDS",
        text.upper(),
        text + " more",
        "é" * 201,
        text[100:900],
    ]
    perturbed_vectors = [[vector[0] + step / 8, *vector[1:]] for step in range(5)]
    vectors = [
        None,
        [0.0] * 64,
        [float("nan")] * 64,
        [None] * 64,
        vector[:9],
        vector,
        *perturbed_vectors,
    ]
    additions = {
        "documents": (
            documents,
            [{"doc_id": -i, "text": value} for i, value in enumerate(texts, 1)],
        ),
        "embeddings": (
            embeddings,
            [
                {"vec_id": -i, "embedding": v, "label": 1}
                for i, v in enumerate(vectors, 1)
            ],
        ),
    }
    for name, (table, rows) in additions.items():
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.repeated_passages,
            queries_sql.REPEATED_PASSAGES,
            id="repeated_passages",
        ),
        pytest.param(
            queries.similar_documents,
            queries_sql.SIMILAR_DOCUMENTS,
            id="similar_documents",
        ),
        pytest.param(
            queries.duplicate_embeddings,
            queries_sql.DUPLICATE_EMBEDDINGS,
            id="duplicate_embeddings",
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    assert_matches_sql(query(spark, corpus_dir), corpus_dir, statement)
