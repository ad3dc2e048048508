from __future__ import annotations

import pytest

import corpus_pipeline
from tauline.plans.materialize import staged
from tests.llm.corpus import random_text, make_partitioned_df, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_applies_and_preserves_clean_and_edge_case_documents(
    spark, data_dir
):
    # The toxic text and the email address are synthetic test data.
    clean = random_text(1, 200)
    original = random_text(2, 200)
    passage = random_text(3, 51)
    texts = {
        1: clean,
        2: f"{random_text(4, 50)} stupid idiot, worthless trash",
        3: original,
        4: original,
    }
    texts |= {
        6: f"A:{passage}+",
        7: f"B;{passage}-",
        8: "write to jo@mail.example.org",
        9: None,
        10: "",
        None: "no id",
    }
    texts |= {5: original + " end", 11: random_text(5, 60_000), 12: "again " * 100}
    rows = [
        (doc_id, text, None, "src", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs_df, stage_outputs = make_partitioned_df(spark, rows + rows[:1], SCHEMA), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = staged(
            stage(
                spark,
                with_conflicting_columns(docs_df, "score", "masked", "kept_text"),
                data_dir,
            )
        )
        assert docs_df.dtypes == make_partitioned_df(spark, [], SCHEMA).dtypes
        assert all(
            row.n_chars == len(row.text) for row in docs_df.collect() if row.text
        )
        stage_outputs.append({row.doc_id: row.text for row in docs_df.collect()})

    assert [set(texts) - set(retained) for retained in stage_outputs] == [
        {2},
        {2, 4, 5, 7},
        {2, 4, 5, 7, 12},
        {2, 4, 5, 7, 12},
    ]
    assert stage_outputs[-1] == {
        doc_id: texts[doc_id] for doc_id in stage_outputs[-1]
    } | {8: "write to <EMAIL>"}
    packed = corpus_pipeline.pack(
        spark, with_conflicting_columns(docs_df, "n_tokens"), data_dir
    ).collect()
    assert {row.doc_id for row in packed} == set(stage_outputs[-1])
    assert {row.doc_id for row in packed if row.bin_id is None} == {9, 10}


def test_removes_shared_passage_of_fifty_short_words(spark, data_dir):
    passage = " ".join(f"w{i:02d}" for i in range(51))
    rows = [(1, f"A:{passage}+", "en", "src", 0), (2, f"B;{passage}-", "en", "src", 0)]
    deduplicated_df = corpus_pipeline.cut_repeats(
        spark, make_partitioned_df(spark, rows, SCHEMA), data_dir
    )
    assert sorted(deduplicated_df.collect()) == [
        (1, "A:+", "en", "src", 3),
        (2, "B;-", "en", "src", 3),
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_empty_input_returns_no_rows(spark, small_dir, name):
    assert (
        dict(corpus_pipeline.PIPELINE_STAGES)[name](
            spark, staged(make_partitioned_df(spark, [], SCHEMA)), small_dir
        ).collect()
        == []
    )


def test_full_pipeline_packs_most_documents(spark, small_dir):
    n_packed = (
        corpus_pipeline.run(spark, small_dir)
        .filter("bin_id IS NOT NULL")
        .select("doc_id")
        .distinct()
        .count()
    )
    assert (
        0.6
        < n_packed / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 0.95
    )
