from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tauline.llm import languages, queries, toxicity
from tauline.llm.frames import sample_per_class
from tests.llm.corpus import (
    documents,
    random_text,
    make_partitioned_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES_BY_LANGUAGE = {
    "da": "sk ej rd ov gå",
    "sv": "sk ej rd ov tä",
    "nb": "sk ej rd ov hø",
    "es": "la ci mo pu ña",
    "pt-BR": "la ci mo pu ão",
    "xx": "ки ра зо",
}


def test_toxicity_model_learns_sparse_weights_for_words_and_skip_grams(spark):
    # Synthetic insults: a single word, and a word pair that is toxic only with exactly one word in between.
    suffixes = ["Grobnik!", "zub {} zab", "zab {} zub", "{} zub zab"]
    texts = [
        f"{random_text(n, 40)} {suffixes[n % 4].format(random_text(-n, 1))}"
        for n in range(800)
    ]
    df = documents(spark, [*texts, f"{random_text(0, 50_000)} grobnik"])
    labels_df = make_partitioned_df(
        spark, [(n, int(n % 4 < 2)) for n in range(600)], LABELS_SCHEMA
    )
    model = toxicity.fit_toxicity_model(df, labels_df, per_class=200)
    held_out = toxicity.score_toxicity(df.filter("doc_id >= 600"), model).collect()
    assert all(row.predicted == (row.doc_id % 4 < 2) for row in held_out)
    assert len(model.features) < 20
    refit_model = toxicity.fit_toxicity_model(
        df.repartition(5), labels_df.repartition(2), per_class=200
    )
    assert np.array_equal(refit_model.weights, model.weights)


def test_toxicity_handles_edge_case_rows(spark):
    rows = [(n, f"{random_text(n, 9)} {'grobnik' * (n % 5 == 0)}") for n in range(100)]
    df = make_partitioned_df(
        spark,
        [*rows, rows[0], (None, "grobnik"), (200, None), (201, "")],
        "doc_id long, text string",
    )
    df = with_conflicting_columns(df, "score", "label", "item")
    labels = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (200, 0),
        (999, 1),
    ]
    model = toxicity.fit_toxicity_model(
        df, make_partitioned_df(spark, labels, LABELS_SCHEMA)
    )
    scored = {row.doc_id: row for row in toxicity.score_toxicity(df, model).collect()}
    assert (
        scored[200].score == scored[201].score < 0.3
        and scored[None].predicted == scored[0].predicted == 1
    )
    filtered_df = toxicity.drop_toxic(df, model)
    assert filtered_df.columns == df.columns and filtered_df.count() == 82


@pytest.mark.parametrize("marks", [[], [(0, 1)]])
def test_predicts_non_toxic_without_examples_of_both_classes(spark, marks):
    df = documents(spark, ["some words", None])
    model = toxicity.fit_toxicity_model(
        df, make_partitioned_df(spark, marks, LABELS_SCHEMA)
    )
    assert [row[2:] for row in toxicity.score_toxicity(df, model).collect()] == [
        (0.0, 0)
    ] * 2
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_toxicity_query_is_accurate_on_held_out_labels(spark, large_dir):
    rows = queries.toxicity_scores(spark, large_dir).join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    rows = rows.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    positive_rates = [
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.8


def test_distinguishes_languages_in_same_family(spark):
    rows = [
        (n, random_text(n, 25, syllables.split()), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(60)
    ]
    rows.append((99, random_text(0, 50_000, SYLLABLES_BY_LANGUAGE["sv"].split()), "sv"))
    df = make_partitioned_df(spark, rows, "n int, text string, lang string")
    model = languages.fit_language_model(df.filter("n < 40"), per_language=30)
    assert model.families == {
        "germanic": ["da", "nb", "sv"],
        "romance": ["es", "pt-BR"],
        "xx": ["xx"],
    }
    assert [weights.shape[1] for weights in model.pair_weights.values()] == [3, 1, 0]
    predictions = languages.identify_languages(df.filter("n >= 40"), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_language_identification_handles_edge_case_rows(spark):
    rows = [
        ("the cat", "en"),
        ("the cat", "en"),
        ("漢", None),
        (None, "fr"),
        ("", "de"),
        ("12 ?!", "es"),
    ]
    df = with_conflicting_columns(
        make_partitioned_df(spark, rows, "text string, lang string"),
        "score",
        "lang_pred",
        "label",
    )
    predictions = languages.identify_languages(
        df, languages.fit_language_model(df)
    ).collect()
    assert (
        sorted((row.lang_pred, row.score) for row in predictions)
        == [("en", 1.0)] * 3 + [("und", 0.0)] * 3
    )
    untrained = languages.fit_language_model(df.limit(0))
    assert {
        row.lang_pred for row in languages.identify_languages(df, untrained).collect()
    } == {"und"}
    assert languages.identify_languages(documents(spark, []), untrained).collect() == []


def test_language_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_training_samples_are_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id % 1000 = 0 AS label", "least(id, 20000) AS item"
    )
    sample_df, counts = sample_per_class(df, per_class=100, total=1000)
    assert counts == {True: 30, False: 29_970}
    assert dict(sample_df.groupBy("label").agg(F.count_distinct("item")).collect()) == {
        True: 21,
        False: 100,
    }
    assert sorted(sample_df.collect()) == sorted(
        sample_per_class(df.repartition(3), 100, 1000)[0].collect()
    )
