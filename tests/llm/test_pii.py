"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tauline.llm import pii, queries
from tests.frames import explain_plan
from tests.llm.corpus import (
    documents,
    random_text,
    make_partitioned_df,
    with_conflicting_columns,
)


def is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def untrained(spark) -> pii.PiiModel:
    return pii.fit_pii_model(documents(spark, []))


def masked(spark, texts: list[str | None], model: pii.PiiModel) -> list[str | None]:
    return [
        row.text
        for row in sorted(pii.mask_pii(documents(spark, texts), model).collect())
    ]


def test_base_spans_match_reference_regexes_on_edge_cases(spark):
    fragments = [
        "a",
        ".",
        "@",
        "b.c",
        "x@y.z",
        "_",
        "+",
        "-",
        " ",
        "(",
        "🙂",
        "é",
        "\n",
        "1",
        "00255",
        "256",
        "1.2.3.4",
    ]
    fragments += [
        "٣",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "+30569309025904",
        "9" * 25,
    ]
    rng = random.Random(0)
    df = documents(
        spark,
        ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)],
    )
    rows = pii.find_pii(df, pii.fit_pii_model(df)).collect()
    for row in rows:
        assert [span[:3] for span in row.pii_spans if span.base] == reference_spans(
            row.text
        )
    assert {span.kind for row in rows for span in row.pii_spans if span.base} == set(
        REFERENCE_RULES
    )


def test_labeler_votes_add_spans_without_false_positives(spark, untrained):
    expected_by_text = {
        "Ask Dr. Zorba Quill or Maria Blorp.": "Ask Dr. <NAME> or <NAME>.",
        "tel (212) 555-0199, ssn 123-45-6789": "tel <LOCAL_PHONE>, ssn <NATIONAL_ID>",
        'token = "0a1b2c3d4e5f0a1b2c3d4e5f"': 'token = "<SECRET>"',
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "🙂 +1 (212) 555-0199 or a@b.co": "🙂 <PHONE> or <EMAIL>",
        "+30569309025904": "<PHONE>",
    }
    non_pii = [
        "commit 0a1b2c3d4e5f0a1b2c3d4e5f",
        "order 4111111111111112",
        "General Public License",
        "part 123-45-6789",
    ]
    assert masked(spark, [*expected_by_text, *non_pii], untrained) == [
        *expected_by_text.values(),
        *non_pii,
    ]


def test_classifier_learns_context_not_covered_by_labelers(spark, untrained):
    names = [
        f"{first_name} {random_text(n, 1).title()}"
        for n, first_name in enumerate(["Anna", "John", "Marie", "Peter"] * 20)
    ]
    train_texts = [
        f"{random_text(n, 3)} undersigned {name} {random_text(-n, 3)} near {random_text(n, 1).title()} Street"
        for n, name in enumerate(names)
    ]
    held_out = ["the undersigned Zorba Quill was near Quill Zorba"]
    assert masked(spark, held_out, untrained) == held_out
    assert masked(
        spark, held_out, pii.fit_pii_model(documents(spark, train_texts))
    ) == ["the undersigned <NAME> was near Quill Zorba"]


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.65, 0.8, 0.9])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    accuracy_draws, coverage_draws = rng.random((2, 100_000, 4))
    votes = np.where(accuracy_draws < accuracies, true_labels, -true_labels) * (
        coverage_draws < 0.6
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = pii.LabelModel.estimate(np.zeros(len(counts), int), patterns, counts)
    assert [*model.accuracies, model.shares[0]] == pytest.approx(
        [*accuracies, 0.7], abs=0.01
    )


def test_handles_long_character_runs_and_many_spans(spark, untrained):
    texts = [
        "a" * 300_000 + " @",
        "1" * 200_000,
        "1 " * 100_000,
        "x@y" + ".z" * 100_000,
        "é a@b.co " * 20_000,
    ]
    assert masked(spark, texts, untrained) == [
        *texts[:3],
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(None, "a@b.co"), (1, "a@b.co"), (1, "a@b.co"), (2, None), (3, "")]
    df = with_conflicting_columns(
        make_partitioned_df(spark, rows, "doc_id long, text string"),
        "pii_spans",
        "kind",
        "votes",
        "x",
    )
    model = pii.fit_pii_model(df)
    assert [
        len(row.pii_spans)
        for row in pii.find_pii(df, model).orderBy("doc_id").collect()
    ] == [1, 1, 1, 0, 0]
    assert [
        row.text for row in pii.mask_pii(df, model).orderBy("doc_id").collect()
    ] == ["<EMAIL>"] * 3 + [None, ""]
    assert masked(spark, [], model) == []


def test_query_counts_base_spans_without_python_udfs(spark, data_dir):
    result_df = queries.personal_data(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", explain_plan(result_df))
    for row in result_df.join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "right"
    ).collect():
        spans = [":".join(map(str, span)) for span in reference_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_RULES
        )
        extra_spans = set(filter(None, row.spans.split(","))) ^ set(spans)
        assert all(span.startswith("secret") for span in extra_spans)
