"""Tests for field cleaning rules and line parsing. All malformed text is synthetic test data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tauline.functions import csv_fields, text
from tauline.listings import EXPORT_FORMAT
from tauline.operators.cleaning import clean_lines
from tauline.plans import ordering
from tauline.sources import lines
from tests.frames import make_df, explain_plan

CASES = [
    ("back_legroom", "35.1 in", "35.1"),
    ("back_legroom", "\t35.1 in", "35.1"),
    ("height", "--", None),
    ("height", "  ", None),
    ("maximum_seating", "5 seats", "5"),
    ("engine_cylinders", "V6 Flex Fuel", "v6"),
    ("exterior_color", '"Black, Gray"', "black"),
    ("interior_color", " Jet Black", None),
    ("body_type", "SUV / Crossover", "suv/crossover"),
    ("has_accidents", " ", "unknown"),
    ("owner_count", "", "unknown"),
    ("wheel_system", "4 WD", "awd"),
    ("wheel_system", "4wd", "4wd"),
    ("power", '"177 hp @ 5,750 RPM"', None),
    ("power", "177 hp @ 900 RPM", "177 hp @ 900 rpm"),
    ("torque", '"200 lb-ft @ 1,750 RPM"', None),
    ("major_options", "\"['Sunroof', 'Bluetooth']\"", None),
    ("major_options", "['Sunroof']", "['sunroof']"),
    ("listed_date", "2020-09-05", "09"),
    ("listed_date", "20200905", None),
    ("sp_name", '"The ""Best"", Ltd"', 'the "best", ltd'),
    ("year", "2020 \r", "2020"),
]


def make_lines_df(spark, *texts: str):
    return make_df(
        spark, file_id=[1] * len(texts), line_no=range(1, len(texts) + 1), line=texts
    )


def test_cleaning_rules_produce_expected_values(spark):
    data_lines = [
        ",".join(raw if field == column else "" for field in EXPORT_FORMAT.fields)
        for column, raw, _ in CASES
    ]
    cleaned_df = clean_lines(
        make_lines_df(spark, "header", *data_lines), EXPORT_FORMAT, ["line_no"]
    )
    rows = cleaned_df.orderBy("line_no").collect()
    assert [
        (column, raw, row[column])
        for (column, raw, _), row in zip(CASES, rows, strict=True)
    ] == CASES
    assert not any(
        operator in explain_plan(cleaned_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_splits_on_commas_followed_by_even_quote_count(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(',,"" aé\\\r', k=rng.randrange(14))) for _ in range(3000)
    ]
    texts.append('a,"' + 'x,""' * 50_000 + '",b')
    fields_expr = (
        f"transform(fields, (unused, i) -> {csv_fields.field_at('fields', 'i')})"
    )
    split_df = lines.with_fields(make_df(spark, line=texts)).selectExpr(
        "line", fields_expr, csv_fields.field_count("line")
    )
    for line, fields, count in split_df.collect():
        expected, remaining_quotes = [""], line.count('"')
        for char in line:
            remaining_quotes -= char == '"'
            if char == "," and remaining_quotes % 2 == 0:
                expected.append("")
            else:
                expected[-1] += char
        assert (fields, count) == (expected, len(expected))


@pytest.mark.parametrize("window_rows", [100, 1])
def test_malformed_lines_include_running_count(spark, monkeypatch, window_rows):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", window_rows)
    malformed_df = lines.malformed_lines(
        make_lines_df(spark, "header", "a,b", "", '"a,b",c', "a,b,c"), 2
    )
    assert sorted(malformed_df.collect()) == [(1, 3, 1, 1, ""), (1, 5, 3, 2, "a,b,c")]


def test_recovers_multiline_records_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_PIECE", 2)
    texts = ['odd "header', ' 1,"a,\r', "", 'b ""c""",x ', "2,whole,y"]
    texts += ['3,"too', 'many",z,z', '4,"never closed,', "5,,"]
    records_df = lines.multiline_records(
        make_lines_df(spark, *texts), ["id", "note", "tag"], ["id", "note", "tag"]
    )
    assert records_df.collect() == [(1, 2, 4, "1", 'a,\n\nb "c"', "x")]


def test_remove_pattern_requires_full_match(spark):
    result_df = make_df(spark, v=["12 hp", "12 hp!", "12 hp\n"]).select(
        text.remove_pattern("v", r"\d+ hp")
    )
    assert [value for (value,) in result_df.collect()] == ["", "12 hp!", "12 hp\n"]


def test_format_bytes_matches_python_formatting(spark):
    sizes = [
        *range(0, 20_000, 5),
        999_999,
        1_125_000,
        2_675_000_000,
        10**15 - 1,
        10**15,
    ]
    for size, formatted in (
        make_df(spark, n=sizes).select("n", text.format_bytes(F.col("n"))).collect()
    ):
        unit_index = (len(str(size)) - 1) // 3
        for _ in range(unit_index):
            size /= 1000
        assert formatted == (
            f"{size:.2f} {text.BYTE_UNITS[unit_index]}" if unit_index < 5 else None
        )
