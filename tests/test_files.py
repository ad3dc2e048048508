"""Tests for CSV, text and versioned directory I/O. The edge-case values are synthetic."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tauline.sources import csv_files, lines, versions
from tests.frames import make_df

TEXTS = [" a ", 'q"r', '"', '""', "a,b", "x\\", '\\"', "#c", "null", "é😀"]
TEXTS += ["l\nm", "l\r\nm", "l\rm", "end\r", "\n", "\t", "a\0b"]
NUMBERS = [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, 1e21]


def test_csv_round_trip_preserves_values(spark, output):
    df = make_df(
        spark, text=TEXTS * len(NUMBERS), number=NUMBERS * len(TEXTS)
    ).withColumn("last", F.col("text"))
    csv_files.publish_csv(df, output)
    loaded_df = csv_files.read_published_csv(spark, output, df.schema)
    assert sorted(map(repr, loaded_df.collect())) == sorted(map(repr, df.collect()))


def test_csv_rerun_overwrites_table_and_reads_missing_values_as_null(spark, output):
    missing_df = make_df(
        spark, text=["", None, None], number=[None, math.nan, -math.inf]
    )
    csv_files.publish_csv(make_df(spark, text=["old"], number=[1.0]), output)
    csv_files.publish_csv(missing_df, output)
    assert (
        csv_files.read_published_csv(spark, output, missing_df.schema).collect()
        == [(None, None)] * 3
    )
    assert (
        spark.read.csv(output, "text string, number double", header=True)
        .filter("text = 'old'")
        .isEmpty()
    )
    assert (
        spark.read.csv(
            f"{output}/{Path(output, versions.POINTER).read_text()}", header=True
        ).count()
        == 3
    )


def test_csv_reader_and_line_parser_return_same_typed_rows(spark, tmp_path):
    schema = StructType.fromDDL("a string, b double, c double")
    (tmp_path / "1.csv").write_text(
        'any,header\n"x ""y"", z", 1e2 ,unknown\n\n  \n A ,nan\n,"12,500",.5,extra\n'
    )
    (tmp_path / "2.csv").write_text(
        'a,b,c\nq,1d,-3.\nx"y,z"w,q,2\n"cut,off,3\n#\\,\0\n'
    )
    expected = {
        ('x "y", z', 100.0, None),
        (" A ", None, None),
        (None, None, 0.5),
        ("q", None, -3.0),
    }
    expected |= {('x"y,z"w', None, 2.0), ('"cut', None, 3.0), ("#\\", None, None)}
    paths = [str(path) for path in tmp_path.iterdir()]
    parsed_lines_df = lines.parse_csv_lines(lines.read_lines(spark, paths), schema, [])
    for df in (csv_files.read_csv(spark, paths, schema), parsed_lines_df):
        assert sorted(map(repr, map(tuple, df.collect()))) == sorted(
            map(repr, expected)
        )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "log.txt").write_text(
        "\n n   square\n" + "".join(f" {n}\t{n * n} \n" for n in range(3, 2000))
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    lines_df = lines.read_lines(small_split_session, str(tmp_path))
    df = lines.parse_whitespace_delimited(
        lines_df, StructType.fromDDL("n bigint, square bigint")
    ).drop("file_id")
    assert sorted(df.collect()) == [(n, n, n * n) for n in range(3, 2000)]


def test_failed_write_leaves_previous_version_readable(spark, output):
    versions.publish(spark.range(3), output)
    with pytest.raises(PySparkException):
        versions.publish(
            spark.range(0, 5, 1, 1).selectExpr("1 DIV (4 - id) AS id"), output
        )
    assert versions.read_latest(spark, output).count() == 3
    versions.publish(versions.read_latest(spark, output).filter("id > 0"), output)
    assert versions.read_latest(spark, output).count() == 2


def test_read_latest_raises_without_committed_version(spark, output):
    Path(versions.next_version_path(spark, output)).mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        versions.read_latest(spark, output)


def test_subsequent_writes_and_reads_do_not_list_versions(spark, output, monkeypatch):
    versions.publish(spark.range(1), output)
    monkeypatch.setattr(versions, "_version_numbers", None)
    for n_rows in (2, 3):
        versions.publish(spark.range(n_rows), output)
        assert versions.read_latest(spark, output).count() == n_rows
