"""Read and write CSV files with a header row. Reads use an explicit schema, never inferred types or header names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tauline.functions import csv_fields, sql
from tauline.sources.lines import parse_fields
from tauline.sources.versions import latest_version_path, publishing

# Multiline CSV files are not splittable on read, so cap their size.
ROWS_PER_FILE = 500_000
# Unicode reserves these code points for internal use. Using them as delimiter and quote reads each line as one field.
_WHOLE_LINE_OPTIONS = {"sep": "\ufdd0", "quote": "\ufdd1", "escape": "\ufdd1"}


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    multi_line: bool = False,
    with_file: bool = False,
) -> DataFrame:
    """Read CSV files into one DataFrame, mapping fields to columns by position.

    A value that cannot be cast to its column's type becomes null without affecting the rest of the row. Missing
    fields are null and extra ones are ignored. Lines are split with ``csv_fields``, the same way as line tables.
    ``multi_line`` allows line breaks inside quoted fields; it uses Spark's parser and requires well-formed CSV.
    ``with_file`` prepends the columns ``file_name`` and ``file_id``, a hash of that name.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    file_metadata = (
        {
            "file_name": "_metadata.file_path",
            "file_id": sql.stable_id("_metadata.file_path"),
        }
        if with_file
        else {}
    )
    metadata_exprs = [f"{expr} AS {name}" for name, expr in file_metadata.items()]
    if multi_line:
        return _read_as_strings(spark, paths, schema, multiLine=True).selectExpr(
            *metadata_exprs, *csv_fields.cast_columns(schema)
        )
    lines = spark.read.csv(paths, "line string", header=True, **_WHOLE_LINE_OPTIONS)
    return parse_fields(
        lines.selectExpr(*metadata_exprs, "line"), schema, list(file_metadata)
    )


def read_written_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    multi_line: bool = False,
) -> DataFrame:
    """Read the output of :func:`write_csv`. It is well-formed, so Spark's faster parser gives the same result."""
    raw_df = _read_as_strings(spark, paths, schema, multiLine=multi_line, lineSep="\n")
    return raw_df.selectExpr(*csv_fields.cast_columns(schema))


def write_csv(df: DataFrame, path: str, header: Sequence[str] | None = None) -> None:
    """Write UTF-8 CSV files, each with a header row, to a path that must not exist yet.

    Null, empty, NaN and infinite values become empty fields. All other values round-trip exactly.
    """
    columns = [
        f"{sql.finite_or_null(field.name) if isinstance(field.dataType, sql.FLOATING_TYPES) else sql.name(field.name)} "
        f"AS {sql.name(header_name)}"
        for field, header_name in zip(df.schema, header or df.columns, strict=True)
    ]
    df.selectExpr(*columns).write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def publish_csv(
    df: DataFrame, folder: str, header: Sequence[str] | None = None
) -> None:
    """Replace the CSV table in ``folder`` by writing its next version."""
    with publishing(df.sparkSession, folder) as path:
        write_csv(df, path, header)


def read_published_csv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the latest version written by :func:`publish_csv`."""
    return read_written_csv(
        spark, [latest_version_path(spark, folder)], schema, multi_line=True
    )


def _read_as_strings(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options
) -> DataFrame:
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    return spark.read.csv(
        list(paths), string_schema, header=True, escape='"', **options
    )
