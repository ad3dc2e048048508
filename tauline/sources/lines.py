"""Parse records from line tables, which hold a file key, a 1-based ``line_no`` and the ``line`` text.

Line 1 of a CSV file is its header. ``line_no`` is unique within a file, so a file of any length can be
processed across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tauline.functions import csv_fields, sql
from tauline.plans.joins import lookup_join
from tauline.plans.materialize import checkpoint
from tauline.plans.ordering import number_rows

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
# Bin size, in lines, for the range join between line ranges and their text.
LINES_PER_PIECE = 256


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as numbered lines, splitting large files across tasks. ``file_id`` is a hash of the path."""
    lines = spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep="\n"
    ).selectExpr(
        f"{sql.stable_id('_metadata.file_path')} AS file_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    return number_rows(lines, ["block", "place"], ["file_id"]).selectExpr(
        "file_id", "row_no AS line_no", "line"
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array column.

    The array is wrapped in ``explode`` because Spark would otherwise inline the split into every downstream filter.
    """
    return lines.selectExpr(
        "*", f"explode(array({csv_fields.split_line('line')})) AS fields"
    )


def well_formed(lines: DataFrame, n_fields: int) -> DataFrame:
    """Return the non-header lines that have exactly ``n_fields`` fields, adding the ``fields`` column."""
    return with_fields(lines.filter("line_no > 1")).filter(f"size(fields) = {n_fields}")


def quoted_field(header: Sequence[str], column: str) -> str:
    """Build SQL for a column's raw element of ``fields``, as if the line had been trimmed before splitting."""
    index = header.index(column)
    field = csv_fields.field_at("fields", index)
    field = csv_fields.trim_whitespace(field, "LEADING") if index == 0 else field
    return (
        csv_fields.trim_whitespace(field, "TRAILING")
        if index == len(header) - 1
        else field
    )


def unquoted_field(header: Sequence[str], column: str) -> str:
    """Build SQL for a column's unquoted value. An empty field yields an empty string."""
    return csv_fields.unquote(quoted_field(header, column))


def split_records(
    lines: DataFrame, header: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return well-formed lines with ``line`` replaced by its unquoted fields, optionally limited to ``columns``."""
    passthrough_columns = [column for column in lines.columns if column != "line"]
    field_exprs = [
        f"{unquoted_field(header, column)} AS {sql.name(column)}"
        for column in columns or header
    ]
    return well_formed(lines, len(header)).selectExpr(
        *sql.names(passthrough_columns), *field_exprs
    )


def with_field_count(lines: DataFrame) -> DataFrame:
    """Return the non-header lines with a ``field_count`` column."""
    return lines.filter("line_no > 1").withColumn(
        "field_count", F.expr(csv_fields.field_count("line"))
    )


def malformed_lines(
    lines: DataFrame, n_fields: int, file_key: str = "file_id"
) -> DataFrame:
    """Return non-header lines with the wrong ``field_count``, with a per-file running count in ``bad_so_far``."""
    malformed = checkpoint(
        with_field_count(lines).filter(F.col("field_count") != n_fields)
    )
    numbered = number_rows(
        malformed, ["line_no"], [file_key], largest_group=malformed.count()
    )
    return numbered.selectExpr(
        file_key, "line_no", "field_count", "row_no AS bad_so_far", "line"
    )


def multiline_records(
    lines: DataFrame, header: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Reassemble records with quoted line breaks, each spanning ``first_line`` to ``last_line``.

    Lines with unbalanced quotes alternately open and close these records. Only their line numbers are sorted, and
    only the text in those ranges is fetched. Fields are counted line by line before the text is aggregated, so an
    unmatched quote cannot pull the rest of its file into one row.
    """
    record_keys = ["file_id", "record_no"]
    boundary_lines = checkpoint(
        lines.filter(
            f"line_no > 1 AND {csv_fields.has_unbalanced_quotes('line')}"
        ).select("file_id", "line_no")
    )
    numbered = number_rows(
        boundary_lines, ["line_no"], ["file_id"], largest_group=boundary_lines.count()
    )
    paired = numbered.withColumn("record_no", F.expr("(row_no + 1) DIV 2"))
    line_ranges = paired.groupBy(*record_keys).agg(
        F.min("line_no").alias("opens"), F.max("line_no").alias("closes")
    )
    range_bins = line_ranges.filter("opens < closes").selectExpr(
        "*",
        f"explode(sequence(opens DIV {LINES_PER_PIECE}, closes DIV {LINES_PER_PIECE})) AS piece",
    )
    candidate_lines = lookup_join(
        lines.selectExpr("*", f"line_no DIV {LINES_PER_PIECE} AS piece"),
        range_bins,
        ["file_id", "piece"],
    )
    record_lines = checkpoint(
        candidate_lines.filter("line_no BETWEEN opens AND closes")
    )
    delimiter_count = (
        csv_fields.field_count("""IF(line_no = closes, line, concat(line, '"'))""")
        + " - 1"
    )
    is_well_formed = F.expr(f"sum({delimiter_count}) = {len(header) - 1}").alias(
        "is_whole"
    )
    valid_records = (
        record_lines.groupBy(*record_keys).agg(is_well_formed).filter("is_whole")
    )
    sorted_lines_expr = r"sort_array(collect_list(struct(line_no, regexp_replace(line, '\\r\\z', '') AS line))).line"
    reassembled = (
        lookup_join(record_lines, valid_records, record_keys, "semi")
        .groupBy(*record_keys)
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.expr(rf"array_join({sorted_lines_expr}, '\n') AS line"),
        )
    )
    parsed = reassembled.withColumn(
        "fields", F.expr(csv_fields.split_record(csv_fields.trim_whitespace("line")))
    )
    unquoted_exprs = {
        sql.name(column): csv_fields.unquote(f"get(fields, {header.index(column)})")
        for column in columns
    }
    cast_exprs = [
        f"{csv_fields.cast_value(expr, 'string')} AS {name}"
        for name, expr in unquoted_exprs.items()
    ]
    return parsed.selectExpr("file_id", "first_line", "last_line", *cast_exprs)


def parse_csv_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Apply :func:`parse_fields` to the non-header lines, matching how ``csv_files.read_csv`` parses files."""
    return parse_fields(lines.filter("line_no > 1"), schema, keep)


def parse_fields(
    lines: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Split each non-blank ``line`` and cast its fields to ``schema`` by position, retaining the ``keep`` columns."""
    data_lines = with_fields(lines.filter(f"NOT {csv_fields.is_blank('line')}"))
    fields = {
        name: csv_fields.field_at("fields", index)
        for index, name in enumerate(sql.names(schema.names))
    }
    unquoted_exprs = [
        f"{csv_fields.unquote(field)} AS {name}" for name, field in fields.items()
    ]
    return data_lines.selectExpr(*sql.names(keep), *unquoted_exprs).selectExpr(
        *sql.names(keep), *csv_fields.cast_columns(schema)
    )


def parse_whitespace_delimited(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse fields delimited by runs of spaces or tabs, retaining ``file_id`` and ``line_no``.

    A file's first non-blank line is its header. Fields are cast by position; invalid values become null.
    """
    non_blank_lines = lines.filter(f"NOT {csv_fields.is_blank('line')}")
    headers = non_blank_lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    fields = F.split(F.expr(csv_fields.trim_whitespace("line")), "[ \t]+")
    cast_exprs = [
        f"{csv_fields.cast_value(f'get(fields, {index})', field.dataType.simpleString())} AS {sql.name(field.name)}"
        for index, field in enumerate(schema)
    ]
    data_lines = lookup_join(non_blank_lines, headers, ["file_id", "line_no"], "anti")
    return data_lines.withColumn("fields", fields).selectExpr(
        "file_id", "line_no", *cast_exprs
    )
