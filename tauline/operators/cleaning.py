"""Clean the lines of a raw CSV export with per-column rules and audit the effect of those rules."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.functions import csv_fields, sql, text
from tauline.operators.reshape import column_name, stack
from tauline.sources.lines import quoted_field, unquoted_field, well_formed

CleaningRule = Callable[[Column | str], Column]


@dataclass(frozen=True)
class ExportFormat:
    """Field layout and cleaning rules for a CSV export.

    ``header`` lists all raw fields in order, and ``dropped`` lists those excluded from the output. Column names
    are the lowercased field names. A field that fully matches its ``erased`` pattern, including quotes, is set
    to an empty string. Fields are then unquoted, passed through their ``rules`` in order, and lowercased.
    """

    header: Sequence[str]
    dropped: Collection[str]
    rules: Mapping[str, Sequence[CleaningRule]]
    erased: Mapping[str, str]

    @property
    def fields(self) -> list[str]:
        return [name.lower() for name in self.header]

    @property
    def clean_header(self) -> list[str]:
        return [name for name in self.header if name not in self.dropped]

    @property
    def columns(self) -> list[str]:
        return [name.lower() for name in self.clean_header]

    def cleaned(self, column: str, value: Column | str) -> Column:
        """Apply the column's rules to an unquoted value and lowercase the result."""
        for rule in self.rules.get(column, ()):
            value = rule(value)
        return F.lower(value)


def clean_lines(
    lines_df: DataFrame, export_format: ExportFormat, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_columns`` and the cleaned string columns of each well-formed line. Empty strings become null.

    This uses only a filter and a projection, so it also supports streaming DataFrames.
    """
    cleaned_df = _clean_text(lines_df, export_format, keep_columns)
    value_exprs = [
        f"{csv_fields.cast_value(name, 'string')} AS {name}"
        for name in sql.names(export_format.columns)
    ]
    return cleaned_df.selectExpr(*sql.names(keep_columns), *value_exprs)


def spellings(
    lines_df: DataFrame, export_format: ExportFormat, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct ``raw_value`` per column, with its ``clean_value`` and row count ``n_rows``.

    Values are aggregated first, so the rules run once per distinct value rather than once per line.
    """
    raw_exprs = {
        "raw_value": [
            unquoted_field(export_format.fields, column) for column in columns
        ]
    }
    unpivoted_df = stack(well_formed(lines_df, len(export_format.header)), raw_exprs)
    counts_df = unpivoted_df.groupBy("slot", "raw_value").agg(
        F.count("*").alias("n_rows")
    )
    clean_value = F.get(
        F.array(*(export_format.cleaned(column, "raw_value") for column in columns)),
        "slot",
    )
    return counts_df.select(
        column_name(columns),
        "raw_value",
        text.null_if_empty(clean_value).alias("clean_value"),
        "n_rows",
    )


def audit_cleaning(
    lines_df: DataFrame, export_format: ExportFormat, numeric_columns: Collection[str]
) -> DataFrame:
    """Count, per output column, the raw values that are empty, changed by cleaning, or lost in cleaning.

    A non-empty value is lost if it becomes empty or, for ``numeric_columns``, cannot be parsed as a number.
    """
    value_exprs = {
        "clean": sql.names(export_format.columns),
        "raw": [quoted_field(export_format.fields, c) for c in export_format.columns],
    }
    unpivoted_df = stack(
        _clean_text(lines_df, export_format, ["fields"]), value_exprs, padded=True
    )
    is_numeric = sql.array(
        (str(column in numeric_columns) for column in export_format.columns), "boolean"
    )
    is_lost = f"clean = '' OR ({is_numeric}[slot] AND {csv_fields.parse_double('clean')} IS NULL)"
    count_exprs = {
        "n_rows": "count(raw)",
        "n_empty": "count_if(raw = '')",
        "n_changed": "count_if(raw != clean)",
        "n_lost": f"count_if(raw != '' AND ({is_lost}))",
    }
    grouped = unpivoted_df.withColumn("raw", F.expr(csv_fields.unquote("raw"))).groupBy(
        "slot"
    )
    return grouped.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    ).select(column_name(export_format.columns), *count_exprs)


def _clean_text(
    lines_df: DataFrame, export_format: ExportFormat, keep_columns: Sequence[str]
) -> DataFrame:
    def build_field_sql(column: str) -> str:
        value = unquoted_field(export_format.fields, column)
        if column in export_format.erased:
            pattern = sql.text(text.full_match_pattern(export_format.erased[column]))
            value = f"IF({quoted_field(export_format.fields, column)} RLIKE {pattern}, '', {value})"
        return f"{value} AS {sql.name(column)}"

    unquoted_df = well_formed(lines_df, len(export_format.header)).selectExpr(
        *sql.names(keep_columns), *map(build_field_sql, export_format.columns)
    )
    cleaned_columns = map(
        export_format.cleaned, export_format.columns, sql.names(export_format.columns)
    )
    return unquoted_df.select(*keep_columns, *cleaned_columns).toDF(
        *keep_columns, *export_format.columns
    )
