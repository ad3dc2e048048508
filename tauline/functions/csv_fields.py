"""Quote-aware CSV parsing helpers that take and return Spark SQL expression strings.

A comma is a delimiter when an even number of double quotes follows it. Spark's CSV parser cannot report
a line's field count or whether a field was quoted, and the cleaner needs both. All expressions are linear
in the line length, and long descriptions cannot overflow the stack.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from tauline.functions import sql

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_FIELD_PATTERN = sql.text(r'([^,"]*+(?:"[^"]*+"[^,"]*+)*+),')
_DECIMAL_PATTERN = sql.text(
    r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
)
_INTEGER_PATTERN = sql.text(r"\A[+-]?+\d++\z")


def trim_whitespace(value: str, side: str = "BOTH") -> str:
    """Trim ASCII whitespace. ``side`` is ``LEADING``, ``TRAILING`` or ``BOTH``."""
    return f"trim({side} {sql.text(ASCII_WHITESPACE)} FROM {value})"


def is_blank(line: str) -> str:
    """Check whether the line is empty or contains only ASCII whitespace."""
    return rf"(NOT {line} RLIKE '\\S')"


def has_unbalanced_quotes(line: str) -> str:
    """Check whether the line opens or closes a multiline quoted field."""
    return f"size({_split_on_quotes(line)}) % 2 = 0"


def field_count(line: str) -> str:
    """Count fields as the number of delimiters plus one, even on lines with unbalanced quotes."""
    outside_quotes = (
        f"filter(reverse({_split_on_quotes(line)}), (piece, i) -> i % 2 = 0)"
    )
    return f"size(split(concat_ws('', {outside_quotes}), ',', -1))"


def split_line(line: str) -> str:
    """Split a line into an array of fields, to be read with :func:`field_at`.

    Quoted commas are masked as line feeds before splitting, which is safe because a line never contains one.
    """
    masked = r"transform(pieces, (piece, i) -> IF((size(pieces) - i) % 2 = 0, replace(piece, ',', '\n'), piece))"
    return f"""split(transform(array({_split_on_quotes(line)}), pieces -> concat_ws('"', {masked}))[0], ',', -1)"""


def field_at(fields: str, index: int | str) -> str:
    """Return one field of a split line with its quotes intact, or null if ``index`` is out of range."""
    return rf"replace(get({fields}, {index}), '\n', ',')"


def split_record(record: str) -> str:
    """Split a possibly multiline record into fields, preserving quotes. Quotes must be balanced."""
    return f"regexp_extract_all(concat({record}, ','), {_FIELD_PATTERN}, 1)"


def unquote(field: str) -> str:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    is_quoted = f"""startswith({field}, '"') AND endswith({field}, '"') AND octet_length({field}) > 1"""
    return f"""IF({is_quoted}, replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def parse_double(value: str) -> str:
    """Parse a decimal number as a double, or return null. A plain cast would also accept ``nan`` and ``1d``."""
    return f"IF({value} RLIKE {_DECIMAL_PATTERN}, try_cast({value} AS double), NULL)"


def parse_bigint(value: str) -> str:
    """Parse an optionally signed integer as a bigint. Invalid input or overflow returns null."""
    return f"IF({value} RLIKE {_INTEGER_PATTERN}, try_cast({value} AS bigint), NULL)"


def cast_value(value: str, type_name: str) -> str:
    """Cast a string to the given type. Empty or invalid input returns null."""
    if type_name == "string":
        return f"IF({value} = '', NULL, {value})"
    if type_name == "double":
        return parse_double(value)
    if type_name == "bigint":
        return parse_bigint(value)
    return f"try_cast({value} AS {type_name})"


def cast_columns(schema: StructType) -> list[str]:
    """Build select expressions that cast string columns to their types in ``schema``."""
    column_types = {
        sql.name(field.name): field.dataType.simpleString() for field in schema
    }
    return [
        f"{cast_value(name, type_name)} AS {name}"
        for name, type_name in column_types.items()
    ]


def _split_on_quotes(line: str) -> str:
    return f"""split({line}, '"', -1)"""
