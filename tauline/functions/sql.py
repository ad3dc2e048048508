"""Spark SQL string builders for expressions that repeat over dozens of columns.

Each ``Column`` operation is a JVM call, so building a 50-term model that way takes longer than running
a small job. The equivalent SQL string needs only one call.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

FLOATING_TYPES = (DoubleType, FloatType)


def name(column: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> list[str]:
    return [name(column) for column in columns]


def text(value: str) -> str:
    """Build a string literal. Dollar signs are escaped because Spark substitutes ``${...}`` before parsing."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float | None) -> str:
    """Build a full-precision double literal."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def decimal_literal(value: float) -> str:
    """Build a decimal literal, so that multiplying a count by a fraction such as 0.3 has no rounding error."""
    return f"{float(value)!r}BD"


def array(elements: Iterable[str], element_type: str) -> str:
    """Build an array of the given expressions, typed even when empty."""
    elements_sql = ", ".join(elements)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS array<{element_type}>)"
    )


def records(rows: Iterable[Mapping], fields: str) -> str:
    """Build a constant array of structs with the given fields from a short list of records."""
    return (
        f"from_json({text(json.dumps(list(rows)))}, {text(f'array<struct<{fields}>>')})"
    )


def explode_rows(rows: Iterable[Iterable[str]], columns: str) -> str:
    """Build a ``stack`` generator that emits one row per list of expressions. Aggregates are allowed."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({columns})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND, or return ``true`` if there are none."""
    return " AND ".join(conditions) or "true"


def is_finite(expression: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison covers both."""
    return f"abs({expression}) < double('inf')"


def is_usable(field: StructField, require_positive: bool = False) -> str:
    """Check that a value is valid model input: not null, NaN or infinite. The result is never null."""
    column = name(field.name)
    conditions = [f"{column} IS NOT NULL"]
    if isinstance(field.dataType, FLOATING_TYPES):
        conditions.append(is_finite(column))
    if require_positive:
        conditions.append(f"{column} > 0")
    return f"({all_of(conditions)})"


def finite_or_null(column: str) -> str:
    """Cast the column to double, replacing NaN and infinities with null."""
    value = f"double({name(column)})"
    return f"IF({is_finite(value)}, {value}, NULL)"


def level_to_string(field: StructField) -> str:
    """Cast a categorical value to string. Doubles are formatted like ``5.0``; NaN and infinities become null."""
    column = name(field.name)
    if isinstance(field.dataType, FLOATING_TYPES):
        return f"IF({is_finite(column)}, string({column}), NULL)"
    return f"string({column})"


def has_level(field: StructField, level: str) -> str:
    """Check whether the value's string form equals ``level``. Integer-valued doubles are compared without formatting."""
    integer_part, _, fractional_part = level.partition(".")
    is_plain_integer = (
        fractional_part == "0"
        and integer_part.isascii()
        and integer_part.isdigit()
        and integer_part[0] != "0"
        and len(integer_part) < 8
    )
    if is_plain_integer and isinstance(field.dataType, DoubleType):
        return f"{name(field.name)} = {level}D"
    return f"{level_to_string(field)} = {text(level)}"


def stable_id(*expressions: str) -> str:
    """Hash the expressions to a non-negative bigint that is deterministic across runs."""
    return f"shiftrightunsigned(xxhash64({', '.join(expressions)}), 1)"


def row_bytes(schema: StructType) -> str:
    """Compute a row's logical size in bytes, using UTF-8 length for strings and type width for other values."""
    return " + ".join(
        ["0L", *(_value_bytes(name(field.name), field.dataType) for field in schema)]
    )


_TYPE_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
}


def _value_bytes(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "0L",
                *(
                    _value_bytes(f"{value}.{name(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _value_bytes("item", data_type.elementType)
        return f"coalesce(aggregate({value}, 0L, (total, item) -> total + {item_bytes}), 0)"
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(f"map_keys({value})", ArrayType(data_type.keyType))
        return f"{key_bytes} + {_value_bytes(f'map_values({value})', ArrayType(data_type.valueType))}"
    return f"IF({value} IS NULL, 0, {_TYPE_WIDTHS.get(type(data_type), 8)})"
