"""Scalar rules for cleaning text columns. All are native expressions, and none fails on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal size units, smallest first.
BYTE_UNITS = ("bytes", "KB", "MB", "GB", "TB")


def first_word(value: Column | str) -> Column:
    """The first run of characters that are not Unicode white space; empty if there is none."""
    return F.regexp_extract(value, r"(?U)\S+", 0)


def strip_units(value: Column | str) -> Column:
    """The figure of a measurement: ``35.1 in`` gives ``35.1``, and the placeholder ``--`` gives nothing."""
    return recode_values(first_word(value), "--", "")


def leading_token(value: Column | str) -> Column:
    """The text before the first comma, space or semicolon, without double quotes."""
    return recode_values(F.regexp_extract(value, r"\A[^, ;]*", 0), '"', "")


def remove_spaces(value: Column | str) -> Column:
    """The text without its spaces. Tabs and no-break spaces stay."""
    return recode_values(value, " ", "")


def fill_unknown(value: Column | str, label: str = "unknown") -> Column:
    """The label in place of empty or null text."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value != "", value).otherwise(label)


def null_if_empty(value: Column | str) -> Column:
    """Null in place of empty text."""
    return F.nullif(value, F.lit(""))


def recode_values(value: Column | str, old: str, new: str) -> Column:
    """Replace each occurrence of ``old``, matching case."""
    return F.replace(value, F.lit(old), F.lit(new))


def remove_pattern(value: Column | str, pattern: str, anywhere: bool = False) -> Column:
    """Empty text if the whole value matches the regular expression, else the value. ``anywhere`` erases every match."""
    return F.regexp_replace(
        value, pattern if anywhere else full_match_pattern(pattern), ""
    )


def full_match_pattern(pattern: str) -> str:
    """A regular expression that matches only where ``pattern`` matches the whole text."""
    return rf"(?s)\A(?:{pattern})\z"


def month_of_date(value: Column | str) -> Column:
    """The second dash-separated piece, as in ``2020-09-05``; empty without a dash."""
    return F.split_part(value, F.lit("-"), F.lit(2))


def parse_engine_rating(value: Column | str, unit: str) -> tuple[Column, Column]:
    """The figure and engine speed of text like ``186 hp @ 5,250 RPM``. Both are null for other text."""
    pattern = rf"\A(\d+) \Q{unit}\E @ (\d+|\d{{1,3}}(?:,\d{{3}})++) RPM\z"
    figure = F.regexp_extract(value, pattern, 1)
    speed = F.regexp_extract(value, pattern, 2)
    return figure.try_cast("double"), recode_values(speed, ",", "").try_cast("double")


def format_bytes(n_bytes: Column) -> Column:
    """A size such as ``1.50 MB``, in steps of 1000. Null from 1000 TB."""
    size, choices = n_bytes.cast("double"), []
    for unit in BYTE_UNITS:
        choices.append(
            F.when(
                size < 1000, F.format_string(f"%.2f {unit}", _round_to_hundredths(size))
            )
        )
        size = size / 1000
    return F.coalesce(*choices)


def _round_to_hundredths(value: Column) -> Column:
    """The hundredth nearest to the exact binary value, as C and Python print it.

    Java works from the shortest decimal form instead, and so prints 1.005 as 1.01 although that double
    is below 1.005. Splitting the value in two keeps both products with 100 exact.
    """
    head = F.floor(value * 2**30) / 2**30
    lower = F.floor(value * 100)
    excess = (head * 100 - lower - 0.5) + (value - head) * 100
    return (
        lower
        + F.when((excess > 0) | ((excess == 0) & (lower % 2 == 1)), 1).otherwise(0)
    ) / 100
