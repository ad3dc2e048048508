"""Queries that apply the cleaning rules to raw lines, together or individually, and audit the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tauline import listings
from tauline.functions import csv_fields, text
from tauline.listings import (
    CODE_FIELDS,
    COLOUR_FIELDS,
    ENGINE_FIELDS,
    EXPORT_FORMAT,
    QUOTED_TEXT_PATTERN,
    UNIT_FIELDS,
)
from tauline.operators import cleaning
from tauline.queries.tables import table
from tauline.sources.lines import quoted_field, split_records, well_formed

PLACE = ["file_id", "line_no"]


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each well-formed raw line into 48 string columns."""
    return cleaning.clean_lines(
        table(spark, data_dir, "raw_lines"), EXPORT_FORMAT, PLACE
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw spelling, alongside the categorical value it is normalized to."""
    columns = [*ENGINE_FIELDS, *COLOUR_FIELDS, *CODE_FIELDS, "owner_count"]
    return cleaning.spellings(
        table(spark, data_dir, "raw_lines"), EXPORT_FORMAT, columns
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per cleaned column, the values changed by cleaning and the values lost after type casting."""
    return cleaning.audit_cleaning(
        table(spark, data_dir, "raw_lines"), EXPORT_FORMAT, listings.DOUBLE_COLUMNS
    )


def extract_power_torque(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numeric power, torque and RPM from the ratings that cleaning removes."""
    raw = split_records(
        table(spark, data_dir, "raw_lines"), EXPORT_FORMAT.fields, ["power", "torque"]
    )
    ratings = raw.select(
        *PLACE,
        *text.parse_engine_rating("power", "hp"),
        *text.parse_engine_rating("torque", "lb-ft"),
    )
    return ratings.toDF(*PLACE, "power_hp", "power_rpm", "torque_lb_ft", "torque_rpm")


def strip_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse measurements such as ``35.1 in`` or ``5 seats`` as doubles; non-numeric values become null."""
    stripped = _apply_rule(spark, data_dir, text.strip_units, UNIT_FIELDS)
    return stripped.selectExpr(
        *PLACE, *(f"{csv_fields.parse_double(c)} AS {c}" for c in UNIT_FIELDS)
    )


def first_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cylinder layout, such as ``V6``, from the engine descriptions."""
    return _apply_rule(spark, data_dir, text.first_word, ENGINE_FIELDS)


def leading_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first colour from each colour name."""
    return _apply_rule(spark, data_dir, text.leading_token, COLOUR_FIELDS)


def remove_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coded fields without spaces, so that ``SUV / Crossover`` and ``SUV/Crossover`` agree."""
    return _apply_rule(spark, data_dir, text.remove_spaces, CODE_FIELDS)


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill empty coded fields and owner counts with ``unknown``."""
    return _apply_rule(
        spark, data_dir, text.fill_unknown, [*CODE_FIELDS, "owner_count"]
    )


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the ``4WD`` wheel system as ``AWD``."""
    return _apply_rule(spark, data_dir, listings.merge_drive_types, ["wheel_system"])


def month_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month from each listing date, preserving its original formatting."""
    return _apply_rule(spark, data_dir, text.month_of_date, ["listed_date"])


def lowercase_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the string columns without applying any other rule."""
    return _apply_rule(spark, data_dir, F.lower, listings.STRING_COLUMNS)


def erase_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove quoted text, lists and ratings from the description, options, power and torque fields."""
    cleaned_columns = {
        "description": text.remove_pattern(
            "description", QUOTED_TEXT_PATTERN, anywhere=True
        )
    }
    cleaned_columns |= {
        column: text.remove_pattern(column, pattern)
        for column, pattern in EXPORT_FORMAT.erased.items()
    }
    raw = _load_quoted_fields(spark, data_dir, list(cleaned_columns))
    return raw.withColumns(
        {column: text.null_if_empty(value) for column, value in cleaned_columns.items()}
    )


def erase_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove quoted text from each raw description and count the characters removed."""
    raw = _load_quoted_fields(spark, data_dir, ["description"])
    cleaned = raw.withColumn(
        "left", text.remove_pattern("description", QUOTED_TEXT_PATTERN, anywhere=True)
    )
    n_removed = (F.length("description") - F.length("left")).cast("long")
    return cleaned.select(
        *PLACE,
        text.null_if_empty("left").alias("description"),
        n_removed.alias("n_erased"),
    )


def _load_quoted_fields(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    lines = well_formed(table(spark, data_dir, "raw_lines"), len(EXPORT_FORMAT.header))
    return lines.selectExpr(
        *PLACE,
        *(
            f"{quoted_field(EXPORT_FORMAT.fields, column)} AS {column}"
            for column in columns
        ),
    )


def _apply_rule(
    spark: SparkSession,
    data_dir: str,
    rule: cleaning.CleaningRule,
    columns: Sequence[str],
) -> DataFrame:
    raw = split_records(
        table(spark, data_dir, "raw_lines"), EXPORT_FORMAT.fields, columns
    )
    return raw.withColumns({column: rule(column) for column in columns})
