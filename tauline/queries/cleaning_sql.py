"""DuckDB SQL equivalents of the cleaning queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from tauline.listings import (
    CODE_FIELDS,
    COLOUR_FIELDS,
    DOUBLE_COLUMNS,
    ENGINE_FIELDS,
    EXPORT_FORMAT,
    STRING_COLUMNS,
    UNIT_FIELDS,
)
from tauline.queries.ingest_sql import WELL_FORMED, parse_double, raw

_first_word = r"regexp_extract({0}, '[^\pZ\t-\r\x85]+')".format
_leading_token = """replace(regexp_split_to_array({0}, '[, ;]')[1], '"', '')""".format
_remove_spaces = "replace({0}, ' ', '')".format
_fill_unknown = "coalesce(nullif({0}, ''), 'unknown')".format
_recode_4wd = "replace({0}, '4WD', 'AWD')".format
_month = "split_part({0}, '-', 2)".format
_UNQUOTED_PART = (
    """array_to_string(list_slice(string_split(f[13], '"'), 1, -1, 2), '')"""
)


def _is_erased(column: str) -> str:
    pattern = EXPORT_FORMAT.erased[column].replace("'", "''")
    return f"regexp_full_match(f[{EXPORT_FORMAT.fields.index(column) + 1}], '(?s){pattern}')"


def _null_if_erased(column: str) -> str:
    return f"CASE WHEN NOT {_is_erased(column)} THEN nullif(f[{EXPORT_FORMAT.fields.index(column) + 1}], '') END AS {column}"


def _numeric_token(value: str) -> str:
    return f"replace({_first_word(value)}, '--', '')"


def _clean_column(column: str) -> str:
    value = raw(column)
    if column in EXPORT_FORMAT.erased:
        value = f"CASE WHEN {_is_erased(column)} THEN '' ELSE {value} END"
    for columns, rule in (
        (UNIT_FIELDS, _numeric_token),
        (ENGINE_FIELDS, _first_word),
        (COLOUR_FIELDS, _leading_token),
        (CODE_FIELDS, _remove_spaces),
        ([*CODE_FIELDS, "owner_count"], _fill_unknown),
        (["wheel_system"], _recode_4wd),
        (["listed_date"], _month),
    ):
        value = rule(value) if column in columns else value
    return f"lower({value})"


def _per_line_query(rule: Callable[[str], str], columns: Iterable[str]) -> str:
    return f"SELECT file_id, line_no, {', '.join(f'{rule(raw(c))} AS {c}' for c in columns)} FROM {WELL_FORMED}"


def _extract_rating(column: str, unit: str, group: int) -> str:
    pattern = f"^([0-9]+) {unit} @ ([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+) RPM$"
    return f"TRY_CAST(replace(regexp_extract({raw(column)}, '{pattern}', {group}), ',', '') AS DOUBLE)"


def _raw_and_clean(column: str) -> str:
    return f"(SELECT {raw(column)} AS raw_value, {_clean_column(column)} AS clean FROM split)"


def _audit_query(column: str) -> str:
    is_lost = (
        f"{parse_double('clean')} IS NULL" if column in DOUBLE_COLUMNS else "clean = ''"
    )
    return f"""
        SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) FILTER (raw_value = '') AS n_empty,
               count(*) FILTER (raw_value != clean) AS n_changed,
               count(*) FILTER (raw_value != '' AND {is_lost}) AS n_lost
        FROM {_raw_and_clean(column)}
    """


def _spellings_query(column: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, raw_value, nullif(clean, '') AS clean_value, count(*) AS n_rows
        FROM {_raw_and_clean(column)} GROUP BY raw_value, clean
    """


_SPLIT_CTE = f"WITH split AS MATERIALIZED {WELL_FORMED}"

CLEAN_LISTINGS = f"""
    SELECT file_id, line_no, {", ".join(f"nullif({_clean_column(c)}, '') AS {c}" for c in EXPORT_FORMAT.columns)} FROM {WELL_FORMED}
"""
CATEGORY_SPELLINGS = _SPLIT_CTE + " UNION ALL ".join(
    map(_spellings_query, [*ENGINE_FIELDS, *COLOUR_FIELDS, *CODE_FIELDS, "owner_count"])
)
CLEANING_AUDIT = _SPLIT_CTE + " UNION ALL ".join(
    map(_audit_query, EXPORT_FORMAT.columns)
)
EXTRACT_POWER_TORQUE = f"""
    SELECT file_id, line_no, {_extract_rating("power", "hp", 1)} AS power_hp, {_extract_rating("power", "hp", 2)} AS power_rpm,
           {_extract_rating("torque", "lb-ft", 1)} AS torque_lb_ft, {_extract_rating("torque", "lb-ft", 2)} AS torque_rpm
    FROM {WELL_FORMED}
"""
STRIP_UNITS = _per_line_query(
    lambda value: parse_double(_numeric_token(value)), UNIT_FIELDS
)
FIRST_WORD = _per_line_query(_first_word, ENGINE_FIELDS)
LEADING_TOKEN = _per_line_query(_leading_token, COLOUR_FIELDS)
REMOVE_SPACES = _per_line_query(_remove_spaces, CODE_FIELDS)
FILL_UNKNOWN = _per_line_query(_fill_unknown, [*CODE_FIELDS, "owner_count"])
RECODE_VALUES = _per_line_query(_recode_4wd, ["wheel_system"])
MONTH_OF_DATE = _per_line_query(_month, ["listed_date"])
LOWERCASE_VALUES = _per_line_query("lower({0})".format, STRING_COLUMNS)
ERASE_PATTERN = f"""
    SELECT file_id, line_no, nullif({_UNQUOTED_PART}, '') AS description,
           {", ".join(map(_null_if_erased, EXPORT_FORMAT.erased))}
    FROM {WELL_FORMED}
"""
ERASE_DESCRIPTION = f"""
    SELECT file_id, line_no, nullif({_UNQUOTED_PART}, '') AS description,
           length(f[13]) - length({_UNQUOTED_PART}) AS n_erased
    FROM {WELL_FORMED}
"""
