"""DuckDB SQL equivalents of the ingest queries."""

from __future__ import annotations

from collections.abc import Sequence

from tauline.listings import DOUBLE_COLUMNS, EXPORT_FORMAT
from tauline.queries.tables_sql import format_columns


def trim_whitespace(line: str) -> str:
    return f"trim({line}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def fields(line: str) -> str:
    """Return SQL that splits a CSV line on unquoted commas, i.e. those followed by an even number of quotes."""
    segments = f"""string_split({line}, '"')"""
    mark_delimiters = f"lambda p, i: CASE WHEN (len({segments}) - i) % 2 = 0 THEN replace(p, ',', chr(31)) ELSE p END"
    return f"""string_split(array_to_string(list_transform({segments}, {mark_delimiters}), '"'), chr(31))"""


def unquote(field: str) -> str:
    return f"""CASE WHEN {field} LIKE '"%"' THEN replace({field}[2:-2], '""', '"') ELSE {field} END"""


def raw(column: str, header: Sequence[str] = tuple(EXPORT_FORMAT.fields)) -> str:
    """Return SQL that extracts the unquoted value of ``column`` from the field list ``f``."""
    return unquote(f"f[{header.index(column) + 1}]")


def parse_double(value: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN TRY_CAST(trim({value}) AS DOUBLE) END"


def _parse_integer(value: str) -> str:
    return f"CASE WHEN regexp_full_match({value}, '[+-]?[0-9]+') THEN TRY_CAST({value} AS BIGINT) END"


def _cast_column(column: str) -> str:
    value = raw(column, EXPORT_FORMAT.columns)
    return (
        f"{parse_double(value)} AS {column}"
        if column in DOUBLE_COLUMNS
        else f"nullif({value}, '') AS {column}"
    )


def _round_trip_column(column: str) -> str:
    value = (
        f"CASE WHEN isfinite({column}) THEN {column} END"
        if column in DOUBLE_COLUMNS
        else f"nullif({column}, '')"
    )
    return f"{value} AS {column}"


WELL_FORMED = f"""
    (SELECT * FROM (SELECT file_id, line_no, {fields(trim_whitespace("line"))} AS f FROM raw_lines WHERE line_no > 1)
     WHERE len(f) = 66)
"""

CSV_SPLIT_QUOTED = f"SELECT file_id, line_no, {', '.join(f'{raw(c)} AS {c}' for c in EXPORT_FORMAT.fields)} FROM {WELL_FORMED}"

QUARANTINE_MALFORMED = f"""
    SELECT file_id, line_no, field_count, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS bad_so_far, line
    FROM (SELECT *, CAST(len({fields("line")}) AS INTEGER) AS field_count FROM raw_lines WHERE line_no > 1)
    WHERE field_count != 66
"""

RECOVER_MULTILINE_RECORDS = f"""
    WITH spans AS (
        SELECT file_id, line_no AS first_line, lead(line_no) OVER w AS last_line
        FROM raw_lines WHERE line_no > 1 AND len(string_split(line, '"')) % 2 = 0
        WINDOW w AS (PARTITION BY file_id ORDER BY line_no) QUALIFY row_number() OVER w % 2 = 1
    ),
    records AS (
        SELECT file_id, first_line, last_line,
               string_agg(regexp_replace(line, '\\r$', ''), chr(10) ORDER BY line_no) AS record
        FROM spans JOIN raw_lines USING (file_id) WHERE line_no BETWEEN first_line AND last_line GROUP BY ALL
    )
    SELECT file_id, first_line, last_line,
           {", ".join(f"nullif({raw(c)}, '') AS {c}" for c in ("vin", "description", "listing_id", "price"))}
    FROM (SELECT *, {fields(trim_whitespace("record"))} AS f FROM records) WHERE len(f) = 66
"""

CSV_SCAN_TYPED = f"""
    SELECT file_id, {", ".join(map(_cast_column, EXPORT_FORMAT.columns))}
    FROM (SELECT file_id, {fields("line")} AS f FROM clean_lines WHERE line_no > 1 AND {trim_whitespace("line")} != '')
"""

CSV_SINK = (
    f"SELECT {', '.join(map(_round_trip_column, EXPORT_FORMAT.columns))} FROM listings"
)

WHITESPACE_TABLE_SCAN = f"""
    SELECT file_id, line_no, {_parse_integer("f[1]")} AS probe_no, {parse_double("f[2]")} AS seconds,
           {_parse_integer("f[3]")} AS sample_size, {_parse_integer("f[4]")} AS byte_size, {_parse_integer("f[5]")} AS n_tasks
    FROM (
        SELECT file_id, line_no, regexp_split_to_array({trim_whitespace("line")}, '[ \\t]+') AS f
        FROM timing_lines WHERE {trim_whitespace("line")} != ''
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) > 1
    )
"""

MERGE_LISTING_FEED = f"""
    SELECT {format_columns("{0}", EXPORT_FORMAT.columns)}, feed_id, scraped_at FROM listing_feed WHERE listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, feed_id DESC) = 1
    UNION ALL
    SELECT *, NULL, NULL FROM listings l WHERE NOT EXISTS (FROM listing_feed f WHERE f.listing_id = l.listing_id)
"""

UNION_LABELLED = format_columns(
    "SELECT '{0}' AS source, listing_id, make_name, price FROM {0}",
    ["listings", "listing_feed"],
    " UNION ALL ",
)
