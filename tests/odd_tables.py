"""Add edge-case rows to the sample tables. All corrupt values are synthetic test data."""

from __future__ import annotations

import math
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tauline.listings import (
    CATEGORICAL_FEATURES,
    DOUBLE_COLUMNS,
    EXPORT_FORMAT,
    NUMERIC_FEATURES,
)

EDGE_CASE_TEXT = [
    "",
    " ",
    "000_OTHERS",
    "Black",
    "black ",
    'a "b", c',
    "it's",
    "back\\slash",
    "${x}",
    "two\nlines",
    "😀",
    "￿",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "--",
        "1--2 in",
        " 12.5 in",
        "18.5gal",
        "-.5e1 x",
        "+3.",
        "nan",
        "1d",
        "0x1F",
        " 7 ",
        "1e5",
    ),
    *(
        '""',
        '"a,b"',
        '"say ""hi"", now"',
        'x"y"z',
        " lead",
        "A;B",
        "4 WD",
        "4wd",
        "ÉCRU",
        "2020-9",
        "20200905",
        "a\rb",
    ),
    *("\"['A', 'B']\"", "['A']", '"90 hp @ 5,000 RPM"', "90 hp @ 900 RPM"),
    *('"90 lb-ft @ 1,200 RPM"', '"9 hp @ 5,0 RPM"'),
]
EDGE_CASE_TIMINGS = [
    "",
    " \t",
    "probe s n",
    "1\t2.5\t10",
    "2 NA 20 x",
    "3 1e0 +30 -4 5 6",
    "4 2. 99999999999999999999",
    "5",
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(0)
    row_builders = {
        "listings": lambda rows: _corrupt_rows(rows, rng) + rows[:40],
        "listing_feed": lambda rows: _reassign_feed_ids(_corrupt_rows(rows, rng)) * 2,
        "raw_lines": lambda rows: _edge_case_lines(len(EXPORT_FORMAT.header), rng),
        "clean_lines": lambda rows: _edge_case_lines(len(EXPORT_FORMAT.columns), rng),
        "timing_lines": lambda rows: _make_line_rows(-1, EDGE_CASE_TIMINGS)
        + _make_line_rows(-2, ["header only"])
        + _make_line_rows(-3, ["h", "0 1 2"]),
        "embeddings": _edge_case_embeddings,
    }
    for path in source_dir.glob("*.parquet"):
        if path.stem not in row_builders:
            shutil.copyfile(path, target_dir / path.name)
            continue
        table = pq.read_table(path)
        edge_cases = pa.Table.from_pylist(
            row_builders[path.stem](table.slice(0, 300).to_pylist()), table.schema
        )
        pq.write_table(pa.concat_tables([edge_cases, table]), target_dir / path.name)


def _corrupt_rows(rows: list[dict], rng: random.Random) -> list[dict]:
    columns = ["listing_id", "sp_id", "price", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    return [
        row
        | {
            column: rng.choice(
                EDGE_CASE_NUMBERS
                if column in DOUBLE_COLUMNS
                else [None, *EDGE_CASE_TEXT]
            )
        }
        for row, column in zip(rows, rng.choices(columns, k=len(rows)))
    ]


def _reassign_feed_ids(rows: list[dict]) -> list[dict]:
    return [row | {"feed_id": -i} for i, row in enumerate(rows, start=1)]


def _make_line_rows(file_id: int, lines: list[str]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _edge_case_lines(n_fields: int, rng: random.Random) -> list[dict]:
    lines = [
        ",".join(
            rng.choices(EDGE_CASE_FIELDS, k=n_fields + rng.choice([0, 0, 0, -1, 1]))
        )
        for _ in range(150)
    ]
    multiline_record = [
        "v" + "," * 12 + '"starts, and\r',
        "",
        'goes ""on"",',
        'ends"' + "," * (n_fields - 13),
    ]
    malformed_lines = ['lost, quote"' + "," * (n_fields - 1), "", "\t", '"']
    return _make_line_rows(
        -1,
        lines[:100] + multiline_record + malformed_lines + lines[100:] + ['cut "off'],
    )


def _edge_case_embeddings(rows: list[dict]) -> list[dict]:
    vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([1.0] * 63 + [value] for value in EDGE_CASE_NUMBERS),
    ]
    return [
        rows[0] | {"vec_id": -i, "embedding": vector}
        for i, vector in enumerate(vectors, start=1)
    ]
