"""Tests that each query with a reference SQL statement returns the same rows, on tables with edge-case rows added."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.compare import assert_matches_sql

TOPICS = (
    "ingest",
    "cleaning",
    "profiling",
    "preparation",
    "categories",
    "updates",
    "scores",
    "study",
    "streams",
)


def queries_with_sql():
    for topic in TOPICS:
        queries = import_module(f"tauline.queries.{topic}")
        statements = import_module(f"tauline.queries.{topic}_sql")
        for name, query in vars(queries).items():
            if (
                callable(query)
                and query.__module__ == queries.__name__
                and hasattr(statements, name.upper())
            ):
                yield pytest.param(query, getattr(statements, name.upper()), id=name)


@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, odd_dir, query, statement):
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)
