"""Tests that queries with a reference SQL statement return the same rows as that statement."""

from pathlib import Path

import pytest

from stopclock.operators import series
from stopclock.queries import catalog
from stopclock.queries.equivalent_sql import build_sql
from tests.comparison import assert_same_rows, run_sql

QUERIES = catalog()


def assert_matches_sql(spark, name, data_dir):
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql(build_sql(name), data_dir))


@pytest.mark.parametrize(
    "name", ["headway_regularity", "delay_carryover", "interpolate_untimed_stops"]
)
def test_matches_sql_when_groups_exceed_max_window_rows(
    spark, messy_dir, monkeypatch, name
):
    monkeypatch.setattr(series, "MAX_WINDOW_ROWS", 2)
    assert_matches_sql(spark, name, messy_dir)


def test_docs_list_every_query_with_docstring_summary():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in query_docs
