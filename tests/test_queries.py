"""Compare each catalog query with the DuckDB reference SQL in its companion module."""

from __future__ import annotations

import importlib.util

import pytest

from stagelake.queries.catalog import all_queries
from tests.helpers import assert_matches_sql, data_dir

# Wall-clock timestamps, generated IDs and compressed sizes; other tests check their invariants.
NONDETERMINISTIC_COLUMNS = {
    "log_query_facts": ["query_uid"],
    "log_load_register": ["counted_at"],
    "log_external_table": ["read_at"],
    "log_staging_load": ["id_json", "dts_json"],
    "stage_list": ["stored_bytes"],
}


def build_query_cases() -> list:
    cases = []
    for name, query in all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            if sql := getattr(
                importlib.import_module(sql_module_name), name.upper(), None
            ):
                cases.append(
                    pytest.param(
                        query, sql, NONDETERMINISTIC_COLUMNS.get(name, ()), id=name
                    )
                )
    return cases


parametrize_queries = pytest.mark.parametrize(
    ("query", "sql", "open_columns"), build_query_cases()
)


@parametrize_queries
def test_query_matches_reference_sql(spark, query, sql, open_columns):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(query(spark, input_dir), sql, input_dir, open_columns)


@parametrize_queries
def test_query_matches_reference_sql_on_edge_cases(
    spark, odd_data, query, sql, open_columns
):
    assert_matches_sql(query(spark, odd_data), sql, odd_data, open_columns)
