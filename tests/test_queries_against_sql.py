"""Every query with a DuckDB reference statement must match its columns, types and rows."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
import pytest

from ringwatch.graph.louvain import louvain
from ringwatch.graph.marketplace import order_graph
from ringwatch.queries.catalog import QUERIES
from ringwatch.queries.quarter import LAST_MONTH_START
from ringwatch.sources.tables import Marketplace
from tests.builders import generate_edge_case_tables, write_tables
from tests.comparison import assert_tables_equal, connect_duckdb


def _find_sql_statement(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


SQL_STATEMENTS = {
    name: statement for name in QUERIES if (statement := _find_sql_statement(name))
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, cramped, sample_data, tmp_path_factory):
    """Yield a DuckDB connection to one dataset and futures for the selected queries, which run concurrently."""
    if request.param == "sample":
        data_dir = str(sample_data / "sf0.001")
    else:
        tables = generate_edge_case_tables() if request.param == "awkward" else {}
        data_dir = write_tables(
            tmp_path_factory.mktemp(request.param), files=2, **tables
        )

    def run_query(name: str) -> pa.Table:
        # Louvain is tested separately with the low-limit session, where it is too slow to rerun for every report.
        use_low_limits = (
            request.param == "awkward" and "communities" not in SQL_STATEMENTS[name]
        )
        return QUERIES[name](cramped if use_low_limits else spark, data_dir).toArrow()

    def detect_communities(before: datetime | None) -> pa.Table:
        return (
            louvain(order_graph(Marketplace(spark, data_dir, before=before)))
            .drop("id")
            .toArrow()
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    community_tables = pool.map(detect_communities, [None, LAST_MONTH_START])
    futures = {name: pool.submit(run_query, name) for name in query_names}
    connection = connect_duckdb(data_dir)
    for view_name, table in zip(
        ["communities", "earlier_communities"], community_tables
    ):
        connection.register(view_name, table)
    yield connection, futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(outcomes, name):
    connection, futures = outcomes
    actual = futures[name].result()
    if "last_refreshed" in actual.column_names:
        actual = actual.drop_columns("last_refreshed")
    assert_tables_equal(actual, connection.sql(SQL_STATEMENTS[name]).to_arrow_table())
