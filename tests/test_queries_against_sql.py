"""Tests that every exact query matches its independent DuckDB SQL reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_rows_equal, run_sql
from tickloom.plans.catalog import discover_queries, load_duckdb_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_duckdb_sql(name)]
# These queries read data while building their plan, so empty input takes a separate code path.
DATA_DEPENDENT = (
    "asset_valuation",
    "candle_table_refresh",
    "clipped_vwap",
    "comovement_groups",
    "cumulative_metrics_stream",
    "latest_closed_windows",
    "live_screens_stream",
    "metric_store_from_latest",
    "metric_store_stream",
    "trade_archive_merge",
    "watermark_delay_tradeoff",
)
CASES = [
    (tables, name) for tables in ("sample", "awkward") for name in QUERIES_WITH_SQL
]
CASES += [("empty", name) for name in DATA_DEPENDENT]


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir):
    return {"sample": f"{data_root}/sf0.01", "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected cases concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(tables, name):
        return QUERIES[name](spark.newSession(), folders[tables]).toArrow()

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(runs, folders, tables, name):
    actual = runs[tables, name].result()
    expected = run_sql(load_duckdb_sql(name), folders[tables])
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)
    assert expected.num_rows > 0 or tables == "empty"
