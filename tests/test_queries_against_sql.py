"""Compare each query that has a SQL equivalent with its reference SQL, run in DuckDB."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from kerbline.queries import all_queries
from kerbline.workspace import temporary_workspaces
from tests.comparing import assert_same_result, connect_duckdb

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = (
    "expectation_metrics",
    "gold_region_year_rollup",
    "layer_counts",
    "population_trigger_switch",
    "schema_history",
    "traffic_column_profile",
)
CASES = [
    *(
        (name, dataset)
        for name in REFERENCE_SQL
        for dataset in ("small_data", "odd_data")
    ),
    *((name, "no_data") for name in QUERIES_WITH_ROWS_ON_EMPTY_INPUT),
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one query on small data leaves most cores idle."""

    def run_query(query_name: str, data_dir: str) -> pa.Table:
        with temporary_workspaces():
            return QUERIES[query_name](spark.newSession(), data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["query_name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(run_query, name, request.getfixturevalue(dataset))
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query_name", "data"), CASES)
def test_query_matches_reference_sql(request, results, query_name, data):
    expected = connect_duckdb(request.getfixturevalue(data)).sql(
        REFERENCE_SQL[query_name]
    )
    assert_same_result(results[query_name, data].result(), expected.to_arrow_table())
