"""Tests that each query with a plain SQL equivalent returns the same rows as that SQL statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from martwright.plain_sql import SqlStatementLibrary
from martwright.registry import discover_queries
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()
STATEMENTS = SqlStatementLibrary()


@pytest.fixture(scope="module")
def results(request, spark, untidy_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since serial runs on this small dataset would leave most cores idle."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, untidy_dir).toArrow()

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS.names])
def test_query_matches_equivalent_sql(results, untidy_dir, name):
    assert_same_rows(
        results[name].result(), run_sql(untidy_dir, STATEMENTS.statement(name))
    )
