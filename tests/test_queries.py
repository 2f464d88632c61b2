"""Test that every query handles empty tables and is listed in the query guide."""

import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from sendtally.queries import all_queries
from sendtally.queries.statements import has_statement, statement
from tests.support import write_inputs

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
SORT_KEYS = {
    "attribution_report": ["date"],
    "sort_report": ["date"],
    "audit_analytics": ["date", "original_name", "id"],
    "audit_report": ["date", "original_name", "id"],
    "sort_audit": ["date", "original_name", "id"],
}


@contextmanager
def running_ahead(request, spark, folder):
    """Yield futures for the selected tests' queries, keyed by query name.

    Small queries spend most of their time in planning, so several run concurrently.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return result_df, result_df.toArrow()

    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {name: pool.submit(run_query, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def query_results(request, spark, folder):
    with running_ahead(request, spark, folder) as futures:
        yield futures


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    with running_ahead(
        request, spark, write_inputs(tmp_path_factory.mktemp("empty"))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(empty_results, name):
    _, actual = empty_results[name].result()
    assert actual.num_rows == 0 or name == "ensure_tables"


def test_guide_lists_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == set(QUERIES)
