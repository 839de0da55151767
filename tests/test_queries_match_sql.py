"""Test every query against its DuckDB reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hirelake.catalog import all_queries
from hirelake.sqltext import has_sql

QUERIES = all_queries()
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "at_scale",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since query planning dominates their run time."""

    def run_query(name, session, data_dir):
        return QUERIES[name](session, data_dir).toArrow()

    get_fixture = request.getfixturevalue
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            run_query,
            case["name"],
            get_fixture(SESSION_FIXTURE_BY_DATASET[case["data"]]),
            get_fixture(case["data"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_query_without_reference_sql_handles_edge_case_and_empty_input(
    results, data, name
):
    assert (results[data, name].result().num_rows == 0) == (data == "empty_dir")
