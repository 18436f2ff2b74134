"""Tests that queries match their reference SQL, if any, on sample and edge-case data, and handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridspread.plans import (
    grid_sql,
    ingest_sql,
    models_sql,
    signals_sql,
    spreads_sql,
    streams_sql,
    zones_sql,
)
from gridspread.plans.catalog import QUERIES
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        ingest_sql,
        signals_sql,
        zones_sql,
        spreads_sql,
        grid_sql,
        models_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Queries run concurrently because one small query leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, request, name, dataset):
    expected = run_sql(REFERENCE_SQL[name], request.getfixturevalue(dataset))
    assert expected.num_rows > 0
    assert_same_rows(results[name, dataset].result(), expected)


@pytest.mark.parametrize("dataset", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, name, dataset):
    assert results[name, dataset].result().num_rows == (
        32 if name == "store_setup" else 0
    )
