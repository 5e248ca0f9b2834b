"""Compare every query that has reference SQL against DuckDB, on the recorded and edge-case tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from stridewind import catalog
from stridewind.plans.core import sql as core
from stridewind.plans.ingest import sql as ingest
from stridewind.plans.monitoring import sql as monitoring
from stridewind.plans.motion import sql as motion
from stridewind.plans.weather import sql as weather
from tests.comparing import assert_matches_sql

QUERIES = catalog.all_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (ingest, core, monitoring, motion, weather)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small queries spend most of their time waiting."""
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(5)

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["recorded_dir", "awkward_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()
