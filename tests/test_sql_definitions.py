"""Every query expressible in SQL matches its SQL definition on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import FORCE_SHUFFLE_CONF, assert_matches_sql
from timepoint.plans import catalog, sql_definition
from timepoint.sources.scratch import scratch_scope

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if sql_definition(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, messy, empty):
    """Yield futures for the selected comparisons, run concurrently because each mostly waits on tiny Spark jobs."""
    data_dirs = {"sample": sample, "messy": messy, "empty": empty}
    sessions = {network: spark.newSession() for network in data_dirs}
    for setting, value in FORCE_SHUFFLE_CONF.items():
        sessions["messy"].conf.set(setting, value)

    def compare_with_sql(network, name):
        with scratch_scope(spark):
            assert_matches_sql(
                QUERIES[name](sessions[network], data_dirs[network]),
                name,
                data_dirs[network],
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["network"], case["name"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("network", ["sample", "messy", "empty"])
def test_query_matches_sql_definition(comparisons, network, name):
    comparisons[network, name].result()


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - QUERIES_WITH_SQL - {"synthetic_delay_events"})
)
def test_queries_without_sql_return_no_rows_on_empty_network(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
