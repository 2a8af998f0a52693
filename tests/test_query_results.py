"""Compare each query with its reference SQL on realistic, edge-case and empty data, and with skew handling forced."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.query_cases import REFERENCE_SQL_BY_QUERY
from tests.sessions import FORCE_SKEW_CONF, create_test_session
from tickloom.queries.streams import stream_eod_upsert

CASES = {
    "realistic": ("small_dir", {}),
    "odd": ("odd_dir", {}),
    "heavy": ("odd_dir", FORCE_SKEW_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    """Run the selected cases concurrently, since small queries spend most of their time in single-threaded planning."""

    def run_query(query, data_dir, conf):
        return query(create_test_session(spark, conf), data_dir).toArrow()

    # PySpark initializes foreachBatch callbacks on first use, and that initialization is not thread-safe.
    stream_eod_upsert(spark, empty_dir)
    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.module is request.module:
            query, case = item.callspec.params["query"], item.callspec.params["case"]
            fixture_name, conf = CASES[case]
            futures[query, case] = pool.submit(
                run_query, query, request.getfixturevalue(fixture_name), conf
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(request, results, query, case):
    expected = run_sql(
        REFERENCE_SQL_BY_QUERY[query], request.getfixturevalue(CASES[case][0])
    )
    assert (expected.num_rows == 0) == (case == "empty")
    assert_same_rows(results.pop((query, case)).result(), expected)
