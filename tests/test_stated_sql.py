"""Every query that has an SQL statement returns what DuckDB returns for it, and none fails on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from furrow.queries import named_queries, streams
from tests.comparing import assert_same_rows, run_sql, get_reference_sql

QUERIES = named_queries()
QUERIES_REQUIRING_TRAINED_MODEL = ("refresh_and_serve", "train_mllib_model")


@pytest.fixture(scope="module")
def results(spark, request):
    """The results of the selected tests. Small jobs leave most cores idle, so a few run at a time.

    Streams take turns, because starting one can change the session's settings.
    """
    batch_pool = ThreadPoolExecutor(max_workers=3)
    stream_pool = ThreadPoolExecutor(max_workers=1)

    def submit(name, folder):
        query = QUERIES[name]
        data_dir = request.getfixturevalue(folder)
        pool = stream_pool if query.__module__ == streams.__name__ else batch_pool
        return pool.submit(lambda: query(spark, data_dir).toArrow())

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {(test["name"], test["folder"]): submit(**test) for test in selected}
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_its_sql(results, request, name, folder):
    expected = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(folder)
    )
    assert expected.num_rows > 0
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_TRAINED_MODEL]
)
def test_query_copes_with_empty_tables(results, request, name, folder):
    result = results[name, folder].result()
    if statement := get_reference_sql(QUERIES[name]):
        assert_same_rows(result, run_sql(statement, request.getfixturevalue(folder)))
    else:
        assert all(
            column.null_count == len(column)
            for column in result.columns
            if column.type == "double"
        )
