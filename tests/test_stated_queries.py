"""Compare each query with its reference SQL on the delivered, edge-case and empty datasets.

The edge-case dataset runs with the large-input configuration.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import LARGE_INPUT_CONF, configured
from tests.comparing import assert_matches_sql
from tests.stated_queries import REFERENCE_SQL_BY_QUERY

CONF_BY_DATASET = {"delivered": {}, "odd": LARGE_INPUT_CONF, "empty": {}}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(request, spark):
    """Run one dataset's comparisons concurrently, since a single query leaves cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def assert_matches_reference(query):
        assert_matches_sql(
            query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir
        )

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if hasattr(item, "callspec")
        and item.callspec.params.get("comparisons") == request.param
    ]
    with configured(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield {
            query: pool.submit(assert_matches_reference, query)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
