"""Test that each query with a SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from linewright.queries.catalog import all_queries
from linewright.queries.definitions import list_sql_queries, render_sql
from tests.limits import lowered_limits, session_settings
from tests.support import assert_same_rows, run_sql

NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
}
SCENARIOS = {
    "ordinary": ("medium_data", nullcontext),
    "awkward": (
        "awkward_data",
        lambda spark: session_settings(spark, NON_DEFAULT_SPARK_CONF),
    ),
    "as_if_huge": ("awkward_data", lowered_limits),
    "empty": ("empty_data", nullcontext),
}


def compare(spark, name, data_dir):
    assert_same_rows(
        all_queries()[name](spark, data_dir), run_sql(render_sql(name), data_dir)
    )


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Run the selected comparisons concurrently; a single one would leave most cores idle."""
    data_fixture, scenario_context = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(data_fixture)
    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = sorted({test.callspec.params["name"] for test in selected_tests})
    with scenario_context(spark), ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(compare, spark, name, data_dir) for name in query_names
        }


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "clean_orders",
        "gate_feed_batches",
        "merge_feed_upsert",
        "line_version_history",
        "refresh_monthly_trend",
    ],
)
def test_query_matches_sql_when_shuffling_subset_of_keys(
    spark, name, awkward_data, monkeypatch
):
    monkeypatch.setattr("linewright.distributed.rows.SMALL_INPUT_BYTES", -1)
    compare(spark, name, awkward_data)
