"""Check that every query with a reference SQL statement returns exactly the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from billherald.queries.catalog import QUERIES
from billherald.queries.statements import has_statement
from tests.support import assert_matches_reference_sql, session_settings

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


def compare_selected_queries(request, spark, data_dir):
    """Run the selected tests' SQL comparisons concurrently, since one small query leaves most cores idle."""

    def compare(name):
        return assert_matches_reference_sql(
            QUERIES[name](spark, data_dir), name, data_dir
        )

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(compare, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def sample_matches(request, spark, data_root):
    return compare_selected_queries(request, spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def odd_matches(request, spark, odd_dir):
    conf_overrides = {
        "spark.sql.session.timeZone": "Pacific/Marquesas",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf_overrides):
        return compare_selected_queries(request, spark, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_matches, name):
    assert sample_matches[name].result() > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_in_non_default_time_zone_without_broadcasts(
    odd_matches, name
):
    assert odd_matches[name].result() > 0
