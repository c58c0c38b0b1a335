"""Test that every built-in query matches its SQL definition and has a scalable query plan."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from footfall.plans.catalog import QUERIES
from footfall.plans.definitions import list_definition_names
from tests.support import assert_matches_definition, get_query_plan

# Matches joins without join keys, Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\((specified|[^,]* (ASC|DESC))"

CASES = [
    (name, data) for name in QUERIES for data in ("shop_data", "odd_data", "no_data")
]
CASES = [
    (name, data)
    for name, data in CASES
    if name in list_definition_names() or data != "shop_data"
]


def check(spark, name, data, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(UNSCALABLE_PLAN_PATTERN, get_query_plan(result_df))
    if name in list_definition_names():
        assert_matches_definition(result_df, name, data_dir)
    else:
        assert result_df.isEmpty() == (data == "no_data")


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks on four threads, since a single query leaves most cores idle on data this small."""
    write_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **options):
        assert not re.search(UNSCALABLE_PLAN_PATTERN, get_query_plan(writer._df))
        write_parquet(writer, *args, **options)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["data"]: request.getfixturevalue(case["data"]) for case in selected_cases
    }
    with mock.patch.object(DataFrameWriter, "parquet", check_plan_and_write):
        pool = ThreadPoolExecutor(max_workers=4)
        yield {
            (case["name"], case["data"]): pool.submit(
                check, spark, data_dir=data_dirs[case["data"]], **case
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, data", CASES)
def test_query(checks, name, data):
    checks[name, data].result()
