"""Check that every query with equivalent SQL returns the same result as that SQL in DuckDB."""

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from gravida.cli import JOBS
from gravida.equivalent_sql import get_equivalent_sql
from gravida.operators import joins, ordered
from tests.support import assert_matches_sql, get_physical_plan, force_shuffle_joins

JOBS_WITH_SQL = [job for job in JOBS if get_equivalent_sql(job)]


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoopJoin", get_physical_plan(df)
    )


@contextmanager
def planned_as_if_large(spark) -> Iterator[None]:
    """Force large-table code paths on small inputs and check the plan of each Parquet write."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_no_python_or_cross_join(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, force_shuffle_joins(spark):
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        patch.setattr(joins, "HOT_KEY_ROWS", 10)
        patch.setattr(joins, "MAX_BROADCAST_GROUPS", 3)
        patch.setattr(joins, "TILE_ROWS", 7)
        patch.setattr(ordered, "MAX_BROADCAST_RANKS", 3)
        patch.setattr(ordered, "MAX_TOP_K", 3)
        yield


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Return a future per selected query on one dataset. Comparisons run concurrently for speed."""
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(query):
        result_df = query(spark, data_dir)
        assert_no_python_or_cross_join(result_df)
        assert_matches_sql(result_df, query, data_dir)

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_queries = {test.callspec.params["query"] for test in tests}
    plan_context = (
        planned_as_if_large(spark) if request.param == "awkward" else nullcontext()
    )
    with plan_context, ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(compare_with_sql, query)
            for query in JOBS_WITH_SQL
            if query in selected_queries
        }


@pytest.mark.parametrize("query", JOBS_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, query):
    comparisons[query].result()
