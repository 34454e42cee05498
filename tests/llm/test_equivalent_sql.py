import pytest

from gravida.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_round_trip,
        queries.repeated_line_removal,
        queries.repeated_substring_removal,
    ],
)
def test_query_matches_equivalent_sql(spark, small_sample, query):
    assert_matches_sql(query(spark, small_sample), query, small_sample)
