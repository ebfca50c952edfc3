"""Tests that exact (non-approximate) corpus queries return the same rows as their SQL equivalents."""

import duckdb
import pytest

from ratecast.llm import queries, queries_sql
from ratecast.sources.tables import get_table_path
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.common_lines: queries_sql.COMMON_LINES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        connection.read_parquet(get_table_path(str(corpus), "documents")).create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, str(corpus)).toArrow(),
            connection.sql(SQL_BY_QUERY[query]).to_arrow_table(),
        )
