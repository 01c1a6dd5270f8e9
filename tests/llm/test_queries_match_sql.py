from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from wattloom.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.near_copy_groups, queries_sql.NEAR_COPY_GROUPS),
    ],
    ids=["url_verdicts", "near_copy_groups"],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        actual = query(spark, tables)
        assert actual.columns == expected.columns
        assert Counter(map(tuple, actual.collect())) == Counter(expected.fetchall())
