"""Tests that corpus queries match their reference SQL on the columns that SQL can compute."""

import zlib

import duckdb
import pytest

from spreadhouse.llm import queries, queries_sql
from spreadhouse.llm.tables import CORPUS_SCHEMAS
from tests.support import assert_same_rows, collect_tuples

SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.near_copy_classes: queries_sql.NEAR_DUPLICATE_CLUSTERS,
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.url_verdicts: queries_sql.LISTED_URL_RULES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in CORPUS_SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        result = connection.sql(SQL_BY_QUERY[query])
        columns = result.columns
        expected = result.fetchall()
    assert_same_rows(collect_tuples(query(spark, sample_dir), *columns), expected)
