"""Tests that corpus queries with an exactly specified result match their reference SQL."""

import duckdb
import pytest

from tallyhouse.llm import definitions, queries
from tallyhouse.sources.tables import table_path
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("query", "name", "statement"),
    [
        pytest.param(
            queries.embedding_classes,
            "embeddings",
            definitions.EMBEDDING_CLUSTERS_SQL,
            id="embeddings",
        ),
        pytest.param(
            queries.shingle_classes,
            "documents",
            definitions.SHINGLE_CLUSTERS_SQL,
            id="shingles",
        ),
    ],
)
def test_sample_clusters_match_reference_sql(
    spark, medium_data, query, name, statement
):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(medium_data, name)).create_view(name)
        assert_same_rows(
            query(spark, medium_data).toArrow(), conn.sql(statement).to_arrow_table()
        )
