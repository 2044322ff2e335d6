"""Tests that jobs expressible in SQL return exactly the same results as their reference SQL in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from payslate.llm.queries import near_duplicate_classes, repeated_passages
from payslate.llm.statements import NEAR_DUPLICATE_CLASSES_SQL, REPEATED_PASSAGES_SQL


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (near_duplicate_classes, NEAR_DUPLICATE_CLASSES_SQL),
        (repeated_passages, REPEATED_PASSAGES_SQL),
    ],
    ids=["near duplicates", "repeated passages"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(data_dir / "sf0.01" / "documents.parquet")
        )
        expected = connection.sql(statement).to_arrow_table().sort_by("doc_id")
    assert (
        query(spark, str(data_dir / "sf0.01")).toArrow().sort_by("doc_id").to_pylist()
        == expected.to_pylist()
    )
