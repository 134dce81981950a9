"""Compare queries with their reference SQL on the sample table plus edge-case and duplicate rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbside.llm import queries, statements
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, read_sample_table


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
    ],
    ids=["passages", "join"],
)
def test_query_matches_reference_sql(spark, data_root, tmp_path, query, statement):
    rows = read_sample_table(data_root, "documents")
    rows += rows[:5] + [
        {"doc_id": -index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
    ]
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    pq.write_table(table, tmp_path / "documents.parquet")
    expected = duckdb.connect().register("documents", table).sql(statement)
    actual_df = query(spark, str(tmp_path))
    assert actual_df.columns == expected.columns
    assert sorted(actual_df.collect()) == sorted(expected.fetchall())
