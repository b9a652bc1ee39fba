import inspect
from importlib import resources

import duckdb
import pyarrow.parquet as pq
import pytest

from milepost.llm import queries
from tests.support import create_arrow_table, collect_sorted_rows

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            (resources.files(queries) / f"{query.__name__}.sql").read_text()
        )
        result_df = query(spark, corpus_dir)
        assert (result_df.columns, collect_sorted_rows(result_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


@pytest.mark.parametrize("n_rows", [0, 2])
@pytest.mark.parametrize("query", QUERIES)
def test_empty_or_all_null_tables_return_one_row_per_document(
    spark, tmp_path, query, n_rows
):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table([(None,) * len(schema.split(","))] * n_rows, schema),
            tmp_path / f"{name}.parquet",
        )
    assert len(query(spark, str(tmp_path)).collect()) == n_rows
