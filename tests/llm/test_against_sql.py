import duckdb
import pytest

from tests.compare import assert_rows_equal
from tripstrata.llm import crosscheck_sql, queries


@pytest.mark.parametrize("corpus", ["small_dir", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_components, crosscheck_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_contamination, crosscheck_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["components", "contamination"],
)
def test_query_matches_reference_sql(spark, request, corpus, query, sql):
    data_dir = request.getfixturevalue(corpus)
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    actual = query(spark, data_dir)
    expected = connection.sql(sql)
    expected_types = [
        str(data_type).lower().replace("varchar", "string")
        for data_type in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(actual, expected.fetchall())
