"""Compare Spark queries with their DuckDB SQL equivalents, where available."""

from importlib import resources

import duckdb
import pytest

from mailsluice.__main__ import ready_made_queries
from mailsluice.plans import sql
from mailsluice.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows

QUERIES = ready_made_queries()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if resources.files(sql).joinpath(f"{name}.sql").is_file()
    ],
)
def test_query_matches_duckdb_sql(spark, folder, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = conn.sql(sql.build_duckdb_sql(name))
        result_df = QUERIES[name](spark, folder)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
