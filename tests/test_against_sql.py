"""Every query with a SQL statement gives the same rows as that statement on
DuckDB, over the sf0.01 tables and over the small copy with odd rows."""

import os

import pytest

from churnwise.operators import specs
from churnwise.plans import queries
from tests.compare import diff, duckdb_rows, spark_rows, sql_columns

NAMES = [n for n in specs.names() if hasattr(queries, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    df = getattr(queries, name)(spark, path)
    sql = specs.statement(name)
    columns = [c for c in df.columns if c in sql_columns(path, sql)]
    got = spark_rows(df, columns)
    want = duckdb_rows(path, sql, columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"
