"""Each job with DuckDB SQL returns the same rows and columns as DuckDB over sf0.01 and the odd tables."""

import pytest

from helpers import duck_columns, duck_rows, spark_rows
from shoplens.plans import reports
from shoplens.plans.duckdb_sql import DUCKDB_SQL

BATCH = sorted(n for n in DUCKDB_SQL if hasattr(reports, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_job_matches_duckdb_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(reports, name)(spark, data_dir)
    sql = DUCKDB_SQL[name]
    assert df.columns == duck_columns(data_dir, sql)
    got, want = spark_rows(df), duck_rows(data_dir, sql)
    assert sum(got.values()) == sum(want.values())
    assert got == want
