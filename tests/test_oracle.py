"""Each query with DuckDB SQL for its result returns the same rows."""

import pytest

from loadwright.oracle_sql import ORACLE_CASES
from tests.compare import duck_rows, same_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", sorted(ORACLE_CASES))
def test_matches_duckdb_sql(spark, name):
    fn, sql = ORACLE_CASES[name]
    sf = data_dir("sf0.01")
    ok, why = same_rows(spark_rows(spark, fn(spark, sf)), duck_rows(sf, sql))
    assert ok, f"{name}: {why}"
