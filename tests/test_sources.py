"""Rows with differing keys, and time ranges that reach the Parquet scan."""

import datetime as dt
import re
from loadwright.sources.rows import rows_scan


def test_keys_come_back_verbatim(spark):
    rows = spark.createDataFrame([(1, {"a.b": "x", "Wall": "1"}), (2, {"wall": "2"}), (3, {})], "id int, attributes map<string,string>")
    found = {(r.id, r.key): r.value for r in rows_scan(rows, keep=("id",)).collect()}
    expected = {(i, k): None for i in (1, 2, 3) for k in ("a.b", "Wall", "wall")}
    assert found == expected | {(1, "a.b"): "x", (1, "Wall"): "1", (2, "wall"): "2"}


def test_rows_without_any_key_give_none(spark):
    assert rows_scan(spark.createDataFrame([({},)], "attributes map<string,string>")).count() == 0
