"""Load strategies on the small tables of the specification examples, plus
null and repeated keys."""

import datetime as dt

import pytest

from loadwright.operators.loads import (
    audit_columns,
    load_append,
    load_replace_partition,
    load_replace_table,
    load_update,
    load_upsert,
)
from loadwright.schema import SchemaError

SCHEMA = "day timestamp_ntz, id bigint, value bigint, dw_created timestamp_ntz, dw_updated timestamp_ntz"
OLD_C = dt.datetime(2015, 2, 3, 12, 34, 56)
OLD_U = dt.datetime(2015, 2, 4, 1, 23, 45)
NOW = dt.datetime(2016, 1, 1)


def d(n):
    return dt.datetime(2015, 4, n)


def target(spark, rows=((1, 10, 1), (2, 11, 2), (3, 12, 3))):
    return spark.createDataFrame([(d(a), b, c, OLD_C, OLD_U) for a, b, c in rows], SCHEMA)


def stage(spark, rows):
    df = spark.createDataFrame([(d(a), b, c, None, None) for a, b, c in rows], SCHEMA)
    return audit_columns(df, NOW)


def rows(df):
    return sorted((r.day.day if r.day else None, r.id, r.value, r.dw_created == OLD_C, r.dw_updated == OLD_U)
                  for r in df.collect())


def test_append_and_replace_table(spark):
    s = stage(spark, [(2, 11, 4), (2, 13, 5)])
    assert len(rows(load_append(target(spark), s))) == 5
    assert rows(load_replace_table(target(spark), s)) == [(2, 11, 4, False, False), (2, 13, 5, False, False)]


def test_replace_partition_adds_rows_outside_the_batch(spark):
    s = stage(spark, [(2, 11, 4), (2, 13, 5), (3, 12, 6)])
    out = rows(load_replace_partition(target(spark), s, {"day": d(2)}))
    assert out == [(1, 10, 1, True, True), (2, 11, 4, False, False), (2, 13, 5, False, False),
                   (3, 12, 3, True, True), (3, 12, 6, False, False)]


def test_replace_partition_rejects_empty_or_unmapped_batch(spark):
    with pytest.raises(SchemaError):
        load_replace_partition(target(spark), stage(spark, []), {})
    with pytest.raises(SchemaError):
        load_replace_partition(target(spark), stage(spark, []), {"city": "x"})


def test_two_column_partition_sequence(spark):
    schema = "day timestamp_ntz, city_name string, value bigint"
    t = spark.createDataFrame([], schema)
    loads = [({"day": d(2), "city": "S"}, [(1, "S", 1), (2, "P", 2), (3, "S", 3)]),
             ({"day": d(2), "city": "P"}, [(2, "S", 4), (2, "P", 5)]),
             ({"day": d(1), "city": "S"}, [(1, "S", 4), (1, "S", 5)])]
    for batch, data in loads:
        s = spark.createDataFrame([(d(a), b, c) for a, b, c in data], schema)
        t = load_replace_partition(t, s, batch, {"city": "city_name"})
    got = sorted((r.day.day, r.city_name, r.value) for r in t.collect())
    assert got == [(1, "S", 4), (1, "S", 5), (2, "P", 5), (2, "S", 4), (3, "S", 3)]


def test_update_keeps_created_and_row_count(spark):
    s = stage(spark, [(2, 11, 4), (2, 13, 5), (5, 12, 6)])
    out = rows(load_update(target(spark), s, ["id"]))
    assert out == [(1, 10, 1, True, True), (2, 11, 4, True, False), (5, 12, 6, True, False)]


def test_upsert_inserts_absent_and_null_keys(spark):
    s = stage(spark, [(2, 11, 4), (2, 13, 5), (5, 12, 6)]).unionByName(
        audit_columns(spark.createDataFrame([(d(7), None, 9, None, None)] * 2, SCHEMA), NOW))
    out = rows(load_upsert(target(spark), s, ["id"]))
    assert out == [(1, 10, 1, True, True), (2, 11, 4, True, False), (2, 13, 5, False, False),
                   (5, 12, 6, True, False), (7, None, 9, False, False), (7, None, 9, False, False)]


def test_composite_key_upsert(spark):
    t = target(spark, [(1, 10, 1), (1, 11, 2), (2, 11, 3), (2, 12, 4), (2, 13, 5), (3, 10, 6)])
    s = stage(spark, [(2, 11, 10), (2, 14, 11), (3, 11, 12), (4, 11, 13)])
    got = sorted((r.day.day, r.id, r.value) for r in load_upsert(t, s, ["day", "id"]).collect())
    assert got == [(1, 10, 1), (1, 11, 2), (2, 11, 10), (2, 12, 4), (2, 13, 5), (2, 14, 11), (3, 10, 6),
                   (3, 11, 12), (4, 11, 13)]


def test_repeated_staged_key_takes_largest_order(spark):
    schema = SCHEMA + ", stage_row bigint"
    t = target(spark)
    s = spark.createDataFrame([(d(2), 11, 7, None, None, 2), (d(2), 11, 8, None, None, 1)], schema)
    out = load_upsert(t, audit_columns(s, NOW), ["id"], order_by=["stage_row"])
    assert sorted((r.id, r.value) for r in out.collect()) == [(10, 1), (11, 7), (12, 3)]


def test_null_keys_of_the_target_stay_and_a_small_stage_is_not_shuffled(spark):
    t = target(spark, [(1, None, 1), (1, None, 2), (2, 11, 3)])
    s = stage(spark, [(5, 11, 7), (6, 14, 8)])
    out = load_upsert(t, s, ["id"])
    assert sorted(((r.id or 0), r.value) for r in out.collect()) == [(0, 1), (0, 2), (11, 7), (14, 8)]
    assert "FullOuter" not in out._jdf.queryExecution().toString()
