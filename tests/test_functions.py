"""Column functions on small hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from loadwright.functions import (
    date_trunc_text,
    floor_time,
    is_numeric,
    map_to_null,
    normalize_key,
    normalize_value,
    time_batch,
    zip5,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_date_trunc_units(spark):
    got = {u: one_col(spark, ["2015-04-03 02:34:31"], lambda c, u=u: date_trunc_text(c, u))[0]
           for u in ("minute", "hour", "day", "week", "month", "quarter", "year")}
    assert got == {
        "minute": "2015-04-03 02:34:00", "hour": "2015-04-03 02:00:00", "day": "2015-04-03 00:00:00",
        "week": "2015-03-29 00:00:00", "month": "2015-04-01 00:00:00", "quarter": "2015-04-01 00:00:00",
        "year": "2015-01-01 00:00:00",
    }


def test_date_trunc_weeks_start_on_sunday(spark):
    vals = ["2014-12-27 23:59:59", "2014-12-28", "2015-01-03 23:59:59", "2015-01-04"]
    assert one_col(spark, vals, lambda c: date_trunc_text(c, "week")) == [
        "2014-12-21 00:00:00", "2014-12-28 00:00:00", "2014-12-28 00:00:00", "2015-01-04 00:00:00"]


def test_date_forms_and_junk(spark):
    vals = ["20150401", "2015/04/01", "1 Apr 2015", " 2015-04-01 ", "2015-04-01T23:34:00-07:00",
            "2015-04-01T23:34:00Z", "abcd", "", None, "2024-02-30", "0000-00-00", "[NULL]"]
    assert one_col(spark, vals, lambda c: date_trunc_text(c, "day")) == [
        "2015-04-01 00:00:00"] * 6 + [None] * 6


def test_zip5(spark):
    vals = [" 92101 ", "92101-3437", "92101-34378585", "921013437", "501", "50", "abcd", "92101xyz",
            "xx92101", "", "\t98101\n", None]
    assert one_col(spark, vals, zip5) == ["92101"] * 4 + ["00501", "00050", None, None, None, None, "98101", None]


def test_normalize_key_and_value(spark):
    assert one_col(spark, ["Foo @@bar!!", "Howard's 3rd car", "email@host.domain.com", "CAFÉ FLOW"], normalize_key) == [
        "foo_bar", "howards_3rd_car", "email_host_domain_com", "caf_flow"]
    assert one_col(spark, ["Foo @@bar!!", " a \t b\n c ", "CAFÉ", "   "], normalize_value) == [
        "foo @@bar!!", "a b c", "café", ""]


def test_is_numeric(spark):
    vals = ["12.30", "-1", "1e3", " 7 ", ".5", "", "[NULL]", "n/a", "12,50", "NaN", "Infinity", "0x1F", "1_000", None]
    assert one_col(spark, vals, is_numeric) == [True] * 5 + [False] * 9


def test_map_to_null_is_type_strict(spark):
    sentinels = ("", "[NULL]", -1)
    assert one_col(spark, ["", "[NULL]", "[null]", "-1", " -1"], lambda c: map_to_null(c, sentinels, "string")) == [
        None, None, "[null]", "-1", " -1"]
    assert one_col(spark, [-1, 1], lambda c: map_to_null(c, sentinels, "bigint"), "bigint") == [None, 1]


def test_floor_time(spark):
    got = [one_col(spark, [dt.datetime(2015, 12, 31, 23, 59, 59)], lambda c, u=u: floor_time(c, u), "timestamp_ntz")[0]
           for u in ("year", "quarter", "month", "day", "hour")]
    assert got == [dt.datetime(2015, 1, 1), dt.datetime(2015, 10, 1), dt.datetime(2015, 12, 1),
                   dt.datetime(2015, 12, 31), dt.datetime(2015, 12, 31, 23)]


def utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def test_time_batches_across_daylight_saving(spark):
    def batch(ts, zone, lag, period):
        return one_col(spark, [ts], lambda c: time_batch(c, zone, lag, period), "timestamp")[0]

    la = "America/Los_Angeles"
    assert batch(utc(2014, 1, 1, 0, 59, 59), "UTC", 3600, "year") == dt.datetime(2013, 1, 1)
    assert batch(utc(2014, 1, 1, 1, 0, 0), "UTC", 3600, "year") == dt.datetime(2014, 1, 1)
    assert batch(utc(2016, 3, 10, 10, 0, 59), la, 60, "hour") == dt.datetime(2016, 3, 10, 1)
    assert batch(utc(2016, 3, 10, 10, 1, 0), la, 60, "hour") == dt.datetime(2016, 3, 10, 2)
    assert batch(utc(2016, 3, 13, 9, 59, 59), la, 0, "hour") == dt.datetime(2016, 3, 13, 1)
    assert batch(utc(2016, 3, 13, 10, 0, 0), la, 0, "hour") == dt.datetime(2016, 3, 13, 3)
    assert batch(utc(2015, 11, 1, 8, 59, 59), la, 0, "hour") == dt.datetime(2015, 11, 1, 1)
    assert batch(utc(2015, 11, 1, 9, 0, 0), la, 0, "hour") == dt.datetime(2015, 11, 1, 1)
    assert batch(utc(2015, 11, 1, 10, 0, 0), la, 0, "hour") == dt.datetime(2015, 11, 1, 2)
