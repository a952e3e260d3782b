"""The one-pass replays equal applying each staged load in order."""

import datetime as dt

from pyspark.sql import functions as F

from loadwright.operators.loads import audit_columns, load_replace_partition, load_upsert
from loadwright.operators.replay import change_summary, partition_replay, upsert_replay

LEDGER = ("entry_id bigint, day timestamp_ntz, site string, account_id bigint, metric string, quantity bigint, "
          "amount decimal(12,2), dw_created timestamp_ntz, dw_updated timestamp_ntz")
STAGE = ("stage_row bigint, load_id bigint, loaded_at timestamp_ntz, batch_day timestamp_ntz, batch_site string, "
         + LEDGER)
OLD = dt.datetime(2024, 12, 1)


def day(n):
    return dt.datetime(2024, 7, n)


def at(n):
    return dt.datetime(2025, 1, n)


def tables(spark):
    ledger = spark.createDataFrame([
        (1, day(1), "a", 7, "m", 1, None, OLD, OLD),
        (2, day(1), None, 7, "m", 2, None, OLD, OLD),
        (3, day(2), "b", 7, "m", 3, None, OLD, OLD),
        (4, day(3), "a", 7, "m", 4, None, OLD, OLD),
    ], LEDGER)
    rows = [
        # load 1 (day 1, site a): a repeated key, a new key, a null key, a row outside its batch
        (10, 1, at(2), day(1), "a", 1, day(1), "a", 8, "m", 10, None, None, None),
        (11, 1, at(2), day(1), "a", 1, day(1), "a", 8, "m", 11, None, None, None),
        (12, 1, at(2), day(1), "a", 5, day(1), "a", 8, "m", 12, None, None, None),
        (13, 1, at(2), day(1), "a", None, day(1), "a", 8, "m", 13, None, None, None),
        (14, 1, at(2), day(1), "a", 6, day(3), "a", 8, "m", 14, None, None, None),
        # load 2 (day 3, any site), loaded earlier than load 3
        (20, 2, at(3), day(3), None, 5, day(3), "c", 9, "m", 20, None, None, None),
        (21, 2, at(3), day(3), None, 3, day(3), None, 9, "m", 21, None, None, None),
        # load 3 (day 1, site a) again
        (30, 3, at(4), day(1), "a", 1, day(1), "a", 9, "m", 30, None, None, None),
    ]
    return ledger, spark.createDataFrame(rows, STAGE)


def sequential(stage, ledger, apply):
    loads = [r.load_id for r in stage.select("load_id", "loaded_at").distinct().orderBy("loaded_at", "load_id").collect()]
    t = ledger
    for lid in loads:
        s = stage.where(F.col("load_id") == lid)
        info = s.select("loaded_at", "batch_day", "batch_site").first()
        stamped = audit_columns(s, info.loaded_at)
        t = apply(t, stamped, info)
    return t


def canon(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_upsert_replay_equals_sequential(spark):
    ledger, stage = tables(spark)

    def apply(t, s, _):
        return load_upsert(t, s.select(*t.columns, "stage_row"), ["entry_id"], order_by=["stage_row"])

    assert canon(upsert_replay(ledger, stage)) == canon(sequential(stage, ledger, apply))


def test_partition_replay_equals_sequential(spark):
    ledger, stage = tables(spark)

    def apply(t, s, info):
        batch = {"day": info.batch_day} if info.batch_site is None else {"day": info.batch_day, "site": info.batch_site}
        return load_replace_partition(t, s.select(*t.columns), batch)

    assert canon(partition_replay(ledger, stage)) == canon(sequential(stage, ledger, apply))


def test_change_summary(spark):
    ledger, stage = tables(spark)
    got = {r.load_id: (r.rows_processed, r.updated, r.inserted, r.null_keys) for r in change_summary(ledger, stage).collect()}
    assert got == {1: (5, 1, 2, 1), 2: (2, 2, 0, 0), 3: (1, 1, 0, 0)}
