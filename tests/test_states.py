"""States of ledger rows over several loads, the balances of each load, and monthly tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loadwright.operators.loads import load_upsert
from loadwright.plans.ledger_states import differing_days, ledger_load_reconciliation, ledger_replay_per_load, ledger_states, load_balances, snapshot
from loadwright.plans.marts import monthly_balances, sales_monthly_mart
from tests.conftest import data_dir
from tests.test_days import files

LEDGER = "entry_id bigint, day timestamp_ntz, site string, account_id bigint, metric string, quantity bigint, amount decimal(12,2), dw_created timestamp_ntz, dw_updated timestamp_ntz"
STAGE = "stage_row bigint, load_id bigint, loaded_at timestamp_ntz, " + LEDGER
OLD = dt.datetime(2024, 1, 1)


def row(entry, month, amount, account=1):
    return (entry, dt.datetime(2024, month, 3), "a", account, "x", 1, None if amount is None else Decimal(amount), OLD, OLD)


def loaded(load):
    return dt.datetime(2025, 1, load)


def tables(spark):
    ledger = spark.createDataFrame([row(1, 1, 10), row(2, 1, None), row(3, 2, 30), row(None, 2, 5)], LEDGER)
    # Load 7 comes before load 3.  In load 3 the later of two rows of entry 1 counts.
    staged = [(1, 7, loaded(1), row(1, 1, 11)), (2, 7, loaded(1), row(4, 2, 40)), (3, 7, loaded(1), row(None, 1, 6)),
              (4, 3, loaded(2), row(1, 2, 99)), (5, 3, loaded(2), row(1, 2, 12)), (6, 3, loaded(2), row(4, 2, 40))]
    return ledger, spark.createDataFrame([(n, load, at, *r) for n, load, at, r in staged], STAGE)


def test_every_snapshot_equals_applying_the_loads_one_by_one(spark):
    ledger, stage = tables(spark)
    states = ledger_states(ledger, stage)
    held = ledger
    for number, load in enumerate([None, 7, 3]):
        if load:
            batch = stage.where(F.col("load_id") == load).withColumns({"dw_created": F.col("loaded_at"), "dw_updated": F.col("loaded_at")})
            held = load_upsert(held, batch, ["entry_id"], order_by=["stage_row"])
        assert sorted(map(str, snapshot(states, number).collect())) == sorted(map(str, held.collect()))
    history = sorted((r.from_load, r.until_load, r.amount) for r in states.where("entry_id = 1").collect())
    assert history == [(0, 1, 10), (1, 2, 11), (2, None, 12)]


def test_balances_of_each_load(spark):
    columns = [f"{step}_{unit}" for unit in ("rows", "amount") for step in ("opening", "removed", "added", "closing")]
    found = load_balances(ledger_states(*tables(spark))).orderBy("load_no", "month").select("load_no", F.month("month"), *columns).collect()
    assert [tuple(r) for r in found] == [
        (1, 1, 2, 1, 2, 3, 10, 10, 17, 17), (1, 2, 2, 0, 1, 3, 35, 0, 40, 75),
        (2, 1, 3, 1, 0, 2, 17, 11, 0, 6), (2, 2, 3, 1, 2, 4, 75, 40, 52, 87),
    ]


def test_differences_are_reported(spark, tmp_path):
    ledger, _ = tables(spark)
    changed = ledger.withColumn("amount", F.when(F.col("entry_id") == 3, F.lit(31)).otherwise(F.col("amount")).cast("decimal(12,2)"))
    assert [(r.day.month, r.rows) for r in differing_days(ledger, changed).collect()] == [(2, 0)]
    assert [(r.day.month, r.rows) for r in differing_days(ledger, ledger.where("entry_id <> 1 or entry_id is null")).collect()] == [(1, 1)]
    for job in (ledger_replay_per_load, ledger_load_reconciliation):
        job(spark, data_dir("sf0.001"), str(tmp_path / job.__name__))
        assert spark.read.parquet(str(tmp_path / f"{job.__name__}_differences")).count() == 0


def test_months_without_entries_carry_the_balance(spark):
    ledger = spark.createDataFrame([row(1, 1, 10), row(2, 1, -4), row(3, 4, 3), row(4, 5, None, account=2), row(5, 3, None, account=3)], LEDGER)
    found = sorted((r.account_id, r.month.month, r.entries, r.amount, r.balance) for r in monthly_balances(ledger).collect())
    assert found == [(1, 1, 2, 6, 6), (1, 2, 0, 0, 6), (1, 3, 0, 0, 6), (1, 4, 1, 3, 9), (1, 5, 0, 0, 9), (2, 5, 1, 0, 0), (3, 3, 1, 0, 0), (3, 4, 0, 0, 0), (3, 5, 0, 0, 0)]


def test_a_refresh_of_some_months_leaves_the_others_alone(spark, tmp_path):
    target = str(tmp_path / "mart")
    first = sorted(map(str, sales_monthly_mart(spark, data_dir("sf0.001"), target).collect()))
    before = files(target)
    chosen = sorted(f for f in before if f != "in_month=__HIVE_DEFAULT_PARTITION__")[3]
    again = sales_monthly_mart(spark, data_dir("sf0.001"), target, [chosen[-7:]])
    after = files(target)
    assert {f for f in before if before[f] != after[f]} == {chosen}
    assert sorted(map(str, again.collect())) == first
