"""Tables stored by day: a load leaves the files of other days alone, and takes
effect whole even if it is interrupted."""

import datetime as dt
import os

import pytest
from loadwright.plans.ledger_days import backfill_months, run_log_of, stored_ledger
from loadwright.schema import SchemaError
from tests.conftest import data_dir

SCHEMA = "day timestamp_ntz, id bigint, value bigint, dw_created timestamp_ntz, dw_updated timestamp_ntz"


def files(path):
    """Every data file of a table with its time of change, by folder."""
    found = {}
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                found.setdefault(os.path.basename(folder), set()).add((name, os.stat(f"{folder}/{name}").st_mtime_ns))
    return found


def ledger(spark, rows):
    return spark.createDataFrame([(d and dt.datetime(2024, 3, d), i, v, None, None) for d, i, v in rows], SCHEMA)


def test_backfilled_months_leave_other_days_alone_and_record_the_run(spark, tmp_path):
    target = stored_ledger(spark, data_dir("sf0.001"), str(tmp_path / "ledger"))
    before = files(target)
    with pytest.raises(SchemaError):
        backfill_months(spark, data_dir("sf0.001"), [], target=target)
    assert files(target) == before
    backfill_months(spark, data_dir("sf0.001"), ["2024-06", "2024-02", "2024-06"], target=target)
    after = files(target)
    for folder, old in before.items():
        if folder[7:14] in ("2024-02", "2024-06"):
            assert not old & after.get(folder, set())
        else:
            assert old <= after[folder]
    run = spark.read.parquet(run_log_of(target)).collect()
    staged = spark.read.parquet(f"{data_dir('sf0.001')}/ledger_stage.parquet").count()
    assert [(r.job_id, r.status, r.rows_processed) for r in run] == [("ledger_months", "success", staged)]
