"""Loads into a ledger that is stored by day: only the days that a load replaces
are rewritten, and staged rows of other days are added to theirs.

Each job takes the path of the stored ledger; without one it stores the given
ledger first.  Runs are recorded in a log beside the table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..config import cut_lineage, read_table, scratch_path
from ..operators import replay
from ..operators.loads import audit_columns, batch_predicate, load_replace_partition
from ..schema import SchemaError, conform_to_target
from ..sinks.by_day import change_days, day_names, read_by_day, store_by_day, stored_days
from ..sinks.files import table_exists
from ..sinks.runs import recorded_run
from .ledger import STAGED_SQL


def run_log_of(target: str) -> str:
    """The log of the runs that loaded a table."""
    return f"{target}_runs"


def stored_ledger(spark: SparkSession, sf_dir: str, target: str | None) -> str:
    """The path of a ledger stored by day, made from the given one if need be."""
    target = target or scratch_path(spark, "ledger_by_day")
    if not table_exists(spark, target):
        store_by_day(read_table(spark, sf_dir, "ledger"), target)
    return target


def _load(spark: SparkSession, target: str, job_id: str, days: Sequence[str], stage: DataFrame, load: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run one load, record it with the number of staged rows, and return the table."""
    with recorded_run(spark, run_log_of(target), job_id) as run:
        change_days(spark, target, days, load)
        run.rows_processed = stage.count()
    return read_by_day(spark, target)


def _staged(spark: SparkSession, sf_dir: str, now: _dt.datetime | str | None) -> DataFrame:
    ledger = read_table(spark, sf_dir, "ledger")
    return audit_columns(conform_to_target(read_table(spark, sf_dir, "ledger_stage"), ledger), now)


def load_replace_partition_query(
    spark: SparkSession, sf_dir: str, now=None, day: str = "2024-07-01 00:00:00", site: str = "harbor-east-01", target: str | None = None
) -> DataFrame:
    """Replace the ledger rows of one day and site with all staged rows."""
    batch, columns = {"day": _dt.datetime.fromisoformat(day), "site": site}, {"day": "day", "site": "site"}
    batch_predicate(read_table(spark, sf_dir, "ledger"), batch, columns)  # an unusable batch fails before anything is written
    stage = _staged(spark, sf_dir, now)
    target = stored_ledger(spark, sf_dir, target)
    return _load(spark, target, "ledger_partition", [day[:10]], stage, lambda held: load_replace_partition(held, stage, batch, columns))


def ledger_partition_replay(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """The ledger after every staged load has replaced its batch in turn."""
    stage = read_table(spark, sf_dir, "ledger_stage")
    target = stored_ledger(spark, sf_dir, target)
    return _load(spark, target, "ledger_partitions", day_names(stage, "batch_day"), stage, lambda held: replay.partition_replay(held, stage))


def ledger_backfill_days(spark: SparkSession, sf_dir: str, now=None, target: str | None = None) -> DataFrame:
    """Replace every day that a staged load names with all staged rows."""
    days = day_names(read_table(spark, sf_dir, "ledger_stage"), "batch_day")
    stage = _staged(spark, sf_dir, now)
    target = stored_ledger(spark, sf_dir, target)
    return _load(spark, target, "ledger_days", days, stage, lambda held: stage.select(held.columns))


def backfill_months(
    spark: SparkSession, sf_dir: str, months: Sequence[str] = ("2024-02", "2024-06", "2024-11"), now="2025-02-01", target: str | None = None
) -> DataFrame:
    """Replace whole months (yyyy-MM) of the ledger with all staged rows."""
    if not months:
        raise SchemaError("a backfill needs at least one month")
    wanted = {_dt.date.fromisoformat(f"{m}-01").strftime("%Y-%m") for m in months}
    stage = cut_lineage(_staged(spark, sf_dir, now))
    target = stored_ledger(spark, sf_dir, target)
    days = [day for day in stored_days(spark, target) if day[:7] in wanted]
    return _load(spark, target, "ledger_months", days, stage, lambda held: stage.select(held.columns))


# DuckDB SQL for the tables after each load.
LOAD_REPLACE_PARTITION_SQL = f"""
select * from ledger where not coalesce(day = timestamp '2024-07-01 00:00:00' and site = 'harbor-east-01', false)
union all {STAGED_SQL}"""
LEDGER_BACKFILL_DAYS_SQL = f"""
select * from ledger where day not in (select distinct batch_day from ledger_stage)
union all {STAGED_SQL}"""

LEDGER_PARTITION_REPLAY_SQL = """
with b as (select distinct load_id, loaded_at, batch_day, batch_site from ledger_stage),
rows as (
  select entry_id, day, site, account_id, metric, quantity, amount, dw_created, dw_updated,
         null::timestamp as o_at, null::bigint as o_id from ledger
  union all
  select entry_id, day, site, account_id, metric, quantity, amount, loaded_at, loaded_at, loaded_at, load_id from ledger_stage)
select entry_id, day, site, account_id, metric, quantity, amount, dw_created, dw_updated from rows r
where not exists (
  select 1 from b where b.batch_day = r.day and (b.batch_site is null or b.batch_site = r.site)
    and (r.o_at is null or (b.loaded_at, b.load_id) > (r.o_at, r.o_id)))"""

BACKFILL_MONTHS_SQL = """
select * from ledger where coalesce(strftime(day, '%Y-%m') not in ('2024-02', '2024-06', '2024-11'), true)
union all
select entry_id, day, site, account_id, metric, quantity, amount, timestamp '2025-02-01' as dw_created, timestamp '2025-02-01' as dw_updated
from ledger_stage"""
