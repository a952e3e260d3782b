"""Loads into the ledger fact table from its staging table."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import cut_lineage, read_table, scratch_path
from ..operators import replay
from ..operators.loads import (
    apply_strategy,
    audit_columns,
    load_append,
    load_replace_table,
    load_update,
    load_upsert,
)
from ..operators.quality import approx_distinct_accounts as _approx_distinct
from ..operators.rollups import ledger_monthly_rollup, ledger_rollup_sql
from ..schema import TableSchema, conform, conform_to_target
from ..sinks.files import append, publish, table_exists

STAGE_ONLY = ("stage_row", "load_id", "loaded_at", "batch_day", "batch_site")


def ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "ledger")


def stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "ledger_stage")


def stamped_stage(spark: SparkSession, sf_dir: str, now=None, keep=("stage_row",)) -> tuple[DataFrame, DataFrame]:
    """(ledger, staged rows conformed to the ledger and stamped with ``now``);
    ``keep`` stage-only columns ride along for ordering."""
    t = ledger(spark, sf_dir)
    s = stage(spark, sf_dir)
    conformed = conform_to_target(s, t)
    extra = [F.col(c) for c in keep]
    rows = s.select(*[F.col(c) for c in conformed.columns], *extra)
    return t, audit_columns(rows, now)


def load_append_query(spark, sf_dir, now=None):
    t, s = stamped_stage(spark, sf_dir, now, keep=())
    return load_append(t, s)


def load_replace_table_query(spark, sf_dir, now=None):
    t, s = stamped_stage(spark, sf_dir, now, keep=())
    return load_replace_table(t, s)


def load_update_query(spark, sf_dir, now=None):
    t, s = stamped_stage(spark, sf_dir, now)
    return load_update(t, s, ["entry_id"], order_by=["stage_row"])


def load_upsert_query(spark, sf_dir, now=None):
    """Upsert on entry_id.  The stage is read once (checkpointed) so that the
    update, the insert and the row count see the same rows."""
    t, s = stamped_stage(spark, sf_dir, now)
    return load_upsert(t, cut_lineage(s), ["entry_id"], order_by=["stage_row"])


def audit_columns_query(spark, sf_dir, now=None, created="dw_created", updated="dw_updated"):
    s = stage(spark, sf_dir).select("stage_row", "entry_id", "amount", "dw_created", "dw_updated")
    if created not in s.columns:
        s = s.withColumn(created, F.lit(None).cast("timestamp_ntz"))
    if updated not in s.columns:
        s = s.withColumn(updated, F.lit(None).cast("timestamp_ntz"))
    return audit_columns(s, now, created, updated)


def conform_to_target_query(spark, sf_dir):
    return conform_to_target(stage(spark, sf_dir), ledger(spark, sf_dir))


@dataclass
class LoadResult:
    status: str
    rows_processed: int | None
    message: str


def run_load(
    spark: SparkSession,
    target_path: str,
    source: DataFrame,
    strategy: str,
    batch: dict | None = None,
    keys=(),
    partition_columns=None,
    created_col="dw_created",
    updated_col="dw_updated",
    now=None,
    row_transform=None,
    column_transforms=None,
    table_transform=None,
    order_by=None,
) -> LoadResult:
    """Run one load end to end: source -> row transform -> column transforms
    -> conform to the target -> table transform -> audit stamps -> strategy
    -> publish.  Rows processed are observed on the write itself.  Errors
    are reported in the result and raised again."""
    target = spark.read.parquet(target_path)
    df = source
    if row_transform:
        df = df.transform(row_transform)
    if column_transforms:
        df = df.withColumns({c: fn(F.col(c)) for c, fn in column_transforms.items() if c in df.columns})
    extra = [c for c in (order_by or []) if c in df.columns and c not in target.columns]
    schema = TableSchema.of(target.schema)
    schema = TableSchema(schema.columns + tuple((c, df.schema[c].dataType.simpleString()) for c in extra))
    staged = conform(df, schema)
    if table_transform:
        staged = staged.transform(table_transform)
    staged = audit_columns(staged, now, created_col, updated_col, target.columns)
    try:
        if strategy == "append":
            obs = Observation("load")
            append(staged.select(*target.columns).observe(obs, F.count(F.lit(1)).alias("rows")), target_path)
            rows = int(obs.get["rows"])
        else:
            # The stage is read twice by update/upsert; materialise it once
            # so both reads and the count see the same rows.
            staged = cut_lineage(staged)
            rows = staged.count()
            result = apply_strategy(strategy, target, staged, batch, keys, partition_columns, created_col, updated_col, order_by)
            publish(result.select(*target.columns), target_path)
        return LoadResult("success", rows, f"Processed {rows} input rows")
    except Exception as exc:
        raise RuntimeError(f"load into {target_path} failed: {exc}") from exc


def run_load_query(spark, sf_dir, job_id="ledger_upsert", now=None):
    """Run the configured ledger upsert job for the empty batch into a copy of
    the ledger; returns the result row (status, rows processed, rows after)."""
    spec = read_table(spark, sf_dir, "job_specs").where(F.col("job_id") == job_id).first()
    target_path = scratch_path(spark, spec.dest_table)
    publish(ledger(spark, sf_dir), target_path)
    parts = {p.batch_key: p.column for p in (spec.partition_columns or [])}
    result = run_load(
        spark, target_path, stage(spark, sf_dir), spec.strategy, {}, list(spec.primary_key or []), parts,
        spec.created_col, spec.updated_col, now, order_by=["stage_row"],
    )
    after = spark.read.parquet(target_path)
    return after.agg(F.count(F.lit(1)).alias("rows_after")).select(
        F.lit(spec.job_id).alias("job_id"), F.lit("{}").alias("batch"), F.lit(result.status).alias("status"),
        F.lit(result.rows_processed).cast("bigint").alias("rows_processed"), F.lit(result.message).alias("message"),
        "rows_after",
    )


def empty_scan_clear(spark, sf_dir, target: str | None = None):
    """Replace the whole ledger with an empty input: zero rows, same schema."""
    t = ledger(spark, sf_dir)
    empty = spark.createDataFrame([], t.schema)
    target = target or scratch_path(spark, "ledger_cleared")
    publish(load_replace_table(t, empty), target)
    return spark.read.parquet(target)


def rows_processed_per_load(spark, sf_dir):
    return replay.rows_processed_per_load(stage(spark, sf_dir))


def ledger_upsert_replay(spark, sf_dir):
    return replay.upsert_replay(ledger(spark, sf_dir), stage(spark, sf_dir))


def load_change_summary(spark, sf_dir):
    return replay.change_summary(ledger(spark, sf_dir), stage(spark, sf_dir))


def without_exact_copies(df: DataFrame) -> DataFrame:
    """Example table transform: drop exact copies within each load and mark
    each row with its load's row count (joined from a per-load aggregate)."""
    per_load = df.groupBy("load_id").agg(F.count(F.lit(1)).alias("load_rows"))
    return df.dropDuplicates([c for c in df.columns if c != "stage_row"]).join(per_load, "load_id")


def table_transform(spark, sf_dir, now=None):
    """User code rewrites the whole stage; audit stamps are applied after it,
    so a transform cannot drop or forge them."""
    s = stage(spark, sf_dir).withColumns({"dw_created": F.lit(None).cast("timestamp_ntz")})
    return audit_columns(s.transform(without_exact_copies), now)


def sql_scan(spark, sf_dir):
    """An aggregating SQL query over the ledger as the input of a load."""
    ledger(spark, sf_dir).createOrReplaceTempView("ledger")
    return spark.sql(ledger_rollup_sql("ledger"))


# Parameterised selection of one site's ledger rows in a day range.
SITE_RANGE_SQL = "select entry_id, day, amount from ledger where site = :site and day >= :from and day < :to"
SITE_RANGE_SQL_POSITIONAL = "select entry_id, day, amount from ledger where site = ? and day >= ? and day < ?"


def sql_scan_params(spark, sf_dir, site="harbor-east-01", start="2024-03-01", end="2024-04-01", positional=False):
    """Bound parameters (never pasted into the text): a quote in a value is
    matched literally."""
    ledger(spark, sf_dir).createOrReplaceTempView("ledger")
    # Dates bind as DATE literals; comparing them with the wall-clock day
    # column involves no time zone.
    lo = _dt.date.fromisoformat(start)
    hi = _dt.date.fromisoformat(end)
    if positional:
        return spark.sql(SITE_RANGE_SQL_POSITIONAL, args=[site, lo, hi])
    return spark.sql(SITE_RANGE_SQL, args={"site": site, "from": lo, "to": hi})


def rollup_load(spark, sf_dir, now=None, target: str | None = None):
    """Monthly ledger roll-up upserted on (month, site, metric) into the table
    at ``target``, which is new if it is not there yet."""
    r = ledger_monthly_rollup(ledger(spark, sf_dir)).withColumns(
        {"dw_created": F.lit(None).cast("timestamp_ntz"), "dw_updated": F.lit(None).cast("timestamp_ntz")}
    )
    r = audit_columns(r, now)
    target = target or scratch_path(spark, "ledger_monthly")
    held = spark.read.parquet(target) if table_exists(spark, target) else spark.createDataFrame([], r.schema)
    out = load_upsert(held, r, ["month", "site", "metric"])
    publish(out, target)
    return spark.read.parquet(target)


def approx_distinct_accounts(spark, sf_dir):
    return _approx_distinct(ledger(spark, sf_dir))



# DuckDB SQL stating the expected rows of the ledger loads, with the default load time.
_NOW = "timestamp '2025-01-01 00:00:00'"
STAGED_SQL = f"""select entry_id, day, site, account_id, metric, quantity, amount,
                     {_NOW} as dw_created, {_NOW} as dw_updated from ledger_stage"""
_COUNTED = """(select * exclude (rn) from (select *, row_number() over (partition by entry_id order by stage_row desc) as rn
              from ledger_stage where entry_id is not null) where rn = 1)"""

LOAD_APPEND_SQL = f"select * from ledger union all {STAGED_SQL}"
LOAD_REPLACE_TABLE_SQL = STAGED_SQL
LOAD_UPDATE_SQL = f"""
select l.entry_id,
       case when s.entry_id is null then l.day else s.day end as day,
       case when s.entry_id is null then l.site else s.site end as site,
       case when s.entry_id is null then l.account_id else s.account_id end as account_id,
       case when s.entry_id is null then l.metric else s.metric end as metric,
       case when s.entry_id is null then l.quantity else s.quantity end as quantity,
       case when s.entry_id is null then l.amount else s.amount end as amount,
       l.dw_created,
       case when s.entry_id is null then l.dw_updated else {_NOW} end as dw_updated
from ledger l left join {_COUNTED} s on l.entry_id = s.entry_id"""
LOAD_UPSERT_SQL = f"""
{LOAD_UPDATE_SQL}
union all
select s.entry_id, s.day, s.site, s.account_id, s.metric, s.quantity, s.amount, {_NOW}, {_NOW}
from {_COUNTED} s where s.entry_id not in (select entry_id from ledger)
union all
select entry_id, day, site, account_id, metric, quantity, amount, {_NOW}, {_NOW}
from ledger_stage where entry_id is null"""

ROWS_PROCESSED_PER_LOAD_SQL = "select load_id, any_value(loaded_at) as loaded_at, count(*) as rows_processed from ledger_stage group by load_id"

LEDGER_UPSERT_REPLAY_SQL = """
with k as (
  select entry_id,
         arg_max(struct_pack(day := day, site := site, account_id := account_id, metric := metric,
                             quantity := quantity, amount := amount), (loaded_at, load_id, stage_row)) as s,
         min(loaded_at) as first_at, max(loaded_at) as last_at
  from ledger_stage where entry_id is not null group by entry_id)
select coalesce(l.entry_id, k.entry_id) as entry_id,
       case when k.entry_id is null then l.day else k.s.day end as day,
       case when k.entry_id is null then l.site else k.s.site end as site,
       case when k.entry_id is null then l.account_id else k.s.account_id end as account_id,
       case when k.entry_id is null then l.metric else k.s.metric end as metric,
       case when k.entry_id is null then l.quantity else k.s.quantity end as quantity,
       case when k.entry_id is null then l.amount else k.s.amount end as amount,
       case when l.entry_id is null then k.first_at else l.dw_created end as dw_created,
       case when k.entry_id is null then l.dw_updated else k.last_at end as dw_updated
from ledger l full outer join k on l.entry_id = k.entry_id
union all
select entry_id, day, site, account_id, metric, quantity, amount, loaded_at, loaded_at from ledger_stage where entry_id is null"""

LOAD_CHANGE_SUMMARY_SQL = """
with pairs as (select distinct entry_id, load_id, loaded_at from ledger_stage where entry_id is not null),
first as (select entry_id, min((loaded_at, load_id)) as f from pairs group by entry_id),
flags as (select p.load_id, (p.entry_id in (select entry_id from ledger)) or (p.loaded_at, p.load_id) <> f.f as present
          from pairs p join first f using (entry_id)),
c as (select load_id, any_value(loaded_at) as loaded_at, count(*) as rows_processed,
             count(*) filter (where entry_id is null) as null_keys from ledger_stage group by load_id)
select c.load_id, c.loaded_at, c.rows_processed,
       coalesce((select count(*) from flags where flags.load_id = c.load_id and present), 0) as updated,
       coalesce((select count(*) from flags where flags.load_id = c.load_id and not present), 0) as inserted,
       c.null_keys
from c"""

SQL_SCAN_SQL = ledger_rollup_sql("ledger")

SQL_SCAN_PARAMS_SQL = """select entry_id, day, amount from ledger
where site = 'harbor-east-01' and day >= timestamp '2024-03-01' and day < timestamp '2024-04-01'"""

ROLLUP_LOAD_SQL = f"""
select date_trunc('month', day) as month, site, metric, count(*) as entries, sum(amount) as amount,
       sum(quantity) as quantity, count(distinct account_id) as accounts, {_NOW} as dw_created, {_NOW} as dw_updated
from ledger group by all"""
