"""The ledger as it stood after every load: all states that its rows ever had, the
snapshots in them, and an audit of each load by what it removed and added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import read_table, scratch_path
from ..functions import floor_time
from ..operators.replay import upsert_replay
from ..operators.stats import null_safe_join
from ..sinks.files import publish

KEY = "entry_id"


def numbered_loads(stage: DataFrame) -> DataFrame:
    """The staged loads in the order in which they apply, from 1."""
    order = Window.orderBy("loaded_at", "load_id")
    return stage.select("loaded_at", "load_id").distinct().withColumn("load_no", F.row_number().over(order).cast("bigint"))


def ledger_states(ledger: DataFrame, stage: DataFrame) -> DataFrame:
    """Every state of a ledger row while the staged loads are upserted in turn, with
    ``from_load``, the load that wrote it (0: it was there), and ``until_load``, the
    load that replaced it, null for the last.

    A key has at most one state for each load, so a window over a key is small.
    Ledger rows that no load touches stay out of it.
    """
    values = [c for c in ledger.columns if c not in (KEY, "dw_created", "dw_updated")]
    stamp = F.col("loaded_at").cast("timestamp_ntz")
    staged = stage.drop("dw_created", "dw_updated").join(numbered_loads(stage), ["loaded_at", "load_id"])
    staged = staged.select(KEY, *values, stamp.alias("dw_created"), stamp.alias("dw_updated"), F.col("load_no").alias("from_load"), "stage_row")
    row = F.struct(*values, "dw_created", "dw_updated")
    counted = staged.where(F.col(KEY).isNotNull()).groupBy(KEY, "from_load").agg(F.max_by(row, "stage_row").alias("row")).select(KEY, "from_load", "row.*")
    start = ledger.withColumn("from_load", F.lit(0).cast("bigint"))
    keys = counted.select(KEY).distinct()
    in_turn = Window.partitionBy(KEY).orderBy("from_load")
    changed = start.join(keys, KEY, "left_semi").unionByName(counted).withColumns(
        {"until_load": F.lead("from_load").over(in_turn), "dw_created": F.first("dw_created").over(in_turn)}
    )
    final = start.join(keys, KEY, "left_anti").unionByName(staged.where(F.col(KEY).isNull()).drop("stage_row"))
    return changed.unionByName(final, allowMissingColumns=True).select(*ledger.columns, "from_load", "until_load")


def snapshot(states: DataFrame, load_no: int) -> DataFrame:
    """The table as it stood after a load."""
    held = (F.col("from_load") <= load_no) & (F.col("until_load").isNull() | (F.col("until_load") > load_no))
    return states.where(held).drop("from_load", "until_load")


def differing_days(left: DataFrame, right: DataFrame) -> DataFrame:
    """Days on which two tables of ledger rows differ: ``day``, and by how many rows.
    Sums of row hashes are compared, so no row is moved."""

    def marks(df: DataFrame, sign: int) -> DataFrame:
        mark = F.xxhash64(*left.columns).cast("decimal(20,0)") * sign
        return df.select(F.to_date("day").alias("day"), F.lit(sign).alias("rows"), mark.alias("mark"))

    sums = marks(left, 1).unionByName(marks(right, -1)).groupBy("day").agg(F.sum("rows").alias("rows"), F.sum("mark").alias("mark"))
    return sums.where("rows <> 0 or mark <> 0").select("day", "rows")


def ledger_replay_per_load(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Write all states of the ledger while the staged loads apply one by one, and to
    ``<target>_differences`` the days on which the last snapshot is not what the
    one-pass replay gives."""
    ledger, stage = read_table(spark, sf_dir, "ledger"), read_table(spark, sf_dir, "ledger_stage")
    target = target or scratch_path(spark, "ledger_states")
    publish(ledger_states(ledger, stage), target)
    states = spark.read.parquet(target)
    last = states.where("until_load is null").select(ledger.columns)
    publish(differing_days(last, upsert_replay(ledger, stage)), f"{target}_differences")
    return states


GROUP = ["month", "metric"]


def load_balances(states: DataFrame) -> DataFrame:
    """For each load and group (month, metric) that it changed: rows and amount
    before (``opening``), ``removed``, ``added`` and after (``closing``)."""
    group = [floor_time("day", "month").alias("month"), "metric"]
    amount, nothing = F.coalesce("amount", F.lit(0)).cast("decimal(12,2)"), F.lit(0).cast("decimal(12,2)")

    def moves(load: str, added: bool) -> DataFrame:
        one, zero = F.lit(1), F.lit(0)
        return states.where(F.col(load).isNotNull()).select(
            F.col(load).alias("load_no"), *group,
            (one if added else zero).alias("added_rows"), (zero if added else one).alias("removed_rows"),
            (amount if added else nothing).alias("added_amount"), (nothing if added else amount).alias("removed_amount"),
        )

    sums = ["removed_rows", "added_rows", "removed_amount", "added_amount"]
    per_load = moves("from_load", True).unionByName(moves("until_load", False)).groupBy("load_no", *GROUP).agg(*[F.sum(c).alias(c) for c in sums])
    so_far = Window.partitionBy(*GROUP).orderBy("load_no")
    for unit, kind in (("rows", "bigint"), ("amount", "decimal(22,2)")):
        change = F.col(f"added_{unit}") - F.col(f"removed_{unit}")
        per_load = per_load.withColumn(f"closing_{unit}", F.sum(change).over(so_far).cast(kind))
        per_load = per_load.withColumn(f"opening_{unit}", (F.col(f"closing_{unit}") - change).cast(kind))
    return per_load.where("load_no > 0")


def ledger_load_reconciliation(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Write the balances of every staged load, and to ``<target>_differences`` the
    groups whose last closing balance is not that of the loaded ledger."""
    ledger, stage = read_table(spark, sf_dir, "ledger"), read_table(spark, sf_dir, "ledger_stage")
    target = target or scratch_path(spark, "ledger_reconciliation")
    balances = load_balances(ledger_states(ledger, stage)).join(numbered_loads(stage), "load_no")
    columns = [f"{step}_{unit}" for unit in ("rows", "amount") for step in ("opening", "removed", "added", "closing")]
    publish(balances.select("load_no", "load_id", *GROUP, *columns), target)
    written = spark.read.parquet(target)
    last = written.groupBy(*GROUP).agg(F.max_by(F.struct("closing_rows", "closing_amount"), "load_no").alias("closing"))
    loaded = upsert_replay(ledger, stage).groupBy(floor_time("day", "month").alias("month"), "metric").agg(
        F.count("*").alias("held_rows"), F.coalesce(F.sum("amount"), F.lit(0)).alias("held_amount")
    )
    compared = null_safe_join(last, loaded, GROUP, "left").select(
        *GROUP, "closing.*", F.coalesce("held_rows", F.lit(0)).alias("held_rows"), F.coalesce("held_amount", F.lit(0)).alias("held_amount")
    )
    publish(compared.where("closing_rows <> held_rows or closing_amount <> held_amount"), f"{target}_differences")
    return written


# DuckDB SQL for the same rows.
_ROW = "entry_id, day, site, account_id, metric, quantity, amount"
LEDGER_REPLAY_PER_LOAD_SQL = f"""
with loads as (select *, row_number() over (order by loaded_at, load_id) as load_no from (select distinct loaded_at, load_id from ledger_stage)),
staged as (select {_ROW}, loaded_at, load_no, stage_row from ledger_stage join loads using (loaded_at, load_id)),
counted as (select * from staged where entry_id is not null
            qualify row_number() over (partition by entry_id, load_no order by stage_row desc) = 1),
states as (select {_ROW}, dw_created, dw_updated, 0 as from_load from ledger
           union all select {_ROW}, loaded_at, loaded_at, load_no from counted)
select * replace (first_value(dw_created) over w as dw_created), lead(from_load) over w as until_load
from states where entry_id is not null window w as (partition by entry_id order by from_load)
union all select *, null from states where entry_id is null
union all select {_ROW}, loaded_at, loaded_at, load_no, null from staged where entry_id is null"""

LEDGER_LOAD_RECONCILIATION_SQL = f"""
with states as (select date_trunc('month', day) as month, metric, coalesce(amount, 0) as amount, from_load, until_load from ({LEDGER_REPLAY_PER_LOAD_SQL})),
loads as (select load_id, row_number() over (order by loaded_at, load_id) as load_no from (select distinct loaded_at, load_id from ledger_stage)),
touched as (select distinct month, metric, from_load as load_no from states where from_load > 0
            union select distinct month, metric, until_load from states where until_load is not null)
select load_no, load_id, month, metric,
       count(*) filter (where opening) as opening_rows, count(*) filter (where until_load = load_no) as removed_rows,
       count(*) filter (where from_load = load_no) as added_rows, count(*) filter (where closing) as closing_rows,
       coalesce(sum(amount) filter (where opening), 0) as opening_amount, coalesce(sum(amount) filter (where until_load = load_no), 0) as removed_amount,
       coalesce(sum(amount) filter (where from_load = load_no), 0) as added_amount, coalesce(sum(amount) filter (where closing), 0) as closing_amount
from (select t.*, s.amount, s.from_load, s.until_load, s.from_load < t.load_no and coalesce(s.until_load >= t.load_no, true) as opening,
             s.from_load <= t.load_no and coalesce(s.until_load > t.load_no, true) as closing
      from touched t join states s using (month, metric)) join loads using (load_no)
group by load_no, load_id, month, metric"""
