"""A monthly ledger roll-up that is kept current by recomputing what a load touched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import cut_lineage, resolve_now, scratch_path
from ..functions import floor_time
from ..functions.times import ntz_literal
from ..operators.loads import audit_columns, load_upsert, one_row_per_key
from ..operators.rollups import ledger_monthly_rollup
from ..operators.stats import null_safe_join
from ..sinks.files import publish, table_exists
from ..sinks.partitions import read_partitions, replace_partitions
from .ledger import LOAD_UPSERT_SQL, stamped_stage

GROUP = ["month", "site", "metric"]
FOLDER = "in_month"  # the partition column, yyyy-MM


def _by_month(rollup: DataFrame) -> DataFrame:
    return rollup.withColumn(FOLDER, F.substring(F.col("month").cast("string"), 1, 7))


def touched_groups(ledger: DataFrame, stage: DataFrame, key: str) -> DataFrame:
    """The groups in which rows that an upsert of ``stage`` inserts or updates lie
    afterwards or lay before."""
    counted = one_row_per_key(stage, [key], ["stage_row"]).unionByName(stage.where(F.col(key).isNull()))
    replaced = ledger.join(counted.select(key), key, "left_semi")
    group = [floor_time("day", "month").alias("month"), "site", "metric"]
    return counted.select(*group).unionByName(replaced.select(*group)).distinct()


def refresh_rollup(spark: SparkSession, target: str, ledger: DataFrame, touched: DataFrame, now) -> None:
    """Recompute the ``touched`` groups of the roll-up at ``target`` from the ledger as
    it is after a load.  Months without such a group are not written; other
    groups keep their rows and stamps, and groups without entries go."""
    touched = cut_lineage(touched)
    months = [r[0] for r in _by_month(touched).select(FOLDER).distinct().collect()]
    held = read_partitions(spark, target).where(F.col(FOLDER).isin(months)).drop(FOLDER)
    entries = null_safe_join(ledger.withColumn("month", floor_time("day", "month")), touched, GROUP, "left_semi")
    stamp = ntz_literal(resolve_now(now))
    fresh = null_safe_join(ledger_monthly_rollup(entries), held.select(*GROUP, "dw_created"), GROUP, "left")
    fresh = fresh.withColumns({"dw_created": F.coalesce("dw_created", stamp), "dw_updated": stamp})
    kept = null_safe_join(held, touched, GROUP, "left_anti")
    replace_partitions(_by_month(kept.unionByName(fresh)), target, FOLDER, months)


def ledger_rollup_maintain(spark: SparkSession, sf_dir: str, built="2025-01-01", now="2025-02-01", target: str | None = None) -> DataFrame:
    """Upsert all staged rows into the ledger and bring its monthly roll-up up to
    date, which is built first if there is none at ``target``."""
    ledger, stage = stamped_stage(spark, sf_dir, now)
    target = target or scratch_path(spark, "ledger_monthly")
    if not table_exists(spark, target):
        empty = F.lit(None).cast("timestamp_ntz")
        first = ledger_monthly_rollup(ledger).withColumns({"dw_created": empty, "dw_updated": empty})
        publish(_by_month(audit_columns(first, built)), target, partition_by=[FOLDER])
    stage = cut_lineage(stage)
    after = load_upsert(ledger, stage, ["entry_id"], order_by=["stage_row"])
    refresh_rollup(spark, target, after, touched_groups(ledger, stage, "entry_id"), now)
    return read_partitions(spark, target).drop(FOLDER)


# DuckDB SQL for the roll-up after the load.
LEDGER_ROLLUP_MAINTAIN_SQL = f"""
with after as ({LOAD_UPSERT_SQL}),
counted as (select * from ledger_stage where entry_id is null
            union all select * from ledger_stage where entry_id is not null
            qualify row_number() over (partition by entry_id order by stage_row desc) = 1),
touched as (select date_trunc('month', day) as month, site, metric from counted
            union select date_trunc('month', day), site, metric from ledger where entry_id in (select entry_id from counted)),
before as (select distinct date_trunc('month', day) as month, site, metric from ledger),
fresh as (select date_trunc('month', day) as month, site, metric, count(*) as entries, sum(amount) as amount,
                 sum(quantity) as quantity, count(distinct account_id) as accounts from after group by all)
select f.*,
       case when b.month is null then timestamp '2025-02-01' else timestamp '2025-01-01' end as dw_created,
       case when t.month is null then timestamp '2025-01-01' else timestamp '2025-02-01' end as dw_updated
from fresh f
left join before b on f.month is not distinct from b.month and f.site is not distinct from b.site and f.metric is not distinct from b.metric
left join touched t on f.month is not distinct from t.month and f.site is not distinct from t.site and f.metric is not distinct from t.metric"""
