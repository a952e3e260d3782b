"""Many staged loads applied in order, computed in one pass.

Applying N loads one after another rewrites the table N times.  Upsert and
partition replacement compose, so the table after the last load can be
computed directly: per key, the counted row of the last load that has it;
per row, whether a later load's batch covers it.  Every step is a join or a
partial aggregate on the key; no load or key is gathered in one task.

Loads are ordered by ``(loaded_at, load_id)``; within a load, rows sharing a
non-null key count once (largest ``stage_row``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import resolve_now
from ..functions.times import ntz_literal
from .stats import null_safe_join

LOAD_ORDER = ("loaded_at", "load_id")


def upsert_replay(
    target: DataFrame,
    stage: DataFrame,
    key: str = "entry_id",
    created_col: str = "dw_created",
    updated_col: str = "dw_updated",
    row_order: str = "stage_row",
) -> DataFrame:
    """The target after upserting every load in order, with audit stamps from
    each load's ``loaded_at``.  Null-key rows are inserted once per staged row."""
    cols = target.columns
    value_cols = [c for c in cols if c not in (key, created_col, updated_col)]
    keyed = stage.where(F.col(key).isNotNull())
    last = F.max_by(F.struct(*value_cols), F.struct(*LOAD_ORDER, row_order))
    per_key = keyed.groupBy(key).agg(
        last.alias("_s"),
        F.min("loaded_at").alias("_first_at"),
        F.max("loaded_at").alias("_last_at"),
    )
    t = target.withColumn("_t_hit", F.lit(True))
    j = t.join(per_key, key, "full_outer")
    hit = F.col("_s").isNotNull()
    thit = F.coalesce(F.col("_t_hit"), F.lit(False))
    out = []
    for c in cols:
        if c == key:
            out.append(F.col(key))
        elif c == created_col:
            out.append(F.when(thit, F.col(c)).otherwise(F.col("_first_at")).alias(c))
        elif c == updated_col:
            out.append(F.when(hit, F.col("_last_at")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(hit, F.col(f"_s.{c}")).otherwise(F.col(c)).alias(c))
    null_rows = stage.where(F.col(key).isNull()).select(
        *[
            (F.col("loaded_at") if c in (created_col, updated_col) else F.col(c)).cast(target.schema[c].dataType).alias(c)
            for c in cols
        ]
    )
    return j.select(*out).unionByName(null_rows)


def _batches(stage: DataFrame) -> DataFrame:
    return stage.select("load_id", "loaded_at", "batch_day", "batch_site").distinct()


def partition_replay(
    target: DataFrame,
    stage: DataFrame,
    created_col: str = "dw_created",
    updated_col: str = "dw_updated",
) -> DataFrame:
    """The target after each load replaced its batch partition in order.

    A load's batch is ``day = batch_day`` and, when ``batch_site`` is set,
    ``site = batch_site``.  A row (of the target or of a load) survives iff no
    later load's batch covers its day and site.  The latest load per batch
    key is one small aggregate; rows meet it by an equi-join on day (and
    site), never by a cross product.
    """
    cols = target.columns
    b = _batches(stage)
    order = F.struct(*LOAD_ORDER)
    by_site = (
        b.where(F.col("batch_site").isNotNull())
        .groupBy(F.col("batch_day").alias("day"), F.col("batch_site").alias("site"))
        .agg(F.max(order).alias("_site_last"))
    )
    by_day = b.where(F.col("batch_site").isNull()).groupBy(F.col("batch_day").alias("day")).agg(
        F.max(order).alias("_day_last")
    )
    old = target.select(*cols, F.lit(None).cast("struct<loaded_at:timestamp_ntz,load_id:bigint>").alias("_order"))
    new = stage.select(
        *[
            (F.col("loaded_at") if c in (created_col, updated_col) else F.col(c)).cast(target.schema[c].dataType).alias(c)
            for c in cols
        ],
        F.struct(F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"), F.col("load_id").cast("bigint").alias("load_id")).alias("_order"),
    )
    rows = old.unionByName(new)
    j = rows.join(by_site, ["day", "site"], "left").join(by_day, ["day"], "left")

    def survives(last):
        return F.col(last).isNull() | (F.col("_order").isNotNull() & (F.col(last) <= F.col("_order")))

    return j.where(survives("_site_last") & survives("_day_last")).select(*cols)


def backfill_days(target: DataFrame, stage: DataFrame, now: _dt.datetime | None = None,
                  created_col: str = "dw_created", updated_col: str = "dw_updated") -> DataFrame:
    """Replace, in one pass, every day named by any load with all staged
    rows stamped with one load time.  Rerunning with the same stage gives
    the same table."""
    ts = ntz_literal(resolve_now(now))
    days = stage.select(F.col("batch_day").alias("day")).distinct()
    kept = target.join(days, "day", "left_anti")
    added = stage.select(
        *[(ts.alias(c) if c in (created_col, updated_col) else F.col(c)) for c in target.columns]
    )
    return kept.select(*target.columns).unionByName(added)


def change_summary(target: DataFrame, stage: DataFrame, key: str = "entry_id") -> DataFrame:
    """Per load applied in order by upsert: rows processed, keys updated
    (present just before the load), keys inserted, and null-key rows."""
    counts = stage.groupBy("load_id").agg(
        F.first("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows_processed"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    )
    pairs = stage.where(F.col(key).isNotNull()).select(key, "load_id", "loaded_at").distinct()
    first = pairs.groupBy(key).agg(F.min(F.struct(*LOAD_ORDER)).alias("_first"))
    existing = target.select(key).distinct().withColumn("_in_target", F.lit(True))
    flags = pairs.join(first, key).join(existing, key, "left").select(
        "load_id",
        (F.col("_in_target").isNotNull() | (F.struct(*LOAD_ORDER) != F.col("_first"))).alias("_present"),
    )
    per_load = flags.groupBy("load_id").agg(
        F.count_if("_present").alias("updated"), F.count_if(~F.col("_present")).alias("inserted")
    )
    return counts.join(per_load, "load_id", "left").select(
        "load_id", "loaded_at", "rows_processed",
        F.coalesce("updated", F.lit(0)).alias("updated"),
        F.coalesce("inserted", F.lit(0)).alias("inserted"),
        "null_keys",
    )


def rows_processed_per_load(stage: DataFrame) -> DataFrame:
    """Input rows of each load, whatever their keys."""
    return stage.groupBy("load_id").agg(
        F.first("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows_processed")
    )


__all__: Sequence[str] = (
    "upsert_replay", "partition_replay", "backfill_days", "change_summary",
    "rows_processed_per_load", "null_safe_join",
)
