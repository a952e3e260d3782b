"""User sessions from raw events, kept right as late events arrive."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import cut_lineage, read_table, scratch_path
from ..sinks.by_day import change_days, day_names, read_by_day, store_by_day
from ..sinks.files import table_exists

GAP = _dt.timedelta(minutes=30)
SESSION = ["user_id", "session_start"]


def event_runs(events: DataFrame, gap: _dt.timedelta = GAP) -> DataFrame:
    """Events of a user and day that follow each other within ``gap``, summed up.
    A busy user's events are split by day; what remains is a few runs a day."""
    events = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    own = Window.partitionBy("user_id", "day").orderBy("ts")
    starts = F.coalesce(F.col("ts") > F.lag("ts").over(own) + F.lit(gap), F.lit(True))
    numbered = events.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(own))
    return numbered.groupBy("user_id", "day", "run").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"), F.collect_set("event_type").alias("types"), F.sum("value").alias("value_sum")
    ).drop("day", "run")


def joined_sessions(runs: DataFrame, gap: _dt.timedelta = GAP) -> DataFrame:
    """Join a user's runs and sessions that lie within ``gap`` of each other.  With
    ``held`` marking sessions of the table, ``changed`` tells which got something new."""
    before = Window.partitionBy("user_id").orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("user_id").orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.col("session_start") > F.max("session_end").over(before) + F.lit(gap), F.lit(True))
    numbered = runs.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(so_far))
    return numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("types"))).alias("types"),
        F.sum("value_sum").alias("value_sum"),
        F.bool_or(~F.col("held")).alias("changed"),
        F.collect_list(F.when(F.col("held"), F.col("session_start"))).alias("replaced"),
    ).drop("session")


def load_sessions(spark: SparkSession, events: DataFrame, target: str, gap: _dt.timedelta = GAP) -> None:
    """Add a batch of events to the session table, stored by the day on which
    sessions start.  Only days with sessions that the batch changes are written."""
    runs = event_runs(events, gap).withColumn("held", F.lit(False))
    columns = ["user_id", "session_start", "session_end", "events", "types", "value_sum"]
    if not table_exists(spark, target):
        store_by_day(joined_sessions(runs, gap).select(columns), target, "session_start")
        return
    runs = cut_lineage(runs)
    known = read_by_day(spark, target).join(runs.select("user_id").distinct(), "user_id", "left_semi").withColumn("held", F.lit(True))
    changed = cut_lineage(joined_sessions(runs.unionByName(known), gap).where("changed"))
    replaced = changed.select("user_id", F.explode("replaced").alias("session_start"))
    fresh = changed.select(columns)
    change_days(spark, target, day_names(replaced, "session_start"), lambda held: held.join(replaced, SESSION, "left_anti").unionByName(fresh), "session_start")


def event_sessions_load(spark: SparkSession, sf_dir: str, gap: _dt.timedelta = GAP, target: str | None = None) -> DataFrame:
    """Load all events into the session table and return its sessions."""
    target = target or scratch_path(spark, "event_sessions")
    load_sessions(spark, read_table(spark, sf_dir, "events"), target, gap)
    types = F.size("types").cast("bigint").alias("event_types")
    return read_by_day(spark, target).select("user_id", "session_start", "session_end", "events", types, "value_sum")


# DuckDB SQL for the same rows.
EVENT_SESSIONS_LOAD_SQL = """
with marked as (select *, coalesce(ts > lag(ts) over (partition by user_id order by ts) + interval 30 minute, true) as starts
                from events where user_id is not null and ts is not null),
numbered as (select *, sum(starts::int) over (partition by user_id order by ts rows unbounded preceding) as session from marked)
select user_id, min(ts)::timestamp as session_start, max(ts)::timestamp as session_end, count(*) as events,
       count(distinct event_type) as event_types, sum(value) as value_sum
from numbered group by user_id, session"""
