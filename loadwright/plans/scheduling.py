"""How busy the workers are, and which roll-ups must run again because hours they
cover were loaded later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import read_table, scratch_path
from ..functions import floor_time
from ..functions.times import ntz_micros, utc_to_zone, utc_wall_clock
from ..operators.batches import time_batch_text
from ..operators.history import current_runs
from ..sinks.files import publish
from .sensor_batches import ROLLUP_JOBS, period_start

HOUR = "interval 1 hour"


def worker_load(run_log: DataFrame) -> DataFrame:
    """For each UTC hour and phase of a run (``waiting`` to start, ``running``): how many
    runs were in it, their seconds within the hour, and the most at one moment."""
    runs = current_runs(run_log, ("queued_at", "started_at", "ended_at"))

    def phase(name: str, start: str, end: str):
        return F.struct(F.lit(name).alias("phase"), utc_wall_clock(start).alias("start"), utc_wall_clock(end).alias("end"))

    phases = runs.select(F.explode(F.array(phase("waiting", "queued_at", "started_at"), phase("running", "started_at", "ended_at"))).alias("p")).select("p.*")
    phases = phases.where("start < end")
    last = floor_time(F.col("end") - F.expr("interval 1 microsecond"), "hour")
    hours = phases.withColumn("hour_at", F.explode(F.sequence(floor_time("start", "hour"), last, F.expr(HOUR))))
    hours = hours.select("hour_at", "phase", F.greatest("start", "hour_at").alias("start"), F.least("end", F.col("hour_at") + F.expr(HOUR)).alias("end"))
    totals = hours.groupBy("hour_at", "phase").agg(F.count("*").alias("runs"), (F.sum(ntz_micros("end") - ntz_micros("start")) / 1e6).alias("secs"))
    # At each moment the runs that start then count, and those that end don't.
    moments = hours.select("hour_at", "phase", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("m"))
    changes = moments.groupBy("hour_at", "phase", "m.at").agg(F.sum("m.change").alias("change"))
    at_once = F.sum("change").over(Window.partitionBy("hour_at", "phase").orderBy("at"))
    peaks = changes.withColumn("at_once", at_once).groupBy("hour_at", "phase").agg(F.max("at_once").alias("peak"))
    return totals.join(peaks, ["hour_at", "phase"])


def worker_load_hourly(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Write the hourly load of the workers."""
    target = target or scratch_path(spark, "worker_load")
    publish(worker_load(read_table(spark, sf_dir, "run_log")), target)
    return spark.read.parquet(target)


def stale_batches(job_specs: DataFrame, run_log: DataFrame) -> DataFrame:
    """Batches of the longer sensor roll-ups that need an hour which was loaded after
    their own last successful run began (``stale``), or have no such run (``missing``).

    An hour is matched with periods by the periods' starts: that around its first
    moment and, where a zone's clock is off by part of an hour, around its last.
    """
    jobs = job_specs.where(F.col("job_id").isin(ROLLUP_JOBS[1:]) & F.col("period").isNotNull()).select("job_id", "period", "tz").collect()
    runs = current_runs(run_log.where(F.col("job_id").isin(ROLLUP_JOBS)), ("job_id", "batch", "status", "started_at", "updated_at")).where("status = 'success'")
    done = runs.groupBy("job_id", "batch").agg(F.max("started_at").alias("last_start"), F.max("updated_at").alias("loaded_at"))
    pattern = r'\A\{"time":"(\d{4}-\d{2}-\d{2} \d{2}:00:00) \+0000"\}\z'
    hour = F.regexp_extract("batch", pattern, 1).try_cast("timestamp_ntz")
    hours = done.where(F.col("job_id") == ROLLUP_JOBS[0]).select(hour.alias("hour_at"), "loaded_at").where("hour_at is not null")
    end = F.col("hour_at") + F.expr(HOUR) - F.expr("interval 1 microsecond")

    def needed(job):
        def named(utc):
            start = period_start(utc, job.period, job.tz)
            return F.struct(F.lit(job.job_id).alias("job_id"), start.alias("start"), utc_to_zone(start, job.tz).alias("period_start"))

        return F.array(named(F.col("hour_at")), named(end))

    if not jobs:
        return run_log.sparkSession.createDataFrame([], "job_id string, batch string, period_start timestamp_ntz, reason string, hours bigint, late_hours bigint")
    placed = hours.select("loaded_at", F.explode(F.array_distinct(F.concat(*[needed(j) for j in jobs]))).alias("p")).select("loaded_at", "p.*")
    placed = placed.withColumn("batch", time_batch_text(F.col("period_start"), F.col("start")))
    own = done.select("job_id", "batch", "last_start", F.lit(True).alias("ran"))
    late = F.col("last_start").isNull() | (F.col("loaded_at") > F.col("last_start"))
    found = placed.join(own, ["job_id", "batch"], "left").groupBy("job_id", "batch", "period_start").agg(
        F.when(F.bool_or("ran"), "stale").otherwise("missing").alias("reason"), F.count("*").alias("hours"), F.count_if(late).alias("late_hours")
    )
    return found.where("late_hours > 0")


def stale_rollup_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The day, month, quarter and year roll-ups to load again."""
    return stale_batches(read_table(spark, sf_dir, "job_specs"), read_table(spark, sf_dir, "run_log"))


# DuckDB SQL for the workers' load.
WORKER_LOAD_HOURLY_SQL = """
with runs as (select queued_at at time zone 'UTC' as q, started_at at time zone 'UTC' as s, ended_at at time zone 'UTC' as e from run_log
              qualify row_number() over (partition by run_id order by updated_at desc, log_id desc) = 1),
phases as (select 'waiting' as phase, q as a, s as b from runs where q < s union all select 'running', s, e from runs where s < e),
cut as (select phase, hour_at, greatest(a, hour_at) as a, least(b, hour_at + interval 1 hour) as b
        from (select *, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b - interval 1 microsecond), interval 1 hour)) as hour_at from phases))
select hour_at, phase, count(*) as runs, sum(epoch_us(b) - epoch_us(a)) / 1e6 as secs,
       (select max(n) from (select (select count(*) from cut y where y.phase = c.phase and y.hour_at = c.hour_at and y.a <= x.a and y.b > x.a) as n
                            from cut x where x.phase = c.phase and x.hour_at = c.hour_at)) as peak
from cut c group by hour_at, phase"""
