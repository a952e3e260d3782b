"""Sensor roll-ups by batch: the worker pass that runs every due batch, and the
repair of hours that were never loaded or that late readings left behind."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..config import cut_lineage, read_table, scratch_path
from ..functions import floor_time, normalize_value
from ..functions.times import floor_instant, format_wall_clock, ntz_micros, utc_to_zone, utc_wall_clock, wall_clock_to_utc
from ..operators.batches import batch_map, dispatch_due_batches, parse_time_value
from ..operators.history import PENDING, current_runs
from ..operators.loads import apply_strategy, audit_columns
from ..operators.rollups import value_stats
from ..schema import SchemaError
from ..sinks.by_day import change_days, day_names, store_by_day
from ..sinks.files import append, publish, table_exists
from ..sinks.runs import RUN_SCHEMA, finished_runs

ROLLUP_JOBS = [f"sensor_rollup_{period}" for period in ("hour", "day", "month", "quarter", "year")]
QUARTER_HOUR = 900_000_000  # microseconds; all zones' clocks differ from UTC by whole quarter hours
STATS = ["readings", "value_sum", "value_min", "value_max"]


def _combined() -> list[Column]:
    return [F.sum("readings").alias("readings"), F.sum("value_sum").alias("value_sum"), F.min("value_min").alias("value_min"), F.max("value_max").alias("value_max")]


def period_start(utc: Column, period: str, zone: str) -> Column:
    """When the period around a UTC time began in a zone, in UTC.  The repeated
    autumn hour is two periods, so an hour's start is reached by going back."""
    wall = utc_to_zone(utc, zone)
    start = floor_time(wall, period)
    if period == "hour":
        return F.timestamp_add("MICROSECOND", ntz_micros(start) - ntz_micros(wall), utc)
    return wall_clock_to_utc(start, zone)


def rollup_batches(measurements: DataFrame, batches: DataFrame, jobs: list[Row]) -> DataFrame:
    """Roll readings up by (job, batch, site, sensor).

    ``batches`` has ``job_id``, ``batch`` and ``start`` (UTC); ``jobs`` their periods
    and zones.  Periods of several jobs overlap, so a reading counts once for
    each.  Readings are first summed by quarter hour: those sums, not the
    readings, are then matched with the periods, by equality of their starts.
    """
    micros = F.unix_micros("time")
    quarter = utc_wall_clock(F.timestamp_micros(micros - F.pmod(micros, F.lit(QUARTER_HOUR))))
    parts = measurements.groupBy("site", normalize_value("sensor").alias("sensor"), quarter.alias("quarter")).agg(F.count("*").alias("readings"), *value_stats())
    if not jobs:
        jobs = [Row(job_id=None, period="hour", tz="UTC")]  # matches no batch
    periods = [F.struct(F.lit(j.job_id).cast("string").alias("job_id"), period_start(F.col("quarter"), j.period, j.tz).alias("start")) for j in jobs]
    placed = parts.withColumn("in", F.explode(F.array(*periods))).select("site", "sensor", "in.*", *STATS)
    return placed.join(batches, ["job_id", "start"]).groupBy("job_id", "batch", "site", "sensor", "period_start").agg(*_combined())


def _load(spark: SparkSession, job: Row, rows: DataFrame, starts: list[_dt.datetime], root: str) -> None:
    """Load the batches that begin at ``starts`` into the job's table by its strategy."""
    target, column = f"{root}/{job.dest_table}", f"{job.period}_at"
    stage = rows.withColumnRenamed("period_start", column).select("site", "sensor", column, *STATS)
    empty = F.lit(None).cast("timestamp_ntz")
    stage = audit_columns(stage.withColumns({job.created_col: empty, job.updated_col: empty}), None, job.created_col, job.updated_col)
    held = spark.read.parquet(target) if table_exists(spark, target) else stage.where("false")
    if job.strategy == "replace_partition":
        after = held.where(~F.col(column).isin(starts)).unionByName(stage)
    elif job.strategy == "replace_table":  # each batch replaces the one before
        after = stage.where(F.col(column) == max(starts))
    else:
        after = apply_strategy(job.strategy, held, stage, {}, list(job.primary_key), None, job.created_col, job.updated_col)
    publish(after, target)


def run_rollups(
    spark: SparkSession, measurements: DataFrame, due: DataFrame, specs: DataFrame, root: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Run every due batch and return the rows of all that succeeded.

    A job's batches are loaded together.  If that fails they are loaded one by
    one, so that only broken ones are recorded as errors.  ``transform`` is user
    code that sees the rows before they are loaded.  The log is ``<root>/runs``.
    A job without a period has nothing to roll up.
    """
    jobs = specs.where(F.col("job_id").isin(ROLLUP_JOBS) & F.col("period").isNotNull()).collect()
    time_text = F.try_element_at(batch_map(F.col("batch")), F.lit("time"))
    batches = due.where(F.col("job_id").isin([job.job_id for job in jobs])).select("job_id", "batch", time_text.alias("text"))
    wall = F.substring("text", 1, 19).cast("timestamp_ntz")
    batches = cut_lineage(batches.select("job_id", "batch", wall.alias("period_start"), parse_time_value(F.col("text"))[0].alias("start")))
    rows = cut_lineage(rollup_batches(measurements, batches, jobs))
    transform = transform or (lambda df: df)
    runs = []

    def attempt(job: Row, own: list[Row]) -> None:
        start, names = _dt.datetime.now(_dt.timezone.utc), [b.batch for b in own]
        chosen = rows.where(F.col("job_id") == job.job_id)
        if len(own) == 1:
            chosen = chosen.where(F.col("batch") == names[0])
        chosen = chosen.transform(transform)
        try:
            _load(spark, job, chosen, [b.period_start for b in own], root)
            counts = {r.batch: r["count"] for r in chosen.groupBy("batch").count().collect()}
            end = _dt.datetime.now(_dt.timezone.utc)
            runs.extend((job.job_id, name, "success", start, end, counts.get(name, 0), None) for name in names)
        except Exception as error:
            if len(own) > 1 and not isinstance(error, SchemaError):
                for batch in own:
                    attempt(job, [batch])
                return
            end, message = _dt.datetime.now(_dt.timezone.utc), f"{type(error).__name__}: {error}"[:2000]
            runs.extend((job.job_id, name, "error", start, end, None, message) for name in names)

    for job in jobs:
        own = batches.where(F.col("job_id") == job.job_id).orderBy("start").collect()  # at most one for each period
        if own:
            attempt(job, own)
    log = spark.createDataFrame(runs, RUN_SCHEMA)
    append(finished_runs(log.coalesce(1)), f"{root}/runs")
    return rows.join(log.where("status = 'success'").select("job_id", "batch"), ["job_id", "batch"], "left_semi").transform(transform)


def due_rollups_run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Worker pass: load every requested and due sensor roll-up batch."""
    specs = read_table(spark, sf_dir, "job_specs")
    due = dispatch_due_batches(read_table(spark, sf_dir, "batch_requests"), specs, read_table(spark, sf_dir, "run_log"))
    rows = run_rollups(spark, read_table(spark, sf_dir, "measurements"), due, specs, root or scratch_path(spark, "sensor_rollups"))
    return rows.select("job_id", "batch", "site", "sensor", "period_start", *STATS)


def hours_to_load(readings: DataFrame, run_log: DataFrame) -> DataFrame:
    """Hours whose roll-up is ``missing`` (no run succeeded) or ``late`` (a reading
    arrived after the last successful run began).  ``readings`` has ``hour_at`` and
    the latest ``received_at``; hours with a pending run are left out."""
    runs = current_runs(run_log.where("job_id = 'sensor_rollup_hour'"), ("batch", "status", "started_at"))
    succeeded = F.col("status") == "success"
    state = runs.groupBy("batch").agg(
        F.bool_or(succeeded).alias("loaded"), F.bool_or(F.col("status").isin(*PENDING)).alias("pending"), F.max(F.when(succeeded, F.col("started_at"))).alias("last_start")
    )
    batch = F.concat(F.lit('{"time":"'), format_wall_clock("hour_at"), F.lit(' +0000"}'))
    hours = readings.groupBy("hour_at").agg(F.max("received_at").alias("received_at")).withColumn("batch", batch).join(state, "batch", "left")
    late = F.col("last_start").isNull() | (F.col("received_at") > F.col("last_start"))
    reason = F.when(~F.coalesce("loaded", F.lit(False)), "missing").when(late, "late")
    return hours.where(~F.coalesce("pending", F.lit(False))).select("hour_at", "batch", reason.alias("reason")).where("reason is not null")


def sensor_rollup_catch_up(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Roll up again the hours that were never loaded or miss late readings, and
    put them in place of what the hourly table holds for them."""
    start = _dt.datetime.now(_dt.timezone.utc)
    readings = read_table(spark, sf_dir, "measurements")
    hourly = readings.groupBy(floor_instant("time", "hour").alias("hour_at"), "site", normalize_value("sensor").alias("sensor")).agg(
        F.count("*").alias("readings"), *value_stats(), F.max("received_at").alias("received_at")
    )
    hourly = cut_lineage(hourly)
    hours = cut_lineage(hours_to_load(hourly, read_table(spark, sf_dir, "run_log")))
    target = target or scratch_path(spark, "sensor_hourly")
    columns = ["hour_at", "site", "sensor", *STATS]
    if not table_exists(spark, target):
        store_by_day(hourly.join(hours, "hour_at", "left_anti").select(columns), target, "hour_at")
    fresh = hourly.join(hours, "hour_at")
    change_days(spark, target, day_names(hours, "hour_at"), lambda held: held.join(hours, "hour_at", "left_anti").unionByName(fresh.select(held.columns)), "hour_at")
    runs = fresh.groupBy("batch").agg(F.count("*").alias("rows_processed")).withColumns(
        {"job_id": F.lit("sensor_rollup_hour"), "status": F.lit("success"), "started_at": F.lit(start), "ended_at": F.current_timestamp(), "message": F.lit(None).cast("string")}
    )
    append(finished_runs(runs), f"{target}_runs")
    return fresh.select("hour_at", "site", "sensor", "reason", *STATS)


# DuckDB SQL for the repaired hours.
SENSOR_ROLLUP_CATCH_UP_SQL = r"""
with state as (select batch, status, started_at from run_log where job_id = 'sensor_rollup_hour'
               qualify row_number() over (partition by run_id order by updated_at desc, log_id desc) = 1),
runs as (select batch, bool_or(status = 'success') as loaded, bool_or(status in ('queued', 'running')) as pending,
                max(started_at) filter (where status = 'success') as last_start from state group by batch),
readings as (select date_trunc('hour', time at time zone 'UTC') as hour_at, * from measurements),
hours as (select hour_at, max(received_at) as received_at, '{"time":"' || strftime(hour_at, '%Y-%m-%d %H:%M:%S') || ' +0000"}' as batch
          from readings group by hour_at),
chosen as (select hour_at, case when not coalesce(loaded, false) then 'missing'
                                when last_start is null or received_at > last_start then 'late' end as reason
           from hours left join runs using (batch) where not coalesce(pending, false))
select hour_at, site, trim(regexp_replace(lower(sensor), '\s+', ' ', 'g')) as sensor, reason, count(*) as readings,
       sum(value) as value_sum, min(value) as value_min, max(value) as value_max
from readings join chosen using (hour_at) where reason is not null group by all"""
