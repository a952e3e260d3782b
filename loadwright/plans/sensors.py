"""Sensor readings and time-series jobs: roll-ups, quality reports, point
export and loading of time-series query results."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import read_table, scratch_path
from ..functions import date_tag, epoch_nanos, floor_instant, normalize_key, normalize_value
from ..functions.times import ntz_literal
from ..operators import points as P
from ..operators import quality as Q
from ..operators import rollups as R
from ..operators.line_protocol import in_slices, point_line, slice_texts
from ..operators.loads import audit_columns, load_replace_partition, load_upsert
from ..sinks.by_day import read_by_day
from ..sinks.files import append as append_table
from ..sinks.files import publish, table_exists
from ..sinks.points import write_points
from ..sinks.runs import recorded_run

YEAR_START = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)
YEAR_END = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "measurements")


def normalize_key_query(spark, sf_dir):
    """Snake-case keys of every distinct sensor name and JSON key of extra."""
    m = measurements(spark, sf_dir)
    keys = m.select(F.explode(F.map_keys(F.from_json("extra", "map<string,string>"))).alias("raw"))
    raw = m.select(F.col("sensor").alias("raw")).unionByName(keys).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", normalize_key("raw").alias("key"))


def normalize_value_query(spark, sf_dir):
    m = measurements(spark, sf_dir)
    raw = m.select(F.col("sensor").alias("raw")).unionByName(m.select(F.col("unit").alias("raw")))
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", normalize_value("raw").alias("value"))


def date_tags(spark, sf_dir):
    m = measurements(spark, sf_dir)
    return m.select("measurement_id", "time", date_tag("time", "%F").alias("tag_f"), date_tag("time", "%D").alias("tag_d"))


def epoch_nanos_query(spark, sf_dir):
    m = measurements(spark, sf_dir)
    return m.select("measurement_id", epoch_nanos("time").alias("time_ns"), epoch_nanos("received_at").alias("received_ns"))


def floor_times(spark, sf_dir):
    m = measurements(spark, sf_dir)
    return m.select("measurement_id", *[floor_instant("time", u).alias(u) for u in ("year", "quarter", "month", "day", "hour")])


def time_bucket_agg(spark, sf_dir, start=YEAR_START, end=YEAR_END, bucket_secs=3600):
    return R.time_bucket_agg(measurements(spark, sf_dir), start, end, bucket_secs)


def tag_agg(spark, sf_dir, start=YEAR_START, end=YEAR_END):
    return R.tag_agg(measurements(spark, sf_dir), start, end)


def _stamp(df: DataFrame, now) -> DataFrame:
    return audit_columns(df.withColumns({"dw_created": F.lit(None).cast("timestamp_ntz"),
                                         "dw_updated": F.lit(None).cast("timestamp_ntz")}), now)


def sensor_daily_rollup(spark, sf_dir, now=None) -> DataFrame:
    return _stamp(R.sensor_daily_rollup(measurements(spark, sf_dir), "Europe/Berlin"), now)


def run_sensor_daily_refresh(spark: SparkSession, sf_dir: str, target: str, days: list[str] | None = None, now=None) -> None:
    """Load day batches by replacing their day_at partitions of the roll-up
    table; other days are never read or rewritten."""
    from ..sinks.partitions import replace_partitions

    from ..functions.times import format_wall_clock

    stage = sensor_daily_rollup(spark, sf_dir, now).withColumn("day_key", F.substring(format_wall_clock("day_at"), 1, 10))
    if days is not None:
        stage = stage.where(F.col("day_key").isin(days))
    names = [r.day_key for r in stage.select("day_key").distinct().collect()] if days is None else days
    replace_partitions(stage, target, "day_key", names)


def sensor_daily_rollup_refresh(spark, sf_dir, now=None, target: str | None = None):
    """Build the Berlin-day roll-up and load every day batch into an empty
    target by partition replacement; returns the table."""
    target = target or scratch_path(spark, "sensor_daily")
    run_sensor_daily_refresh(spark, sf_dir, target, None, now)
    return spark.read.parquet(target).drop("day_key")


def hourly_sensor_rollup_upsert(spark, sf_dir, now=None, target: str | None = None):
    """Hourly roll-up upserted on (site, sensor, hour_at) into the table at
    ``target``, which is new if it is not there yet."""
    stage = _stamp(R.hourly_rollup(measurements(spark, sf_dir)), now)
    target = target or scratch_path(spark, "sensor_hourly")
    held = spark.read.parquet(target) if table_exists(spark, target) else spark.createDataFrame([], stage.schema)
    publish(load_upsert(held, stage, ["site", "sensor", "hour_at"]), target)
    return spark.read.parquet(target)


def measurement_dedupe(spark, sf_dir):
    return Q.dedupe_measurements(measurements(spark, sf_dir))


def late_arrivals_daily(spark, sf_dir):
    return Q.late_arrivals_daily(measurements(spark, sf_dir), lag_secs=300)


def measurement_spike_flags(spark, sf_dir, quarantine: str | None = None):
    """Flag spikes; the flagged rows are also appended to a quarantine table
    when a path is given (the load itself is not blocked)."""
    flags = Q.spike_flags(measurements(spark, sf_dir))
    if quarantine:
        append_table(flags, quarantine)
    return flags


def approx_value_quantiles(spark, sf_dir):
    return Q.value_quantiles(measurements(spark, sf_dir))


def points_export(spark, sf_dir) -> DataFrame:
    pts = P.measurements_to_points(measurements(spark, sf_dir))
    return P.latest_points(pts)


def measurements_points_export(spark, sf_dir, target: str | None = None):
    """Every reading as a point of series sensor_readings, written to the
    point table (a rewritten point overwrites the earlier one); returns the
    point table in long form."""
    target = target or scratch_path(spark, "points")
    pts = P.measurements_to_points(measurements(spark, sf_dir))
    write_points(pts, target)
    return P.points_long(read_by_day(spark, target))


def points_line_protocol(spark, sf_dir, target: str | None = None):
    """Every exported point as line-protocol text, with the number of the request
    that carries it.  Writes ``<target>/lines``, ``<target>/requests`` (the text of
    each request) and a run with the number of readings."""
    target = target or scratch_path(spark, "line_protocol")
    readings = Observation("readings")
    with recorded_run(spark, f"{target}/runs", "points_export") as run:
        points = P.latest_points(P.measurements_to_points(measurements(spark, sf_dir).observe(readings, F.count(F.lit(1)).alias("rows"))))
        lines = points.select("tags", "time_ns", point_line(F.col("series"), F.col("entries"), F.col("time_ns")).alias("line"))
        publish(in_slices(lines), f"{target}/lines")
        written = spark.read.parquet(f"{target}/lines")
        publish(slice_texts(written), f"{target}/requests")
        run.rows_processed = int(readings.get["rows"])
    return written


def series_flatten(spark, sf_dir):
    r = read_table(spark, sf_dir, "series_results")
    return P.series_flatten(r).select("result_id", "row_no", "name", "value")


def series_results_load(spark, sf_dir, target: str | None = None):
    """Flatten raw query results and append them to a relational table; a
    length mismatch fails the job before anything is appended."""
    r = read_table(spark, sf_dir, "series_results")
    rows = P.series_flatten(r).select("result_id", "query_id", "series", "row_no", "name", "value")
    target = target or scratch_path(spark, "series_rows")
    append_table(rows, target)
    return spark.read.parquet(target)


def series_to_points(spark, sf_dir):
    return P.series_to_points(read_table(spark, sf_dir, "series_results"))


# Event roll-up refresh: the day being refreshed, the cut-off of the old
# partial load and the stamp of the old rows.
REFRESH_DAY = _dt.datetime(2024, 1, 15)
PARTIAL_CUTOFF = _dt.datetime(2024, 1, 15, 12, 0, 0)
OLD_STAMP = _dt.datetime(2023, 12, 31)


def events_daily_rollup_refresh(spark, sf_dir, now=None, day=REFRESH_DAY):
    """Recompute one day of the daily event roll-up and replace its
    partition; other days keep their rows and stamps."""
    ev = read_table(spark, sf_dir, "events")
    cutoff = ntz_literal(PARTIAL_CUTOFF)
    day_lit = ntz_literal(day)
    next_day = F.timestamp_add("DAY", F.lit(1), day_lit)
    partial = ev.where(~((F.col("ts") >= day_lit) & (F.col("ts") < next_day)) | (F.col("ts") < cutoff))
    target = audit_columns(_stamp(R.events_daily_rollup(partial), None), OLD_STAMP)
    fresh = ev.where((F.col("ts") >= day_lit) & (F.col("ts") < next_day))
    stage = _stamp(R.events_daily_rollup(fresh), now)
    return load_replace_partition(target, stage, {"day": day})


# DuckDB SQL stating the expected rows of the sensor reports, with the default load time.
_NOW = "timestamp '2025-01-01 00:00:00'"
_SENSOR = r"trim(regexp_replace(lower(sensor), '\s+', ' ', 'g'))"

TAG_AGG_SQL = """
select timestamptz '2024-01-01 00:00:00+00' as time, site, unit, count(*) as readings, sum(value) as value_sum,
       avg(value) as value_mean, sum(n) as n_sum
from measurements
where time >= timestamptz '2024-01-01 00:00:00+00' and time < timestamptz '2025-01-01 00:00:00+00'
group by site, unit"""

TIME_BUCKET_AGG_SQL = """
with grid as (
  select s.site, g.b from (select distinct site from measurements) s,
       (select unnest(generate_series(0, 8783)) as b) g),
agg as (
  select site, (epoch_us(time) - epoch_us(timestamptz '2024-01-01 00:00:00+00')) // 3600000000 as b,
         sum(value) as value_sum, count(n) as n_count, max(value) as value_max
  from measurements
  where time >= timestamptz '2024-01-01 00:00:00+00' and time < timestamptz '2025-01-01 00:00:00+00'
  group by all)
select grid.site, timestamptz '2024-01-01 00:00:00+00' + grid.b * interval 1 hour as time,
       agg.value_sum, coalesce(agg.n_count, 0) as n_count, agg.value_max
from grid left join agg on grid.site = agg.site and grid.b = agg.b"""

LATE_ARRIVALS_DAILY_SQL = """
with m as (select site, epoch_us(time) as t, epoch_us(received_at) as r,
                  (epoch_us(time) // 3600000000) * 3600000000 + 3900000000 as load_at from measurements)
select cast(to_timestamp((t // 86400000000) * 86400) at time zone 'UTC' as date) as day, site,
       count(*) as readings, count(*) filter (where r > load_at) as late,
       max(case when r > load_at then (r - load_at) / 1000000.0 end) as max_late_secs
from m group by all"""

HOURLY_SENSOR_ROLLUP_UPSERT_SQL = f"""
select site, {_SENSOR} as sensor, date_trunc('hour', time at time zone 'UTC') as hour_at, count(*) as readings,
       sum(value) as value_sum, min(value) as value_min, max(value) as value_max,
       {_NOW} as dw_created, {_NOW} as dw_updated
from measurements group by all"""

SENSOR_DAILY_ROLLUP_REFRESH_SQL = f"""
select date_trunc('day', time at time zone 'Europe/Berlin') as day_at, site, {_SENSOR} as sensor,
       count(*) as readings, count(value) as valued, sum(value) as value_sum, min(value) as value_min,
       max(value) as value_max, sum(n) as n_sum, {_NOW} as dw_created, {_NOW} as dw_updated
from measurements group by all"""

EVENTS_DAILY_ROLLUP_REFRESH_SQL = f"""
select date_trunc('day', ts) as day, event_type, count(*) as events, sum(value) as value_sum,
       timestamp '2023-12-31 00:00:00' as dw_created, timestamp '2023-12-31 00:00:00' as dw_updated
from events where ts < timestamp '2024-01-15' or ts >= timestamp '2024-01-16' group by all
union all
select date_trunc('day', ts), event_type, count(*), sum(value), {_NOW}, {_NOW}
from events where ts >= timestamp '2024-01-15' and ts < timestamp '2024-01-16' group by all"""

MEASUREMENT_DEDUPE_SQL = """
with r as (
  select *, count(*) over (partition by measurement_id) as copies,
         row_number() over (partition by measurement_id order by received_at desc, value desc nulls last,
                            n desc nulls last, epoch_us(time) desc, site desc, sensor desc, unit desc nulls last,
                            extra desc nulls last) as rn
  from measurements)
select measurement_id, time, received_at, site, sensor, unit, n, value, extra, copies from r where rn = 1"""
