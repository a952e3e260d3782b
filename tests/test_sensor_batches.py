"""Roll-ups by batch: overlapping periods, clock changes, failures and late readings."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from loadwright.plans.sensor_batches import hours_to_load, run_rollups, sensor_rollup_catch_up
from tests.conftest import data_dir
from tests.test_days import files

UTC = dt.timezone.utc
READING = "measurement_id bigint, time timestamp, site string, sensor string, value double"


def at(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def spec(period, strategy, tz="Europe/Berlin", keys=()):
    return Row(job_id=f"sensor_rollup_{period}", dest_table=f"sensor_{period}", strategy=strategy, period=period, tz=tz,
               primary_key=list(keys), created_col="dw_created", updated_col="dw_updated")


SPECS = [spec("hour", "upsert", keys=["site", "sensor", "hour_at"]), spec("day", "replace_partition")]
SPEC = "job_id string, dest_table string, strategy string, period string, tz string, primary_key array<string>, created_col string, updated_col string"


def readings(spark):
    # On 27 October 2024 clocks in Berlin go from 3:00 back to 2:00, at 1:00 UTC.
    times = [at(2024, 10, 26, 21, 59), at(2024, 10, 26, 22), at(2024, 10, 27, 0, 30), at(2024, 10, 27, 1, 30), at(2024, 10, 27, 22, 59), at(2024, 10, 27, 23)]
    return spark.createDataFrame([(i, t, "a", " Air  Temp", float(2**i) if i != 3 else None) for i, t in enumerate(times)], READING)


BATCHES = [
    ("sensor_rollup_day", '{"time":"2024-10-27 00:00:00 +0200"}'),
    ("sensor_rollup_hour", '{"time":"2024-10-27 02:00:00 +0200"}'),
    ("sensor_rollup_hour", '{"time":"2024-10-27 02:00:00 +0100"}'),
    ("sensor_rollup_hour", '{"time":"2024-10-27 05:00:00 +0100"}'),
]


def run(spark, root, transform=None):
    due = spark.createDataFrame(BATCHES, "job_id string, batch string")
    rows = run_rollups(spark, readings(spark), due, spark.createDataFrame(SPECS, SPEC), root, transform)
    found = sorted((r.job_id[14:], r.batch[20:33], r.sensor, r.readings, r.value_sum) for r in rows.collect())
    log = sorted((r.job_id[14:], r.batch[20:33], r.status, r.rows_processed) for r in spark.read.parquet(f"{root}/runs").collect())
    return found, log


def test_a_reading_counts_in_every_period_around_it(spark, tmp_path):
    found, log = run(spark, str(tmp_path))
    assert [(j, s, n, v) for j, _, s, n, v in found] == [("day", "air temp", 4, 22.0), ("hour", "air temp", 1, None), ("hour", "air temp", 1, 4.0)]
    assert sorted(r[2:] for r in log) == [("success", 0), ("success", 1), ("success", 1), ("success", 1)]
    day = spark.read.parquet(str(tmp_path / "sensor_day")).collect()
    assert [(r.day_at, r.readings) for r in day] == [(dt.datetime(2024, 10, 27), 4)]


def test_a_failing_batch_is_recorded_and_the_others_load(spark, tmp_path):
    broken = F.col("batch") == BATCHES[1][1]
    found, log = run(spark, str(tmp_path), lambda rows: rows.withColumn("value_sum", F.when(broken, F.raise_error(F.lit("broken")).cast("double")).otherwise(F.col("value_sum"))))
    assert [(j, n, v) for j, _, _, n, v in found] == [("day", 4, 22.0), ("hour", 1, None)]
    assert sorted(r[2] for r in log) == ["error", "success", "success", "success"]
    assert spark.read.parquet(str(tmp_path / "sensor_hour")).count() == 1


def test_hours_to_load(spark):
    hour = dt.datetime(2024, 5, 1)
    hours = {name: hour + dt.timedelta(hours=i) for i, name in enumerate(["never", "failed", "late", "current", "pending", "no start"])}
    received = at(2024, 5, 2)
    seen = spark.createDataFrame([(h, received) for h in hours.values()] + [(hours["late"], at(2024, 5, 4))], "hour_at timestamp_ntz, received_at timestamp")
    runs = [("failed", "error", at(2024, 5, 3)), ("late", "success", at(2024, 5, 3)), ("current", "success", at(2024, 5, 3)), ("current", "error", at(2024, 5, 1)),
            ("pending", "success", at(2024, 5, 1)), ("pending", "queued", None), ("no start", "success", None)]
    log = [(i, i, received, "sensor_rollup_hour", f'{{"time":"{hours[name]} +0000"}}', status, start) for i, (name, status, start) in enumerate(runs)]
    log += [(90, 90, received, "other", f'{{"time":"{hours["never"]} +0000"}}', "success", received)]
    table = spark.createDataFrame(log, "log_id bigint, run_id bigint, updated_at timestamp, job_id string, batch string, status string, started_at timestamp")
    names = {h: name for name, h in hours.items()}
    found = {names[r.hour_at]: r.reason for r in hours_to_load(seen, table).collect()}
    assert found == {"never": "missing", "failed": "missing", "late": "late", "no start": "late"}


def test_catching_up_leaves_other_days_alone(spark, tmp_path):
    target = str(tmp_path / "hourly")
    first = sensor_rollup_catch_up(spark, data_dir("sf0.001"), target)
    before, hours = files(target), first.select("hour_at").distinct().count()
    sensor_rollup_catch_up(spark, data_dir("sf0.001"), target)
    touched = {f"on_day={r[0]}" for r in first.select(F.to_date("hour_at")).distinct().collect()}
    after = files(target)
    assert all((before[folder] == after[folder]) == (folder not in touched) for folder in before)
    assert spark.read.parquet(f"{target}_runs").count() == 2 * hours
