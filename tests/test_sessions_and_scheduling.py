"""Sessions whatever the batches, the workers' load, and roll-ups that went stale."""

import datetime as dt
import random
from loadwright.plans.scheduling import stale_batches, worker_load

EVENT = "user_id bigint, ts timestamp_ntz, event_type string, value double"
DAY = dt.datetime(2024, 3, 1)


def minutes(n):
    return DAY + dt.timedelta(minutes=n)


RUN = "log_id bigint, run_id bigint, updated_at timestamp, job_id string, batch string, status string, queued_at timestamp, started_at timestamp, ended_at timestamp"


def utc(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def test_worker_load(spark):
    # The second run starts as the first one ends; the third never ended.
    times = [(None, utc(1, 5), utc(1, 6, 30)), (utc(1, 6), utc(1, 6, 30), utc(1, 7)), (utc(1, 6, 15), utc(1, 6, 45), None), (utc(1, 8), utc(1, 8), utc(1, 7))]
    log = spark.createDataFrame([(i, i, utc(2), "job", "{}", "success", *t) for i, t in enumerate(times)], RUN)
    found = sorted((r.phase, r.hour_at.hour, r.runs, r.secs, r.peak) for r in worker_load(log).collect())
    assert found == [("running", 5, 1, 3600.0, 1), ("running", 6, 2, 3600.0, 1), ("waiting", 6, 2, 3600.0, 2)]


def test_stale_batches(spark):
    specs = spark.createDataFrame([("sensor_rollup_day", "day", "Asia/Kolkata"), ("sensor_rollup_month", "month", "UTC"), ("sensor_rollup_year", None, "UTC")], "job_id string, period string, tz string")
    hour, day, month = "sensor_rollup_hour", "sensor_rollup_day", "sensor_rollup_month"
    runs = [
        (hour, "2024-03-01 18:00:00 +0000", "success", utc(3), utc(3)),  # 23:30 to 0:30 in Kolkata: two days need it
        (hour, "2024-03-01 12:00:00 +0000", "success", utc(5), utc(5)),
        (hour, "2024-03-01 13:00:00 +0000", "error", utc(9), utc(9)),
        (day, "2024-03-01 00:00:00 +0530", "success", utc(4), utc(4)),
        (month, "2024-03-01 00:00:00 +0000", "success", utc(6), utc(6)),
    ]
    log = spark.createDataFrame([(i, i, end, job, f'{{"time":"{text}"}}', status, None, start, end) for i, (job, text, status, start, end) in enumerate(runs)], RUN)
    found = sorted((r.job_id, r.batch, r.period_start.day, r.reason, r.hours, r.late_hours) for r in stale_batches(specs, log).collect())
    assert found == [
        (day, '{"time":"2024-03-01 00:00:00 +0530"}', 1, "stale", 2, 1),
        (day, '{"time":"2024-03-02 00:00:00 +0530"}', 2, "missing", 1, 1),
    ]
