"""Checks on incoming readings: de-duplication of redeliveries, late
arrivals, spikes, quantiles and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_value
from ..functions.times import floor_time
from .stats import median_and_mad, null_safe_join

HOUR_MICROS = 3_600_000_000


def dedupe_measurements(measurements: DataFrame) -> DataFrame:
    """One current row per measurement_id: latest received_at; ties go to the
    larger value, then larger n (nulls lowest), then the other columns.
    Exact copies count as one.  ``copies`` is the number of input rows."""
    cols = measurements.columns
    order = F.struct(
        "received_at", "value", "n", F.unix_micros("time"), "site", "sensor", "unit", "extra"
    )
    return (
        measurements.groupBy("measurement_id")
        .agg(F.max_by(F.struct(*[c for c in cols if c != "measurement_id"]), order).alias("r"),
             F.count(F.lit(1)).alias("copies"))
        .select("measurement_id", "r.*", "copies")
    )


def late_arrivals_daily(measurements: DataFrame, lag_secs: int = 300, period_secs: int = 3600) -> DataFrame:
    """Readings received after their UTC-hour batch was due to load
    (hour start + period + lag), per UTC date of ``time`` and site."""
    us = F.unix_micros("time")
    load_at = F.floor(us / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS) + F.lit((period_secs + lag_secs) * 1_000_000)
    late_us = F.unix_micros("received_at") - load_at
    day = F.date_from_unix_date(F.floor(us / F.lit(86_400_000_000)).cast("int"))
    return measurements.groupBy(day.alias("day"), "site").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(late_us > 0).alias("late"),
        F.max(F.when(late_us > 0, late_us / F.lit(1_000_000.0))).alias("max_late_secs"),
    )


def with_normalized_sensor(measurements: DataFrame) -> DataFrame:
    return measurements.withColumn("sensor", normalize_value("sensor"))


def spike_flags(measurements: DataFrame, k: float = 10.0, groups: Sequence[str] = ("site", "sensor")) -> DataFrame:
    """Rows whose value lies more than ``k`` median absolute deviations from
    the group median (groups with zero MAD flag nothing).  Median and MAD are
    exact and computed without gathering a group in one task."""
    m = with_normalized_sensor(measurements)
    stats = median_and_mad(m, groups, "value")
    j = null_safe_join(m.where(F.col("value").isNotNull()), stats, list(groups))
    dev = F.abs(F.col("value") - F.col("median"))
    return j.where((F.col("mad") > 0) & (dev > F.lit(k) * F.col("mad"))).select(
        "measurement_id", "time", "site", "sensor", "value", "median", "mad"
    )


def value_quantiles(measurements: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 per (site, normalised sensor); rank error at
    most N / accuracy.  Quantile summaries merge map-side."""
    m = with_normalized_sensor(measurements).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return m.groupBy("site", "sensor").agg(F.count("value").alias("values"), q.alias("q")).select(
        "site", "sensor", "values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def approx_distinct_accounts(ledger: DataFrame) -> DataFrame:
    """Distinct non-null accounts per (month, site).  Repeats are combined
    before the shuffle, so the exact count holds for groups of any size."""
    g = ["month", "site"]
    rows = ledger.select(floor_time("day", "month").alias("month"), "site", "account_id")
    each = rows.groupBy(*g, "account_id").agg(F.count(F.lit(1)).alias("entries"))
    return each.groupBy(*g).agg(F.sum("entries").alias("entries"), F.count("account_id").cast("double").alias("accounts"))
