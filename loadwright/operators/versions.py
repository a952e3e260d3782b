"""Versions of a row with the time span in which each held, and lookups of the
version that held at a given time.

All of it rests on one question: what is the latest value of a key before a
row?  A window over a whole key would put every row of a busy key into one
task.  So each key's rows are split by day, a window looks back within the day,
and a second window looks back over the days, of which a key has few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_wall_clock


def _day(df: DataFrame, at: str) -> Column:
    """The UTC day of a time column."""
    instant = df.schema[at].dataType.simpleString() == "timestamp"
    return F.to_date(utc_wall_clock(at) if instant else F.col(at))


def latest_before(
    rows: DataFrame, keys: Sequence[str], at: str, value: str, name: str, ties: Sequence[str] = (), later: bool = False
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the rows of the same key that
    come before a row by (``at``, ``ties``), or the first one after it if ``later``.
    Keys must not be null."""
    order = F.struct(at, *ties)
    found = F.when(F.col(value).isNotNull(), order)
    ends = (F.min_by if later else F.max_by)(value, found).alias("_end")
    rows = rows.withColumn("_day", _day(rows, at))

    def before(column: str, by: Sequence[str], *place: str) -> Column:
        sorted_by = [F.desc(c) if later else F.asc(c) for c in place]
        window = Window.partitionBy(*by).orderBy(*sorted_by).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(window)

    days = rows.groupBy(*keys, "_day").agg(ends)
    days = days.select(*keys, "_day", before("_end", keys, "_day").alias("_far"))
    near = rows.withColumn("_near", before(value, [*keys, "_day"], at, *ties))
    return near.join(days, [*keys, "_day"], "left").select(*[c for c in rows.columns if c != "_day"], F.coalesce("_near", "_far").alias(name))


def version_spans(updates: DataFrame, keys: Sequence[str], at: str, values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per version: ``keys``, ``valid_from``, ``valid_to`` and ``values``.

    A key's version starts with its first update and with each update that
    changes a value; nulls equal each other.  It ends where the next one starts;
    the last one is open (``valid_to`` is null).  Of updates with equal ``at`` the
    one with the largest ``order`` counts.
    """
    last = F.max_by(F.struct(*values), F.struct(*order)).alias("_values")
    seen = latest_before(updates.groupBy(*keys, at).agg(last), keys, at, "_values", "_before")
    starts = seen.where(~F.col("_values").eqNullSafe(F.col("_before"))).select(*keys, F.col(at).alias("valid_from"), "_values")
    return latest_before(starts, keys, "valid_from", "valid_from", "valid_to", later=True).select(*keys, "valid_from", "valid_to", "_values.*")


def continued_spans(
    open_versions: DataFrame, updates: DataFrame, keys: Sequence[str], at: str, values: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The versions that later updates lead to: closed ones, which are final, and
    all that are open now.  Earlier closed versions stay as they are.  Updates
    must be later than those that led to ``open_versions``."""
    first = open_versions.select(*keys, F.col("valid_from").alias(at), *values)
    return version_spans(updates.unionByName(first, allowMissingColumns=True), keys, at, values, order)


def as_of_join(rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """Every row with the values of the version that held at its time ``at``, null
    where none did.  ``versions`` has ``keys``, ``valid_from`` and ``valid_to`` of the
    same type as ``at``, and columns that ``rows`` lacks."""
    values = [c for c in versions.columns if c not in (*keys, "valid_from", "valid_to")]
    marks = versions.select(*keys, F.col("valid_from").alias(at), F.struct("valid_to", *values).alias("_version"), F.lit(0).alias("_turn"))
    others = [c for c in rows.columns if c not in (*keys, at)]
    asked = rows.select(*keys, at, F.struct(*others).alias("_row"), F.lit(1).alias("_turn"))
    found = latest_before(marks.unionByName(asked, allowMissingColumns=True), keys, at, "_version", "_found", ("_turn",))
    holds = F.col("_found.valid_to").isNull() | (F.col("_found.valid_to") > F.col(at))
    return found.where("_turn = 1").select(*keys, at, "_row.*", *[F.when(holds, F.col(f"_found.{c}")).alias(c) for c in values])
