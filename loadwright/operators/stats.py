"""Exact medians on Spark without gathering whole groups.

``percentile``/``median`` keep every distinct value of a group in one
aggregation buffer, which breaks when one group holds a large share of the
rows.  Here an approximate quantile summary (bounded size) brackets the
middle ranks first; only the values inside the bracket, a small fraction of
the group, are gathered and sorted to pick the exact middle value(s).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile-summary accuracy: ranks are exact to within N / ACCURACY.
ACCURACY = 20_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value (null groups are groups)."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_k_{k}" for k in keys])


def exact_median(df: DataFrame, groups: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of the non-null ``value`` per group: the middle value, or
    the mean of the two middle values for an even count.  One row per group
    with at least one value: ``groups..., out``."""
    groups = list(groups)
    base = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    eps = 1.0 / ACCURACY
    stats = base.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - 3 * eps), min(1.0, 0.5 + 3 * eps)], ACCURACY).alias("_q"),
    )
    stats = stats.select(*groups, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    # Repeats of a value are one entry with a count.
    values = base.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    bracket = null_safe_join(values, stats, groups).groupBy(*groups).agg(
        F.first("_n").alias("_n"),
        F.coalesce(F.sum(F.when(F.col("_v") < F.col("_lo"), F.col("_c"))), F.lit(0)).alias("_below"),
        F.array_sort(F.collect_list(F.when(inside, F.struct("_v", "_c")))).alias("_vals"),
    )

    def at(rank):
        """The value at a rank from 1, found by adding up counts."""
        start = F.struct(F.col("_below").cast("bigint").alias("seen"), F.lit(None).cast("double").alias("value"))

        def step(state, entry):
            seen = state["seen"] + entry["_c"]
            here = (state["seen"] < rank) & (seen >= rank)
            return F.struct(seen.alias("seen"), F.when(here, entry["_v"].cast("double")).otherwise(state["value"]).alias("value"))

        return F.aggregate("_vals", start, step, lambda state: state["value"])

    low, high = F.floor((F.col("_n") + 1) / 2), F.floor((F.col("_n") + 2) / 2)
    return bracket.select(*groups, ((at(low) + at(high)) / 2).alias(out))


def median_and_mad(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group: exact median ``median`` and median absolute deviation
    ``mad`` of the non-null values (repeats counted)."""
    med = exact_median(df, groups, value, "median")
    dev = null_safe_join(df.where(F.col(value).isNotNull()), med, groups).select(
        *groups, F.abs(F.col(value) - F.col("median")).alias("_dev")
    )
    mad = exact_median(dev, groups, "_dev", "mad")
    return null_safe_join(med, mad, groups)
