"""Literal and empty row sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rows_scan(rows: DataFrame, attributes: str = "attributes", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose keys differ (a ``map<string,string>`` per row) over the union
    of their keys, in long form: one row per input row and key, with a null
    value where the row lacks the key.

    Keys are values here, not column names, so they come back verbatim, even
    with dots or differing only in case.  Their distinct names stay in Spark.
    """
    names = rows.select(F.explode(F.map_keys(attributes)).alias("key")).agg(F.array_sort(F.collect_set("key")))
    paired = rows.select(*keep, F.col(attributes).alias("_own"), F.explode(names.scalar()).alias("key"))
    return paired.select(*keep, "key", F.try_element_at("_own", F.col("key")).alias("value"))


def empty_scan(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows, with a schema: the default input of a load (with a table or
    partition replacement it clears the target)."""
    return spark.createDataFrame([], schema)
