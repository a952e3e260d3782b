"""Cleaning jobs over exported address rows: column functions, conforming,
user transforms, the address snapshot and the address dimension."""

from __future__ import annotations

import datetime as _dt

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table, scratch_path
from ..functions import (
    blank_to_null,
    date_trunc_text,
    is_numeric,
    map_to_null,
    parse_wall_clock,
    floor_time,
    squeeze_space,
    strip_space,
    zip5,
)
from ..functions.times import UNITS, format_wall_clock
from ..operators.loads import audit_columns, load_upsert
from ..schema import TableSchema, cast_text, conform, rename_columns
from ..sinks.files import publish, table_exists

# Sentinel values that stand for "no value" in the address export.
ADDRESS_SENTINELS = ("", "[NULL]", "-1", -1)


def addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "address_updates")


def date_trunc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Free-form day text truncated to every unit, as text."""
    a = addresses(spark, sf_dir).select("update_id", parse_wall_clock("day").alias("_t"))
    return a.select("update_id", *[
        F.when(F.col("_t").isNotNull(), format_wall_clock(floor_time("_t", u))).alias(u) for u in UNITS
    ])


def map_sentinels(spark: SparkSession, sf_dir: str, sentinels=ADDRESS_SENTINELS) -> DataFrame:
    """Listed sentinels become null, by exact match of the column's own type."""
    a = addresses(spark, sf_dir)
    cols = ["update_id", "account_ref", "name", "zip_code", "amount"]
    types = dict((f.name, f.dataType.simpleString()) for f in a.schema.fields)
    return a.select(*[map_to_null(c, sentinels, types[c]).alias(c) for c in cols])


def clean_zip(spark: SparkSession, sf_dir: str) -> DataFrame:
    a = addresses(spark, sf_dir)
    return a.select("update_id", F.col("zip_code").alias("zip_raw"), zip5("zip_code").alias("zip5"))


def numeric_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    a = addresses(spark, sf_dir)
    return a.select("update_id", "amount", is_numeric("amount").alias("numeric"))


def renamed(spark: SparkSession, sf_dir: str, mapping=(("account_ref", "account"), ("name", "city"))) -> DataFrame:
    """Rename in order: account_ref -> account, then name -> city (the old
    city column is replaced)."""
    return rename_columns(addresses(spark, sf_dir), list(mapping))


# Destination schema of the conformed address rows.
ADDRESS_SCHEMA = TableSchema.of(
    [("update_id", "bigint"), ("zip_code", "string"), ("amount", "decimal(12,2)"),
     ("country", "string"), ("received_at", "timestamp")]
)


def conformed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(addresses(spark, sf_dir), ADDRESS_SCHEMA)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Row transform: the exact empty string becomes null in every string column."""
    return df.select(*[
        blank_to_null(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in df.schema.fields
    ])


def apply_column_transforms(df: DataFrame, transforms: dict) -> DataFrame:
    """One ``Column -> Column`` function per column; absent columns are skipped."""
    present = {c: fn(F.col(c)) for c, fn in transforms.items() if c in df.columns}
    return df.withColumns(present) if present else df


def column_transforms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Blank strings to null, day truncated to the day, postal code cleaned."""
    a = blanks_to_null(addresses(spark, sf_dir))
    a = apply_column_transforms(a, {"day": lambda c: date_trunc_text(c, "day"), "zip_code": zip5})
    return a.select("update_id", "account_ref", "day", "name", "city", "zip_code", "amount", "source")


def map_rows(df: DataFrame, fn, schema: str) -> DataFrame:
    """Apply opaque Python user code to each row (a dict in, a dict out).
    Runs on Arrow batches with ``mapInPandas``; prefer column functions when
    the change can be written as one."""
    module = sys.modules.get(getattr(fn, "__module__", ""))
    if module is not None and module.__name__ != "__main__":
        # Ship the user code itself, so executors need not import its module.
        cloudpickle.register_pickle_by_value(module)

    def run(batches):
        for pdf in batches:
            rows = [fn(r) for r in pdf.to_dict("records")]
            yield pd.DataFrame.from_records(rows, columns=[c.split()[0].strip("`") for c in schema.split(",")])
    return df.mapInPandas(run, schema)


def tidy_address(row: dict) -> dict:
    """Example user code: canonical source name and a digits-only account."""
    src = row.get("source")
    acct = row.get("account_ref")
    row["source"] = src.strip().lower() if isinstance(src, str) else src
    digits = "".join(ch for ch in acct if ch.isdigit()) if isinstance(acct, str) else ""
    row["account_ref"] = digits or None
    return row


def row_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User code on each input row before column transforms (one in, one out)."""
    a = addresses(spark, sf_dir).select("update_id", "account_ref", "day", "name", "city", "zip_code", "amount", "source")
    schema = ("update_id bigint, account_ref string, day string, name string, city string, "
              "zip_code string, amount string, source string")
    rows = map_rows(a, tidy_address, schema)
    return apply_column_transforms(rows, {"day": lambda c: date_trunc_text(c, "day"), "zip_code": zip5})


def output_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User code after conforming: derived columns see only schema columns."""
    c = conform(addresses(spark, sf_dir), ADDRESS_SCHEMA)
    return c.withColumns({
        "amount_cents": (F.col("amount") * 100).cast("bigint"),
        "zip3": F.substring(zip5("zip_code"), 1, 3),
    })


def account_id(ref) -> "F.Column":
    """Account number text -> positive integer, else null."""
    s = strip_space(ref)
    n = F.when(s.rlike(r"\A\d+\z"), s.try_cast("bigint"))
    return F.when(n > 0, n)


# Schema of the published address snapshot.
SNAPSHOT_COLUMNS = ("update_id", "account_id", "zip_code", "city", "received_at", "dw_created", "dw_updated")


def address_snapshot(spark: SparkSession, sf_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    a = addresses(spark, sf_dir)
    city = squeeze_space("city")
    rows = a.select(
        "update_id", account_id("account_ref").alias("account_id"), zip5("zip_code").alias("zip_code"),
        F.when(city != "", city).alias("city"), "received_at",
        F.lit(None).cast("timestamp_ntz").alias("dw_created"), F.lit(None).cast("timestamp_ntz").alias("dw_updated"),
    )
    return audit_columns(rows, now)


def address_snapshot_replace(spark: SparkSession, sf_dir: str, target: str | None = None,
                             now: _dt.datetime | None = None) -> DataFrame:
    """Publish the cleaned snapshot over the old one, all or nothing, and
    return the published table."""
    target = target or scratch_path(spark, "address_snapshot")
    publish(address_snapshot(spark, sf_dir, now), target)
    return spark.read.parquet(target)


def clean_text(c) -> "F.Column":
    """Text without outer white space; null if nothing is left or ``[NULL]``."""
    s = strip_space(c)
    return F.when(~s.isin("", "[NULL]"), s)


def audit_names(spark: SparkSession, sf_dir: str, job_id: str) -> tuple[str, str]:
    """Audit column names of one configured job (job_specs is a fixed, small
    configuration table)."""
    row = read_table(spark, sf_dir, "job_specs").where(F.col("job_id") == job_id).select("created_col", "updated_col").first()
    return (row.created_col, row.updated_col) if row else ("dw_created", "dw_updated")


def address_dimension_upsert(spark: SparkSession, sf_dir: str, target: str | None = None,
                             now: _dt.datetime | None = None) -> DataFrame:
    """Clean exported addresses, keep the latest row per account and upsert
    it into the address dimension with first/last loaded stamps."""
    created, updated = audit_names(spark, sf_dir, "address_dim")
    a = addresses(spark, sf_dir).withColumn("account_id", account_id("account_ref")).where(F.col("account_id").isNotNull())
    latest = a.groupBy("account_id").agg(
        F.max_by(F.struct("day", "name", "city", "zip_code", "amount", "source"), F.struct("received_at", "update_id")).alias("r")
    ).select("account_id", "r.*")
    amount = map_to_null(strip_space("amount"), ADDRESS_SENTINELS, "string")
    stage = latest.select(
        "account_id",
        floor_time(parse_wall_clock("day"), "day").alias("day"),
        clean_text("name").alias("name"), clean_text("city").alias("city"),
        zip5("zip_code").alias("zip_code"),
        cast_text(amount, "decimal(12,2)").alias("amount"),
        "source",
        F.lit(None).cast("timestamp_ntz").alias(created), F.lit(None).cast("timestamp_ntz").alias(updated),
    )
    stage = audit_columns(stage, now, created, updated)
    target = target or scratch_path(spark, "address_dim")
    held = spark.read.parquet(target) if table_exists(spark, target) else spark.createDataFrame([], stage.schema)
    dim = load_upsert(held, stage, ["account_id"], created, updated)
    publish(dim, target)
    return spark.read.parquet(target)


# DuckDB SQL stating the expected rows of the address cleaning functions.
ZIP5_SQL = r"""
select update_id, zip_code as zip_raw,
       case when regexp_matches(zip_code, '\A\s*\d+(-\d*)?\s*\z')
            then lpad(regexp_extract(zip_code, '\A\s*(\d+)', 1), 5, '0') end as zip5
from address_updates"""

IS_NUMERIC_SQL = r"""
select update_id, amount,
       coalesce(regexp_matches(amount, '\A\s*[+-]?\d*\.?\d+([eE][+-]?\d+)?\s*\z'), false) as numeric
from address_updates"""

MAP_TO_NULL_SQL = """
select update_id,
       case when account_ref in ('', '[NULL]', '-1') then null else account_ref end as account_ref,
       case when name in ('', '[NULL]', '-1') then null else name end as name,
       case when zip_code in ('', '[NULL]', '-1') then null else zip_code end as zip_code,
       case when amount in ('', '[NULL]', '-1') then null else amount end as amount
from address_updates"""
