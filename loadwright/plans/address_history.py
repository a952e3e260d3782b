"""The history of customers' addresses, and the ledger by the city in which the
account was at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table, scratch_path
from ..functions import floor_time, normalize_value, zip5
from ..functions.times import utc_wall_clock
from ..operators.versions import as_of_join, continued_spans, version_spans
from ..sinks.files import publish
from ..sinks.partitions import partition_values, read_partitions, replace_partitions
from .addresses import account_id, addresses, clean_text

VALUES = ["name", "city", "zip_code"]
SPANS = (["account_id"], "received_at", VALUES, ["update_id"])
OPEN = "open"  # the partition of the versions that hold now; a load's closed ones have its name


def clean_addresses(updates: DataFrame) -> DataFrame:
    """Exported address rows that name an account, with clean values."""
    rows = updates.select(
        account_id("account_ref").alias("account_id"),
        "received_at",
        "update_id",
        clean_text("name").alias("name"),
        clean_text("city").alias("city"),
        zip5("zip_code").alias("zip_code"),
    )
    return rows.where("account_id is not null")


def load_address_history(spark: SparkSession, updates: DataFrame, target: str, load: str) -> None:
    """Add a batch of updates to the history table at ``target``.

    Only the open versions are read and written; versions that the batch closes
    go to a partition named after the ``load``, and older ones stay as they are.
    Batches must come in order of ``received_at``, with all updates of one
    instant in one batch.  A load that closed versions is not applied twice.
    """
    present = partition_values(spark, target, "part")
    if load in present:
        return
    rows = clean_addresses(updates)
    if OPEN in present:
        spans = continued_spans(read_partitions(spark, target).where(F.col("part") == OPEN), rows, *SPANS)
    else:
        spans = version_spans(rows, *SPANS)
    part = F.when(F.col("valid_to").isNull(), OPEN).otherwise(load)
    replace_partitions(spans.withColumn("part", part), target, "part", [OPEN])


def address_history(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Every version of each account's address with the time in which it held."""
    target = target or scratch_path(spark, "address_history")
    load_address_history(spark, addresses(spark, sf_dir), target, "exported")
    return read_partitions(spark, target).drop("part")


def ledger_city_rollup(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Ledger entries by month, metric and the city that the account's address had
    on the entry's day, so that a later move does not change earlier months."""
    updates = clean_addresses(addresses(spark, sf_dir)).withColumn("received_at", utc_wall_clock("received_at"))
    cities = version_spans(updates, SPANS[0], "received_at", ["city"], ["update_id"])
    entries = read_table(spark, sf_dir, "ledger").select("account_id", "day", "metric", "amount")
    placed = as_of_join(entries, cities, ["account_id"], "day")
    rollup = placed.groupBy(floor_time("day", "month").alias("month"), normalize_value("city").alias("city"), "metric").agg(
        F.count("*").alias("entries"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("amount").alias("amount"),
    )
    target = target or scratch_path(spark, "ledger_by_city")
    publish(rollup, target)
    return spark.read.parquet(target)


# DuckDB SQL for the same rows.
_CLEAN_ADDRESSES = r"""
select try_cast(regexp_extract(account_ref, '\d+') as bigint) as account_id, received_at, update_id,
       nullif(nullif(regexp_replace(name, '\A\s+|\s+\z', '', 'g'), ''), '[NULL]') as name,
       nullif(nullif(regexp_replace(city, '\A\s+|\s+\z', '', 'g'), ''), '[NULL]') as city,
       case when regexp_matches(zip_code, '\A\s*\d+(-\d*)?\s*\z') then lpad(regexp_extract(zip_code, '\A\s*(\d+)', 1), 5, '0') end as zip_code
from address_updates where regexp_matches(account_ref, '\A\s*\d+\s*\z')"""

ADDRESS_HISTORY_SQL = f"""
with clean as ({_CLEAN_ADDRESSES}),
last as (select * from clean where account_id > 0
         qualify row_number() over (partition by account_id, received_at order by update_id desc) = 1),
marked as (select *, lag(update_id) over w as earlier, lag(name) over w as old_name, lag(city) over w as old_city, lag(zip_code) over w as old_zip
           from last window w as (partition by account_id order by received_at)),
starts as (select * from marked where earlier is null or name is distinct from old_name or city is distinct from old_city or zip_code is distinct from old_zip)
select account_id, received_at as valid_from, lead(received_at) over (partition by account_id order by received_at) as valid_to, name, city, zip_code
from starts"""

LEDGER_CITY_ROLLUP_SQL = f"""
with history as ({ADDRESS_HISTORY_SQL})
select date_trunc('month', l.day) as month, trim(regexp_replace(lower(h.city), '\\s+', ' ', 'g')) as city, l.metric,
       count(*) as entries, count(distinct l.account_id) as accounts, sum(l.amount) as amount
from ledger l left join history h
  on h.account_id = l.account_id and h.valid_from <= l.day at time zone 'UTC' and (h.valid_to is null or h.valid_to > l.day at time zone 'UTC')
group by all"""
