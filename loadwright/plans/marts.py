"""Monthly tables for reports: account balances and the sales mart."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import read_table, scratch_path
from ..functions import floor_time
from ..sinks.files import publish, table_exists
from ..sinks.partitions import read_partitions, replace_partitions


def monthly_balances(ledger: DataFrame) -> DataFrame:
    """Entries, movement and balance of every account at the end of each month,
    from the account's first month to the last month of the ledger."""
    moves = ledger.groupBy("account_id", floor_time("day", "month").alias("month")).agg(F.count("*").alias("entries"), F.sum("amount").alias("amount"))
    last = ledger.agg(floor_time(F.max("day"), "month").alias("last"))
    first = moves.groupBy("account_id").agg(F.min("month").alias("first")).crossJoin(F.broadcast(last))  # one row
    months = first.select("account_id", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    filled = months.join(moves, ["account_id", "month"], "left")
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(22,2)")
    so_far = Window.partitionBy("account_id").orderBy("month")
    return filled.select(
        "account_id", "month", F.coalesce("entries", F.lit(0)).alias("entries"), amount.alias("amount"), F.sum(amount).over(so_far).cast("decimal(22,2)").alias("balance")
    )


def account_balance_monthly(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Write the month-end snapshot of every account."""
    target = target or scratch_path(spark, "account_balances")
    publish(monthly_balances(read_table(spark, sf_dir, "ledger")), target)
    return spark.read.parquet(target)


FOLDER = "in_month"  # the mart's partition column, yyyy-MM


def monthly_sales(lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame, parts: DataFrame) -> DataFrame:
    """Order lines by month, region of the customer and type of the part.  A line
    without an order, customer or part counts under null."""
    places = nations.join(regions, nations["n_regionkey"] == regions["r_regionkey"], "left").select("n_nationkey", "r_name")
    buyers = customers.join(places, customers["c_nationkey"] == places["n_nationkey"], "left").select("c_custkey", "r_name")
    orders = orders.select("o_orderkey", "o_custkey", floor_time(F.col("o_orderdate").cast("timestamp_ntz"), "month").alias("month"))
    placed = orders.join(buyers, orders["o_custkey"] == buyers["c_custkey"], "left")
    sold = lines.join(placed, lines["l_orderkey"] == placed["o_orderkey"], "left").join(parts, lines["l_partkey"] == parts["p_partkey"], "left")
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    return sold.groupBy("month", F.col("r_name").alias("region"), F.col("p_type").alias("part_type")).agg(
        F.count("*").alias("lines"),
        F.count_distinct("l_orderkey").alias("orders"),
        F.count_distinct("o_custkey").alias("customers"),
        F.sum(F.col("l_quantity").cast("double")).alias("quantity"),
        F.sum(revenue.cast("double")).alias("revenue"),
    )


def sales_monthly_mart(spark: SparkSession, sf_dir: str, target: str | None = None, months: Iterable[str] | None = None) -> DataFrame:
    """Build the sales mart, or load only some ``months`` (yyyy-MM) of it again; the
    files of other months stay as they are."""
    tables = [read_table(spark, sf_dir, name) for name in ("lineitem", "orders", "customer", "nation", "region", "part")]
    target = target or scratch_path(spark, "sales_monthly")
    if months is not None:
        months = list(months)
        ordered = F.substring(F.col("o_orderdate").cast("string"), 1, 7).isin(months)
        tables[1] = tables[1].where(ordered)
        tables[0] = tables[0].join(tables[1].select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_semi")
    mart = monthly_sales(*tables)
    mart = mart.withColumn(FOLDER, F.substring(F.col("month").cast("string"), 1, 7))
    if months is not None and table_exists(spark, target):
        replace_partitions(mart, target, FOLDER, months)
    else:
        publish(mart.hint("rebalance", FOLDER), target, partition_by=[FOLDER])
    return read_partitions(spark, target).drop(FOLDER)


# DuckDB SQL for the same rows.
ACCOUNT_BALANCE_MONTHLY_SQL = """
with moves as (select account_id, date_trunc('month', day) as month, count(*) as entries, sum(amount) as amount from ledger group by all),
months as (select account_id, unnest(generate_series(min(month), (select date_trunc('month', max(day)) from ledger), interval 1 month)) as month
           from moves group by account_id)
select account_id, month, coalesce(entries, 0) as entries, coalesce(amount, 0) as amount,
       coalesce(sum(amount) over (partition by account_id order by month), 0) as balance
from months left join moves using (account_id, month)"""

SALES_MONTHLY_MART_SQL = """
select date_trunc('month', o_orderdate)::timestamp as month, r_name as region, p_type as part_type, count(*) as lines,
       count(distinct l_orderkey) as orders, count(distinct o_custkey) as customers, sum(l_quantity)::double as quantity,
       sum((l_extendedprice * (1 - l_discount))::double) as revenue
from lineitem left join orders on l_orderkey = o_orderkey left join customer on o_custkey = c_custkey
left join nation on c_nationkey = n_nationkey left join region on n_regionkey = r_regionkey left join part on l_partkey = p_partkey
group by all"""
