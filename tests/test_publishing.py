"""Replacing a table survives a stop, and repeated loads build on the target."""

import tempfile

from pyspark.sql import functions as F

from loadwright.plans.ledger import rollup_load
from loadwright.sinks.files import _sibling, publish, rename, table_exists
from tests.conftest import data_dir


def test_table_set_aside_by_a_stopped_replacement_comes_back(spark):
    path = f"{tempfile.mkdtemp(prefix='publish-test-')}/table"
    assert not table_exists(spark, path)
    publish(spark.range(3), path)
    publish(spark.range(5), path)
    rename(spark, path, _sibling(path, f"previous-{2**63:020d}"))  # the stop comes before the new version is in place
    assert table_exists(spark, path)
    assert spark.read.parquet(path).count() == 5


def test_second_rollup_load_keeps_created_stamps(spark):
    target = f"{tempfile.mkdtemp(prefix='rollup-test-')}/monthly"
    first = rollup_load(spark, data_dir("sf0.001"), "2025-01-01T00:00:00", target).collect()
    second = rollup_load(spark, data_dir("sf0.001"), "2025-02-01T00:00:00", target)
    keyed = second.where("site is not null")
    assert keyed.where(F.col("dw_created") != F.lit("2025-01-01").cast("timestamp_ntz")).count() == 0
    assert keyed.where(F.col("dw_updated") != F.lit("2025-02-01").cast("timestamp_ntz")).count() == 0
    without_site = sum(r["site"] is None for r in first)
    assert second.where("site is null").count() == 2 * without_site
