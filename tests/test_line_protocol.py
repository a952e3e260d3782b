"""Points as line-protocol text."""

import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from loadwright.operators.line_protocol import in_slices, plain_decimal
from loadwright.plans.sensors import points_line_protocol
from tests.conftest import data_dir


def test_decimals_are_shortest_and_plain(spark):
    draw = random.Random(1)
    numbers = [25.0, -0.125, 0.0, -0.0, 3.7, 1e7, 1.5e7, 12345678.9, 1e23, 2e23, 2.0**-44, 1e-5, -1.25e-7, 1e300, 5e-324, 0.1 + 0.2, 9007199254740993.0]
    numbers += [x for x in (struct.unpack("d", draw.randbytes(8))[0] for _ in range(2000)) if abs(x) < float("inf")]
    found = spark.createDataFrame([(n,) for n in numbers], "n double").select("n", plain_decimal(F.col("n")).alias("text")).collect()
    for n, text in found:
        want = format(Decimal(repr(n)), "f")
        assert text == (want if "." in want else f"{want}.0")


def test_slices_are_bounded(spark):
    sizes = in_slices(spark.range(0, 2500, 1, 3), 100).groupBy("slice").count().collect()
    assert max(r["count"] for r in sizes) == 100 and sum(r["count"] for r in sizes) == 2500


def test_requests_hold_every_line(spark, tmp_path):
    lines = points_line_protocol(spark, data_dir("sf0.001"), str(tmp_path / "out"))
    requests = spark.read.parquet(str(tmp_path / "out" / "requests")).collect()
    assert sorted(text for r in requests for text in r.request.split("\n")) == sorted(r.line for r in lines.collect())
    assert max(r.lines for r in requests) <= 1000
    run = spark.read.parquet(str(tmp_path / "out" / "runs")).first()
    assert (run.status, run.rows_processed) == ("success", spark.read.parquet(f"{data_dir('sf0.001')}/measurements.parquet").count())
