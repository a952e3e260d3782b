"""The run log that loads append to: one row per finished run, in the shape that
the run history reads."""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import append

RUN_SCHEMA = "job_id string, batch string, status string, started_at timestamp, ended_at timestamp, rows_processed bigint, message string"


@dataclass
class Run:
    """What a running load reports about itself."""

    rows_processed: int | None = None
    message: str | None = None


def finished_runs(runs: DataFrame) -> DataFrame:
    """Log rows for runs with ``job_id``, ``batch``, ``status``, ``started_at``,
    ``ended_at``, ``rows_processed`` and ``message``."""
    number = F.monotonically_increasing_id() + F.lit(time.time_ns())
    return runs.select(
        number.alias("log_id"), number.alias("run_id"), F.col("started_at").alias("created_at"), F.col("ended_at").alias("updated_at"),
        "job_id", "batch", "status", F.lit(None).cast("timestamp").alias("queued_at"), "started_at", "ended_at",
        F.col("rows_processed").cast("bigint").alias("rows_processed"), "message",
    )


@contextmanager
def recorded_run(spark: SparkSession, log: str, job_id: str, batch: str = "{}") -> Iterator[Run]:
    """Append a run to the table ``log`` when the block ends: as ``success``, or as
    ``error`` with the message of the exception, which is raised again."""
    run, start, status = Run(), _dt.datetime.now(_dt.timezone.utc), "success"
    try:
        yield run
    except Exception as error:
        status, run.message = "error", f"{type(error).__name__}: {error}"
        raise
    finally:
        end = _dt.datetime.now(_dt.timezone.utc)
        row = (job_id, batch, status, start, end, run.rows_processed, run.message)
        append(finished_runs(spark.createDataFrame([row], RUN_SCHEMA).coalesce(1)), log)
