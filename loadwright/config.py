"""Session-level helpers shared by every module: default load time,
scratch space on the cluster's shared checkpoint folder, and table paths."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Load time used when a caller does not inject one; every stamp of one load
# uses the same value, so results are reproducible.
DEFAULT_NOW = _dt.datetime(2025, 1, 1, 0, 0, 0)


def resolve_now(now: _dt.datetime | str | None) -> _dt.datetime:
    """Return the load time as a naive wall-clock datetime."""
    if now is None:
        return DEFAULT_NOW
    if isinstance(now, str):
        return _dt.datetime.fromisoformat(now)
    if now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return now


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage.  Only when it is unset,
    as in local tests, a private folder is created and registered so that
    ``DataFrame.checkpoint`` and scratch tables work the same way.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="loadwright-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one of the Parquet tables of a data folder."""
    return spark.read.parquet(table_path(sf_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives
    executor loss) so later stages read it once instead of recomputing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
