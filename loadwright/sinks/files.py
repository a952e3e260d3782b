"""Publishing tables and files safely.

Parquet directories cannot be changed in place (no MERGE or DELETE), and
reading a path while overwriting it destroys the input.  So every write goes
to a new sibling folder first; only a completed write (Spark's ``_SUCCESS``
marker) is moved into place, and the previous content is moved aside, never
deleted: a failed write leaves the old table readable.

Moves are file-system renames through Hadoop's ``FileSystem``, so the same
code works on local disks and cluster storage.  This assumes one writer per
table; renames of several partitions are not atomic together, and on object
stores a rename is a copy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

MOVERS = 8  # threads that move folders; each mostly waits for the file system


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Hadoop's ``Path``; to look it up by name takes longer than a rename."""
    return jvm.org.apache.hadoop.fs.Path


def _path(spark: SparkSession, path: str):
    return _path_class(spark._jvm)(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def for_each_folder(work: Callable[[str], None], folders: Iterable[str]) -> None:
    """Call ``work`` for every folder, several at a time; the first error is raised."""
    with ThreadPoolExecutor(MOVERS) as pool:
        for _ in pool.map(work, folders):
            pass


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    d = _path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def _sibling(path: str, tag: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.{tag}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a published table is there.  If a replacement stopped after the
    old version was set aside and before the new one was in place, the newest
    version set aside is put back first, so a restart goes on from it."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return True
    parent, _, name = path.rstrip("/").rpartition("/")
    folder = _fs(spark, parent)[1]
    aside = [s for s in fs.listStatus(folder) if s.getPath().getName().startswith(f".{name}.previous-")] if fs.exists(folder) else []
    if not aside:
        return False
    newest = max(aside, key=lambda s: s.getPath().getName())
    rename(spark, newest.getPath().toString(), path)
    return True


def publish(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Iterable[str] = (), **options) -> str | None:
    """Replace the table at ``path`` with ``df`` all or nothing.

    ``df`` is written completely to a sibling folder first; only then is the
    old folder moved aside (its path is returned, for the caller to keep or
    remove) and the new one moved in.  If the write fails, ``path`` is
    untouched.
    """
    spark = df.sparkSession
    staging = _sibling(path, "staging")
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(staging)
    previous = None
    if table_exists(spark, path):
        previous = _sibling(path, f"previous-{time.time_ns():020d}")
        rename(spark, path, previous)
    rename(spark, staging, path)
    return previous


def append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Iterable[str] = (), **options) -> None:
    """Add rows to a table without reading or rewriting its content.  Spark's
    commit protocol makes the new files visible only when the job succeeds."""
    writer = df.write.mode("append").format(fmt).options(**options)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)
