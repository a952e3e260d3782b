"""Tables stored in partition folders, of which a load writes only some.

The new content is written next to the table first.  Once it is complete, the
load counts: its folders are moved in, several at a time, and if that is interrupted,
whoever uses the table next moves in the rest.  Folders that a load does not
touch are neither read nor written.  One writer per table is assumed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from .files import _fs, _path, exists, for_each_folder, list_dirs, list_files, rename

READY = "_replaced"  # lists the partitions to replace, once the new content is complete


def _folder(path: str) -> tuple[str, str]:
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, name


def new_change(path: str) -> str:
    """A folder beside the table in which a load prepares its new content."""
    parent, name = _folder(path)
    return f"{parent}/.{name}.change-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def install(spark: SparkSession, path: str, change: str, replaced: Iterable[str], bare: bool = False) -> str:
    """Move the folders under ``<change>/new`` into the table: ``replaced`` ones take
    the place of those there, and the files of others are added to theirs.  With
    ``bare``, a folder ``column=value`` is called ``value`` in the table.  From
    here on the load counts, even if the moving is interrupted."""
    fs, _ = _fs(spark, change)
    replaced = set(replaced)
    for folder in replaced and replaced - set(list_dirs(spark, f"{change}/new")):
        fs.mkdirs(_path(spark, f"{change}/new/{folder}"))
    # The list appears at once: it is written under another name first.
    out = fs.create(_path(spark, f"{change}/_list"))
    out.write("\n".join(sorted(replaced)).encode())
    out.close()
    rename(spark, f"{change}/_list", f"{change}/{READY}")
    return _move_in(spark, path, change, bare)


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable[str], fmt: str = "parquet", **options) -> str:
    """Replace the partitions ``values`` of the table at ``path`` with the rows that
    ``df`` has for them, which may be none, and add its rows of other partitions
    beside those already there.

    Returns the folder to which the replaced content was moved; it is kept for
    the caller to remove.
    """
    spark, change = df.sparkSession, new_change(path)
    finish_replacements(spark, path)
    # Few files for a partition; one that holds many rows is split between tasks.
    balanced = df.hint("rebalance", column)
    balanced.write.mode("errorifexists").format(fmt).options(**options).partitionBy(column).save(f"{change}/new")
    return install(spark, path, change, {f"{column}={v}" for v in values})


def _move_in(spark: SparkSession, path: str, change: str, bare: bool) -> str:
    """Move what is left of a complete change into the table."""
    fs, ready = _fs(spark, f"{change}/{READY}")
    stream = fs.open(ready)
    replaced = set(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n"))
    stream.close()
    fs.mkdirs(_path(spark, path))
    fs.mkdirs(_path(spark, f"{change}/previous"))

    def move(source: str, target: str) -> None:
        if not fs.rename(_path(spark, source), _path(spark, target)):
            raise OSError(f"could not move {source} to {target}")

    current = set(list_dirs(spark, path))

    def move_folder(folder: str) -> None:
        name = folder.rpartition("=")[2] if bare else folder
        new, old = f"{change}/new/{folder}", f"{path}/{name}"
        if name in current and folder in replaced:
            move(old, f"{change}/previous/{name}")
        if folder in replaced or name not in current:
            move(new, old)
            return
        for file in list_files(spark, new):
            if not file.startswith((".", "_")):
                move(f"{new}/{file}", f"{old}/{file}")

    for_each_folder(move_folder, list_dirs(spark, f"{change}/new"))
    done = change.replace(".change-", ".replaced-")
    move(change, done)
    return done


def finish_replacements(spark: SparkSession, path: str, bare: bool = False) -> None:
    """Complete replacements that were interrupted while their folders were moved in."""
    parent, name = _folder(path)
    for folder in sorted(list_dirs(spark, parent)):
        if folder.startswith(f".{name}.change-") and exists(spark, f"{parent}/{folder}/{READY}"):
            _move_in(spark, path, f"{parent}/{folder}", bare)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The partitions that a table has, by name."""
    finish_replacements(spark, path)
    return sorted(d.partition("=")[2] for d in list_dirs(spark, path) if d.startswith(f"{column}="))


def read_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The table, after completing an interrupted replacement."""
    finish_replacements(spark, path)
    return spark.read.parquet(path)
