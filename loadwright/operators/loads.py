"""Load strategies.

Each strategy is a pure function ``(target, stage, ...) -> DataFrame`` giving
the table after the load; publishing it is a separate step
(:mod:`loadwright.sinks.files`).  Keys compare with SQL ``=``: a null key
never matches, so it is never updated and always inserted.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import resolve_now
from ..functions.times import ntz_literal, utc_wall_clock
from ..schema import SchemaError

STRATEGIES = ("append", "replace_table", "replace_partition", "update", "upsert")

DEFAULT_CREATED = "dw_created"
DEFAULT_UPDATED = "dw_updated"


def audit_columns(
    stage: DataFrame,
    now: _dt.datetime | None = None,
    created_col: str = DEFAULT_CREATED,
    updated_col: str = DEFAULT_UPDATED,
    schema_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Stamp every staged row with the load time, overriding incoming values.

    Only audit columns that the destination schema has are stamped
    (``schema_columns``, by default the stage's own columns); a schema with
    neither column is left untouched.
    """
    names = list(schema_columns) if schema_columns is not None else stage.columns
    ts = ntz_literal(resolve_now(now))
    stamps = {c: ts for c in (created_col, updated_col) if c in names}
    return stage.withColumns(stamps) if stamps else stage


def load_append(target: DataFrame, stage: DataFrame) -> DataFrame:
    """Every staged row is added; keys are ignored.  Written as an append, so
    the target's rows are never read."""
    return target.unionByName(stage)


def load_replace_table(target: DataFrame, stage: DataFrame) -> DataFrame:
    """All target rows are replaced by the staged rows."""
    return stage.select(*target.columns)


def _is_time_column(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.simpleString() in ("timestamp", "timestamp_ntz")


def batch_predicate(
    target: DataFrame,
    batch: Mapping[str, object],
    partition_columns: Mapping[str, str] | None = None,
    period_columns: str = "_at",
) -> Column:
    """Predicate for rows equal to the batch on every key.

    A batch key maps to a column through ``partition_columns`` (default: the
    same name).  A time column whose name ends in ``_at`` is compared by
    calendar day in UTC: ``day <= c < day + 1 day``.
    """
    if not batch:
        raise SchemaError("a partition load needs a non-empty batch")
    mapping = dict(partition_columns or {})
    pred = None
    for key in sorted(batch):
        col_name = mapping.get(key, key)
        if col_name not in target.columns:
            raise SchemaError(f"batch key {key!r} maps to {col_name!r}, which the table lacks")
        value = batch[key]
        c = F.col(col_name)
        if col_name.endswith(period_columns) and _is_time_column(target, col_name):
            if target.schema[col_name].dataType.simpleString() == "timestamp":
                c = utc_wall_clock(c)
            day = F.to_date(F.lit(str(value)[:10])).cast("timestamp_ntz")
            p = (c >= day) & (c < F.timestamp_add("DAY", F.lit(1), day))
        else:
            dtype = target.schema[col_name].dataType.simpleString()
            if dtype == "timestamp_ntz" or isinstance(value, _dt.datetime):
                lit = ntz_literal(value).cast(dtype)
            else:
                lit = F.lit(value).cast(dtype)
            p = c == lit
        pred = p if pred is None else pred & p
    return pred


def load_replace_partition(
    target: DataFrame,
    stage: DataFrame,
    batch: Mapping[str, object],
    partition_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Delete target rows equal to the batch, then add **all** staged rows.

    Rows with a null partition value never equal the batch and survive.
    Staged rows outside the batch are added too.
    """
    pred = batch_predicate(target, batch, partition_columns)
    kept = target.where(~F.coalesce(pred, F.lit(False)))
    return kept.unionByName(stage.select(*target.columns))


def _null_key(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def one_row_per_key(stage: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Reduce staged rows with a non-null key to one row per key: the row with
    the largest ``order_by`` values (by default all columns, so the choice is
    deterministic).  A partial aggregate, so a hot key is combined map-side
    instead of gathered in one task."""
    cols = stage.columns
    order = list(order_by) if order_by else [c for c in cols if c not in keys]
    keyed = stage.where(~_null_key(keys))
    best = F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.struct(*[F.col(c) for c in order]))
    return keyed.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*").select(*cols)


def _counted(target: DataFrame, stage: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None) -> DataFrame:
    """The staged rows that count, one per key, with the target's columns."""
    if not keys:
        raise SchemaError("update and upsert need a primary key")
    for k in keys:
        if k not in target.columns or k not in stage.columns:
            raise SchemaError(f"key column {k!r} missing from target or stage")
    cols = target.columns
    extra = [c for c in (order_by or []) if c not in cols]
    return one_row_per_key(stage.select(*cols, *extra), keys, order_by).select(*cols)


def _updated(target: DataFrame, counted: DataFrame, keys: Sequence[str], created_col: str) -> DataFrame:
    """Target rows with the values of the staged row of their key.  Rows with
    a null key stay out of the join, where they would share one partition."""
    values = [c for c in target.columns if c not in (*keys, created_col)]
    staged = counted.select(*keys, F.struct(*values).alias("_staged"))
    hit = F.col("_staged").isNotNull()
    new = {c: F.when(hit, F.col(f"_staged.{c}")).otherwise(F.col(c)).alias(c) for c in values}
    joined = target.where(~_null_key(keys)).join(staged, list(keys), "left")
    return joined.select(*[new.get(c, F.col(c)) for c in target.columns]).unionByName(target.where(_null_key(keys)))


def load_update(
    target: DataFrame,
    stage: DataFrame,
    keys: Sequence[str],
    created_col: str = DEFAULT_CREATED,
    updated_col: str = DEFAULT_UPDATED,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Matched target rows take every staged column except the key and the
    created stamp (nulls are copied).  Unmatched staged rows are dropped; the
    row count never changes."""
    return _updated(target, _counted(target, stage, keys, order_by), keys, created_col)


def load_upsert(
    target: DataFrame,
    stage: DataFrame,
    keys: Sequence[str],
    created_col: str = DEFAULT_CREATED,
    updated_col: str = DEFAULT_UPDATED,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Update matched keys, insert absent ones, and insert every staged row
    with a null key.  Every join has the staged keys on one side, so a small
    stage is broadcast and the target is not shuffled."""
    counted = _counted(target, stage, keys, order_by)
    present = target.select(*keys).join(counted.select(*keys), list(keys), "left_semi")
    absent = counted.join(present, list(keys), "left_anti")
    null_rows = stage.where(_null_key(keys)).select(*target.columns)
    return _updated(target, counted, keys, created_col).unionByName(absent).unionByName(null_rows)


def apply_strategy(
    strategy: str,
    target: DataFrame,
    stage: DataFrame,
    batch: Mapping[str, object] | None = None,
    keys: Sequence[str] = (),
    partition_columns: Mapping[str, str] | None = None,
    created_col: str = DEFAULT_CREATED,
    updated_col: str = DEFAULT_UPDATED,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Dispatch on a strategy name; an unknown name is an error."""
    if strategy == "append":
        return load_append(target, stage.select(*target.columns))
    if strategy == "replace_table":
        return load_replace_table(target, stage)
    if strategy == "replace_partition":
        return load_replace_partition(target, stage, batch or {}, partition_columns)
    if strategy == "update":
        return load_update(target, stage, keys, created_col, updated_col, order_by)
    if strategy == "upsert":
        return load_upsert(target, stage, keys, created_col, updated_col, order_by)
    raise SchemaError(f"unknown load strategy {strategy!r}; expected one of {STRATEGIES}")
