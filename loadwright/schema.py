"""Destination schemas and conforming rows to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from .functions.text import strip_space

# Declared type names and the Spark types they stand for.  ``date`` holds a
# time of day, so it is a wall-clock timestamp, not a calendar date.
DECLARED_TYPES = {
    "string": "string",
    "int": "bigint",
    "float": "double",
    "date": "timestamp_ntz",
}

# Exponent form of a decimal number, such as 1e3 or -2.5E-1.
EXPONENT_TEXT = r"\A[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+\z"


def plain_decimal_text(scale: int) -> str:
    """Plain decimal text with at most ``scale`` digits after the point."""
    if scale <= 0:
        return r"\A[+-]?\d+\.?\z"
    return rf"\A[+-]?(\d+(\.\d{{0,{scale}}})?|\.\d{{1,{scale}}})\z"


class SchemaError(ValueError):
    """A schema, batch or column mapping that a load cannot use."""


def spark_type(declared: str) -> str:
    """Map a declared type (``string``, ``int``, ``float``, ``date``,
    ``numeric(w,p)``) or any Spark type name to a Spark type name."""
    d = declared.strip().lower()
    if d in DECLARED_TYPES:
        return DECLARED_TYPES[d]
    if d.startswith("numeric"):
        args = d[len("numeric"):].strip("() ")
        if not args:
            return "decimal(38,18)"
        parts = [p.strip() for p in args.split(",")]
        width = int(parts[0]) if parts[0] else 38
        scale = int(parts[1]) if len(parts) > 1 and parts[1] else 0
        return f"decimal({width or 38},{scale})"
    return declared


@dataclass(frozen=True)
class TableSchema:
    """Ordered columns, primary key and batch-key -> column mapping."""

    columns: tuple[tuple[str, str], ...]
    primary_key: tuple[str, ...] = ()
    partition_columns: Mapping[str, str] = field(default_factory=dict)

    @staticmethod
    def of(columns: Sequence[tuple[str, str]] | StructType, primary_key=(), partition_columns=None) -> "TableSchema":
        if isinstance(columns, StructType):
            cols = tuple((f.name, f.dataType.simpleString()) for f in columns.fields)
        else:
            cols = tuple((n, spark_type(t)) for n, t in columns)
        return TableSchema(cols, tuple(primary_key), dict(partition_columns or {}))

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def type_of(self, name: str) -> str:
        return dict(self.columns)[name]

    def struct(self) -> StructType:
        return StructType([StructField(n, DataType.fromDDL(t), True) for n, t in self.columns])

    def column_for_batch_key(self, key: str) -> str:
        col = self.partition_columns.get(key, key)
        if col not in self.names:
            raise SchemaError(f"batch key {key!r} maps to column {col!r}, which the schema lacks")
        return col


def cast_text(c, dtype: str):
    """Cast text to ``dtype`` without failing: unparseable values give null.
    Decimals accept only plain decimal or exponent forms."""
    s = strip_space(c)
    if dtype.startswith("decimal"):
        scale = int(dtype.split(",")[1].rstrip(") ")) if "," in dtype else 0
        ok = s.rlike(plain_decimal_text(scale)) | s.rlike(EXPONENT_TEXT)
        return F.when(ok, s.try_cast(dtype))
    if dtype in ("double", "float"):
        return F.when(s.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), s.try_cast(dtype))
    return s.try_cast(dtype)


def conform(df: DataFrame, schema: TableSchema | StructType, cast: bool = True) -> DataFrame:
    """Keep exactly the schema's columns in order: extras are dropped, missing
    columns are added as null, and values are cast to the declared types
    (text is parsed leniently; a value that does not parse becomes null)."""
    if isinstance(schema, StructType):
        schema = TableSchema.of(schema)
    src = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    out = []
    for name, dtype in schema.columns:
        if name not in src:
            out.append(F.lit(None).cast(dtype).alias(name))
        elif not cast or src[name] == dtype:
            out.append(F.col(name).alias(name))
        elif src[name] == "string" and dtype != "string":
            out.append(cast_text(F.col(name), dtype).alias(name))
        else:
            out.append(F.col(name).try_cast(dtype).alias(name))
    return df.select(*out)


def conform_to_target(df: DataFrame, target: DataFrame) -> DataFrame:
    """Conform ``df`` to the schema reflected from the destination table."""
    return conform(df, TableSchema.of(target.schema))


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Rename columns in order.  A missing source column is an error; an
    existing column of the new name is replaced; renaming to itself is a no-op."""
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    entries = [(n, F.col(f"`{n}`")) for n in df.columns]
    for old, new in pairs:
        current = [n for n, _ in entries]
        if old not in current:
            raise SchemaError(f"cannot rename missing column {old!r}; input has {current}")
        if old == new:
            continue
        expr = next(e for n, e in entries if n == old)
        entries = [(n, e) for n, e in entries if n != new]
        entries = [((new, expr) if n == old else (n, e)) for n, e in entries]
    return df.select(*[e.alias(n) for n, e in entries])
