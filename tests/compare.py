"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, _dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("n", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if v is None:
        return ("", "")
    return ("s", str(v))


def _close(x, y) -> bool:
    return x == y or (x[0] == y[0] == "n" and "nan" not in (x[1], y[1]) and math.isclose(x[1], y[1], rel_tol=1.1e-8))


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(sf_dir, f)}')")
    return con.execute(sql).fetchall()


def spark_rows(spark, df):
    return [tuple(r) for r in df.collect()]


def same_rows(a, b) -> tuple[bool, str]:
    na = sorted(tuple(norm(v) for v in r) for r in a)
    nb = sorted(tuple(norm(v) for v in r) for r in b)
    if na == nb:
        return True, ""
    # Equal numbers can be rounded to either side; the rows left over may differ by one in the last digit.
    left, right = Counter(na), Counter(nb)
    rest = zip(sorted((left - right).elements()), sorted((right - left).elements()))
    if len(na) == len(nb) and all(_close(x, y) for a, b in rest for x, y in zip(a, b)):
        return True, ""
    sa, sb = set(na), set(nb)
    only_a = [r for r in na if r not in sb][:3]
    only_b = [r for r in nb if r not in sa][:3]
    return False, f"{len(na)} vs {len(nb)} rows; only spark: {only_a}; only duckdb: {only_b}"
