"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of folded text: A-Z become lower case; every ASCII byte that is
# neither a letter nor a digit separates words; bytes from 128 on are letters.
ALNUM_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
# Only A-Z change.
CASE_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Texts handled together inside a task, in bytes; bounds a worker's memory.
SLICE_BYTES = 1_000_000


SIEVE_BITS = 1 << 24  # of the filter that tells which rows a join may need


def sieve(rows: DataFrame, key: str) -> Column:
    """A test that passes every value of ``key`` in ``rows`` and few others,
    from a bit map of fixed size.  It keeps rows that find no partner out of a
    shuffle; where the map is full the join does all the work."""
    place = F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS))
    bits = F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), {SIEVE_BITS}) % 64 as int))"))
    words = rows.groupBy(F.shiftright(place, 6).alias("word")).agg(bits.alias("bits")).toPandas()
    held = np.zeros(SIEVE_BITS // 64, dtype=np.int64)
    held[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(held)

    @F.arrow_udf("boolean")
    def passes(places: pa.Array) -> pa.Array:
        own = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[own >> 6] >> (own & 63)) & 1 == 1)

    return passes(place)


def utf8(column: str) -> Column:
    """The text of a column as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def packed(df: DataFrame) -> Column:
    """All columns of a row as one struct, so that an operator's own columns
    cannot clash with the caller's."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns])


def slices(lengths, limit: int = SLICE_BYTES):
    """Ranges (start, end) of consecutive rows of about ``limit`` bytes; a
    longer row stands alone."""
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > limit:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def list_array(values: pa.Array, lengths) -> pa.Array:
    """An Arrow list column from all values on end and each row's length."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``length`` of them, on end."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    first = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - first, lengths)
