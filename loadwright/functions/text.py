"""Column functions for cleaning text.  All are native Spark expressions
(``Column -> Column``), so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col

# A decimal number: optional sign, digits with an optional point (at least one
# digit after it, or digits only), optional exponent; outer white space allowed.
NUMERIC_PATTERN = r"\A\s*[+-]?\d*\.?\d+([eE][+-]?\d+)?\s*\z"

# Postal code: digits, optionally a hyphen and more digits, nothing else.
ZIP_PATTERN = r"\A\s*(\d+)(?:-\d*)?\s*\z"


def strip_space(c) -> Column:
    """Remove outer white space (spaces, tabs, newlines, carriage returns)."""
    return F.regexp_replace(as_col(c), r"\A\s+|\s+\z", "")


def normalize_key(c) -> Column:
    """Snake-case key for a tag or field name.

    Lower-case, drop apostrophes, turn each run of characters other than
    ASCII a-z/0-9 into one ``_`` and trim ``_`` from both ends.
    ``Howard's 3rd car`` gives ``howards_3rd_car``.
    """
    s = F.lower(as_col(c))
    s = F.regexp_replace(s, "'", "")
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"\A_+|_+\z", "")


def normalize_value(c) -> Column:
    """Tag value: lower-case, collapse white space runs to one space, trim."""
    s = F.regexp_replace(F.lower(as_col(c)), r"\s+", " ")
    return F.regexp_replace(s, r"\A | \z", "")


def is_numeric(c) -> Column:
    """True when the text is a decimal number (exponent allowed); false for
    anything else and for null.  ``NaN``, ``Infinity``, hexadecimal and
    digit groups with ``_`` or ``,`` are not numbers."""
    return F.coalesce(as_col(c).cast("string").rlike(NUMERIC_PATTERN), F.lit(False))


def zip5(c) -> Column:
    """Five-digit postal code, or null.

    Outer white space is dropped; the value must be digits optionally followed
    by a hyphen and digits.  The first digit group is left-padded with zeros or
    cut to five characters.
    """
    d = F.regexp_extract(as_col(c), ZIP_PATTERN, 1)
    return F.when(d != "", F.lpad(d, 5, "0"))


def map_to_null(c, sentinels: Iterable, dtype: str) -> Column:
    """Replace listed sentinel values by null, matching exactly.

    Only sentinels of the column's own type apply: the string ``"-1"`` never
    matches an integer column and the integer ``-1`` never matches text.
    ``dtype`` is the column's Spark simple type name (``df.schema[c]``).
    """
    if dtype == "string":
        vals = [v for v in sentinels if isinstance(v, str)]
    elif dtype in ("bigint", "int", "smallint", "tinyint"):
        vals = [v for v in sentinels if isinstance(v, int) and not isinstance(v, bool)]
    elif dtype in ("double", "float"):
        vals = [v for v in sentinels if isinstance(v, (int, float)) and not isinstance(v, bool)]
    else:
        vals = []
    col = as_col(c)
    if not vals:
        return col
    return F.when(col.isin(vals), F.lit(None).cast(dtype)).otherwise(col)


def blank_to_null(c) -> Column:
    """The exact empty string becomes null."""
    col = as_col(c)
    return F.when(col != "", col)


def squeeze_space(c) -> Column:
    """Trim outer white space and collapse inner runs to one space; case kept."""
    return strip_space(F.regexp_replace(as_col(c), r"\s+", " "))
