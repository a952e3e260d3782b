"""Points as line-protocol text, in slices of bounded size.

``readings,site=a,unit=c value=3.7 1704067628812983000``: the series, its tags, its
fields and the time in nanoseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = 1000  # lines of one request


def plain_decimal(number: Column) -> Column:
    """A finite double as decimal text without an exponent, with a fractional part
    and the fewest digits that read back as the same number."""
    text = number.cast("string")
    # Long texts and those of the smallest numbers can hold a digit too many.
    shorter = [F.format_string(f"%.{digits}e", number) for digits in (0, 14, 15, 16)]
    best = F.when((F.length(text) < 18) & ~F.contains(text, F.lit("E")), text)
    for candidate in shorter:
        best = best.when(candidate.cast("double") == number, candidate)
    best = best.otherwise(text)
    pattern = r"\A(-?)(\d)(?:\.(\d+?)0*)?[eE]([+-]?\d+)\z"
    sign, first, rest, power = (F.regexp_extract(best, pattern, i) for i in (1, 2, 3, 4))
    digits, shift = F.concat(first, F.when(rest != "0", rest).otherwise("")), power.try_cast("int")
    # The point belongs after ``shift`` more digits, or before that many zeros.
    filled = F.rpad(digits, F.greatest(shift + 2, F.length(digits)), "0")
    large = F.concat(sign, F.substring(filled, F.lit(1), shift + 1), F.lit("."), F.substring(filled, shift + 2, F.length(filled)))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    return F.when(~best.rlike("[eE]"), best).when(shift >= 0, large).otherwise(small)


def point_line(series: Column, entries: Column, time_ns: Column) -> Column:
    """The line of a point.  Fields that are not finite numbers and entries without
    a name can't be written and are left out; a point without any other field
    gets ``value=1.0``."""

    def joined(kind: str, fits, text) -> Column:
        own = F.filter(entries, lambda e: (e["kind"] == kind) & (e["name"] != "") & fits(e))
        return F.transform(F.array_sort(F.transform(own, lambda e: F.struct(e["name"].alias("name"), text(e).alias("text")))), lambda e: F.concat(e["name"], F.lit("="), e["text"]))

    tags = joined("tag", lambda e: e["text"].isNotNull(), lambda e: F.regexp_replace(e["text"], "([,= ])", r"\\$1"))
    fields = joined("field", lambda e: F.abs(e["number"]) < float("inf"), lambda e: plain_decimal(e["number"]))
    fields = F.when(F.size(fields) > 0, fields).otherwise(F.array(F.lit("value=1.0")))
    return F.concat_ws(" ", F.concat_ws(",", series, tags), F.concat_ws(",", fields), time_ns.cast("string"))


def in_slices(lines: DataFrame, limit: int = SLICE) -> DataFrame:
    """Number the rows so that no ``slice`` has more than ``limit`` of them.

    Rows are numbered within their task, so there is no sort of all rows.  Write
    the result before using it twice: a task that is repeated may see its rows
    in another order.
    """
    return lines.withColumn("slice", F.floor(F.monotonically_increasing_id() / limit))


def slice_texts(lines: DataFrame) -> DataFrame:
    """Each slice's request: its lines joined by newlines."""
    return lines.groupBy("slice").agg(F.count("*").alias("lines"), F.array_join(F.collect_list("line"), "\n").alias("request"))
