"""Validity spans and as-of lookups against plain Python versions of their rules."""

import datetime as dt
import random

from loadwright.operators.versions import as_of_join, continued_spans, version_spans

START = dt.datetime(2024, 3, 30)
UPDATE = "account bigint, seen timestamp_ntz, number bigint, city string, zip string"


def hours(n):
    return START + dt.timedelta(hours=n)


def made_up_updates(count=400, seed=1):
    """Few values, so that many updates change nothing; account 1 is busy."""
    draw = random.Random(seed)
    return [(draw.choice([1, 1, 1, 2, 3, 4]), hours(draw.randrange(200)), i, draw.choice(["Oslo", "Bonn", None]), draw.choice(["1", None]))
            for i in range(count)]


def plain_spans(updates):
    latest = {}
    for account, seen, number, *values in updates:
        if number >= latest.get((account, seen), (-1,))[0]:
            latest[account, seen] = (number, tuple(values))
    spans = []
    for account in {a for a, _ in latest}:
        own = sorted((seen, values) for (a, seen), (_, values) in latest.items() if a == account)
        starts = [row for i, row in enumerate(own) if i == 0 or own[i - 1][1] != row[1]]
        ends = [seen for seen, _ in starts[1:]] + [None]
        spans += [(account, seen, end, *values) for (seen, values), end in zip(starts, ends)]
    return sorted(spans, key=str)


def spans(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


ARGS = (["account"], "seen", ["city", "zip"], ["number"])


def test_spans_equal_a_plain_scan(spark):
    updates = made_up_updates()
    assert spans(version_spans(spark.createDataFrame(updates, UPDATE), *ARGS)) == plain_spans(updates)


def test_an_address_that_returns_is_a_new_version(spark):
    updates = [(1, hours(0), 1, "Oslo", None), (1, hours(50), 2, "Bonn", None), (1, hours(51), 3, "Oslo", None), (1, hours(52), 4, "Oslo", None)]
    found = spans(version_spans(spark.createDataFrame(updates, UPDATE), *ARGS))
    assert [(r[1], r[2], r[3]) for r in found] == [(hours(0), hours(50), "Oslo"), (hours(50), hours(51), "Bonn"), (hours(51), None, "Oslo")]


def test_batches_give_the_spans_of_one_load(spark):
    updates = made_up_updates(seed=2)
    closed, still_open = [], spark.createDataFrame([], "account bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, city string, zip string")
    for low, high in ((0, 60), (60, 61), (61, 200)):
        batch = spark.createDataFrame([u for u in updates if hours(low) <= u[1] < hours(high)], UPDATE)
        now = continued_spans(still_open, batch, *ARGS).collect()
        closed += [tuple(r) for r in now if r.valid_to]
        still_open = spark.createDataFrame([r for r in now if not r.valid_to], still_open.schema)
    assert sorted(closed + [tuple(r) for r in still_open.collect()], key=str) == plain_spans(updates)


def test_rows_meet_the_version_of_their_time(spark):
    updates = made_up_updates(seed=3)
    versions = plain_spans(updates)
    draw = random.Random(4)
    rows = [(draw.choice([1, 1, 2, 5]), hours(draw.randrange(-20, 260)), i) for i in range(300)] + [(1, None, 900)]
    table = version_spans(spark.createDataFrame(updates, UPDATE), *ARGS)
    found = as_of_join(spark.createDataFrame(rows, "account bigint, day timestamp_ntz, row bigint"), table, ["account"], "day")

    def version(account, day):
        held = [v[3:] for v in versions if day and v[0] == account and v[1] <= day and (v[2] is None or v[2] > day)]
        return held[0] if held else (None, None)

    assert sorted(tuple(r) for r in found.select("row", "city", "zip").collect()) == [(i, *version(a, d)) for a, d, i in sorted(rows, key=lambda r: r[2])]


def test_a_gap_between_versions_has_no_values(spark):
    versions = spark.createDataFrame([(1, hours(0), hours(5), "Oslo"), (1, hours(9), None, "Bonn")], "account bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, city string")
    rows = spark.createDataFrame([(1, hours(n)) for n in (-1, 0, 4, 5, 8, 9)], "account bigint, day timestamp_ntz")
    found = as_of_join(rows, versions, ["account"], "day").orderBy("day")
    assert [r.city for r in found.collect()] == [None, "Oslo", "Oslo", None, None, "Bonn"]


def test_a_busy_key_is_split_by_day(spark):
    """Windows over a key alone see one row for each of its days."""
    updates = spark.createDataFrame(made_up_updates(), UPDATE)
    plan = version_spans(updates, *ARGS)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window [last(" in line]
    assert windows
    assert all("last(_end" in line or "_day" in line.split("windowspecdefinition(")[1].split(" ASC")[0].split(" DESC")[0].rpartition(",")[0] for line in windows)
