"""Exact copies are grouped by whole text, also where fingerprints collide."""

from collections import defaultdict

import pytest

from loadwright.llm.exact_copies import CHUNK, PRIME, _bases, _fingerprints, drop_exact_copies, exact_copies

LONG = "ab" * CHUNK
ROWS = [(1, "a"), (1, "a"), (2, None), (3, ""), (None, "a"), (None, "zz"), (None, "zz"), (5, LONG + "b"), (6, LONG + "c"), (7, LONG + "b"),
        (8, "ab"), (9, "ba"), (10, "\0a"), (11, "é"), (12, "é"), (13, "ab ")] + [(100 + i, "one text") for i in range(300)]


def plain(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    out = []
    for ids in groups.values():
        keep = max(ids, key=lambda i: (i is not None, i or 0))
        seen = False
        for i in ids:
            out.append((i or 0, keep or 0, len(ids), i == keep and not seen))
            seen |= i == keep
    return sorted(out)


@pytest.mark.parametrize("residues", [4, 0])
def test_groups_equal_plain_grouping(spark, residues):
    # Without residues all texts of one length collide until comparison tells them apart.
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(6).withColumnRenamed("doc_id", "row").selectExpr("*", "row as size", "1 as copies")
    found = exact_copies(docs, id_col="row", residues=residues)
    assert sorted((r.doc.row or 0, r.keep_id or 0, r.copies, r.kept) for r in found.collect()) == plain(ROWS)


def test_removal_keeps_one_whole_row_for_each_text(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    kept = drop_exact_copies(docs).collect()
    assert sorted((r.text or "") for r in kept) == sorted({text or "" for _, text in ROWS})
    assert drop_exact_copies(docs.limit(0)).collect() == []


def test_shares_of_chunks_add_up_to_the_fingerprint_of_the_text(spark):
    text = bytes(range(256)) * 20
    cuts = [0, 1, 700, 700, 3000, len(text)]
    pieces = [(1, 1, len(text), text[a:b], len(text) - b) for a, b in zip(cuts, cuts[1:])]
    found = _fingerprints(spark.createDataFrame(pieces, "row bigint, id bigint, size bigint, chunk binary, after bigint"), 3).first()["mark"]
    want = []
    for base in _bases(3):
        value = 0
        for byte in text:
            value = (value * int(base) + byte) % PRIME
        want.append(value)
    assert found == want
