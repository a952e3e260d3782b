"""Whitening and hard negatives equal plain numpy versions of their rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadwright.llm import hard_negatives as negatives
from loadwright.llm import whitening


@pytest.mark.parametrize(("size", "decay"), [(1, 1.0), (5, 1.0), (40, 0.9), (300, 0.97), (300, 0.5)])
def test_leading_directions_are_eigenvectors(size, decay):
    rng = np.random.default_rng(size)
    basis, _ = np.linalg.qr(rng.standard_normal((size, size)))
    values = 3 * decay ** np.arange(size)
    matrix = (basis * values) @ basis.T
    found, directions = whitening.leading_directions(lambda columns: matrix @ columns, size, 8)
    assert np.allclose(found, values[:8], rtol=0, atol=1e-14 * size)
    assert np.abs(matrix @ directions - directions * found).max() < 1e-13
    assert np.abs(directions.T @ directions - np.eye(len(found))).max() < 1e-13


def test_a_restart_keeps_the_best_directions(monkeypatch):
    monkeypatch.setattr(whitening, "SUBSPACE", 32)
    values = 0.8 ** np.arange(200)
    found, _ = whitening.leading_directions(lambda columns: values[:, None] * columns, 200, 4)
    assert np.allclose(found, values[:4], rtol=0, atol=1e-14)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    values = np.rint(rng.standard_normal((500, 6)) * [900, 500, 300, 200, 100, 0] + 1e5).astype(int)
    odd = [(1000, None), (1001, []), (1002, [1] * 5), (1003, [1, 2, None, 4, 5, 6])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + odd, "id bigint, v array<bigint>")
    rows = whitening.usable(rows, "v")
    model = whitening.fit_whitening(rows, "v", 8)
    assert model.count == 500
    assert model.sums.tolist() == values.sum(axis=0).tolist()
    assert len(model.variances) == 5  # the last dimension does not vary
    centred = values - values.mean(axis=0)
    assert np.allclose(model.variances, np.linalg.eigvalsh(centred.T @ centred / 500)[:0:-1], rtol=1e-12)
    got = np.array([r[0] for r in rows.orderBy("id").select(whitening.whitened("v", model)).collect()])
    assert np.abs(np.cov(got.T, bias=True) - np.eye(5)).max() < 1e-12
    assert model.identity_error < 1e-12


def test_tables_without_vectors_give_no_rows(spark, tmp_path):
    schema = "vec_id bigint, embedding array<float>, label int"
    for data in ([], [(1, None, 1)], [(1, [0.5, 0.5], 1), (1, [0.5, 0.5], 1)]):
        path = str(tmp_path / str(len(data)) / str(bool(data)))
        spark.createDataFrame(data, schema).write.parquet(f"{path}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, path).count() == 0
        rows = spark.read.parquet(f"{path}/embeddings.parquet")
        assert negatives.embedding_negatives(rows, F.lit(True)).count() == 0


@pytest.mark.parametrize("largest", [3, 100, 1_000_000])
def test_scores_from_remainders_are_exact(largest):
    rng = np.random.default_rng(largest)
    rows, anchors = (rng.integers(-largest, largest + 1, (n, 700)) for n in (30, 20))
    assert (negatives.exact_scores(rows, anchors, 700 * largest**2) == rows @ anchors.T).all()


def plain_negatives(rows, anchors, positives=5, negatives=3):
    out = []
    for anchor, own, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, label) for i, label, v in rows)
        matches = [(i, -s) for s, i, label in scored if label == own and i != anchor][:positives]
        for match, high in matches:
            hard = [(i, -s) for s, i, label in scored if label != own and 50 * high <= -100 * s <= 95 * high][:negatives]
            out += [(anchor, match, rank, i, high, score) for rank, (i, score) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 7])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ANCHORS", block)
    rng = np.random.default_rng(5)
    # Few values make many ties; the first vectors are zero.
    rows = [(i, int(rng.integers(0, 3)), [0] * 4 if i < 3 else rng.integers(-2, 6, 4).tolist()) for i in range(200)]
    odd = [(None, 1, [1, 1, 1, 1]), (900, None, [9, 9, 9, 9]), (901, 1, None), (902, 1, [9, None, 9, 9]), (903, 1, [9]), rows[20]]
    table = spark.createDataFrame(rows + odd, "id bigint, label int, vector array<bigint>").withColumn("score", F.lit("a")).repartition(5)
    found = negatives.hard_negatives(table, F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(rows, set(range(0, 200, 10)))


def test_scores_beyond_the_exact_range_are_an_error(spark):
    rows = spark.createDataFrame([(1, 1, [1 << 40]), (2, 1, [1 << 40])], "id bigint, label int, vector array<bigint>")
    with pytest.raises(ValueError, match="too large"):
        negatives.hard_negatives(rows, F.lit(True))
