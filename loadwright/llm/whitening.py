"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The covariance matrix is never formed.  All that is asked of the vectors is its
product with a few directions, one pass over the table in which every vector
is centred before it is multiplied.  The Jacobi-Davidson method finds the
components from such products: it keeps a growing subspace, takes the best
directions in it (Rayleigh-Ritz), and extends it by corrections that a few steps
of MINRES find.  Directions that are exact to double precision are locked.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table, scratch_path

INNER_STEPS = 3  # of MINRES for a correction
SUBSPACE = 1024  # directions kept before a restart
EXACT = 16 * np.finfo(float).eps  # residual, in terms of the largest eigenvalue
ROUNDS = 1000  # of corrections; far more than needed
BLOCK = 4096  # vectors packed together
TASKS = 4000  # at most in a pass, each of which returns one small matrix

Product = Callable[[np.ndarray], np.ndarray]


def _unit(columns: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the bases ``against``."""
    for _ in range(2):  # twice, as rounding leaves a rest
        for basis in against:
            columns = columns - basis @ (basis.T @ columns)
        size = np.linalg.norm(columns, axis=0)
        columns = columns[:, size > 0] / size[size > 0]
        left, values, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, values > 1e-8]
    return columns


def _minres(apply: Product, wanted: np.ndarray) -> np.ndarray:
    """Approximate solutions of ``apply(x) = wanted``, for all columns at once."""

    def ratio(a, b):
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    beta = np.linalg.norm(wanted, axis=0)
    now, rest, found = ratio(wanted, beta + 0 * wanted), beta, np.zeros_like(wanted)
    before = step = step_before = np.zeros_like(wanted)
    cos = cos_before = np.ones_like(beta)
    sin = sin_before = beta = np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        image = apply(now)
        alpha = (now * image).sum(axis=0)
        image = image - alpha * now - beta * before
        next_beta = np.linalg.norm(image, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        length = np.hypot(diagonal, next_beta)
        new = ratio(now - sin_before * beta * step_before - (sin * alpha + cos_before * cos * beta) * step, length + 0 * now)
        cos_before, sin_before = cos, sin
        cos, sin = ratio(diagonal, length), ratio(next_beta, length)
        found = found + cos * rest * new
        rest = -sin * rest
        step_before, step = step, new
        before, now, beta = now, ratio(image, next_beta + 0 * image), next_beta
    return found


def leading_directions(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors (as
    columns) of a symmetric matrix with no negative eigenvalues, of which only
    the product with a few columns is known."""
    count = min(count, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _unit(np.random.default_rng(7).standard_normal((size, min(2 * count, size))))
    images = product(basis)
    for _ in range(ROUNDS):
        inner = basis.T @ images
        ritz, mix = np.linalg.eigh((inner + inner.T) / 2)
        ritz, basis, images = ritz[::-1], basis @ mix[:, ::-1], images @ mix[:, ::-1]
        missing = count - len(values)
        residual = images[:, :missing] - basis[:, :missing] * ritz[:missing]
        scale = max(ritz[0], *values, np.finfo(float).tiny)
        whole = basis.shape[1] + len(values) == size
        exact = (np.linalg.norm(residual, axis=0) <= EXACT * scale) | whole
        # Only a run from the top is locked: a larger one may still appear above the others.
        done = missing if exact.all() else int(np.argmin(exact))
        locked, values = np.column_stack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        basis, images, ritz, residual = basis[:, done:], images[:, done:], ritz[done:], residual[:, done:]
        if len(values) == count:
            break
        known = np.column_stack([locked, basis[:, : count - len(values)]])

        def projected(columns: np.ndarray) -> np.ndarray:
            image = product(columns) - columns * ritz[: columns.shape[1]]
            return image - known @ (known.T @ image)

        if basis.shape[1] + residual.shape[1] > SUBSPACE:
            basis, images = basis[:, : SUBSPACE // 2], images[:, : SUBSPACE // 2]
        more = _unit(_minres(projected, known @ (known.T @ residual) - residual), locked, basis)
        if more.shape[1] == 0:
            more = _unit(np.random.default_rng(basis.shape[1]).standard_normal((size, count)), locked, basis)
        basis, images = np.column_stack([basis, more]), np.column_stack([images, product(more)])
    else:
        raise ArithmeticError(f"only {len(values)} of {count} directions were found")
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


@dataclass
class Whitening:
    """What a table of vectors was fitted to."""

    count: int  # vectors
    sums: np.ndarray  # of each dimension; exact for whole numbers up to 2**53
    variances: np.ndarray  # along the directions, falling
    directions: np.ndarray  # as columns
    total: float  # variance of all dimensions together
    identity_error: float  # largest entry of the whitened covariance minus the identity

    @property
    def scaled(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, column: str, count: int) -> Whitening | None:
    """The ``count`` leading components of an array column without nulls, or as
    many as have any variance; None for a table without vectors.

    All vectors must have one length.  They are packed once into a table of
    blocks, which each pass reads.
    """
    spark, path = vectors.sparkSession, scratch_path(vectors.sparkSession, "whitening")

    def pack(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                own = batch.column(0).slice(start, BLOCK)
                values = own.flatten().to_numpy(zero_copy_only=False).astype("<f8")
                yield pa.RecordBatch.from_arrays([pa.array([len(own)], pa.int64()), pa.array([values.tobytes()])], names=["n", "block"])

    vectors.select(column).mapInArrow(pack, "n bigint, block binary").write.parquet(path)
    blocks = spark.read.parquet(path).coalesce(TASKS)
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return None

    def summed(work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``work(block)`` over all blocks."""

        def part(batches):
            own = None
            for batch in batches:
                for rows, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                    result = work(np.frombuffer(block.as_buffer(), dtype="<f8").reshape(rows, -1))
                    own = result if own is None else own + result
            if own is not None:
                yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()])], names=["part"])

        parts = blocks.mapInArrow(part, "part binary").collect()
        return np.sum([np.frombuffer(row["part"]) for row in parts], axis=0)

    sums = summed(lambda block: block.sum(axis=0))
    mean, size = sums / n, len(sums)
    total = float(summed(lambda block: ((block - mean) ** 2).sum(keepdims=True)[0])[0]) / n

    def product(columns: np.ndarray) -> np.ndarray:
        def centred(block):
            own = block - mean
            return own.T @ (own @ columns)

        return summed(centred).reshape(size, -1) / n

    variances, directions = leading_directions(product, size, count)
    useful = variances > 1e-12 * max(total, np.finfo(float).tiny)
    found = Whitening(n, sums, variances[useful], directions[:, useful], total, 0.0)
    if useful.any():
        scaled = found.scaled
        middle = summed(lambda block: ((block - mean) @ scaled).sum(axis=0)) / n

        def spread(block):
            own = (block - mean) @ scaled - middle
            return own.T @ own

        found.identity_error = float(np.abs(summed(spread).reshape(len(middle), -1) / n - np.eye(len(middle))).max())
    return found


def whitened(column: str, model: Whitening) -> Column:
    """The vectors of an array column as seen along the model's components,
    each of which has mean 0 and variance 1 over the fitted vectors."""
    mean, scaled = model.sums / model.count, model.scaled

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        own = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), len(mean))
        return pa.FixedSizeListArray.from_arrays(pa.array(((own - mean) @ scaled).ravel()), scaled.shape[1]).cast(pa.list_(pa.float64()))

    return project(column)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector can be whitened.  Left out are vectors that are null
    or empty, hold nulls or non-finite numbers, or have another length than most."""
    entry = F.col(column)
    fine = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(entry.isNotNull() & (F.size(entry) > 0) & fine)
    usual = rows.groupBy(F.size(entry).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(entry) == (usual["n"] if usual else 0))


def whitened_embeddings(spark: SparkSession, sf_dir: str, count: int = 8) -> DataFrame:
    """Every embedding along the leading components of all of them, one row per
    vector and component, with how much of the variance the component explains.

    Entries are whole numbers, 1024 to a unit, so that ``deviation``, a vector's
    squared distance from the mean times the squared number of vectors, is exact;
    it is null where 64 bits can't hold it.
    """
    rows = usable(read_table(spark, sf_dir, "embeddings"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    rows = rows.select("vec_id", whole.alias("x"))
    model = fit_whitening(rows, "x", count)
    if model is None or not len(model.variances):
        names = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], names)
    n, sums = F.lit(model.count).cast("bigint"), F.lit([int(s) for s in model.sums]).cast("array<bigint>")
    off = F.zip_with("x", sums, lambda x, s: (n * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    shares = F.lit([float(v / model.total) for v in model.variances])
    return rows.select("vec_id", deviation.try_cast("bigint").alias("deviation"), F.posexplode(whitened("x", model)).alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
