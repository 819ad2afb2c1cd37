"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

The components are found by subspace iteration. Every product of the covariance
and a few vectors is one pass over the data, spread over all tasks; the
covariance itself is never formed. Between passes, a Chebyshev polynomial damps
the part of the spectrum that isn't wanted. An orthonormal basis and the small
eigenproblem inside it (Rayleigh-Ritz) follow, until residuals prove the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwarden.llm.tables import saved

VALUES_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class Components:
    """Rows and exact sums of the fitted vectors, and their leading unit eigenvectors (as columns)."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vector: Column | str) -> Column:
    """Whether a vector exists and all its entries are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def blocks_of(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Blocks of whole-number vectors: their keys and the entries as the bytes of a 64-bit matrix.

    Vectors of the most common length stay (of equally common ones, the longest).
    """
    rows = vectors.select(F.col(key).alias("_key"), F.col(vector).cast("array<long>").alias("_x")).where("_x IS NOT NULL")
    length = rows.groupBy(F.size("_x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = length.d if length else 1
    step = max(1, VALUES_PER_BLOCK // d)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("_key"))
                matrix = part.column("_x").flatten().to_numpy(zero_copy_only=False).astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays([keys, pa.array([matrix], pa.binary()), pa.array([d], pa.int32())],
                                                 ["keys", "matrix", "d"])

    kind = rows.schema["_key"].dataType.simpleString()
    return rows.where(F.size("_x") == d).mapInArrow(cut, f"keys array<{kind}>, matrix binary, d int")


def _matrix(block: bytes, d: int) -> np.ndarray:
    return np.frombuffer(block, "<i8").reshape(-1, d)


def summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of what ``part`` returns for each (a flat array of one fixed length).

    Tasks add up their own blocks; Spark adds up the tasks.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block, d in zip(batch.column("matrix"), batch.column("d").to_pylist()):
                one = part(_matrix(block.as_buffer(), d))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = (blocks.select("matrix", "d").mapInArrow(add, f"cell long, value {kind}")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    return cells["value"].to_numpy()


class Covariance:
    """The covariance of the vectors in ``blocks``, known only by its products with other vectors."""

    def __init__(self, blocks: DataFrame):
        def totals(x: np.ndarray) -> np.ndarray:
            if len(x) * float(np.abs(x).max()) > 2.0 ** 62:
                raise OverflowError("entries are too large for exact sums of 64 bits")
            return np.append(x.sum(axis=0), len(x))

        self.blocks, found = blocks, summed(blocks, totals, "long")
        self.rows = int(found[-1]) if len(found) else 0
        self.sums = [int(v) for v in found[:-1]]
        self.passes = 0

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """Subtracts the mean: its whole part exactly, then the rest, so that no digits are lost."""
        whole = np.array([s // self.rows for s in self.sums])
        rest = np.array([s % self.rows / self.rows for s in self.sums])
        return lambda x: (x - whole) - rest

    def times(self, q: np.ndarray) -> np.ndarray:
        """The product with the columns of ``q``: one pass over the data."""
        centred, self.passes = self.centred(), self.passes + 1

        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return (c.T @ (c @ q)).ravel()

        return summed(self.blocks, part).reshape(q.shape) / self.rows

    def trace(self) -> float:
        centred = self.centred()
        return float(summed(self.blocks, lambda x: np.array([np.square(centred(x)).sum()]))[0]) / self.rows


def lowest_bound(v: Covariance, d: int, steps: int, rng: np.random.Generator) -> float:
    """A lower bound of the smallest eigenvalue, from a few Lanczos steps and their residual."""
    q, before, beta, alphas, betas = rng.standard_normal(d), np.zeros(d), 0.0, [], []
    q /= np.linalg.norm(q)
    for _ in range(min(steps, d)):
        w = v.times(q[:, None])[:, 0] - beta * before
        alphas.append(float(w @ q))
        w -= alphas[-1] * q
        beta = float(np.linalg.norm(w))
        if beta <= 1e-12 * abs(alphas[0]):
            break
        betas.append(beta)
        before, q = q, w / beta
    inner = np.diag(alphas) + np.diag(betas[:len(alphas) - 1], 1) + np.diag(betas[:len(alphas) - 1], -1)
    return max(0.0, float(np.linalg.eigvalsh(inner)[0]) - beta)


def chebyshev(v: Covariance, q: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """Apply the polynomial that stays small on eigenvalues from ``low`` to ``high`` and grows beyond.

    Scaled so that the part at ``top`` keeps its size, which prevents overflow.
    """
    half, middle = (high - low) / 2, (high + low) / 2
    first = sigma = half / (top - middle)
    before, now = q, (v.times(q) - middle * q) * (sigma / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, (v.times(now) - middle * now) * (2 * following / half) - sigma * following * before
        sigma = following
    return now


def leading_components(blocks: DataFrame, count: int = 32, guard: int = 16, degree: int = 10, tolerance: float = 1e-12,
                       rounds: int = 60, seed: int = 7) -> Components:
    """The ``count`` leading eigenpairs of the covariance of all vectors in ``blocks``.

    ``guard`` further vectors speed up convergence. A pair is certified once its residual is
    below ``tolerance`` of the largest eigenvalue; if some isn't after ``rounds``
    filters, ``ArithmeticError`` is raised. Components without variance are left
    out, so fewer than ``count`` may come back: none for a single vector.
    """
    v = Covariance(blocks)
    d = len(v.sums)
    if v.rows < 2:
        return Components(v.rows, v.sums, np.zeros((d, 0)), np.zeros(0), 0.0)
    trace, rng = v.trace(), np.random.default_rng(seed)
    if trace == 0:
        return Components(v.rows, v.sums, np.zeros((d, 0)), np.zeros(0), 0.0)
    size = min(d, count + guard)
    low = lowest_bound(v, d, 8, rng)
    q = np.linalg.qr(v.times(rng.standard_normal((d, size))))[0]
    for _ in range(rounds):
        image = v.times(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        wanted = int((values[:count] > 1e-12 * values[0]).sum())
        off = np.linalg.norm(image[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0)
        if off.max() <= tolerance * values[0]:
            return Components(v.rows, v.sums, q[:, :wanted], values[:wanted], trace)
        high = max(values[-1], low + 1e-6 * values[0])
        q = np.linalg.qr(chebyshev(v, q, low, high, max(values[0], high * 1.001), degree))[0]
    raise ArithmeticError(f"components not certified after {rounds} filters: residual {off.max() / values[0]:.1e}")


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", count: int = 32) -> DataFrame:
    """Per vector and component (from 1, by falling variance): the vector's whitened coordinate.

    ``vector`` holds whole numbers, such as scaled and rounded embeddings, so
    that sums are exact and any spread of the rows gives one mean. Returns
    ``key``, ``component``, ``n`` (fitted vectors), ``deviation`` (the squared distance
    from the mean, times n squared, exact), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    whitened covariance is from the identity). Null vectors and those of another
    length than most get no rows. Repeated rows count as often as they occur.
    """
    blocks = saved(blocks_of(vectors, key, vector), "vector-blocks")
    fit = leading_components(blocks, count)
    k, n, sums = len(fit.variances), fit.rows, np.array(fit.sums, dtype="int64")
    scaled = fit.axes / np.sqrt(fit.variances)
    centred = Covariance.centred(fit) if n else None

    def products(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled
        return np.append((w.T @ w).ravel(), w.sum(axis=0))

    error = 0.0
    if k:
        found = summed(blocks, products) / n
        error = float(np.abs(found[:k * k].reshape(k, k) - np.outer(found[k * k:], found[k * k:]) - np.eye(k)).max())
    shares = fit.variances / fit.total_variance if k else np.zeros(0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, block, d in zip(batch.column("keys"), batch.column("matrix"), batch.column("d").to_pylist()):
                x = _matrix(block.as_buffer(), d)
                away = n * x - sums
                if float(np.square(away.astype(float)).sum(axis=1).max()) > 2.0 ** 62:
                    raise OverflowError("deviations are too large for 64 bits")
                rows = len(x)
                yield pa.RecordBatch.from_arrays([
                    keys.values.take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype="int32"), rows)),
                    pa.array(np.full(rows * k, n)), pa.array(np.repeat(np.square(away).sum(axis=1), k)),
                    pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(shares, rows)), pa.array(np.full(rows * k, error))],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[key].dataType.simpleString()
    return blocks.where(F.lit(k > 0)).mapInArrow(project, f"`{key}` {kind}, component int, n long, deviation long, whitened double, "
                                                          "explained double, identity_error double")
