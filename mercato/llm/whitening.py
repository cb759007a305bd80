"""Embeddings whitened along their principal components.

The components come from spectral divide and conquer. The polar factor of the
covariance, shifted by a value inside its spectrum, gives the projector on all
eigenvectors above the shift; the two subspaces are then split in the same way
until each holds one component. The polar factor is found by dynamically weighted
Halley steps on QR factorisations (QDWH), which need no inverse.

Spark sums the vectors and their products. Only the covariance, whose size follows
the vectors' length and not their number, comes together in one place; what is
learned from it is broadcast to whiten every row where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import stage

COMPONENTS = 8

# Entries become whole numbers: this many steps to 1, counted from OFFSET below 0.
STEPS, OFFSET = 1024, 100_000

# Vectors worked on together.
_ROWS = 4000

_EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix that isn't singular."""
    x, low = a / max(np.linalg.norm(a), 1e-300), _EPS
    eye = np.eye(len(a))
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        alpha = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q = np.linalg.qr(np.concatenate([np.sqrt(gamma) * x, eye]))[0]
        new = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[: len(a)] @ q[len(a) :].T
        low = min(1.0, low * (alpha + beta * low**2) / (1 + gamma * low**2))
        step, x = np.linalg.norm(new - x), new
        if step < 1e-10 and 1 - low < 1e-8:
            break
    return x


def split_spectrum(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the eigenvectors above and below some value inside
    the spectrum of a symmetric matrix; None if all eigenvalues are equal."""
    size, diagonal = len(a), np.diag(a)
    spread = np.linalg.norm(a - diagonal.mean() * np.eye(size))
    if spread <= 4 * _EPS * size * max(np.linalg.norm(a), 1e-300):
        return None
    # The mean always lies inside; the median splits more evenly. Near an eigenvalue the next shift is tried.
    nudges = diagonal.mean() + rng.uniform(-0.1, 0.1, 40) * spread / size
    for shift in (np.median(diagonal), diagonal.mean(), *nudges):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            basis = np.linalg.qr(projector @ rng.standard_normal((size, above)), mode="complete")[0]
            basis = np.linalg.qr(np.concatenate([projector @ basis[:, :above], basis[:, above:]], 1))[0]
            return basis[:, :above], basis[:, above:]
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns."""
    rng = np.random.default_rng(0)
    done, open_spaces = [], [np.eye(len(covariance))]
    while open_spaces:
        basis = open_spaces.pop()
        inner = basis.T @ covariance @ basis
        halves = split_spectrum((inner + inner.T) / 2, rng) if basis.shape[1] > 1 else None
        if halves is None:
            done.append(basis)
        else:
            open_spaces += [basis @ half for half in halves]
    vectors = np.concatenate(done, 1) if done else covariance
    values = np.einsum("ij,ik,kj->j", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    return values[order], vectors * np.where(vectors[np.abs(vectors).argmax(0), np.arange(len(order))] < 0, -1, 1)


@dataclass
class Whitening:
    """What is learned from all vectors: their number and sums, and the chosen
    components with their eigenvalues and share of the whole variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each row the sum of (n * x - sums)², exactly."""
        n, mean = self.n, self.sums // self.n
        rest, y = self.sums - n * mean, x - mean
        if np.abs(y).max(initial=0) >= 1 << 24:
            return [sum((n * v - r) ** 2 for v, r in zip(row, rest.tolist())) for row in y.tolist()]
        high, low = rest >> 20, rest & 0xFFFFF
        own, rests = (y * y).sum(1).tolist(), sum(r * r for r in rest.tolist())
        return [n * n * a - 2 * n * ((b << 20) + c) + rests for a, b, c in zip(own, (y @ high).tolist(), (y @ low).tolist())]


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The vectors as whole numbers, some rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            x = np.floor(STEPS * part.column("embedding").flatten().to_numpy().astype(np.float64))
            if np.abs(x).max(initial=0) > 1 << 52:
                raise ValueError("a vector's entries are too large to be counted exactly")
            yield part, (x.astype(np.int64) + OFFSET).reshape(part.num_rows, -1)


def complete_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows without null or non-finite entries.
    Where lengths differ, only the longest vectors stay."""
    whole = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.select("vec_id", "embedding").where(whole & (F.size("embedding") > 0))
    longest = whole.agg(F.max(F.size("embedding"))).first()[0]
    return whole.where(F.size("embedding") == (longest or 0))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all of ``vectors`` (complete ones); None if there are none.

    Components without variance are left out.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for _, x in _steps(batches):
            n, total = n + len(x), x.sum(0) + (0 if total is None else total)
        if n:
            yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(len(total))), "total": pa.array(total), "n": pa.array([n] * len(total))})

    found = vectors.select("embedding").mapInArrow(add_up, "at long, total long, n long").groupBy("at").agg(F.sum("total"), F.sum("n")).orderBy("at").collect()
    if not found:
        return None
    n, sums = found[0][2], np.array([r[1] for r in found], np.int64)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for _, x in _steps(batches):
            y = x - sums / n
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(len(total))), "products": pa.array(list(total), pa.list_(pa.float64()))})

    def gather(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(p.column("products").flatten().to_numpy().reshape(p.num_rows, -1).sum(0) for p in parts)
        yield pa.RecordBatch.from_pydict({"at": pa.array([key[0].as_py()], pa.int64()), "products": pa.array([total], pa.list_(pa.float64()))})

    schema = "at long, products array<double>"
    rows = vectors.select("embedding").mapInArrow(multiply, schema).groupBy("at").applyInArrow(gather, schema).collect()
    covariance = np.array([r["products"] for r in sorted(rows)]) / n
    values, axes = principal_components((covariance + covariance.T) / 2)
    kept = np.flatnonzero(values > 1e-12 * max(values[0], 0))[:components]
    return Whitening(n, sums, values[kept], axes[:, kept], values[kept] / max(np.trace(covariance), 1e-300))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, ``whitened`` (an entry for each component) and ``deviation``,
    the exact sum of (n * x - sums)² over all dimensions."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)  # as large as the kept components

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _steps(batches):
            exact = pa.array([Decimal(v) for v in shared.value.deviations(x)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(list(shared.value.whiten(x)), pa.list_(pa.float64())), exact], ["vec_id", "whitened", "deviation"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of ``whitened`` is from the identity, at most."""
    at = [F.col("whitened")[k] for k in range(components)]
    cells = [F.abs(F.covar_pop(at[i], at[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return max(whitened.agg(*cells).first()) if cells else 0.0


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vectors`` (vec_id, embedding) along their first principal components.

    One row for each complete vector and component: vec_id, ``component`` (from
    1, by falling variance), ``n``, ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``. Without complete vectors, or where all are equal, there
    are no rows. Null and repeated ids stay as they are.
    """
    complete = complete_vectors(vectors)
    model = fit_whitening(complete, components)
    if model is None or not len(model.values):
        kind = vectors.schema["vec_id"].dataType.simpleString()
        schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)
    rows = stage(whiten(complete, model), "whitened")
    error = identity_error(rows, len(model.values))
    long = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*(F.lit(float(v)) for v in model.explained))
    return long.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``embeddings`` along their first eight components."""
    found = whitened_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
