"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs after rotations learned so that signs
lose little (iterative quantisation). A code is cut into substrings of eight
bits, each with an index from value to rows. If two codes differ in at most r
bits, one of their substrings differs in at most its part of r, so probing the
near values of every substring finds every code within r. What is found is
ranked by the exact inner product of the original vectors.

Rows are indexed where they lie. Queries travel to the rows in blocks of a
fixed size, so neither side has to fit one machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.common import stage, take_ranges

NEAREST = 20

# Rows that the rotations and the radius are learned from.
TRAIN_ROWS = 4000

# Rotations per code: more bits tell near from far better.
ROTATIONS = 3

# Share of a training row's true neighbours that the radius must reach.
REACH = 0.97

# Queries sent to all rows at a time, and rows indexed together.
QUERY_BLOCK, ROW_BLOCK = 20_000, 100_000

_ONES = np.array([bin(v).count("1") for v in range(256)], np.uint8)


class Coder:
    """Learned codes. ``longest`` is the greatest length of any vector: adding
    sqrt(longest² - length²) as a coordinate turns the largest inner product
    into the smallest angle."""

    def __init__(self, sample: np.ndarray, longest: float, k: int = NEAREST) -> None:
        self.longest = longest
        rng, x = np.random.default_rng(0), self.extend(sample)
        self.rotations = []
        for _ in range(ROTATIONS):
            turn = np.linalg.qr(rng.standard_normal((x.shape[1],) * 2))[0]
            for _ in range(30):
                u, _, v = np.linalg.svd(x.T @ np.sign(x @ turn))
                turn = u @ v
            self.rotations.append(turn)
        codes, asked = self.codes(x), self.codes(self.extend(sample[:300], False))
        far = np.array([_ONES[codes ^ q].sum(1) for q in asked]).reshape(len(asked), len(codes))
        near = np.argsort(-(sample[:300] @ sample.T), axis=1)[:, 1 : k + 1]
        found = np.take_along_axis(far, near, 1)
        self.radius = int(np.quantile(found, REACH)) if found.size else 8 * codes.shape[1]

    def extend(self, x: np.ndarray, rows: bool = True) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (x**2).sum(1), 0)) if rows else np.zeros(len(x))
        return np.concatenate([x, rest[:, None]], 1)

    def codes(self, extended: np.ndarray) -> np.ndarray:
        return np.packbits(np.concatenate([extended @ r > 0 for r in self.rotations], 1), axis=1)


class MultiIndex:
    """One inverted list for every value of every substring of the codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.rows = [np.argsort(c, kind="stable") for c in codes.T]
        self.ends = [np.cumsum(np.bincount(c, minlength=256)) for c in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        parts = len(code)
        found = np.zeros(len(self.codes), bool)
        for j in range(parts):
            own = radius // parts - (j > radius % parts)
            values = np.flatnonzero(_ONES[np.arange(256) ^ code[j]] <= own) if own >= 0 else []
            if len(values):
                ends = self.ends[j][values]
                starts = np.where(values > 0, self.ends[j][values - 1], 0)
                found[self.rows[j][take_ranges(starts, ends - starts)]] = True
        rows = np.flatnonzero(found)
        return rows[_ONES[self.codes[rows] ^ code].sum(1) <= radius]


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has a direction: not null, not all zero, and
    without null or non-finite components."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the largest inner
    product among those found, itself excepted.

    Both tables have vec_id and embedding (one length throughout). Returns
    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.
    Rows that ``usable`` leaves out take no part. With fewer than ``k`` other
    rows all are returned.
    """
    spark = vectors.sparkSession
    vectors, queries = usable(vectors).select("vec_id", "embedding"), usable(queries).select("vec_id", "embedding")
    matrix = lambda rows: np.array([np.asarray(r, np.float64) for r in rows])
    schema = "query_id long, vec_id long, score double"
    length = F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double"))
    longest = vectors.agg(F.max(F.sqrt(length))).first()[0]
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAIN_ROWS).toPandas()
    coder = Coder(matrix(sample["embedding"]), longest, k)

    def search(asked_ids: np.ndarray, asked: np.ndarray):
        def block(ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
            index = MultiIndex(coder.codes(coder.extend(x)))
            out: list[tuple] = []
            for q, v, code in zip(asked_ids, asked, coder.codes(coder.extend(asked, False))):
                radius = coder.radius
                rows = index.within(code, radius)
                while len(rows) < min(k + 1, len(ids)):  # too few: look further
                    radius += 8
                    rows = index.within(code, radius)
                rows = rows[ids[rows] != q]
                scores = (x[rows] * v).sum(1)
                if len(rows) > k:
                    close = scores >= np.partition(scores, -k)[-k]
                    rows, scores = rows[close], scores[close]
                best = np.lexsort((ids[rows], -scores))[:k]
                out.append((np.full(len(best), q), ids[rows[best]], scores[best]))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

        def run(batches):
            ids, rows = [], []
            for batch in batches:
                ids += batch.column("vec_id").to_pylist()
                rows.append(np.asarray(batch.column("embedding").flatten(), np.float64).reshape(batch.num_rows, -1))
                if len(ids) >= ROW_BLOCK:
                    yield block(np.array(ids), np.concatenate(rows))
                    ids, rows = [], []
            if ids:
                yield block(np.array(ids), np.concatenate(rows))

        return run

    # Queries come in id order, a block of fixed size at a time.
    found, ids, rows = [], [], []
    for r in queries.orderBy("vec_id").toLocalIterator():
        ids.append(r["vec_id"])
        rows.append(r["embedding"])
        if len(ids) == QUERY_BLOCK:
            found.append(stage(vectors.mapInArrow(search(np.array(ids), matrix(rows)), schema), "neighbours"))
            ids, rows = [], []
    if ids or not found:
        found.append(vectors.mapInArrow(search(np.array(ids), matrix(rows)), schema) if ids else spark.createDataFrame([], schema))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest ``embeddings`` of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
