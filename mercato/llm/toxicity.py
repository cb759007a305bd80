"""Toxic spans and document scores from a linear-chain random field.

Labels exist for whole documents only, so tokens are labelled first: a word of
a toxic document is toxic if its spelling or its first letters hardly ever
occur in clean documents. A two-state conditional random field is trained on
these labelled tokens. Its forward-backward marginals give, for every word of
a text, the probability of standing in a toxic span; their sum and maximum
give the document's score through a logistic curve.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import KNOWN_WORDS, Ids, fit_in_task, map_texts, words_of

# Labelled documents that the model is fitted on, by class.
TRAIN_TOXIC, TRAIN_CLEAN = 1000, 2000

# First letters of a word that serve as features, beside the word itself.
PREFIXES = (4, 5, 6, 7)

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_CHUNK = 256


def features_of(word: bytes) -> list[bytes]:
    """The word, and each of its beginnings that further letters follow."""
    return [word, *(word[:k] + b"-" for k in PREFIXES if len(word) > k)]


def chain_marginals(emission: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalised forward and backward messages, each (tokens, 2).

    ``emission`` is the log-odds of state 1 for each token, ``first`` marks
    where a new sequence begins, and ``change`` holds the 2 x 2 transition
    potentials. The stream is cut into chunks whose transfer matrices are
    multiplied side by side, so long texts need no slow token-by-token loop.
    """
    n, size = len(emission), _CHUNK
    chunks = -(-n // size)
    step = np.zeros((size * chunks, 2, 2))
    step[:] = np.eye(2)
    step[:n] = np.where(first[:, None, None], 1.0, change)
    step[:n, :, 1] *= np.exp(np.clip(emission, -30, 30))[:, None]
    step = np.ascontiguousarray(step.reshape(chunks, size, 2, 2).transpose(1, 2, 3, 0))  # position, from, to, chunk
    whole = np.repeat(np.eye(2)[:, :, None], chunks, 2)
    for m in step:
        whole = whole[:, :1] * m[:1] + whole[:, 1:] * m[1:]
        whole /= whole.sum((0, 1))
    into, out = np.empty((2, chunks)), np.empty((2, chunks))
    a = b = (0.5, 0.5)
    w = whole.transpose(2, 0, 1).tolist()
    for c in range(chunks):
        into[:, c] = a
        (p, q), (r, s) = w[c]
        a = (a[0] * p + a[1] * r, a[0] * q + a[1] * s)
        a = (a[0] / sum(a), a[1] / sum(a))
    for c in reversed(range(chunks)):
        out[:, c] = b
        (p, q), (r, s) = w[c]
        b = (p * b[0] + q * b[1], r * b[0] + s * b[1])
        b = (b[0] / sum(b), b[1] / sum(b))
    forward, backward = np.empty((size, 2, chunks)), np.empty((size, 2, chunks))
    for t in range(size):
        into = into[0] * step[t, 0] + into[1] * step[t, 1]
        into /= into.sum(0)
        forward[t] = into
    for t in reversed(range(size)):
        backward[t] = out
        out = step[t, :, 0] * out[0] + step[t, :, 1] * out[1]
        out /= out.sum(0)
    flat = lambda x: x.transpose(2, 0, 1).reshape(-1, 2)[:n]
    return flat(forward), flat(backward)


def toxic_probability(emission: np.ndarray, first: np.ndarray, change: np.ndarray) -> np.ndarray:
    forward, backward = chain_marginals(emission, first, change)
    both = forward * backward
    return both[:, 1] / both.sum(1)


def _probabilities(emission: np.ndarray, counts: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Toxic probability of each word of texts with ``counts`` words, end to end."""
    if not len(emission):
        return np.zeros(0)
    first = np.zeros(len(emission), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    return toxic_probability(emission, first, change)


def document_features(p: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows (1, log of expected toxic words, highest probability, toxic share)."""
    total = np.concatenate([[0], np.cumsum(p)])
    ends = np.cumsum(counts)
    expected = np.maximum(total[ends] - total[ends - counts], 0)
    highest = np.zeros(len(counts))
    some = counts > 0
    if some.any():
        highest[some] = np.maximum.reduceat(p, (ends - counts)[some])
    return np.stack([np.ones(len(counts)), np.log1p(expected), highest, np.sqrt(expected / np.maximum(counts, 1))], 1)


@dataclass
class ToxicityModel:
    weights: dict[bytes, float]  # log-odds of a feature
    bias: float
    change: np.ndarray
    curve: np.ndarray

    def emission(self, word: bytes) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features_of(word))


def _without_copies(tokens: list[np.ndarray]) -> list[int]:
    """Indexes of the texts that share none of six sampled word triples with an
    earlier one, so that copies don't make their own words look toxic."""
    seen: set[int] = set()
    keep = []
    for n, t in enumerate(tokens):
        h = t.astype(np.uint64) + np.uint64(1)
        triples = (h[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (h[2:] * np.uint64(0x165667B19E3779F9))
        marks = {int((triples * np.uint64(2 * k + 3)).min()) for k in range(6)} if len(triples) else set()
        if not marks & seen:
            keep.append(n)
        seen |= marks
    return keep


def fit(texts: list[bytes], toxic: np.ndarray, class_weight: tuple[float, float] = (1.0, 1.0), rounds: int = 120) -> ToxicityModel:
    """Fit on labelled texts; ``class_weight`` says how many documents a clean
    and a toxic one stand for. Without both classes every score is the share
    of toxic labels."""
    share = class_weight[1] * toxic.sum() / max(1e-9, class_weight[1] * toxic.sum() + class_weight[0] * (1 - toxic).sum())
    share = min(max(share if len(toxic) else 0.0, 1e-3), 1 - 1e-3)
    constant = ToxicityModel({}, -20.0, np.ones((2, 2)), np.array([np.log(share / (1 - share)), 0, 0, 0]))
    if not 0 < toxic.sum() < len(toxic):
        return constant
    words, features = Ids(), Ids()
    tokens = [words.of(words_of(t)).astype(np.int32) for t in texts]
    keep = _without_copies(tokens)
    width = 1 + len(PREFIXES)
    table = np.full((len(words), width), -1, np.int32)
    for n, w in enumerate(words):
        own = features_of(w)
        table[n, : len(own)] = features.of(own)
    features.new = words.new = []
    table[table < 0] = len(features)  # stands for no feature

    # In how many documents of either class each feature occurs.
    seen = np.zeros((2, len(features) + 1))
    for n in keep:
        seen[toxic[n], np.unique(table[tokens[n]])] += class_weight[toxic[n]]
    telling = (seen[1] >= 4 * class_weight[1]) & (seen[1] >= 0.85 * (seen[0] + seen[1]))
    telling[-1] = False
    toxic_word = telling[table].any(1)

    # Labelled tokens: stretches of 32 words, all with a toxic word and as many without.
    rng, stretches, labels = np.random.default_rng(0), [], []
    for n in rng.permutation(keep):
        t = tokens[n]
        label = toxic_word[t] & bool(toxic[n])
        cuts = range(0, len(t), 32)
        plain = [a for a in cuts if not label[a : a + 32].any()]
        chosen = [a for a in cuts if label[a : a + 32].any()] + plain[: 3 if toxic[n] else 6]
        stretches += [t[a : a + 32] for a in chosen]
        labels += [label[a : a + 32] for a in chosen]
        if len(stretches) > 15_000:
            break
    if not any(x.any() for x in labels):
        return constant
    used, y = np.concatenate(stretches), np.concatenate(labels).astype(np.float64)
    first = np.zeros(len(used), bool)
    first[np.cumsum([0, *map(len, stretches)])[:-1]] = True
    rows = table[used]

    w, step = np.zeros(len(features) + 1), np.full(len(features) + 1, 1e-3)
    bias, change, pair_step = -3.0, np.zeros((2, 2)), np.full((2, 2), 1e-3)
    inner = ~first[1:]
    was, now = y[:-1][inner].astype(int), y[1:][inner].astype(int)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (was, now), 1)
    for _ in range(rounds):  # gradient ascent with steps scaled feature by feature
        emission = bias + w[rows].sum(1)
        forward, backward = chain_marginals(emission, first, np.exp(change))
        both = forward * backward
        p = both[:, 1] / both.sum(1)
        grad = np.bincount(rows.ravel(), np.repeat(y - p, width), len(w)) - 0.02 * w
        step += grad**2
        w += 0.5 * grad / np.sqrt(step)
        w[-1] = 0
        bias += 2 * float((y - p).mean())
        odds = np.stack([np.ones(len(p)), np.exp(np.clip(emission, -30, 30))], 1)
        joint = forward[:-1, :, None] * np.exp(change) * (odds * backward)[1:, None, :]
        joint = joint[inner] / joint[inner].sum((1, 2), keepdims=True)
        grad = pairs - joint.sum(0) - 0.1 * change
        pair_step += grad**2
        change += 0.1 * grad / np.sqrt(pair_step)
        change[0, 0] = 0
    change = np.exp(change)

    emissions = bias + w[table].sum(1)
    rated = [np.zeros((0, 4))]
    for start in range(0, len(tokens), 100):
        own = tokens[start : start + 100]
        counts = np.array([len(t) for t in own])
        p = _probabilities(emissions[np.concatenate(own)], counts, change)
        rated.append(document_features(p, counts))
    x = np.concatenate(rated)
    curve, weight = np.zeros(x.shape[1]), np.where(toxic == 1, class_weight[1], class_weight[0])
    for _ in range(30):  # Newton steps of a logistic regression
        q = 1 / (1 + np.exp(-x @ curve))
        hessian = (x * (weight * q * (1 - q))[:, None]).T @ x + 0.5 * np.eye(len(curve))
        curve += np.linalg.solve(hessian, x.T @ (weight * (toxic - q)) - 0.5 * curve)
    return ToxicityModel({f: float(v) for f, v in zip(features, w) if v}, bias, change, curve)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on up to ``TRAIN_TOXIC`` toxic and ``TRAIN_CLEAN`` clean labelled
    documents, picked by the hash of their id. Null labels are left out."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    pick = lambda y, n: known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = F.broadcast(pick(1, TRAIN_TOXIC).union(pick(0, TRAIN_CLEAN)))  # bounded by the two constants

    def fit_rows(rows: list[dict]) -> ToxicityModel:
        toxic = np.array([r["toxic"] for r in rows], np.int64)
        weight = tuple(sizes.get(y, 0) / max(1, int((toxic == y).sum())) for y in (0, 1))
        return fit([(r.pop("text") or "").encode() for r in rows], toxic, weight)

    return fit_in_task(docs.select("doc_id", "text").join(sample, "doc_id"), fit_rows)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``: the first
    character and the end of every word that is rather toxic than not.

    Null and empty texts have no spans; their score is that of a text without
    toxic words.
    """

    def factory():
        known: dict = {"words": Ids(), "scores": np.zeros(0)}

        def work(texts: list[bytes]) -> list[pa.Array]:
            if len(known["words"]) > KNOWN_WORDS:
                known["words"], known["scores"] = Ids(), np.zeros(0)
            split = [words_of(t) for t in texts]
            counts = np.array([len(w) for w in split])
            words = known["words"]
            index = words.of([w for own in split for w in own])
            known["scores"] = np.append(known["scores"], [model.emission(w) for w in words.new])
            words.new = []
            ends = np.cumsum(counts)
            p = _probabilities(known["scores"][index], counts, model.change)
            scores = 1 / (1 + np.exp(-document_features(p, counts) @ model.curve))
            spans: list[list] = [[] for _ in texts]
            hits = np.flatnonzero(p > 0.5)
            doc = np.searchsorted(ends, hits, "right")
            for d in np.unique(doc):
                wanted = set((hits[doc == d] - ends[d] + counts[d]).tolist())
                done = chars = 0
                for n, m in enumerate(_WORD.finditer(texts[d])):
                    if n in wanted:
                        chars += len(texts[d][done : m.start()].decode("utf-8", "replace"))
                        done, length = m.end(), len(m[0].decode("utf-8", "replace"))
                        spans[d].append({"start": chars, "end": chars + length})
                        chars += length
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [pa.array(scores, pa.float64()), pa.array(spans, kind)]

        return work

    return map_texts(docs, "text", "toxicity double, toxic_spans array<struct<start:long,end:long>>", factory, keep_text=True)


def held_out(doc_id) -> F.Column:
    """Whether a document is kept for measuring, never for fitting."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every text of ``documents`` with a model fitted on ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score(docs, train(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )
