"""Rates at which documents enter a training mix of given domain shares.

A classifier fitted on labelled documents predicts how likely each text
belongs to each domain. With these soft memberships, the expected tokens of a
domain are a weighted sum over all documents. Newton steps towards the target
totals find a rate for every document: how often it is to appear on average. Spark sums the totals in each step; only
one number per domain returns to the driver.
"""

from __future__ import annotations

import os
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import Ids, fit_in_task, map_texts, stage, words_of
from mercato.llm.token_files import PieceEncoder

# Labelled documents that the classifier is fitted on.
TRAIN_DOCS = 4000

# How much larger than needed for certain memberships a mix may become, where
# unsure ones keep documents of one domain from being repeated alone.
GROWTH = (1.0, 1.05, 1.25, 2.0, 5.0)

# Without given targets, a domain's target share is in proportion to its share
# of all tokens to this power, which lifts small domains.
FLATTENING = 0.7


def parts_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The letter triples of all words in order, their ends marked by a blank,
    as numbers; and how many each word has."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    triples = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return np.delete(triples, np.cumsum(counts + 1)[:-1] - 1), counts  # without those that reach into the next word


class DomainModel:
    """Naive Bayes over the letter triples of words.

    ``heat`` divides the log-likelihoods, so that the posteriors are as sure
    as they are right on documents left out of the counts.
    """

    def __init__(self, texts: list[bytes], domains: list[str]) -> None:
        self.names = sorted(set(domains))
        y = np.array([self.names.index(d) for d in domains], np.int64)
        test = np.arange(len(texts)) % 4 == 3
        known = [(*np.unique(parts_of(words)[0], return_counts=True), k) for text, k, left_out in zip(texts, y, test) if not left_out and (words := words_of(text))]
        triples, times = (np.concatenate([row[n] for row in known] or [np.zeros(0, np.int64)]) for n in (0, 1))
        self.parts, at = np.unique(triples, return_inverse=True)
        of = np.repeat(np.array([k for *_, k in known], np.int64), [len(p) for p, *_ in known])
        counts = np.zeros((len(self.parts) + 1, len(self.names)))  # the last row is for unseen triples
        np.add.at(counts, (at, of), times)
        self.scores = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * len(counts)))
        self.prior = np.log((np.bincount(y[~test], minlength=len(self.names)) + 1) / max(1, (~test).sum()))
        self.heat = 1.0
        if test.any() and len(self.names) > 1:
            scores = np.array([self.word_scores(words_of(t)).sum(0) for t, out in zip(texts, test) if out])
            loss = lambda h: -np.log(self.posterior(scores, h)[np.arange(len(scores)), y[test]] + 1e-12).mean()
            self.heat = min((2.0**k for k in range(12)), key=loss)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """For each word the summed scores of its triples, by domain."""
        if not words:
            return np.zeros((0, len(self.names)))
        triples, counts = parts_of(words)
        at = np.searchsorted(self.parts, triples)
        seen = np.append(self.parts, -1)[at] == triples
        return np.add.reduceat(self.scores[np.where(seen, at, len(self.parts))], np.cumsum(counts) - counts)

    def posterior(self, scores: np.ndarray, heat: float | None = None) -> np.ndarray:
        z = self.prior + scores / (heat or self.heat)
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def fit_domains(docs: DataFrame, labels: DataFrame, domain: str) -> DomainModel:
    """Fit on up to ``TRAIN_DOCS`` documents of the labelled table whose
    ``domain`` column is known, picked by the hash of their id."""
    known = docs.where(F.col(domain).isNotNull()).select("doc_id", F.col(domain).cast("string").alias("domain"))
    known = known.join(labels.select("doc_id").distinct(), "doc_id")
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCS))  # bounded by the constant

    def fit_rows(rows: list[dict]) -> DomainModel:
        return DomainModel([(r.pop("text") or "").encode() for r in rows], [r["domain"] for r in rows] or ["unknown"])

    return fit_in_task(docs.select("doc_id", "text").join(sample, "doc_id"), fit_rows)


def memberships(docs: DataFrame, model: DomainModel, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``n_words``, ``n_tokens`` and ``domains``, the posterior of
    every domain in the order of ``model.names``. Without words it is the prior."""
    k = len(model.names)

    def factory():
        encoder, words = PieceEncoder(tokenizer_file), Ids()
        # Per piece its number of words and the sum of their scores.
        known: dict = {"pieces": None}

        def learn() -> None:
            if known["pieces"] is not encoder.pieces:
                known.update(pieces=encoder.pieces, sums=np.zeros((0, k + 1)), words=np.zeros((0, k)))
                words.clear()
            split = [words_of(p.encode()) for p in islice(encoder.pieces, len(known["sums"]), None)]
            of = np.repeat(np.arange(len(split)), [len(w) for w in split])
            index = words.of([w for own in split for w in own])
            known["words"] = np.concatenate([known["words"], model.word_scores(words.new)])
            words.new = []
            scores = known["words"][index]
            sums = [np.bincount(of, weights, len(split)) for weights in (None, *scores.T)]
            known["sums"] = np.concatenate([known["sums"], np.stack(sums, 1)])

        def work(texts: list[bytes]) -> list[pa.Array]:
            index, starts = encoder.look_up(texts)
            learn()
            sums = np.add.reduceat(known["sums"][index], starts[:-1])  # every text has a piece, if an empty one
            tokens = np.add.reduceat(np.array(encoder.lengths)[index], starts[:-1])
            posterior = model.posterior(sums[:, 1:])
            return [pa.array(sums[:, 0].astype(np.int64)), pa.array(tokens, pa.int64()), pa.array(list(posterior), pa.list_(pa.float64()))]

        return work

    return map_texts(docs, "text", "n_words long, n_tokens long, domains array<double>", factory, keep_text=True)


def fit_rates(members: DataFrame, targets: np.ndarray, least: float = 0.0, tolerance: float = 1e-3, steps: int = 40) -> Column | None:
    """The rate of each row of ``members`` (n_tokens, domains) as a column:
    the rates nearest to 1, and not below ``least``, with which the expected
    tokens of every domain are within ``tolerance`` of its target. None if
    there are no such rates.

    Such a rate is 1 plus a lift for each domain, weighted by the row's
    memberships and cut off below ``least``. Newton steps find the lifts: the
    distances from the targets are scaled by the inverse of the domain-by-domain
    matrix of the rows that are not cut off, so small domains get there as fast
    as large ones.
    """
    k = len(targets)
    at, tokens = lambda i: F.col("domains")[i], F.col("n_tokens")
    root = 1 / np.sqrt(np.maximum(np.where(targets > 0, targets, targets.sum()), 1.0))

    def column(lifts: np.ndarray) -> Column:
        return sum((F.lit(float(x)) * at(i) for i, x in enumerate(lifts)), F.lit(1.0))

    def state(lifts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """What the steps make smallest, its slope (the distances), and its curvature."""
        free, rate = F.col("raw") >= least, F.greatest(F.lit(float(least)), F.col("raw"))
        height = F.sum(tokens * rate * (F.col("raw") - rate / 2))
        total = [F.sum(tokens * rate * at(i)) for i in range(k)]
        cross = [F.sum(F.when(free, tokens * at(i) * at(j))) for i in range(k) for j in range(k)]
        row = members.select("n_tokens", "domains", column(lifts).alias("raw")).agg(height, *total, *cross).first()
        values = np.array([x or 0.0 for x in row])
        return values[0] - lifts @ targets, values[1 : k + 1] - targets, values[k + 1 :].reshape(k, k)

    lifts = np.zeros(k)
    height, off, curvature = state(lifts)
    if (targets < (off + targets) * (least / max(1.0, least)) * (1 - tolerance)).any():
        return None  # a domain has too much even at the least rate
    for _ in range(steps):
        if np.abs(off * root**2).max(initial=0.0) <= tolerance:
            return F.greatest(F.lit(float(least)), column(lifts))
        scaled = root[:, None] * curvature * root + 1e-9 * np.eye(k)
        move, part = -root * np.linalg.solve(scaled, root * off), 1.0
        while (new := state(lifts + part * move))[0] > height + 1e-4 * part * (off @ move) + 1e-12 * abs(height):
            part /= 4
            if part < 1e-9:
                return None
        lifts = lifts + part * move
        height, off, curvature = new
    return None


def mix(
    docs: DataFrame,
    labels: DataFrame,
    tokenizer_file: str,
    domain: str = "lang",
    shares: dict[str, float] | None = None,
    least: float = 1.0,
) -> DataFrame:
    """``docs`` with n_words, n_tokens, domains, ``rate`` and ``copies``.

    ``shares`` gives each domain's part of the mix's tokens; by default small domains
    are lifted by ``FLATTENING``. The mix is as large as it must be for the
    domain that is furthest above its share to appear once, or up to the last of
    ``GROWTH`` times that where the shares need it; shares that still cannot be
    met are an error. No rate is below
    ``least``: at 1 every document stays, at 0 domains may also shrink.
    ``copies`` is the rate rounded up or down by a hash of doc_id and text,
    so that the expected number equals the rate. An empty table stays empty.
    """
    model = fit_domains(docs, labels, domain)
    members = stage(memberships(docs, model, tokenizer_file), "memberships")
    sums = [F.sum(F.col("n_tokens") * F.col("domains")[i]) for i in range(len(model.names))]
    have = np.array([x or 0.0 for x in members.agg(*sums).first()])
    want = have**FLATTENING if shares is None else np.array([shares.get(n, 0.0) for n in model.names])
    want = want / max(want.sum(), 1e-12)
    size = (have[want > 0] / want[want > 0]).max(initial=0.0)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    rates = (fit_rates(members, want * size * more, least) for more in GROWTH)
    rate = next((r for r in rates if r is not None), None)
    if rate is None:
        raise ValueError(f"no rates of {least} or more give the domains {model.names} the shares {want.round(6).tolist()}")
    rated = members.withColumn("rate", rate)
    return rated.withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")))


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rate of each of the ``documents`` in a mix of languages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    mixed = mix(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return mixed.select("doc_id", "n_words", "n_tokens", "domains", "rate", "copies")
