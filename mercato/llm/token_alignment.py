"""How the tokens of two tokenizers line up, and which pairs belong together.

Both tokenizers encode the same text. Wherever a token of each ends at the same
byte, the two are linked, and the text is cut into groups there. How often a pair
of ids is linked in the whole corpus tells which id of the first vocabulary
stands for one of the second.

The counting works outside memory. Tasks write their (pair, document) records as
sorted zstd runs, dealt into ``BUCKETS`` by the second side's id. For each bucket
the runs' totals are merged by a heap, one id of the second side after the
other, so that an id's highest count is known as soon as its pairs are. The
counted pairs then meet the runs again, and what each record contributes streams
back to its document. Runs of a bucket are shared out over several tasks, so
a pair that a third of all documents hold doesn't wait for one of them.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import Ids, slices, stage, take_ranges

# Parts that the ids of the second vocabulary are dealt into.
BUCKETS = 32

# Bytes of text whose records make one run.
RUN_BYTES = 8_000_000

# Both tokenizers always start a new token at a single blank between other
# characters, so what stands between two such places is encoded by itself.
_CUT = re.compile(r"(?<=\S) (?=\S)")

# Words, and characters of them, that a worker keeps before it starts anew.
KNOWN_WORDS, KNOWN_CHARS = 800_000, 30_000_000

# Bytes of text encoded at once when new words are learned.
_LEARN_BYTES = 20_000


def byte_level_bytes(token: str) -> bytes:
    """The bytes that a byte-level vocabulary entry stands for: printable
    characters stand for themselves, the others for those from U+0100 on."""
    return bytes(_BYTE_OF[c] for c in token)


_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


def piece_bytes(piece: str) -> bytes:
    """The bytes that a sentence-piece vocabulary entry stands for."""
    if m := re.fullmatch("<0x([0-9A-F]{2})>", piece):
        return bytes([int(m[1], 16)])
    return piece.replace("▁", " ").encode()


class Side:
    """One tokenizer: ``encode`` takes texts that begin with a blank."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> None:
        self.encode, self.tokens = encode, tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        # Each id as text, followed by the mark for what comes next in a group.
        self.names = {mark: np.array([f"{n}{mark}" for n in range(len(tokens))], object) for mark in ",|;"}
        if any(re.search(r"\S ", t.decode("utf-8", "replace")) for t in tokens):
            raise ValueError("the vocabulary has tokens that reach over a blank")


def byte_level_side(file: str) -> Side:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(file)
    own.encode_special_tokens = True
    tokens = [byte_level_bytes(t) if all(c in _BYTE_OF for c in t) else t.encode() for t in map(own.id_to_token, range(own.get_vocab_size()))]
    return Side(lambda texts: [e.ids for e in own.encode_batch(texts, add_special_tokens=False)], tokens)


def piece_side(file: str) -> Side:
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=file)
    tokens = [piece_bytes(own.id_to_piece(n)) for n in range(own.get_piece_size())]
    return Side(lambda texts: own.encode([t[1:] for t in texts], num_threads=1), tokens)  # it adds the blank itself


class Aligner:
    """Aligns texts word by word; each distinct word is encoded once.

    A link is the number ``b * len(first vocabulary) + a``.
    """

    def __init__(self, first: Side, second: Side) -> None:
        self.first, self.second = first, second
        self.forget()

    def forget(self) -> None:
        self.words, self.size = Ids(), 0
        self.groups: list[str] = []
        self.links = [np.zeros(0, np.int64)]
        # Per word: its groups as text; whether both sides give back its bytes, tokens of either side, where its links start, and their number.
        self.facts, self.new_facts = np.zeros((0, 5), np.int64), []
        self.n_links = 0

    def learn(self) -> None:
        new, self.words.new = self.words.new, []
        held, size = [], 0
        for word in new:
            self.size += len(word)
            alone = not (word[1:2].strip() and word[-1:].strip())  # white space at an end may join a neighbour's
            if alone or size > _LEARN_BYTES:
                self.align(held)
                held, size = [], 0
            if alone:
                self.align([word])
            else:
                held.append(word)
                size += len(word)
        self.align(held)
        if new:
            self.links = [np.concatenate(self.links)]
            self.facts, self.new_facts = np.concatenate([self.facts, *self.new_facts]), []

    def align(self, words: list[str]) -> None:
        """Add what is known of ``words``, encoded as one text."""
        if not words:
            return
        text = "".join(words)
        (a,), (b,) = self.first.encode([text]), self.second.encode([text])
        raw = text.encode("utf-8", "replace")
        same = b"".join([self.first.tokens[n] for n in a]) == raw == b"".join([self.second.tokens[n] for n in b])
        if not same:
            if len(words) > 1:
                for word in words:
                    self.align([word])
            else:
                self.groups.append("")
                self.new_facts.append(np.array([[0, 0, 0, self.n_links, 0]]))
            return
        a, b = np.array(a), np.array(b)
        _, at_a, at_b = np.intersect1d(np.cumsum(self.first.lengths[a]), np.cumsum(self.second.lengths[b]), assume_unique=True, return_indices=True)
        self.links.append(b[at_b] * len(self.first.tokens) + a[at_a])
        # Tokens in the order of their groups, the first side's before the second's.
        cuts_a, cuts_b = np.append(0, at_a + 1), np.append(0, at_b + 1)
        group_a, group_b = np.repeat(np.arange(len(at_a)), np.diff(cuts_a)), np.repeat(np.arange(len(at_b)), np.diff(cuts_b))
        marked = np.empty(len(a) + len(b), object)
        place_a, place_b = np.arange(len(a)) + cuts_b[group_a], np.arange(len(b)) + cuts_a[group_b + 1]
        marked[place_a], marked[place_b] = self.first.names[","][a], self.second.names[","][b]
        marked[place_a[at_a]], marked[place_b[at_b]] = self.first.names["|"][a[at_a]], self.second.names[";"][b[at_b]]
        # Each word ends with a group.
        ends = np.cumsum([len(w.encode("utf-8", "replace")) for w in words])
        last = np.append(0, np.searchsorted(np.cumsum(self.first.lengths[a])[at_a], ends) + 1)
        edges, parts = (cuts_a[last] + cuts_b[last]).tolist(), marked.tolist()
        self.groups += ["".join(parts[x:y]) for x, y in zip(edges, edges[1:])]
        counts = np.diff(cuts_a[last]), np.diff(cuts_b[last]), self.n_links + last[:-1], np.diff(last)
        self.new_facts.append(np.stack([np.ones(len(words), np.int64), *counts], 1))
        self.n_links += len(at_a)

    def __call__(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """For each text its numbers of tokens and links and the digest of its
        groups; then every link's text and number."""
        if len(self.words) > KNOWN_WORDS or self.size > KNOWN_CHARS:
            self.forget()
        split = [[" " + w for w in _CUT.split(t)] if t else [] for t in texts]
        index = self.words.of([w for own in split for w in own])
        self.learn()
        facts = self.facts[index]
        ends = np.concatenate([[0], np.cumsum([len(own) for own in split])])
        sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(facts, axis=0)])
        out, whole = [], np.zeros(len(index), bool)
        for start, end in zip(ends.tolist(), ends[1:].tolist()):
            good, n_a, n_b, _, n_links = (sums[end] - sums[start]).tolist()
            if good < end - start or start == end:
                out.append((0, 0, 0, ""))
                continue
            whole[start:end] = True
            groups = "".join([self.groups[n] for n in index[start:end].tolist()])
            out.append((n_a, n_b, n_links, hashlib.sha256(groups[:-1].encode()).hexdigest()))
        facts, doc = facts[whole], np.repeat(np.arange(len(texts)), np.diff(ends))[whole]
        return out, np.repeat(doc, facts[:, 4]), self.links[0][take_ranges(facts[:, 3], facts[:, 4])]


def _pack(*columns: np.ndarray) -> bytes:
    data = b"".join(np.ascontiguousarray(c, "<i8").tobytes() for c in columns)
    return zstandard.ZstdCompressor(level=1).compress(data)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<i8").reshape(columns, -1)


def _runs_of(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values starts, and the end of the last."""
    return np.concatenate([np.flatnonzero(np.diff(values, prepend=values[:1] - 1)), [len(values)]])


_DIGESTS = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())])
_RUN = {"run": pa.int64(), "bucket": pa.int32(), "totals": pa.binary(), "records": pa.binary(), "docs": pa.list_(_DIGESTS)}


def linked_runs(docs: DataFrame, first: Callable[[], Side], second: Callable[[], Side]) -> DataFrame:
    """The corpus as runs of about ``RUN_BYTES`` of text.

    Each run has a row with ``docs``, what is known of its documents, and
    one row for each bucket with its ``records`` (pair, place of the document,
    links; by pair) and their ``totals`` (pair, links).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(first(), second())
        width = len(align.first.tokens)
        run = TaskContext.get().partitionId() << 32
        ids, known, records, size = [], [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            digests = [dict(zip(_DIGESTS.names, (i, *k))) for i, k in zip(ids, known)]
            rows = [(run, -1, None, None, digests)]
            pair, doc, n = np.concatenate(records, axis=1)
            bucket = pair // width % BUCKETS
            order = np.lexsort((doc, pair, bucket))
            pair, doc, n, bucket = pair[order], doc[order], n[order], bucket[order]
            edges = _runs_of(bucket).tolist() if len(bucket) else []
            for a, b in zip(edges, edges[1:]):
                starts = _runs_of(pair[a:b])[:-1]
                totals = _pack(pair[a:b][starts], np.add.reduceat(n[a:b], starts))
                rows.append((run, int(bucket[a]), totals, _pack(pair[a:b], doc[a:b], n[a:b]), None))
            for row in rows:
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _RUN.values())], list(_RUN))

        for part in (p for b in batches for p in slices(b, "text")):
            texts = [t or "" for t in part.column("text").to_pylist()]
            found, doc, pair = align(texts)
            order = np.lexsort((pair, doc))
            doc, pair = doc[order], pair[order]
            new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0))
            records.append(np.stack([pair[new], doc[new] + len(ids), np.diff(np.append(new, len(doc)))]))
            ids += part.column("doc_id").to_pylist()
            known += found
            size += part.column("text").nbytes
            if size >= RUN_BYTES:
                yield from close()
                run, ids, known, records, size = run + 1, [], [], [], 0
        if ids:
            yield from close()

    schema = "run long, bucket int, totals binary, records binary, docs array<struct<doc_id:long,n_a:long,n_b:long,n_links:long,groups_sha256:string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, schema)


def merge_totals(runs: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs of (pair, links), each sorted by pair.

    A heap names the next id of the second side and the runs that hold it.
    Returns all pairs in order, their links, and whether no pair of the same
    second id has more.
    """
    edges = [_runs_of(r[0] // width).tolist() for r in runs]
    heap = [(int(r[0][0]) // width, n, 0) for n, r in enumerate(runs) if len(r[0])]
    heapq.heapify(heap)
    pairs, links, best = [], [], []
    while heap:
        side, own = heap[0][0], []
        while heap and heap[0][0] == side:
            _, n, k = heap[0]
            a, b = edges[n][k], edges[n][k + 1]
            own.append(runs[n][:, a:b])
            if b < runs[n].shape[1]:
                heapq.heapreplace(heap, (int(runs[n][0, b]) // width, n, k + 1))
            else:
                heapq.heappop(heap)
        pair, count = own[0]
        if len(own) > 1:
            pair, at = np.unique(np.concatenate([r[0] for r in own]), return_inverse=True)
            count = np.zeros(len(pair), np.int64)
            np.add.at(count, at, np.concatenate([r[1] for r in own]))
        pairs.append(pair)
        links.append(count)
        best.append(count == count.max())
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (pairs, links, best))


def pair_counts(runs: DataFrame, parts: int, width: int) -> DataFrame:
    """The links of every pair in the corpus: one row for each bucket, with
    ``totals`` holding pair, links and whether they are the second id's most."""

    def merge(table: pa.Table) -> pa.Table:
        found = merge_totals([_unpack(x, 2) for x in table.column("totals").to_pylist()], width)
        return pa.table({"bucket": table.column("bucket")[:1], "totals": pa.array([_pack(*found[:2])], pa.binary())})

    def finish(table: pa.Table) -> pa.Table:
        found = merge_totals([_unpack(x, 2) for x in table.column("totals").to_pylist()], width)
        return pa.table({"bucket": table.column("bucket")[:1], "totals": pa.array([_pack(*found)], pa.binary())})

    # Two rounds, so that no task merges all runs of a large corpus.
    some = runs.where("bucket >= 0").select("bucket", "totals", F.pmod(F.xxhash64("run"), F.lit(parts)).alias("part"))
    some = some.groupBy("bucket", "part").applyInArrow(merge, "bucket int, totals binary")
    return some.groupBy("bucket").applyInArrow(finish, "bucket int, totals binary")


def contributions(runs: DataFrame, counts: DataFrame, parts: int) -> DataFrame:
    """What the pairs of each bucket add to a run's documents: run and
    ``added``, the documents' places, links that are their second id's
    most frequent, and sums of the pairs' counts."""
    spark = runs.sparkSession
    records = runs.where("bucket >= 0").select("bucket", F.pmod(F.xxhash64("run"), F.lit(parts)).alias("part"), "run", F.col("records").alias("data"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    tables = counts.select("bucket", every.alias("part"), F.lit(-1).cast("long").alias("run"), F.col("totals").alias("data"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = links = best = np.zeros(0, np.int64)
        for batch in batches:
            for n in range(batch.num_rows):
                run, data = batch.column("run")[n].as_py(), batch.column("data")[n].as_py()
                if run < 0:  # the bucket's counts come before its runs
                    pairs, links, best = _unpack(data, 3)
                    continue
                pair, doc, times = _unpack(data, 3)
                at = np.searchsorted(pairs, pair)
                found, place = np.unique(doc, return_inverse=True)
                sums = np.zeros((2, len(found)), np.int64)
                np.add.at(sums[0], place, times * best[at])
                np.add.at(sums[1], place, times * links[at])
                yield pa.RecordBatch.from_arrays([pa.array([run]), pa.array([_pack(found, *sums)], pa.binary())], ["run", "added"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = records.unionByName(tables).repartition(tasks, "bucket", "part").sortWithinPartitions("bucket", "part", "run")
    return dealt.mapInArrow(add, "run long, added binary")


def aligned_tokens(docs: DataFrame, first: Callable[[], Side], second: Callable[[], Side]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) how its tokens of two tokenizers align.

    Returns doc_id, ``n_a`` and ``n_b`` (tokens of either side), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent of its second
    id, ties included), ``count_sum`` (the pairs' corpus-wide links, summed over
    the row's links) and ``groups_sha256``, the digest of the groups' ids. Rows
    whose text is null or empty, or isn't given back byte by byte by both sides,
    have zeros and an empty digest. Null and repeated ids stay as they are.
    """
    width = len(first().tokens)
    runs = stage(linked_runs(docs, first, second), "token-runs")
    parts = math.isqrt(runs.where("bucket < 0").count()) + 1
    counts = stage(pair_counts(runs, parts, width), "pair-counts")
    added = contributions(runs, counts, parts).withColumn("docs", F.lit(None).cast(runs.schema["docs"].dataType))
    heads = runs.where("bucket < 0").select("run", F.lit(None).cast("binary").alias("added"), "docs")

    def finish(table: pa.Table) -> pa.Table:
        known = table.column("docs").drop_null().combine_chunks().flatten()
        sums = np.zeros((2, len(known)), np.int64)
        for data in table.column("added").drop_null().to_pylist():
            at, *more = _unpack(data, 3)
            sums[:, at] += more
        columns = dict(zip(_DIGESTS.names, known.flatten()))
        return pa.table({**columns, "n_groups": columns["n_links"], "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])})

    schema = "doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, n_groups long, n_best long, count_sum long"
    found = heads.unionByName(added).groupBy("run").applyInArrow(finish, schema)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` in a byte-level and a sentence-piece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    first, second = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return aligned_tokens(docs, lambda: byte_level_side(first), lambda: piece_side(second))
