"""Passages that documents repeat word for word, removed after their first place.

A window is a run of ``WINDOW`` words. A first pass counts all windows in a
count-min sketch: each task sketches its own texts, and the merged sketches never
count a window too low. A second pass looks again at the windows whose estimate
is 2 or more, groups them exactly by their words, and marks those that also start
earlier. A window that the sketch calls unique is unique, so none is lost.

Only the question "once or more often?" is asked, so the sketch's counters stop
at 2 and are kept as two bits. The sketch grows with the texts up to
``MOST_BLOCKS``; beyond that it lets more unique windows through to the exact
grouping, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import slices, take_ranges

WINDOW = 20

# Counters of one block of the sketch, and blocks at most in each of its two rows
# (128 MB for each row where it is looked up).
BLOCK = 1 << 22
MOST_BLOCKS = 256

# Bytes of text whose windows are sketched, or compared, together in a task.
SKETCH_BYTES, COMPARE_BYTES = 16_000_000, 8_000_000

# Bytes of text for each group of windows that one task compares exactly.
GROUP_BYTES = 32_000_000

# Bytes hashed together; a longer text is cut between words.
_PIECE = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NO_ID = -(1 << 63)
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_TURNS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class WordHasher:
    """Hashes all words of a text at once: a word's hash is the difference of
    two running sums, moved to its place."""

    def __init__(self) -> None:
        self.up, self.down = _powers(_BASE, 1 << 16), _powers(pow(_BASE, -1, 1 << 64), 1 << 16)

    def piece(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            size = 1 << len(data).bit_length()
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        inside = np.concatenate([[False], ~_SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.up[: len(data)])])
        return (sums[ends] - sums[starts]) * self.down[starts]

    def __call__(self, text: bytes) -> np.ndarray:
        """One 64-bit hash for each word, in order."""
        out, at, data = [], 0, np.frombuffer(text, np.uint8)
        while len(data) - at > 2 * _PIECE:
            end = at + _PIECE
            while end < len(data) and not (gap := _SPACE[data[end : end + 4096]]).any():
                end += 4096
            if end >= len(data):
                break
            end += int(gap.argmax())
            out.append(self.piece(data[at:end]))
            at = end
        return np.concatenate([*out, self.piece(data[at:])])


def window_hashes(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of every run of ``window`` words."""
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    out = []
    for turn in _TURNS:
        part = (words ^ (words >> np.uint64(29))) * np.uint64(turn)
        part ^= part >> np.uint64(32)
        # Hashes of 1, 2, 4, ... words, put together to the window's length.
        total, done, size, factor = np.zeros(len(words) - window + 1, np.uint64), 0, 1, turn
        while True:
            if window & size:
                total = total * np.uint64(factor) + part[done : done + len(total)]
                done += size
            size, part, factor = 2 * size, part[:-size] * np.uint64(factor) + part[size:], factor * factor & _MASK
            if size > window:
                break
        out.append(total ^ (total >> np.uint64(31)))
    return out[0], out[1]


def _chunks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[list[pa.RecordBatch]]:
    """Successive rows with about ``limit`` bytes of text."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            held.append(part)
            size += part.column("text").nbytes
            if size >= limit:
                yield held
                held, size = [], 0
    if held:
        yield held


def _cells(first: np.ndarray, second: np.ndarray, blocks: int) -> list[np.ndarray]:
    """The counter of each window in either row of the sketch."""
    return [(h >> np.uint64(32)) * np.uint64(blocks * BLOCK) >> np.uint64(32) for h in (first, second)]


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending numbers as the gaps between them, a byte each; 255 goes on."""
    gaps = np.diff(values, prepend=0).astype(np.int64)
    long = gaps // 255
    out = np.full(len(gaps) + int(long.sum()), 255, np.uint8)
    out[np.arange(len(gaps)) + np.cumsum(long)] = gaps % 255
    return zstandard.ZstdCompressor(level=1).compress(out.tobytes())


def unpack_sorted(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps != 255]


def repeat_sketch(docs: DataFrame, blocks: int, window: int = WINDOW) -> np.ndarray:
    """Which counters of the corpus's sketch have reached 2: one bit each, in
    two rows of ``blocks`` blocks."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for rows in _chunks(batches, SKETCH_BYTES):
            hashes = [window_hashes(hasher(t.as_buffer() or b""), window) for r in rows for t in r.column("text").cast(pa.large_binary()) if t.is_valid]
            if not hashes:
                continue
            for row, cells in enumerate(_cells(*map(np.concatenate, zip(*hashes)), blocks)):
                cells, counts = np.unique(cells, return_counts=True)
                ends = np.searchsorted(cells, np.arange(blocks + 1, dtype=np.uint64) * np.uint64(BLOCK))
                for block in np.flatnonzero(np.diff(ends)):
                    own, times = cells[ends[block] : ends[block + 1]] - np.uint64(block * BLOCK), counts[ends[block] : ends[block + 1]]
                    columns = [pa.array([row * blocks + block], pa.int32()), *(pa.array([pack_sorted(c)], pa.binary()) for c in (own, own[times > 1]))]
                    yield pa.RecordBatch.from_arrays(columns, ["block", "seen", "again"])

    def merge(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(BLOCK, np.uint8)
        for part in parts:
            for seen, again in zip(part.column("seen").to_pylist(), part.column("again").to_pylist()):
                seen = unpack_sorted(seen)
                counters[seen] = np.minimum(counters[seen] + 1, 2)
                counters[unpack_sorted(again)] = 2
        packed = pa.compress(np.packbits(counters > 1).tobytes(), "zstd", asbytes=True)
        yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int32()), "repeated": pa.array([packed], pa.binary())})

    parts = docs.select("text").mapInArrow(sketch, "block int, seen binary, again binary")
    out = np.zeros((2 * blocks, BLOCK // 8), np.uint8)
    for r in parts.groupBy("block").applyInArrow(merge, "block int, repeated binary").toLocalIterator():
        out[r["block"]] = np.frombuffer(pa.decompress(bytes(r["repeated"]), BLOCK // 8, "zstd"), np.uint8)
    return out.reshape(2, -1)


def starts_later(first: np.ndarray, second: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each window, whether an equal one starts in a smaller document, or
    earlier in the same one."""
    order = np.lexsort((start, doc, second, first))
    f, s, d, at = first[order], second[order], doc[order], start[order]
    new = np.concatenate([[True], (f[1:] != f[:-1]) | (s[1:] != s[:-1])])[: len(f)]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(f)), 0))
    out = np.empty(len(f), bool)
    out[order] = (d != d[lead]) | (at != at[lead])
    return out


_HASH = np.dtype([("first", "<u8"), ("second", "<u4")])  # 96 bits: no two of 10^13 windows collide

# A document, and how many of the starts that follow are its own.
_OWNER = np.dtype([("id", "<i8"), ("content", "<i8"), ("n", "<i4")])


def _read(column: pa.ChunkedArray, kind: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _dealt(to: np.ndarray, doc: np.ndarray, ids: np.ndarray, contents: np.ndarray, *values: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Rows of packed entries: for each number in ``to``, the documents that
    have entries there, and the entries in the documents' order."""
    order = np.lexsort((doc, to))
    to, doc, values = to[order], doc[order], [v[order] for v in values]
    edges = np.append(np.flatnonzero(np.diff(to, prepend=-1)), len(to))
    for a, b in zip(edges, edges[1:]):
        starts = np.flatnonzero(np.diff(doc[a:b], prepend=-1))
        owners = np.empty(len(starts), _OWNER)
        owners["id"], owners["content"], owners["n"] = ids[doc[a:b][starts]], contents[doc[a:b][starts]], np.diff(np.append(starts, b - a))
        yield int(to[a]), owners.tobytes(), *(v[a:b].tobytes() for v in values)


def repeated_starts(docs: DataFrame, sketch: np.ndarray, groups: int, window: int = WINDOW) -> DataFrame:
    """The windows of ``docs`` (id, content, text) that also start earlier.

    Returns, for each document that has any, id, content and ``starts``: the
    windows' first words as packed 32-bit integers.
    """
    blocks = sketch.shape[1] * 8 // BLOCK
    shared = docs.sparkSession.sparkContext.broadcast(sketch)  # bounded by MOST_BLOCKS

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, repeated = WordHasher(), shared.value
        for rows in _chunks(batches, COMPARE_BYTES):
            ids, contents = (np.concatenate([r.column(c).to_numpy() for r in rows]) for c in ("id", "content"))
            found = []
            for n, text in enumerate(t for r in rows for t in r.column("text").cast(pa.large_binary())):
                f, s = window_hashes(hasher(text.as_buffer() or b"") if text.is_valid else np.zeros(0, np.uint64), window)
                maybe = np.ones(len(f), bool)
                for counters, cells in zip(repeated, _cells(f, s, blocks)):
                    maybe &= counters[cells >> np.uint64(3)] << (cells & np.uint64(7)).astype(np.uint8) & 128 > 0
                at = np.flatnonzero(maybe)
                hashes = np.empty(len(at), _HASH)
                hashes["first"], hashes["second"] = f[at], s[at]
                found.append((hashes, np.full(len(at), n, np.int32), at.astype(np.int32)))
            hashes, doc, at = map(np.concatenate, zip(*found))
            # What starts earlier among these texts needs no comparison with others: it goes on without a hash.
            known = starts_later(hashes["first"], hashes["second"], ids[doc], at)
            group = (hashes["first"] % np.uint64(groups)).astype(np.int64)
            rows = [(g, o, s, h) for g, o, s, h in _dealt(group[~known], doc[~known], ids, contents, at[~known], hashes[~known])]
            rows += [(g, o, s, b"") for g, o, s in _dealt(group[known], doc[known], ids, contents, at[known])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["group", "owners", "starts", "hashes"])

    def compare(table: pa.Table) -> pa.Table:
        is_open = pa.compute.greater(pa.compute.binary_length(table.column("hashes")), 0)
        out = []
        for part, compared in ((table.filter(is_open), True), (table.filter(pa.compute.invert(is_open)), False)):
            owners, at = _read(part.column("owners"), _OWNER), _read(part.column("starts"), "<i4")
            doc = np.repeat(np.arange(len(owners)), owners["n"])
            if compared:
                hashes = _read(part.column("hashes"), _HASH)
                later = starts_later(hashes["first"], hashes["second"], owners["id"][doc], at)
                doc, at = doc[later], at[later]
            to = (owners["id"] ^ owners["content"]).astype(np.uint64) * np.uint64(_BASE) >> np.uint64(20)
            out += _dealt((to % np.uint64(groups)).astype(np.int64)[doc], doc, owners["id"], owners["content"], at)
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, (pa.int64(), pa.binary(), pa.binary()))], ["group", "owners", "starts"])

    def gather(table: pa.Table) -> pa.Table:
        owners, at = _read(table.column("owners"), _OWNER), _read(table.column("starts"), "<i4")
        order = np.lexsort((owners["content"], owners["id"]))
        at = at[take_ranges((np.cumsum(owners["n"]) - owners["n"])[order], owners["n"][order])]
        owners = owners[order]
        first = np.flatnonzero((np.diff(owners["id"], prepend=owners["id"][:1] - 1) != 0) | (np.diff(owners["content"], prepend=0) != 0))
        ends = np.append(np.add.reduceat(owners["n"], first, dtype=np.int64).cumsum(), 0)
        starts = [at[a:b].tobytes() for a, b in zip(np.append(0, ends), ends[:-1])]
        return pa.table({"id": owners["id"][first], "content": owners["content"][first], "starts": pa.array(starts, pa.binary())})

    candidates = docs.mapInArrow(find, "group long, owners binary, starts binary, hashes binary")
    later = candidates.groupBy("group").applyInArrow(compare, "group long, owners binary, starts binary")
    return later.groupBy("group").applyInArrow(gather, "id long, content long, starts binary")


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words that an earlier place repeats.

    Words are runs of anything but ASCII white space. A word goes if a window
    over it also starts in a document with a smaller doc_id, or earlier in its
    own; windows are those of the texts as given. Returns doc_id, ``text`` (the
    kept words, joined by one blank), ``n_words`` (before) and ``n_removed``, one
    row for each row. Null texts have no words. A null doc_id counts as the
    smallest. Rows with equal ids count as one document: equal texts among
    them are treated alike. Each text is held whole in one task.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("content"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = min(MOST_BLOCKS, size // (3 * BLOCK) + 1)  # two counters or more for each word of six bytes
    plain = rows.select("id", "content", "text")
    starts = repeated_starts(plain, repeat_sketch(plain, blocks, window), size // GROUP_BYTES + 1, window)
    marked = rows.join(starts, ["id", "content"], "left").select("doc_id", "text", "starts")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            texts, counts, removed = [], [], []
            for text, own in zip(part.column("text").cast(pa.large_binary()).to_pylist(), part.column("starts").to_pylist()):
                words = (text or b"").split()
                counts.append(len(words))
                if own:
                    edge = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(np.frombuffer(own, "<i4"))
                    edge[at] += 1
                    edge[at + window] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            columns = [part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(keep, f"doc_id {kind}, text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` repeat earlier passages, and
    a digest of the rest."""
    kept = without_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
