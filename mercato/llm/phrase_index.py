"""Benchmark passages found in training documents by a positional index.

``build_index`` stores, for each document, the positions of every word that
the test items use: an inverted index divided by document, so that looking up
a phrase needs no shuffle and a very frequent word is spread over all tasks.
``find_windows`` then intersects, for each window of item words, the posting
lists shifted by the words' offsets, starting from the window's rarest word.
With ``slack`` above 0 a word may stand up to that many places away from its
exact offset, which gives proximity matches.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.llm.common import Ids, map_texts, slices, stage, take_ranges, words_of

WINDOW = 10

# Item words searched in one pass over the index; more items take more passes.
WORDS_PER_PASS = 2_000_000

# Posting entries expanded at a time.
_STEP = 2_000_000


class Items:
    """Test items as windows of word numbers; short windows are filled with -1."""

    def __init__(self, rows: list, window: int = WINDOW) -> None:
        self.ids = [r["item_id"] for r in rows]
        self.words, windows, items = Ids(), [], []
        for n, r in enumerate(rows):
            own = self.words.of(words_of((r["text"] or "").encode())).tolist()
            own += [-1] * (window - len(own)) if own else []
            for k in range(len(own) - window + 1):
                windows.append(own[k : k + window])
                items.append(n)
        self.words.new = []
        self.windows, self.items = np.array(windows, np.int64).reshape(-1, window), np.array(items, np.int64)
        self.lengths = (self.windows >= 0).sum(1)


def item_passes(benchmark: DataFrame, window: int = WINDOW) -> list[Items]:
    """The items in groups of at most ``WORDS_PER_PASS`` words (or one item)."""
    out, rows, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        n = len(row["text"] or "") // 2
        if rows and size + n > WORDS_PER_PASS:
            out.append(Items(rows, window))
            rows, size = [], 0
        rows.append(row)
        size += n
    return [*out, Items(rows, window)]


_POSTINGS = "n_words long, terms binary, term_counts binary, positions binary"


def postings_of(texts: list[bytes], words: dict[bytes, int]) -> list[pa.Array]:
    """For each text its number of words, and the postings of the given words."""
    split = [words_of(t) for t in texts]
    n_words = np.array([len(w) for w in split])
    found = np.fromiter(map(words.get, chain.from_iterable(split), repeat(-1)), np.int64, int(n_words.sum()))
    at = np.flatnonzero(found >= 0)
    doc = np.repeat(np.arange(len(texts)), n_words)[at]
    key = doc * len(words) + found[at]
    order = np.argsort(key, kind="stable")
    lists, counts = np.unique(key, return_counts=True)
    positions = (at - (np.cumsum(n_words) - n_words)[doc])[order]
    rows = np.arange(len(texts) + 1)
    per_doc = np.searchsorted(lists, rows * len(words))
    cut = lambda values, ends: pa.array([values[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
    return [
        pa.array(n_words),
        cut((lists % max(1, len(words))).astype("<i4"), per_doc),
        cut(counts.astype("<i4"), per_doc),
        cut(positions.astype("<i4"), np.searchsorted(doc, rows)),
    ]


def build_index(docs: DataFrame, items: Items) -> DataFrame:
    """Every row of ``docs`` with its text replaced by ``n_words`` and the
    postings of the items' words: ``terms`` (word numbers, ascending),
    ``term_counts`` and ``positions`` (by term, then ascending), as
    little-endian 32-bit integers."""
    words = dict(items.words)
    return map_texts(docs, "text", _POSTINGS, lambda: lambda texts: postings_of(texts, words))


class Postings:
    """The posting lists of several documents laid end to end, with a gap
    between documents that no window bridges."""

    def __init__(self, part: pa.RecordBatch, gap: int) -> None:
        read = lambda c: [np.frombuffer(x, "<i4") for x in part.column(c).to_pylist()]
        n_words = part.column("n_words").to_numpy()
        self.ends = np.cumsum(n_words + gap)
        self.starts = self.ends - n_words - gap
        self.total = int(self.ends[-1]) + gap
        terms, counts, positions = read("terms"), read("term_counts"), read("positions")
        term = np.repeat(np.concatenate(terms), np.concatenate(counts)).astype(np.int64)
        place = np.concatenate(positions) + np.repeat(self.starts, [len(p) for p in positions])
        self.keys = np.sort(term * self.total + place, kind="stable")

    def range_of(self, term: np.ndarray, low=0, high=None) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of each term at places low..high begin and end."""
        high = self.total - 1 if high is None else high
        return np.searchsorted(self.keys, term * self.total + low), np.searchsorted(self.keys, term * self.total + high, "right")

    def find(self, windows: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, place of its first word) of all matches."""
        used = np.unique(windows[windows >= 0])
        first, last = self.range_of(used)
        sizes = np.append(np.zeros(int(windows.max(initial=0)) + 1, np.int64), np.iinfo(np.int64).max)
        sizes[used] = last - first
        sizes = sizes[windows]  # -1 reads the last entry: a filler is never the rarest
        alive = np.flatnonzero((sizes > 0).all(1))
        by_rarity = np.argsort(sizes[alive], axis=1, kind="stable")
        lists = np.take_along_axis(sizes[alive], by_rarity[:, :1], 1)[:, 0]
        found = []
        group = np.cumsum(lists) // _STEP
        for g in np.unique(group):
            own = np.flatnonzero(group == g)
            rows, order = alive[own], by_rarity[own]
            term = windows[rows, order[:, 0]]
            low, high = self.range_of(term)
            which = np.repeat(np.arange(len(rows)), high - low)
            start = self.keys[take_ranges(low, high - low)] % self.total - order[which, 0]
            for k in range(1, windows.shape[1]):
                offset = order[which, k]
                term = windows[rows[which], offset]
                low, high = self.range_of(term, np.maximum(start + offset - slack, 0), np.maximum(start + offset + slack, 0))
                stay = (term < 0) | ((high > low) & (start + offset + slack >= 0))
                which, start = which[stay], start[stay]
            found.append((rows[which], start))
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def matches_in(part: pa.RecordBatch, items: Items, slack: int = 0) -> list[pa.Array]:
    """For each document its number of words inside any match, and the matches."""
    width = items.windows.shape[1]
    lists = Postings(part, width + slack)
    window, start = lists.find(items.windows, slack)
    start = np.maximum(start, 0)
    doc = np.searchsorted(lists.ends, start, "right")
    edge = np.zeros(lists.total + width + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, np.minimum(start + items.lengths[window], lists.ends[doc] - width - slack), -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge) > 0)])
    matches: list[list] = [[] for _ in range(part.num_rows)]
    for k in np.lexsort((window, start)):
        d, w = int(doc[k]), window[k]
        item = items.ids[items.items[w]]
        matches[d].append({"item_id": item, "first_word": start[k] - lists.starts[d], "n_words": items.lengths[w]})
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
    return [pa.array(covered[lists.ends] - covered[lists.starts]), pa.array(matches, kind)]


def find_windows(index: DataFrame, items: Items, slack: int = 0) -> DataFrame:
    """``index`` with its postings replaced by ``n_hit`` (words inside any
    match) and ``matches``: item_id, first word and number of words of each."""
    kept = [f for f in index.schema.fields if f.name not in ("terms", "term_counts", "positions")]
    added = StructType.fromDDL("n_hit long, matches array<struct<item_id:long,first_word:long,n_words:long>>").fields
    names = [f.name for f in [*kept, *added]]

    def run(batches):
        for part in chain.from_iterable(slices(b, "positions") for b in batches):
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *matches_in(part, items, slack)], names)

    return index.mapInArrow(run, StructType([*kept, *added]))


def contamination(docs: DataFrame, benchmark: DataFrame, slack: int = 0) -> DataFrame:
    """Per document (doc_id) the benchmark windows it holds.

    Returns doc_id, n_words, n_hit, ``item_ids`` (ascending as strings) and
    ``matches``. Null and empty texts have no words; an item without words
    is never found; an item whose id is null counts for ``n_hit`` only.
    Repeated documents give repeated rows.
    """
    docs = docs.select("doc_id", "text")
    passes = item_passes(benchmark)
    if len(passes) > 1:  # stored row numbers tell repeated and null ids apart in every pass
        docs = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = [find_windows(stage(build_index(docs, items), "postings"), items, slack) for items in passes]
    if len(found) > 1:
        # Several passes: hits of one row are joined from its matches.
        rows = found[0]
        for more in found[1:]:
            rows = rows.unionByName(more)
        merged = rows.groupBy("_row", "doc_id", "n_words").agg(F.flatten(F.collect_list("matches")).alias("matches"))
        places = F.flatten(F.transform("matches", lambda m: F.sequence(m.first_word, m.first_word + m.n_words - 1)))
        found = [merged.withColumn("n_hit", F.size(F.array_distinct(places)).cast("long"))]
    items = F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string")))
    return found[0].select("doc_id", "n_words", "n_hit", F.array_sort(F.filter(items, lambda i: i.isNotNull())).alias("item_ids"), "matches")


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold any window of a benchmark item.

    The postings are used at once, slice by slice, and not stored.
    """
    names = [c.split()[0] for c in _POSTINGS.split(", ")]
    for items in item_passes(benchmark):

        def factory(items: Items = items):
            def work(texts: list[bytes]) -> list[pa.Array]:
                return matches_in(pa.RecordBatch.from_arrays(postings_of(texts, items.words), names), items)[:1]

            return work

        docs = map_texts(docs, "text", "_n_hit long", factory, keep_text=True).where("_n_hit = 0").select(*docs.columns)
    return docs


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each of the ``documents`` stands in ``benchmark`` items."""
    found = contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
