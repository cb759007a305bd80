"""Groups of near-duplicate documents by ProbMinHash signatures.

Every document is a set of weighted five-word shingles (weight: one plus the
logarithm of the shingle's count). Each shingle sends points of a Poisson
process whose rate is its weight to random registers; a register keeps the
earliest point's shingle. Two signatures then agree in a register with
probability equal to the probability Jaccard similarity. A shingle stops as
soon as its next point comes later than every register's current one.

Signatures are cut into bands. Documents that share a band are first compared
with the band's leaders, and a link counts only if the exact Jaccard similarity
of the shingle sets reaches the threshold. Linked documents form one group.
Where a band then still holds several groups, its documents are compared with
all those of other groups that share one of their rarest shingles early enough
for the two to be similar; this finds every link that the leaders missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.common import KNOWN_WORDS, Ids, map_texts, slices, stage, words_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
REGISTERS, BAND_ROWS = 64, 4  # a pair at 0.8 shares no band once in 5,000 times

# Documents of a band that the others are compared with.
LEADERS = 8

# Shingles are counted by this many of their last bits, so that the counts stay small.
COUNTED_BITS = 18

_GOLDEN = 0x9E3779B97F4A7C15


def _wrapped(value: int) -> np.uint64:
    return np.uint64(value & 0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit value for each input (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, shingle, occurrences) of texts given as word hashes end to
    end; every text has no word or at least ``SHINGLE_WORDS`` (filled with 0)."""
    doc = np.repeat(np.arange(len(counts)), np.maximum(counts - SHINGLE_WORDS + 1, 0))
    total = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        total += hashes[k : k + len(total)] * _wrapped(_GOLDEN**k)
    ends = np.cumsum(counts)
    inside = np.ones(len(hashes), bool)
    for k in range(1, SHINGLE_WORDS):
        inside[ends[counts > 0] - k] = False
    value = mix(total[inside[: len(total)]])
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    return doc[at], value[at], np.diff(np.append(at, len(doc)))


def prob_min_hash(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int, registers: int = REGISTERS) -> np.ndarray:
    """Signatures (documents, registers) of weighted sets; 0 for empty sets."""
    first = np.full(n_docs * registers, np.inf)
    signature = np.zeros(n_docs * registers, np.uint64)
    time, step = np.zeros(len(doc)), 0
    while len(doc):
        step += 1
        random = mix(element + _wrapped(step * _GOLDEN))
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / weight
        register = doc * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        signature[register[won]] = element[won]
        going = time < first.reshape(n_docs, registers).max(1)[doc]
        doc, element, weight, time = doc[going], element[going], weight[going], time[going]
    return signature.reshape(n_docs, registers)


def sketch(docs: DataFrame) -> DataFrame:
    """Per row doc_id, ``same`` (equal for equal shingle sets), ``bands``,
    ``size`` (number of shingles) and ``shingles`` (ascending 32-bit hashes).
    Texts without words have none."""

    def factory():
        known: dict = {"words": Ids(), "hashes": np.zeros(0, np.uint64)}

        def work(texts: list[bytes]) -> list[pa.Array]:
            if len(known["words"]) > KNOWN_WORDS:
                known["words"], known["hashes"] = Ids(), np.zeros(0, np.uint64)
            split = [words_of(t) for t in texts]
            split = [w + [b""] * (SHINGLE_WORDS - len(w)) if w else w for w in split]
            counts = np.array([len(w) for w in split])
            words = known["words"]
            index = words.of([w for own in split for w in own])
            new = np.array([xxhash.xxh3_64_intdigest(w) if w else 0 for w in words.new], np.uint64)
            known["hashes"], words.new = np.append(known["hashes"], new), []
            doc, element, times = shingles(known["hashes"][index], counts)
            signature = prob_min_hash(doc, element, 1 + np.log(times), len(texts))
            factors = np.array([_wrapped(_GOLDEN ** (k + 1)) for k in range(BAND_ROWS)])
            bands = (signature.reshape(len(texts), -1, BAND_ROWS) * factors).sum(2, dtype=np.uint64)
            bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64)).astype(np.int64)
            ends = np.searchsorted(doc, np.arange(len(texts) + 1))
            sets = [np.unique((element[a:b] >> np.uint64(32)).astype("<u4")).tobytes() for a, b in zip(ends, ends[1:])]
            same = [xxhash.xxh3_64_intdigest(s) - (1 << 63) if s else None for s in sets]
            return [
                pa.array(same, pa.int64()),
                pa.array([list(b) if s else [] for b, s in zip(bands, sets)], pa.list_(pa.int64())),
                pa.array([len(s) // 4 for s in sets], pa.int32()),
                pa.array(sets, pa.binary()),
            ]

        return work

    return map_texts(docs.select("doc_id", "text"), "text", "same long, bands array<long>, size int, shingles binary", factory)


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``pairs`` (a, b) with ``linked``: whether their shingle sets are at
    least as similar as ``threshold``."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "of_a"):
                linked = []
                for x, y in zip(part.column("of_a").to_pylist(), part.column("of_b").to_pylist()):
                    x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
                    most, least = max(len(x), len(y)), min(len(x), len(y))
                    common = len(np.intersect1d(x, y, assume_unique=True)) if least >= threshold * most else 0
                    linked.append(common >= threshold * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    return pairs.select("a", "b").join(left, "a").join(right, "b").mapInArrow(run, "a long, b long, linked boolean")


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (a, b): id, group (its smallest id).

    In each round every id moves to the one that comes first among itself and its
    neighbours, in an order drawn anew, and the links are contracted. About half
    of a chain's ids are left after each round, whatever their order in it.
    """
    moves: list[DataFrame] = []
    links = stage(links.select("a", "b").where("a != b").distinct(), "links")
    while not links.isEmpty():
        drawn = lambda c: F.struct(F.xxhash64(c, F.lit(len(moves))).alias("draw"), F.col(c).alias("to"))
        both = links.union(links.select("b", "a"))
        first = F.least(F.min(drawn("b")), F.first(drawn("a")))
        move = stage(both.groupBy(F.col("a").alias("id")).agg(first.alias("first")).select("id", "first.to"), "moves")
        moves.append(move)
        to = lambda c: move.select(F.col("id").alias(c), F.col("to").alias(f"new_{c}"))
        moved = links.join(to("a"), "a").join(to("b"), "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        links = stage(moved.where("a != b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("group"))
    # From the last and smallest round back to the first.
    ends = moves.pop()
    while moves:
        further = ends.select(F.col("id").alias("to"), F.col("to").alias("end"))
        ends = moves.pop().join(further, "to", "left").select("id", F.coalesce("end", "to").alias("to"))
    ends = stage(ends, "components")
    smallest = ends.groupBy("to").agg(F.min("id").alias("group"))
    return ends.join(smallest, "to").select("id", "group")


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of ``sets`` end in each value of ``COUNTED_BITS`` bits."""

    def run(batches):
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "shingles"):
                found = np.frombuffer(b"".join(part.column("shingles").to_pylist()), "<u4")
                total += np.bincount(found & (len(total) - 1), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["ending", "n"])

    rows = sets.select("shingles").mapInArrow(run, "ending long, n long").groupBy("ending").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[rows["ending"].to_numpy(np.int64)] = rows["n"]
    return counts


def rare_shingles(sets: DataFrame, counts: np.ndarray, threshold: float) -> DataFrame:
    """The shingles of each of ``sets`` (doc_id, group, shingles) that can be
    the rarest one it shares with a similar set.

    ``reach`` is the size of the largest set that can be similar if it is: the
    common shingles are then among those from here on, and two similar sets have
    at least threshold / (1 + threshold) of their summed sizes in common.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "shingles"):
                rarest, reach, sizes, kept = [], [], [], []
                for own in part.column("shingles").to_pylist():
                    own = np.frombuffer(own, "<u4").astype(np.int64)
                    own = np.sort(counts[own & (len(counts) - 1)] << 32 | own) & 0xFFFFFFFF
                    most = (len(own) - np.arange(len(own))) * (1 + threshold) / threshold - len(own) + 1e-6
                    n = int((most >= threshold * len(own)).sum())
                    rarest.append(own[:n])
                    reach.append(most[:n])
                    sizes.append(len(own))
                    kept.append(n)
                of = np.repeat(np.arange(len(kept)), kept)
                columns = [pa.array(np.concatenate(rarest)), pa.array(np.concatenate(reach)), pa.array(np.array(sizes)[of])]
                yield pa.RecordBatch.from_arrays([*columns, *(part.column(c).take(pa.array(of)) for c in ("doc_id", "group"))], names)

    names = ["shingle", "reach", "size", "doc_id", "group"]
    return sets.select("doc_id", "group", "shingles").mapInArrow(run, "shingle long, reach double, size long, doc_id long, group long")


def stray_pairs(shared: DataFrame, groups: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of documents in different ``groups`` (id, group), among them
    all similar ones that share a band of ``shared`` (band, doc_id)."""
    own = F.coalesce("group", "doc_id").alias("group")
    placed = stage(shared.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("band", "doc_id", own), "placed")
    mixed = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    open_docs = stage(placed.join(mixed.select("band"), "band").select("doc_id", "group").distinct(), "open")
    rare = stage(rare_shingles(sets.join(open_docs, "doc_id"), shingle_counts(sets), threshold), "rare-shingles")
    # The smaller set of a pair comes first, so it must reach at least its own size.
    pairs = rare.where("reach >= size").alias("x").join(rare.alias("y"), "shingle")
    pairs = pairs.where("x.group != y.group and x.size <= y.size and x.reach >= y.size and y.reach >= x.size")
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per distinct doc_id its ``group_id``: the smallest doc_id among the
    documents linked to it directly or through others.

    Documents without words, and those without near copies, are groups of
    their own. Null ids are left out. Texts that share one id are taken as
    copies of each other.
    """
    sketches = stage(sketch(docs.where("doc_id is not null")), "sketches")
    with_words = sketches.where("same is not null")

    # Documents with equal shingle sets continue as one.
    firsts = stage(with_words.groupBy("same").agg(F.min("doc_id").alias("first_id")), "firsts")
    copies = with_words.select("doc_id", "same").join(firsts, "same").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    distinct = with_words.select("doc_id", "same", "bands", "size").join(firsts.select("same", F.col("first_id").alias("doc_id")), ["same", "doc_id"])

    # Bands that several documents share, with each document's number of bandmates.
    members = stage(distinct.select("doc_id", "size", F.explode("bands").alias("band")).distinct(), "bands")
    sizes = stage(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band-sizes")
    shared = stage(members.join(sizes, "band"), "shared-bands")
    mates = shared.groupBy("doc_id").agg(F.sum("n").alias("mates"))

    # Leaders: documents with many bandmates, such as the text that copies were made from.
    best = F.max(F.struct("mates", (-F.col("doc_id")).alias("minus_id"))).alias("best")
    leaders = shared.join(mates, "doc_id").groupBy("band", F.pmod(F.xxhash64("doc_id"), F.lit(LEADERS)).alias("slot")).agg(best)
    place = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("best")))
    leaders = stage(leaders.select("band", (-F.col("best.minus_id")).alias("b"), place.alias("place")), "leaders")

    # The sets of documents with bandmates, moved once.
    sets = with_words.select("doc_id", "shingles").join(shared.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stage(sets.dropDuplicates(["doc_id"]), "shingle-sets")
    mates_of = shared.select("band", F.col("doc_id").alias("a"))
    first_pairs = stage(mates_of.join(leaders.where("place = 1"), "band").where("a != b"), "pairs")
    tried = stage(similar(first_pairs.select("a", "b").distinct(), sets, threshold), "tried")

    # What is unlike its band's first leader is compared with the others.
    unlike = first_pairs.join(tried.where("not linked"), ["a", "b"]).select("band", "a")
    more = unlike.join(leaders.where("place > 1"), "band").where("a != b").select("a", "b").distinct()
    again = stage(similar(more.join(tried, ["a", "b"], "left_anti"), sets, threshold), "tried")

    # Links that no leader takes part in.
    tried = tried.union(again)
    links = tried.where("linked").select("a", "b")
    known = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = stray_pairs(shared, components(links), sets, threshold).join(known, ["a", "b"], "left_anti")
    links = links.union(similar(rest, sets, threshold).where("linked").select("a", "b"))

    groups = components(links.union(copies))
    ids = sketches.select("doc_id").distinct()
    found = ids.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return found.select("doc_id", F.coalesce("group", "doc_id").alias("group_id"))


def without_near_copies(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows without an id are kept.
    """
    extra = near_copy_groups(docs, threshold).where("doc_id != group_id").select("doc_id")
    kept = docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
    named = kept.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named.unionByName(kept.where("doc_id is null"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each of the ``documents``."""
    return near_copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
