"""Token ids in Huffman-coded files.

Texts are encoded to token ids, the ids are counted over the whole corpus,
and a canonical Huffman code with codes of at most 16 bits is built from the
counts. Each document's ids are coded in blocks of 512 ids; the bit offset
of every block is stored, so blocks are decoded independently (and many at a
time) with one table lookup per id.

A stored corpus is a folder with two Parquet tables: ``code`` (id, code
length) and ``docs``, whose files hold consecutive ranges of doc_id in
ascending order.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import Ids, map_texts, slices, stage, take_ranges
from mercato.session import shared_dir

MAX_BITS = 16
BLOCK = 512

# Pieces of text that an encoder keeps before it starts anew.
KNOWN_PIECES = 300_000

# Letters that are normalised one by one, then marks that always end a word.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿß"
_WORD_AND_MARKS = re.compile(rf"([{_LETTERS}]+)([.,;:!?%$&#*]*)")


class PieceEncoder:
    """Encodes texts by looking up the ids of their blank-separated pieces.

    Right for tokenizers that drop white space, never join what stands on
    both sides of it, and take a run of letters as one word. Each distinct
    piece is encoded once; plain words go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        split, normal = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        self.as_seen_by_model = str.maketrans({c: split.pre_tokenize_str(normal.normalize_str(c))[0][0] for c in _LETTERS})
        self.forget()

    def forget(self) -> None:
        self.pieces, self.rest = Ids(), {}
        self.flat, self.starts, self.lengths = array("I"), array("q", [0]), array("q")

    def other(self, text: str) -> array:
        """The ids of anything but a plain word. Marks are kept, as many words
        have them."""
        ids = self.rest.get(text)
        if ids is None:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)
            if len(text) <= 4:
                self.rest[text] = ids
        return ids

    def learn(self) -> None:
        """Encode the pieces seen for the first time."""
        new, self.pieces.new = self.pieces.new, []
        flat, tokenize, seen, plain = self.flat, self.tokenizer.model.tokenize, self.as_seen_by_model, _WORD_AND_MARKS.fullmatch
        ends = []
        for piece in new:
            if m := plain(piece):
                word, piece = m.groups()
                flat.extend([t.id for t in tokenize(word.translate(seen))])
            if piece:
                flat.extend(self.other(piece))
            ends.append(len(flat))
        if new:
            self.lengths.extend(np.diff(ends, prepend=self.starts[-1]).tolist())
            self.starts.extend(ends)  # each piece starts where the one before it ends

    def look_up(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces in order, and where each text's pieces
        start, with the end of the last."""
        if len(self.pieces) > KNOWN_PIECES:
            self.forget()
        words: list[str] = []
        counts = []
        for text in texts:
            own = text.decode("utf-8", "replace").replace("\n", " ").split(" ")
            counts.append(len(own))
            words += own
        index = self.pieces.of(words)
        self.learn()
        return index, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        index, starts = self.look_up(texts)
        lengths = np.array(self.lengths)[index]
        ids = np.array(self.flat, np.uint32)[take_ranges(np.array(self.starts)[index], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[starts]
        return ids, np.diff(ends)


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Per document (doc_id) its ``ids`` as little-endian unsigned 32-bit
    integers, ``end_id`` last. A null text counts as empty."""

    def factory():
        encode = PieceEncoder(tokenizer_file)

        def work(texts: list[bytes]) -> list[pa.Array]:
            ids, counts = encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            ends = np.cumsum(counts + 1)
            return [pa.array([ids[a:b].tobytes() for a, b in zip(ends - counts - 1, ends)], pa.binary())]

        return work

    return map_texts(docs.select("doc_id", "text"), "text", "ids binary", factory)


def id_counts(ids: DataFrame) -> DataFrame:
    """How often each token id occurs in all of ``ids``: id, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                found = np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), "<u4"))
                total, found = (total, found) if len(total) >= len(found) else (found, total)
                total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return ids.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code whose codes have at most ``max_bits``
    bits, for counts of 1 or more (package-merge)."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit codes of {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    items = np.asarray(counts, np.float64)[order]
    level, is_item = items, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([items, pairs])
        by_weight = np.argsort(both, kind="stable")
        is_item.append(by_weight < n)
        level = both[by_weight]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for flags in reversed(is_item):
        own = int(flags[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code of ``ids`` (ascending) with the given lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        span = 1 << (MAX_BITS - lengths[order])
        first = np.cumsum(span) - span
        self.codes = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.lengths = np.zeros(len(self.codes), np.int64)
        self.codes[ids[order]] = first >> (MAX_BITS - lengths[order])
        self.lengths[ids] = lengths
        self.table_id = np.zeros(1 << MAX_BITS, np.uint32)
        self.table_length = np.ones(1 << MAX_BITS, np.int64)
        self.table_id[: span.sum()] = np.repeat(ids[order], span)
        self.table_length[: span.sum()] = np.repeat(lengths[order], span)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded bits, and the bit offset of every block of ids."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        out = np.zeros(int(ends[-1] if len(ends) else 0) // 8 + 3, np.uint8)
        shifted = self.codes[ids] << (24 - (starts & 7) - lengths)
        for k in range(3):  # a code of 16 bits touches three bytes at most
            np.add.at(out, (starts >> 3) + k, ((shifted >> (16 - 8 * k)) & 255).astype(np.uint8))
        return out.tobytes(), starts[::BLOCK]

    def decode(self, bits: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of blocks that start at bit ``offsets`` and hold ``counts``
        ids (1 or more), one after the other. All blocks advance together."""
        order = np.argsort(-counts, kind="stable")
        at, left = offsets[order], counts[order]
        out = np.empty(int(counts.sum()), np.uint32)
        to = (np.cumsum(counts) - counts)[order]
        wide = bits.astype(np.int64)
        active = len(order)
        for step in range(int(left[0]) if active else 0):
            while left[active - 1] <= step:
                active = int(np.searchsorted(-left, -step))
            p = at[:active]
            byte = p >> 3
            window = ((wide[byte] << 16 | wide[byte + 1] << 8 | wide[byte + 2]) >> (8 - (p & 7))) & 0xFFFF
            out[to[:active] + step] = self.table_id[window]
            p += self.table_length[window]
        return out


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and store the ids
    under ``path``, replacing what is there.

    Each text ends with ``end_id``; null counts as empty. Documents are
    stored in ascending order of doc_id, null first; repeated ids follow each
    other. An empty table gives an empty corpus.
    """
    spark = docs.sparkSession
    ids = stage(token_ids(docs, tokenizer_file, end_id), "token-ids")
    counts = id_counts(ids).orderBy("id").toPandas()  # as many rows as the vocabulary has ids
    symbols, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy())
    code_rows = [(int(i), int(n)) for i, n in zip(symbols, lengths)]
    spark.createDataFrame(code_rows, "id long, bits int").coalesce(1).write.mode("overwrite").parquet(f"{path}/code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, before = Code(symbols, lengths), 0
        for batch in batches:
            for part in slices(batch, "ids"):
                rows = [np.frombuffer(x, "<u4") for x in part.column("ids").to_pylist()]
                coded = [code.encode(x) for x in rows]
                counts = np.array([len(x) for x in rows])
                starts, before = before + np.cumsum(counts) - counts, before + int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(starts),
                        pa.array(counts),
                        pa.array([b for b, _ in coded], pa.binary()),
                        pa.array([o.astype("<i8").tobytes() for _, o in coded], pa.binary()),
                    ],
                    ["doc_id", "start_in_file", "n_tokens", "bits", "block_offsets"],
                )

    files = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = "doc_id long, start_in_file long, n_tokens long, bits binary, block_offsets binary"
    in_order = ids.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(run, schema).write.mode("overwrite").parquet(f"{path}/docs")


def read_token_files(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """The stored corpus: doc_id, ``start`` (ids of all documents before it),
    n_tokens, ids_crc32, and ``ids`` (little-endian unsigned 32-bit integers)
    unless ``digest_only``."""
    code_rows = spark.read.parquet(f"{path}/code").orderBy("id").toPandas()
    symbols, lengths = code_rows["id"].to_numpy(np.int64), code_rows["bits"].to_numpy(np.int64)
    docs = spark.read.parquet(f"{path}/docs").withColumn("_file", F.col("_metadata.file_path"))
    # One row for each file: where its first id stands in the whole corpus.
    files = docs.groupBy("_file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n")).collect()
    files.sort(key=lambda r: (r["first"] is not None, r["first"] or 0))
    starts, before = [], 0
    for r in files:
        starts.append((r["_file"], before))
        before += r["n"]
    offsets = spark.createDataFrame(starts, "_file string, _before long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(symbols, lengths)
        for batch in batches:
            for part in slices(batch, "bits"):
                bits = part.column("bits").to_pylist()
                counts = part.column("n_tokens").to_numpy()
                blocks = -(-counts // BLOCK)
                base = np.cumsum([0, *map(len, bits)])[:-1] * 8
                offsets = np.frombuffer(b"".join(part.column("block_offsets").to_pylist()), "<i8") + np.repeat(base, blocks)
                in_block = np.full(len(offsets), BLOCK)
                in_block[np.cumsum(blocks) - 1] = counts - (blocks - 1) * BLOCK
                ids = code.decode(np.frombuffer(b"".join(bits), np.uint8), offsets, in_block).astype("<u4")
                ends = np.cumsum(counts)
                raw = [ids[a:b].tobytes() for a, b in zip(ends - counts, ends)]
                out = [part.column(c) for c in ("_file", "doc_id", "start_in_file", "n_tokens")]
                out.append(pa.array([zlib.crc32(x) for x in raw], pa.int64()))
                yield pa.RecordBatch.from_arrays(out if digest_only else [*out, pa.array(raw, pa.binary())], names)

    schema = "_file string, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"
    schema += "" if digest_only else ", ids binary"
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    decoded = docs.mapInArrow(run, schema).join(F.broadcast(offsets), "_file")  # a row for each file
    rest = ["n_tokens", "ids_crc32", *([] if digest_only else ["ids"])]
    return decoded.select("doc_id", (F.col("_before") + F.col("start_in_file")).alias("start"), *rest)


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files, read them back, and
    return each document's position, length and checksum."""
    path = f"{shared_dir(spark)}/mercato/token_files"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_files(spark, path, digest_only=True)
