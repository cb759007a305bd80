"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves where a word begins after a single blank: no token
spans such a place, so leaves can be encoded one by one. Their token counts
are the leaves of a tree of sums. An edit re-encodes the leaves that it
touches, with enough of their neighbours to keep the cuts safe, and updates
the sums above them. Where the touched text has grown or shrunk, it is cut
anew, so an edit never encodes much more than it changes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mercato.llm.common import map_texts

# Pre-token pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of a leaf, at least (the last one may be shorter).
LEAF_CHARS = 256

_CUT = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


def token_counter(ranks_file: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts by a vocabulary given as ranks."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [len(encoding.encode_ordinary(t)) for t in texts]


def cut(text: str) -> list[str]:
    """The leaves of a text; an empty text is one leaf."""
    out, at = [], 0
    while m := _CUT.search(text, at + LEAF_CHARS):
        out.append(text[at : m.start()])
        at = m.start()
    return [*out, text[at:]]


class TokenTree:
    """``chars``: length of each leaf. ``sums``: token counts as a binary tree,
    the whole text at 1, the children of n at 2n and 2n + 1."""

    def __init__(self, chars: np.ndarray, sums: np.ndarray) -> None:
        self.chars, self.sums = chars, sums

    @classmethod
    def of(cls, chars: list[int] | np.ndarray, tokens: list[int] | np.ndarray) -> TokenTree:
        width = 1 << (len(chars) - 1).bit_length()
        sums = np.zeros(2 * width, np.int64)
        sums[width : width + len(tokens)] = tokens
        while width > 1:
            sums[width // 2 : width] = sums[width : 2 * width].reshape(-1, 2).sum(1)
            width //= 2
        return cls(np.array(chars, np.int64), sums)

    @classmethod
    def load(cls, data: bytes) -> TokenTree:
        values = np.frombuffer(data, "<i8")
        return cls(values[1 : 1 + values[0]].copy(), values[1 + values[0] :].copy())

    def dump(self) -> bytes:
        return np.concatenate([[len(self.chars)], self.chars, self.sums]).astype("<i8").tobytes()

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def edit(self, text: str, start: int, end: int, new: str, count: Callable[[list[str]], list[int]]) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``; returns the new text and how
        many characters were encoded again. The range is cut to the text."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        ends = np.cumsum(self.chars)
        last_leaf = len(ends) - 1
        # A cut stays safe while the letter before it and the two characters after it are untouched.
        a = min(int(np.searchsorted(ends, max(start - 2, 0), "right")), last_leaf)
        b = min(int(np.searchsorted(ends, end + 1, "right")), last_leaf)
        low, high = int(ends[a] - self.chars[a]), int(ends[b])
        region = text[low:start] + new + text[end:high]
        text = text[:start] + new + text[end:]
        leaves = cut(region)
        chars, tokens, width = [len(x) for x in leaves], count(leaves), len(self.sums) // 2
        if len(leaves) != b - a + 1:  # the leaves after these move, but keep their counts
            old = self.sums[width : width + len(self.chars)]
            grown = TokenTree.of(np.concatenate([self.chars[:a], chars, self.chars[b + 1 :]]), np.concatenate([old[:a], tokens, old[b + 1 :]]))
            self.chars, self.sums = grown.chars, grown.sums
            return text, len(region)
        self.chars[a : b + 1] = chars
        self.sums[width + a : width + b + 1] = tokens
        low_node, high_node = (width + a) // 2, (width + b) // 2
        while low_node:
            for n in range(low_node, high_node + 1):
                self.sums[n] = self.sums[2 * n] + self.sums[2 * n + 1]
            low_node, high_node = low_node // 2, high_node // 2
        return text, len(region)


def with_token_trees(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` with ``token_tree`` (binary) and ``n_tokens``. Null counts as empty."""

    def factory():
        count = token_counter(ranks_file)

        def work(texts: list[bytes]) -> list[pa.Array]:
            leaves = [cut(t.decode("utf-8", "replace")) for t in texts]
            tokens = iter(count([leaf for own in leaves for leaf in own]))
            trees = [TokenTree.of([len(x) for x in own], [next(tokens) for _ in own]) for own in leaves]
            return [pa.array([t.dump() for t in trees], pa.binary()), pa.array([t.total for t in trees], pa.int64())]

        return work

    return map_texts(docs, "text", "token_tree binary, n_tokens long", factory, keep_text=True)


def apply_edits(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Carry out each document's edits and bring its token count up to date.

    ``docs`` has text, token_tree, n_tokens and ``edits``: an array of
    (start, end, new) in characters, applied one after the other; null means
    none. Text, tree and count are replaced; ``encoded_chars`` says how much
    text had to be encoded again, and replaces a column of that name. A null
    text without edits stays null; with edits it counts as empty.
    """
    rest = [f for f in docs.schema.fields if f.name not in ("text", "token_tree", "n_tokens", "edits", "encoded_chars")]

    def run(batches):
        count = token_counter(ranks_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts, trees, encoded = [], [], []
                for text, data, edits in zip(*(part.column(c).to_pylist() for c in ("text", "token_tree", "edits"))):
                    tree, again = TokenTree.load(data), 0
                    for e in edits or []:
                        text, n = tree.edit(text or "", e["start"] or 0, e["end"] or 0, e["new"] or "", count)
                        again += n
                    texts.append(text)
                    trees.append(tree)
                    encoded.append(again)
                new = [
                    pa.array(texts, pa.string()),
                    pa.array([t.dump() for t in trees], pa.binary()),
                    pa.array([t.total for t in trees], pa.int64()),
                    pa.array(encoded, pa.int64()),
                ]
                names = [*(f.name for f in rest), "text", "token_tree", "n_tokens", "encoded_chars"]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in rest), *new], names)

    kept = docs.select(*(f.name for f in rest), "text", "token_tree", "n_tokens").schema
    return docs.mapInArrow(run, kept.add("encoded_chars", "long"))


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
