"""Token alignment against encoding each whole text and counting every link."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from mercato.llm import token_alignment
from mercato.llm.token_alignment import aligned_tokens, byte_level_side, merge_totals, piece_side

TEXTS = [
    None, "", " ", "one", "one", "  two  blanks ", "Tabs\tand\n\nlines \n end", "don't we'll they've", "Überraschung, naïve façade — ½ ﬁne!",
    "a▁b makes the pieces differ", "<s> </s> <|endoftext|> <0x41> <unk>", "日本語 テスト 🙂🙂", "nul \x00 and \x1c \x85 \xa0 odd blanks", "x" * 3000, "the cat the cat the dog " * 60,
    "1234567 89 3.14 (a) [b] {c};", "​zero width ﻿mark", "é combining", "\r\n", "trailing\n", "...  ...",
]


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    return (lambda: byte_level_side(os.path.join(folder, "byte_bpe_50k.json"))), (lambda: piece_side(os.path.join(folder, "piece_bpe_32k.model")))


def plain_alignment(texts, first, second):
    found, counts = [], Counter()
    for text in texts:
        whole = " " + (text or "")
        (a,), (b,) = (side.encode([whole]) if text else [[]] for side in (first, second))
        if not text or b"".join(first.tokens[t] for t in a) != whole.encode() or b"".join(second.tokens[t] for t in b) != whole.encode():
            found.append(None)
            continue
        ends_a = dict(zip(np.cumsum([len(first.tokens[t]) for t in a]).tolist(), range(1, len(a) + 1)))
        ends_b = dict(zip(np.cumsum([len(second.tokens[t]) for t in b]).tolist(), range(1, len(b) + 1)))
        links, groups, x, y = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append(",".join(map(str, a[x : ends_a[end]])) + "|" + ",".join(map(str, b[y : ends_b[end]])))
            x, y = ends_a[end], ends_b[end]
            links.append((a[x - 1], b[y - 1]))
        counts.update(links)
        found.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most: dict = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    out = []
    for f in found:
        n_a, n_b, links, digest = f or (0, 0, [], "")
        out.append((n_a, n_b, len(links), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), digest))
    return out


def test_alignment_equals_that_of_whole_texts(spark, sides, monkeypatch):
    monkeypatch.setattr(token_alignment, "RUN_BYTES", 300)  # many runs
    texts = TEXTS + [" ".join(reversed((t or "").split(" "))) for t in TEXTS]
    rows = [(n if n != 4 else 3, t, "x", 1) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, run string, n_a int").repartition(4)
    got = sorted(tuple(r) for r in aligned_tokens(docs, *sides).collect())
    expected = plain_alignment(texts, sides[0](), sides[1]())
    assert got == sorted((d, *e) for (d, *_), e in zip(rows, expected))
    assert expected[9] == (0, 0, 0, 0, 0, 0, "") and expected[13][0] > 0


def test_an_empty_table_stays_empty(spark, sides):
    assert aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), *sides).collect() == []


def test_runs_are_merged_by_their_second_id():
    rng = np.random.default_rng(0)
    total, runs = Counter(), []
    for _ in range(9):
        own = Counter(rng.integers(0, 60, 50).tolist())
        total += own
        runs.append(np.array(sorted(own.items()), np.int64).T)
    pairs, links, best = merge_totals([*runs, np.zeros((2, 0), np.int64)], 7)
    assert dict(zip(pairs.tolist(), links.tolist())) == total and pairs.tolist() == sorted(total)
    assert best.tolist() == [total[p] == max(n for q, n in total.items() if q // 7 == p // 7) for p in pairs.tolist()]
