"""Repeated passages against a plain search, on texts made up for the tests."""

import random

import pytest

from mercato.llm import repeated_passages
from mercato.llm.repeated_passages import WordHasher, starts_later, window_hashes, without_repeated_passages


def plain_removal(rows: list[tuple], window: int) -> list[tuple]:
    """(doc_id, kept text, words, removed words) by looking at every window."""
    split = [(d, (t or "").encode().split()) for d, t in rows]
    place = lambda d, k: (d is not None, d or 0, k)
    first: dict = {}
    for d, words in split:
        for k in range(len(words) - window + 1):
            own = tuple(words[k : k + window])
            first[own] = min(first.get(own, place(d, k)), place(d, k))
    out = []
    for d, words in split:
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < place(d, k) for j in range(window)}
        out.append((d, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    return out


def order(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice(["a", "b", "ä", "new word", "Word.", "x" * 30]) + str(rng.randrange(60)) for _ in range(n))
    shared, long = words(60), words(6000)
    texts = [None, "", " \n ", "one", shared, f"{words(30)}\t{shared}\r\n{words(9)}", shared + " " + shared, words(19), long, long[9000:15000], words(20)]
    texts += ["say again " * 40, texts[5], f"{texts[7]} {texts[10]}"]
    found = [(3 * n % 14, t) for n, t in enumerate(texts)]
    return [*found, found[6], (found[5][0], shared), (None, shared), (None, words(25))]


@pytest.mark.parametrize("window", [1, 2, 7, 20])
def test_repeated_words_go_as_by_search(spark, rows, window, monkeypatch):
    # Small limits, so that texts are compared across chunks and groups.
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 9000)
    monkeypatch.setattr(repeated_passages, "COMPARE_BYTES", 1000)
    docs = spark.createDataFrame([(d, t, 1, None) for d, t in rows], "doc_id long, text string, n_words int, starts string").repartition(5)
    got = [(r.doc_id, r.text, r.n_words, r.n_removed) for r in without_repeated_passages(docs, window).collect()]
    assert order(got) == order(plain_removal(rows, window))


def test_an_empty_table_stays_empty(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id int, text string")).collect() == []


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join("w" * (k % 9000) + str(k) for k in range(300)).encode()
    whole = WordHasher()(text)
    monkeypatch.setattr(repeated_passages, "_PIECE", 5000)
    assert len(whole) == 300 == len(set(whole.tolist())) and (WordHasher()(text) == whole).all()


def test_windows_are_told_apart_by_order_and_length():
    words = WordHasher()(b"a b c a b c b a c aa a")
    first, second = window_hashes(words, 3)
    assert first[0] == first[3] and second[0] == second[3]
    assert len(set(first.tolist())) == len(set(second.tolist())) == 8
    doc, start = first.astype("int64") * 0, first.astype("int64") * 0 + range(9)
    assert starts_later(first, second, doc, start).tolist() == [k == 3 for k in range(9)]
