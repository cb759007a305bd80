"""Each operator against a plain version of its job, on small rows made up
for the tests: nulls, empty and long texts, ties, repeats, empty tables and
extra columns included."""

import base64
import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import (
    chat_format, hamming_search, main_text, mixing, near_copies, phrase_index, token_files, token_trees, toxicity, web_archives,
)
from mercato.llm.common import words_of

DOCS = "doc_id long, text string, lang string, n_hit string, ids string"


def invented(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = invented(1, 30_000)
    base = invented(2, 400)
    texts = [None, "", "one", "one", " \n ", long, base, base + " tail", base.replace(" ", "  "), invented(3, 50), "Ünïcode, mixed CASE! ½", "%%% ---"]
    rows = [(n, t, "en", "x", None) for n, t in enumerate(texts)] + [(9, invented(3, 50), "en", "x", None), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


# ---- token files

def test_token_files_give_back_all_ids(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, file, str(tmp_path / "ids"))
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    plain, start = Tokenizer.from_file(file), 0
    expected = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r))
    assert [r.doc_id for r in got] == [d for d, _ in expected]
    for r, (_, text) in zip(got, expected):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids, r.ids_crc32) == (start, len(ids) // 4, ids, zlib.crc32(ids))
        start += r.n_tokens


def test_token_files_of_an_empty_table(spark, docs, tmp_path):
    token_files.write_token_files(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "ids"))
    assert rows_of(token_files.read_token_files(spark, str(tmp_path / "ids"))) == []


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**k for k in range(30)])
    lengths = token_files.code_lengths(counts)
    assert lengths.max() == 16 and sum(2.0**-lengths) == 1
    assert list(token_files.code_lengths(np.array([1, 1, 2, 4]))) == [3, 3, 2, 1]


# ---- phrase index

def test_phrases_are_found_as_by_search(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    long = words_of(texts[5].encode())
    item = lambda a, b: b" ".join(long[a:b]).decode().upper()
    items = [(1, item(100, 130)), (2, item(29_995, 30_000)), (3, "nowhere to be found"), (4, ""), (5, None), (6, "ONE"), (None, item(500, 512))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in phrase_index.contamination(docs, benchmark).collect()}
    assert got[5] == (30_000, 30 + 5 + 12, ["1", "2"])
    assert got[2] == got[3] == (1, 1, ["6"]) and got[0] == (0, 0, []) and got[9][1] == 0
    kept = phrase_index.without_contamination(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3


def test_proximity_allows_moved_words(spark):
    text = "a b c d x e f g h i j k"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    hits = lambda slack: phrase_index.contamination(docs, items, slack).first().n_hit
    assert hits(0) == 0 and hits(1) == 10


def test_items_in_several_passes_count_each_word_once(spark, docs, monkeypatch):
    long = next(r.text for r in docs.collect() if r.doc_id == 5).split(" ")
    items = spark.createDataFrame([(n, " ".join(long[10 * n : 10 * n + 15])) for n in range(4)], "item_id long, text string")
    docs = docs.union(docs.where("doc_id = 5 or doc_id is null"))  # repeated rows, and several null ids
    found = lambda: sorted(rows_of(phrase_index.contamination(docs, items).select("doc_id", "n_words", "n_hit", "item_ids")), key=str)
    once = found()
    monkeypatch.setattr(phrase_index, "WORDS_PER_PASS", 40)
    assert len(phrase_index.item_passes(items)) > 1
    assert found() == once and len(once) == docs.count()


# ---- near copies

def plain_groups(table) -> dict[int, int]:
    """Each document's group, by comparing all pairs."""
    sets = {}
    for r in table.where("doc_id is not null").collect():
        w = words_of((r.text or "").encode())
        sets[r.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return group


def test_groups_equal_those_of_all_pairs(spark, docs):
    base = invented(7, 300).split(" ")
    copies = [(100 + n, " ".join(w for k, w in enumerate(base) if k != 30 * n), "en", None, None) for n in range(8)]
    table = docs.union(spark.createDataFrame(copies, DOCS))
    group = plain_groups(table)
    assert dict(rows_of(near_copies.near_copy_groups(table))) == group
    kept = near_copies.without_near_copies(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert kept.where("doc_id is null").count() == 1
    assert rows_of(near_copies.near_copy_groups(docs.limit(0))) == []


def test_chains_of_copies_are_linked_without_their_leaders(spark):
    rows = []
    for family in range(40):
        words = invented(100 + family, 400).split(" ")
        rows += [(20 * family + n, " ".join(words[20 * n : 20 * n + 200])) for n in range(9)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    group = plain_groups(table)
    assert len(set(group.values())) == 40
    assert dict(rows_of(near_copies.near_copy_groups(table))) == group


def test_copies_unlike_all_leaders_of_a_large_band_are_linked(spark, monkeypatch):
    sketch, one_band = near_copies.sketch, F.array(F.lit(1).cast("long"))
    monkeypatch.setattr(near_copies, "sketch", lambda docs: sketch(docs).withColumn("bands", one_band))
    rows = []
    for pair in range(50):
        words = invented(500 + pair, 60).split(" ")
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[3:]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    group = plain_groups(table)
    assert len(set(group.values())) == 50
    assert dict(rows_of(near_copies.near_copy_groups(table))) == group


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(0)
    both, own = rng.integers(0, 2**63, 900, dtype=np.uint64), rng.integers(0, 2**63, 200, dtype=np.uint64)
    a, b = np.concatenate([both, own[:100]]), np.concatenate([both, own[100:]])
    doc = np.repeat([0, 1], 1000)
    signature = near_copies.prob_min_hash(doc, np.concatenate([a, b]), np.ones(2000), 2, 2048)
    assert abs((signature[0] == signature[1]).mean() - 900 / 1100) < 0.04


# ---- toxicity

def labelled(n: int) -> tuple[list[bytes], np.ndarray]:
    """Made-up texts; in the toxic ones every tenth word is made from one stem."""
    texts, toxic = [], np.arange(n) % 4 == 0
    for k in range(n):
        words = invented(k, 60).split(" ")
        if toxic[k]:
            words[5::10] = ["vexgrum" + w for w in words[5::10]]
        texts.append(" ".join(words).encode())
    return texts, toxic.astype(np.int64)


def test_toxic_texts_and_spans_are_found(spark, docs):
    model = toxicity.fit(*labelled(300))
    text = "Fine words here, VexgrumAbc öh fine vexgrumhhe."
    rows = toxicity.score(spark.createDataFrame([(1, text), (2, "fine words here"), (3, None), (4, "")], "doc_id long, text string"), model).collect()
    scores = {r.doc_id: r.toxicity for r in rows}
    assert scores[1] > 0.5 > max(scores[2], scores[3], scores[4]) and min(scores.values()) >= 0
    assert [text[s.start : s.end] for s in rows[0].toxic_spans] == ["VexgrumAbc", "vexgrumhhe"]
    assert toxicity.score(docs, model).count() == docs.count()


def test_without_both_classes_the_score_is_the_share(spark, docs):
    labels = spark.createDataFrame([(2, 0), (3, None)], "doc_id long, toxic int")
    assert {round(r.toxicity, 3) for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()} == {0.001}


def test_chain_marginals_equal_those_of_all_paths():
    emission, change = np.array([0.5, -1.0, 2.0, -0.3]), np.array([[1.0, 0.4], [0.3, 2.0]])
    first = np.array([True, False, False, True])
    total, on = 0.0, np.zeros(4)
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(emission @ path) * change[path[0], path[1]] * change[path[1], path[2]]
        total, on = total + weight, on + weight * np.array(path)
    assert np.allclose(toxicity.toxic_probability(emission, first, change), on / total)


# ---- mixing

def test_rates_meet_the_target_shares_of_tokens(spark):
    from tokenizers import Tokenizer

    rows = [(n, invented(n, 80, "abcde" if n % 5 else "vwxyz"), "ab" if n % 5 else "vw", "extra") for n in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None, None, None)], "doc_id long, text string, lang string, n_tokens string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    mixed = mixing.mix(docs, docs.select("doc_id"), file, shares={"ab": 0.5, "vw": 0.5}).toPandas()
    encode = Tokenizer.from_file(file).encode
    tokens = np.array([len(encode(t or "", add_special_tokens=False).ids) for t in mixed["text"]])
    assert mixed["n_words"].tolist() == [len(words_of((t or "").encode())) for t in mixed["text"]]
    totals = (np.stack(mixed["domains"]) * tokens[:, None] * mixed["rate"].to_numpy()[:, None]).sum(0)
    assert abs(totals[0] / totals.sum() - 0.5) < 0.002
    assert mixed["copies"].min() >= 1 and (abs(mixed["copies"] - mixed["rate"]) < 1.001).all()
    assert mixing.mix(docs.limit(0), docs.select("doc_id"), file).count() == 0


def test_small_domains_reach_their_targets_too(spark):
    sizes = np.array([6_000_000, 3_000_000, 900_000, 60])
    rows = [(int(n), [float(i == j) for j in range(4)]) for i, n in enumerate(sizes)]
    members = spark.createDataFrame(rows, "n_tokens long, domains array<double>")
    for targets in (np.full(4, 6e6), sizes**0.7 * 6e6 / 6e6**0.7):
        rates = [r.rate for r in members.select("n_tokens", mixing.fit_rates(members, targets, 1.0).alias("rate")).orderBy(F.desc("n_tokens")).collect()]
        assert np.allclose(rates * sizes, targets, rtol=1e-3)


def test_shares_that_cannot_be_met_are_an_error(spark):
    docs = spark.createDataFrame([(n, invented(n, 80, "vwxyz" if n % 2 else "abcde"), "vw" if n % 2 else "ab") for n in range(40)], "doc_id long, text string, lang string")
    with pytest.raises(ValueError, match="no rates"):
        mixing.mix(docs, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), shares={"ab": 1.0})


# ---- nearest neighbours

def test_neighbours_are_nearly_all_found_and_ties_ordered(spark):
    x = np.random.default_rng(0).standard_normal((1500, 24)).round(3)
    x[700:730] = x[0]
    rows = [(n, v.tolist()) for n, v in enumerate(x)] + [(5001, None), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = hamming_search.nearest(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    found = 0
    for q in range(0, 1500, 50):
        scores = (x * x[q]).sum(1)
        best = [n for n in np.lexsort((np.arange(1500), -scores)) if n != q][:20]
        own = got[got.query_id == q].sort_values("rank")
        assert len(own) == 20 and np.allclose(own.score, scores[own.vec_id])
        found += len(set(best) & set(own.vec_id))
        if q == 0:
            assert own.vec_id.tolist() == list(range(700, 720))
    assert found >= 0.9 * 20 * 30
    assert hamming_search.nearest(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2
    assert hamming_search.nearest(vectors.limit(0), vectors).count() == 0


def test_probing_finds_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 256, (3000, 6), np.uint8)
    index = hamming_search.MultiIndex(codes)
    far = np.unpackbits(codes ^ codes[0], axis=1).sum(1)
    for radius in (0, 3, 11, 17, 48):
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(far <= radius).tolist()


# ---- chats

def test_chats_are_marked_and_read_back(spark, tmp_path):
    said = ["<|end|>", "a <\\| b", None, "", "<\\\\|assistant|>", "plain"]  # made up to look like control strings
    rows = [(1, n, "assistant" if n % 2 else "user", t, 0) for n, t in enumerate(said)] + [(None, 0, None, "x", 0), (2, 0, "o|d\\d", "y", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    chat_format.write_chats(turns, str(tmp_path / "chats"))
    stored = chat_format.read_chats(spark, str(tmp_path / "chats"))
    got = {r.conv_id: r for r in chat_format.chat_digests(stored).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    told = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:6])
    replies = "".join(t or "" for t in said[1::2])
    assert tuple(got[1])[1:5] == (6, sha(told), len(replies), sha(replies))
    assert got[2].turns_sha256 == sha("o|d\\d\ny\n") and got[None].n_turns == 1
    examples = chat_format.example_texts(stored).orderBy("place").collect()
    assert len(examples) == 3
    whole = "".join(r.formatted for r in stored.where("conv_id = 1 and whole").collect())
    assert list(chat_format.parse_turns(whole)) == [(r[2], r[3] or "") for r in rows[:6]]
    assert all(whole.startswith(e.context + e.reply) for e in examples)
    assert [chat_format.unescape(e.reply.removesuffix("<|end|>")) for e in examples] == [t or "" for t in said[1::2]]


def test_every_reply_is_an_example_with_its_whole_context(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "TURNS_PER_TASK", 3)
    said = {1: "suauaauu", 2: "a", 3: "uu", None: "ua"}  # made-up chats, a letter for each turn's role
    role = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(c, n, role[r], f"{r}{n} \U0001f600") for c, roles in said.items() for n, r in enumerate(roles)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.place): r for r in chat_format.format_chats(turns).collect()}
    text = lambda c, n: "".join(chat_format.format_turn(r[2], r[3]) for r in rows if r[0] == c and r[1] <= n)
    replies = {(c, n): t for c, n, r, t in rows if r == "assistant"}
    assert {k for k, r in got.items() if r.target_start is not None} == set(replies)
    assert {k for k, r in got.items() if r.whole} == {(c, len(roles) - 1) for c, roles in said.items()}
    assert set(got) == set(replies) | {(1, 7), (3, 1)}
    assert all(r.formatted == text(*k) for k, r in got.items())
    assert all(got[k].formatted[got[k].target_start : got[k].target_end] == t + chat_format.END for k, t in replies.items())


# ---- archives

def test_arc_fields_follow_the_version(spark, tmp_path):
    fields = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    version = f"2 0 Test\n{fields}\n"
    body = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\nWARC/1.0\r\n\r\n\xff\x00 same"
    line = lambda url, n: f"{url} 192.0.2.1 20010203040506 text/html 200 - - 0 f.arc {n}\n".encode()
    data = f"filedesc://f.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 f.arc {len(version)}\n{version}\n".encode()
    data += line("http://a.example/x y", len(body)) + body + b"\n" + line("http://b.example/", len(body)) + body + b"\n" + line("dns:c", 0) + b"\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "f.arc").write_bytes(data)
    key = F.when(F.col("url").startswith("http://a"), 7).when(F.col("url").startswith("http://b"), 3).otherwise(9).cast("long")
    web_archives.write_warc(web_archives.read_arc(spark, str(tmp_path / "arc")).withColumn("key", key), str(tmp_path / "warc"))
    got = {r.key: r for r in web_archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    payload = body.split(b"\r\n\r\n", 1)[1]
    assert (got[3].record_type, got[3].payload, got[3].refers_to) == ("response", payload, None)
    assert (got[7].record_type, got[7].refers_to, got[7].payload_bytes, got[7].url) == ("revisit", 3, len(payload), "http://a.example/x y")
    assert got[7].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert got[9].record_type == "resource" and got[3].captured == "2001-02-03T04:05:06Z"


def test_records_that_share_a_key_keep_their_own_payloads(spark, tmp_path):
    made = [("a", b"first"), ("b", b"other"), ("c", b"first")]
    (tmp_path / "arc").mkdir()
    lines = [b"http://%s.example/ 192.0.2.1 20010203040506 text/plain %d\n%s\n" % (n.encode(), len(p), p) for n, p in made]
    version = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    head = b"filedesc://made.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(version), version)
    (tmp_path / "arc" / "made.arc").write_bytes(head + b"".join(lines))
    records = web_archives.read_arc(spark, str(tmp_path / "arc"))
    key = F.when(F.col("url").contains("c.example"), 3).otherwise(5).cast("long")
    web_archives.write_warc(records.withColumn("key", key), str(tmp_path / "warc"))
    got = {(r.key, r.url[7]): (r.record_type, r.payload, r.refers_to) for r in web_archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert got[3, "c"][1:] == (b"first", None) and got[5, "b"][1:] == (b"other", None)
    assert got[5, "a"] == ("revisit", None, 3)


def test_a_cut_arc_record_is_an_error():
    with pytest.raises(ValueError, match="not an ARC record"):
        list(web_archives.arc_records(b"http://a 0.0.0.0 20010101000000 text/html 50\nshort"))


# ---- page text

def test_articles_are_told_from_what_surrounds_them(spark):
    rng = np.random.default_rng(5)
    texts = [invented(k, 80) + "." for k in range(60)]
    model = main_text.fit_labeller([main_text.made_up_page(texts, rng) for _ in range(100)])
    right = []
    for _ in range(100):
        page = main_text.made_up_page(texts, rng)
        expected = " ".join(t for (_, t, _), y in zip(main_text.blocks_of(page), main_text.label_by_names(main_text.blocks_of(page))) if y)
        right.append((page, expected))
    pages = spark.createDataFrame([(n, p) for n, (p, _) in enumerate(right)] + [(100, None), (101, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.main_text(pages, model).collect()}
    assert np.mean([got[n] == e for n, (_, e) in enumerate(right)]) > 0.7
    assert got[100] == got[101] == ""


def test_blocks_decode_references_and_skip_hidden_text():
    page = "<p title='a>b'>A&amp;B  c<b>d</b><br>e<!-- <p> --><script>x='</p>'</script></p>tail<style>q"
    assert [t for _, t, _ in main_text.blocks_of(page)] == ["A&B cd e", "tail"]


def test_text_after_closed_drawings_and_custom_elements_is_kept():
    page = """<p>a<svg class="x" />b<svg title="/>"><text>no</text></svg>c</p><title-bar>d</title-bar><p>e</p><svg/>f<title>no</title>"""
    assert [t for _, t, _ in main_text.blocks_of(page)] == ["abc", "d", "e", "f"]


@pytest.mark.parametrize("piece", ["<svg ", "<a ", '<p ">" ', "<div>x", "</p", "<aaaa", "<!-", "<p '"])
def test_broken_pages_are_read_in_one_pass(piece):
    """A megabyte of markup that never ends, made up for the test. Reading it
    anew from every tag would take hours."""
    page = "<p>first</p>" + piece * (1_000_000 // len(piece)) + "</div>" * 50_000
    start = time.process_time()
    assert main_text.blocks_of(page)[0][1] == "first"
    assert time.process_time() - start < 20


# ---- token counts

def test_counts_after_random_edits_equal_full_counts():
    count, rng = token_trees.token_counter(token_trees.default_ranks()), random.Random(3)
    text = invented(8, 900) + "\n\n it's  12 34" + " " * 700 + "end"
    leaves = token_trees.cut(text)
    tree = token_trees.TokenTree.of([len(x) for x in leaves], count(leaves))
    for _ in range(150):
        start = rng.randint(0, len(text))
        end, new = start + rng.choice([0, 1, 5, 400]), rng.choice(["", " ", "a", " b ", "\n", "'s", "word word"])
        tree = token_trees.TokenTree.load(tree.dump())
        text, encoded = tree.edit(text, start, end, new, count)
        assert tree.total == count([text])[0] and tree.chars.sum() == len(text)


def test_appends_to_a_short_text_encode_a_bounded_stretch():
    count = token_trees.token_counter(token_trees.default_ranks())
    text, tree = "short", token_trees.TokenTree.of([5], count(["short"]))
    for n in range(2000):
        text, encoded = tree.edit(text, len(text), len(text), f" and{n % 7} some more words", count)
        assert encoded < 3 * token_trees.LEAF_CHARS
    assert tree.total == count([text])[0] and len(tree.chars) > 100
    text, _ = tree.edit(text, 10, len(text) - 10, "", count)
    assert tree.total == count([text])[0] and len(tree.chars) == 1


def test_edited_tables_keep_rows_and_columns(spark, docs):
    """Null and empty texts, repeated rows, null edits, and extra columns with the names of new ones."""
    count = token_trees.token_counter(token_trees.default_ranks())
    named = docs.select("doc_id", "text", "lang", F.lit("old").alias("n_tokens"), F.lit("old").alias("encoded_chars"))
    trees = token_trees.with_token_trees(named, token_trees.default_ranks())
    edits = F.array(F.struct(F.lit(2).alias("start"), F.lit(9).alias("end"), F.lit(" new words ").alias("new")))
    edited = token_trees.apply_edits(trees.withColumn("edits", F.when(F.col("doc_id") % 2 == 0, edits)), token_trees.default_ranks())
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    expected = [(d, t if d is None or d % 2 else (t or "")[:2] + " new words " + (t or "")[9:]) for d, t in docs.select("doc_id", "text").collect()]
    got = sorted(edited.select("doc_id", "text", "n_tokens", "encoded_chars").collect(), key=key)
    assert [(r.doc_id, r.text) for r in got] == sorted(expected, key=key)
    assert [r.n_tokens for r in got] == count([r.text or "" for r in got])
    assert all((r.encoded_chars == 0) == (r.doc_id is None or r.doc_id % 2 == 1) for r in got if r.text)
    assert token_trees.apply_edits(trees.limit(0).withColumn("edits", edits), token_trees.default_ranks()).count() == 0
