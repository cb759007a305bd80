"""Main text of web pages by a recurrent block labeller.

A page is cut into leaf blocks: runs of text between block-level tags. Each
block is described by its tag path (names, classes and ids of the elements
around it), by hashed words and by a few sizes. A bidirectional LSTM reads the
blocks of a page in order and labels each one as article or not, so the label
depends on the whole page.

The network is written in numpy and fitted here: on pages whose markup names
its article, and on made-up page frames with the usual kinds of boilerplate.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import map_texts

# Pages that the labeller is fitted on.
TRAIN_PAGES = 300

# Blocks of a page that one fitting step reads: a stretch at a random place of
# longer pages. All blocks are read when pages are labelled.
FIT_BLOCKS = 80

# Sizes of the inputs (hashed path and word parts) and of the network's state.
PATH_SLOTS, WORD_SLOTS, SIZES, STATE = 96, 16, 4, 16

# Elements whose text is never shown as text.
_HIDDEN = "script|style|noscript|template|textarea|select|title|iframe|object"


def _markup(attributes: str) -> re.Pattern:
    """Comments, hidden elements, tags, other markup, and a last tag without end."""
    return re.compile(
        rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
        rf"|<(/?)([a-z][a-z0-9:-]*+)({attributes})>|<[/!?a-z][^>]*>|(<[/!?a-z][^>]*\Z)",
        re.S | re.I,
    )


_MARKUP = _markup(r"""(?:[^>"']|"[^"]*"|'[^']*')*+""")
_MARKUP_UNQUOTED = _markup("[^>]*+")
_BROKEN_TAG = re.compile("</?[a-z]", re.I)
_SVG_END = re.compile(r"</svg\s*>|\Z", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that don't end the block they stand in.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of the same name.
_ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())

# Names that a tag path holds at most, the nearest ones.
PATH_NAMES = 200

Block = tuple[tuple[str, ...], str, int]  # path, text, characters inside links


def blocks_of(page: str) -> list[Block]:
    """The leaf blocks of a page that hold any text, in page order.

    Character references are decoded, and white space within a block becomes
    one blank. Once the quotes of a tag run on to the end of the page, later
    tags end at their first ``>``, so broken pages are also read in one pass.
    """
    out: list[Block] = []
    open_tags: list[str] = []
    paths: list[tuple[str, ...]] = [()]
    opened: Counter[str] = Counter()
    text, linked, in_link, path, at = [], 0, False, (), 0
    markup = _MARKUP

    def close() -> None:
        nonlocal text, linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append((path, joined, linked))
        text, linked = [], 0

    def add(piece: str) -> None:
        nonlocal linked, path
        if piece:
            if not text:
                path = paths[-1]
            text.append(piece)
            linked += len(piece) if in_link else 0

    def leave() -> str:
        paths.pop()
        opened[open_tags[-1]] -= 1
        return open_tags.pop()

    while m := markup.search(page, at):
        add(page[at : m.start()] + (m[5] or ""))
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            if not m[1] and _BROKEN_TAG.match(page, m.start()):
                markup = _MARKUP_UNQUOTED
            continue
        if name == "svg":
            if not m[2] and not m[4].endswith("/"):
                at = _SVG_END.search(page, at).end()
            continue
        if name in _INLINE:
            if name == "br":
                add(" ")
            elif name == "a":
                in_link = not m[2]
            continue
        close()
        if m[2]:
            while opened[name] and leave() != name:
                pass
        elif name not in _VOID and not m[4].endswith("/"):
            if name in _ENDS_ITSELF and open_tags and open_tags[-1] == name:
                leave()
            marks = [w for n in _NAMES.findall(m[4]) for w in re.split(r"[\s_-]+", "".join(n).lower()) if w]
            open_tags.append(name)
            opened[name] += 1
            paths.append((*paths[-1], name, *("." + w for w in marks))[-PATH_NAMES:])
    add(page[at:])
    close()
    return out


class Slots(dict):
    """Hashes names to a number of slots, remembering up to 100,000 of them."""

    def __init__(self, size: int) -> None:
        self.size = size

    def __missing__(self, name: str) -> int:
        slot = zlib.crc32(name.encode("utf-8", "replace")) % self.size
        if len(self) < 100_000:
            self[name] = slot
        return slot


def inputs(page: list[Block], path_slots: Slots, word_slots: Slots) -> np.ndarray:
    """One row for each block: path, words, sizes."""
    x = np.zeros((len(page), PATH_SLOTS + WORD_SLOTS + SIZES), np.float32)
    for n, (path, text, linked) in enumerate(page):
        x[n, [path_slots[p] for p in path]] = 1
        words = [word_slots[w] for w in text.split(" ")]
        x[n, PATH_SLOTS : PATH_SLOTS + WORD_SLOTS] = np.bincount(words, minlength=WORD_SLOTS) / len(words)
        x[n, -SIZES:] = np.log1p(len(text)) / 8, min(1, linked / len(text)), n / len(page), 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction: ``run`` keeps what ``back`` needs for the gradients."""

    def __init__(self, size: int, rng: np.random.Generator) -> None:
        self.wx = (rng.standard_normal((size, 4 * STATE)) * 0.1).astype(np.float32)
        self.wh = (rng.standard_normal((STATE, 4 * STATE)) * 0.1).astype(np.float32)

    def run(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (steps, pages, STATE) for inputs (steps, pages, size)."""
        drive = x @ self.wx
        h = c = np.zeros((x.shape[1], STATE), np.float32)
        out = np.empty((*x.shape[:2], STATE), np.float32)
        for t in range(len(x)):
            z = drive[t] + h @ self.wh
            i, f, o = (_sigmoid(z[:, k * STATE : (k + 1) * STATE] + (k == 1)) for k in range(3))
            g = np.tanh(z[:, 3 * STATE :])
            if keep is not None:
                keep.append((i, f, o, g, c, h))
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
        return out

    def back(self, x: np.ndarray, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of wx and wh."""
        d_wh = np.zeros_like(self.wh)
        d_drive = np.empty((*x.shape[:2], 4 * STATE), np.float32)
        d_h = d_c = np.zeros((x.shape[1], STATE), np.float32)
        for t in reversed(range(len(x))):
            i, f, o, g, c_before, h_before = kept[t]
            tanh_c = np.tanh(f * c_before + i * g)
            d_h = d_h + d_out[t]
            d_c = d_c + d_h * o * (1 - tanh_c**2)
            gates = (d_c * g * i * (1 - i), d_c * c_before * f * (1 - f), d_h * tanh_c * o * (1 - o), d_c * i * (1 - g**2))
            d_drive[t] = np.concatenate(gates, 1)
            d_wh += h_before.T @ d_drive[t]
            d_h, d_c = d_drive[t] @ self.wh.T, d_c * f
        return np.einsum("tbi,tbj->ij", x, d_drive), d_wh


class BlockLabeller:
    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        size = PATH_SLOTS + WORD_SLOTS + SIZES
        self.ahead, self.behind = Lstm(size, rng), Lstm(size, rng)
        self.out = (rng.standard_normal(2 * STATE + size) * 0.1).astype(np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.ahead.wx, self.ahead.wh, self.behind.wx, self.behind.wh, self.out]

    @staticmethod
    def _laid_out(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Inputs (steps, pages, size) from the front and from the back."""
        front = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
        back = front.copy()
        for n, x in enumerate(pages):
            front[: len(x), n], back[: len(x), n] = x, x[::-1]
        return front, back

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, how likely each block belongs to the article."""
        out: list = [np.zeros(0)] * len(pages)
        order = sorted((n for n, x in enumerate(pages) if len(x)), key=lambda n: len(pages[n]))
        while order:
            # Pages of like length together, about 4,000 blocks at a time.
            group = order[-max(1, 4000 // len(pages[order[-1]])) :]
            del order[-len(group) :]
            front, back = self._laid_out([pages[n] for n in group])
            ahead, behind = self.ahead.run(front), self.behind.run(back)
            for k, n in enumerate(group):
                size = len(pages[n])
                seen = np.concatenate([ahead[:size, k], behind[:size, k][::-1], pages[n]], 1)
                out[n] = _sigmoid(seen @ self.out)
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 500, batch: int = 32) -> None:
        """Adam steps on the log loss of random pages."""
        rng, places = np.random.default_rng(1), np.random.default_rng(2)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights()]
        for step in range(1, steps + 1):
            chosen = rng.choice(len(pages), min(batch, len(pages)), replace=False)
            starts = [int(places.integers(max(1, len(pages[n]) - FIT_BLOCKS + 1))) for n in chosen]
            xs, ys = ([rows[n][at : at + FIT_BLOCKS] for n, at in zip(chosen, starts)] for rows in (pages, labels))
            front, back = self._laid_out(xs)
            kept_ahead, kept_behind = [], []
            ahead, behind = self.ahead.run(front, kept_ahead), self.behind.run(back, kept_behind)
            d_ahead, d_behind, d_out = np.zeros_like(ahead), np.zeros_like(behind), np.zeros_like(self.out)
            total = sum(map(len, xs))
            for k, (x, y) in enumerate(zip(xs, ys)):
                n = len(x)
                seen = np.concatenate([ahead[:n, k], behind[:n, k][::-1], x], 1)
                error = (_sigmoid(seen @ self.out) - y) / total
                d_out += error @ seen
                d_seen = error[:, None] * self.out[: 2 * STATE]
                d_ahead[:n, k] = d_seen[:, :STATE]
                d_behind[:n, k] = d_seen[::-1, STATE:]
            grads = [*self.ahead.back(front, kept_ahead, d_ahead), *self.behind.back(back, kept_behind, d_behind), d_out]
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, (m, v) in zip(self.weights(), grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


# What the labels come from: elements that hold an article, and names of
# elements that never belong to one.
ARTICLE = frozenset({"article", "main", ".article", ".content", ".post", ".entry", ".story", ".main"})
BOILERPLATE = frozenset(
    "nav header footer aside form button menu .nav .menu .navbar .header .masthead .footer .sidebar .widget .ad .ads .advert .banner .sponsored .promo "
    ".cookie .notice .consent .alert .comments .comment .reply .share .social .related .newsletter .breadcrumb .pagination .popup .modal".split()
)


def label_by_names(page: list[Block]) -> np.ndarray:
    return np.array([bool(ARTICLE & set(path)) and not BOILERPLATE & set(path) for path, _, _ in page], np.float32)


def made_up_page(texts: list[str], rng: np.random.Generator) -> str:
    """A page frame with boilerplate of random kinds around and inside an article."""
    text = lambda most: texts[rng.integers(len(texts))][: int(rng.integers(10, most))]
    pick = lambda *options: options[rng.integers(len(options))]
    links = lambda: "<ul>" + "".join(f'<li><a href="#">{text(20)}</a></li>' for _ in range(rng.integers(2, 8))) + "</ul>"

    def extra() -> str:
        name = sorted(BOILERPLATE)[rng.integers(len(BOILERPLATE))]
        tag, mark = (pick("div", "section", "div"), f' class="{name[1:]}"') if name[0] == "." else (name, "")
        inner = pick(links(), text(200), f"<p>{text(300)}</p>", f"<h3>{text(30)}</h3><p>{text(400)}</p><p>{text(200)}</p>")
        return f"<{tag}{mark}>{inner}</{tag}>"

    body = f"<h1>{text(80)}</h1>"
    for _ in range(rng.integers(1, 14)):
        body += pick(*[f"<p>{text(900)}</p>"] * 6, f"<h2>{text(60)}</h2>", f"<ul><li>{text(90)}</li><li>{text(90)}</li></ul>", f"<blockquote>{text(300)}</blockquote>")
        body += extra() if rng.random() < 0.08 else ""
    tag = pick("article", "article", "main", *(f'div class="{a[1:]}"' for a in sorted(ARTICLE) if a[0] == "."))
    extras = lambda: "".join(extra() for _ in range(rng.integers(1, 4)))
    return f"<html><body>{extras()}<{tag}>{body}</{tag.split()[0]}>{extras()}</body></html>"


def fit_labeller(pages: list[str]) -> BlockLabeller:
    """Fit on given pages that name their article, and on as many made-up ones
    (at least 300) filled with the given pages' texts."""
    given = [blocks_of(p) for p in pages]
    texts = [text for page in given for _, text, _ in page] or ["word " * 60]
    rng = np.random.default_rng(0)
    made = [blocks_of(made_up_page(texts, rng)) for _ in range(max(300, len(pages)))]
    chosen = [p for p in [*given, *made] if p and label_by_names(p).any()]
    slots = Slots(PATH_SLOTS), Slots(WORD_SLOTS)
    model = BlockLabeller()
    model.fit([inputs(p, *slots) for p in chosen], [label_by_names(p) for p in chosen])
    return model


def main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``pages`` with ``text``: the article's blocks in page order, joined by
    one blank. It is empty for null or empty pages and for those without an
    article."""

    def factory() -> Callable[[list[bytes]], list[pa.Array]]:
        slots = Slots(PATH_SLOTS), Slots(WORD_SLOTS)

        def work(texts: list[bytes]) -> list[pa.Array]:
            found = [blocks_of(t.decode("utf-8", "replace")) for t in texts]
            likely = model.probabilities([inputs(p, *slots) for p in found])
            chosen = [" ".join(text for (_, text, _), p in zip(page, own) if p >= 0.5) for page, own in zip(found, likely)]
            return [pa.array(chosen, pa.string())]

        return work

    return map_texts(pages, "html", "text string", factory)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every one of the ``pages``."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    ids = pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(TRAIN_PAGES)
    sample = pages.join(F.broadcast(ids), "page_id").orderBy("page_id").select("html").toPandas()  # bounded by the constant
    return main_text(pages, fit_labeller(sample["html"].tolist())).withColumn("n_chars", F.length("text").cast("long"))
