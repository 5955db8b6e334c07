"""Main text of web pages by a recurrent labeller of text blocks.

A page is cut into its blocks of text. Each block is described by the tags, classes and ids above
it, by hashed words and by its length and links. A bidirectional LSTM reads the blocks in page
order and decides for each, in view of the whole page, whether it belongs to the article.

The network is fitted on pages laid out at random from texts of the corpus, with articles, menus,
adverts, forms, notices and comments in known places, so it needs no labelled pages.

Defined results: null and empty pages, and pages without an article, have an empty text. Markup
may be broken: elements left open end with the block or element around them, and a tag cut off by
the end of the page is dropped. Equal pages get equal texts. Other columns have no effect; one
named ``text`` is replaced.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from cantus.llm.batches import read_table, with_text_columns
from cantus.llm.logistic import sigmoid
from cantus.llm.word_hashes import hash_words

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9-]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a b i em strong span br img code sub sup small u s abbr cite q mark time font wbr kbd var tt big ins del bdi bdo data dfn".split())
VOID = set("br img wbr hr input meta link area base col embed source track param".split())
#: Elements that a new one of the same kind ends when it was left open.
SELF_ENDING = {"p": {"p"}, "li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
PATH_SLOTS, WORD_SLOTS = 96, 32
HIDDEN = 24
INPUTS = PATH_SLOTS + WORD_SLOTS + 5
#: Pages whose texts fill the training layouts, and layouts made from them.
TEXT_PAGES, LAYOUTS = 200, 900

Block = tuple[str, str, float]


def read_blocks(page: str) -> list[Block]:
    """Blocks of a page in order: text, path of tags and names above it, share of link text."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            path = " ".join(n for t, n in stack if t not in INLINE)
            blocks.append((text, path, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if any(t == "a" for t, _ in stack[-3:]):
                linked += len(text)

    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        closing, tag, rest = m[2], (m[3] or "").lower(), m[4]
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            flush()
        if closing:
            while opened[tag]:
                opened[stack[-1][0]] -= 1
                if stack.pop()[0] == tag:
                    break
        elif tag not in VOID and not rest.endswith("/"):
            for depth in range(len(stack) - 1, max(-1, len(stack) - 6), -1):
                if stack[depth][0] in SELF_ENDING.get(tag, ()):
                    opened.subtract(t for t, _ in stack[depth:])
                    del stack[depth:]
                elif stack[depth][0] not in INLINE:
                    break
            names = " ".join(x for found in NAMES.findall(rest) for x in found if x) if "=" in rest else ""
            opened[tag] += 1
            stack.append((tag, f"{tag} {names.lower()}" if names else tag))
    add(page[at:])
    flush()
    return blocks


@lru_cache(maxsize=20_000)
def path_vector(path: str) -> np.ndarray:
    """Hashed tags and name parts of a path; the innermost ones count most."""
    x = np.zeros(PATH_SLOTS, np.float32)
    words = re.findall(r"[a-z]+[0-9]?", path.replace("h2", "h1").replace("h3", "h1"))
    for k, w in enumerate(reversed(words)):
        x[zlib.crc32(w.encode()) % PATH_SLOTS] += 1 / (1 + 0.1 * k)
    return np.minimum(x, 2)


def describe(blocks: list[Block]) -> np.ndarray:
    """Input vectors of blocks."""
    texts = [b[0] for b in blocks]
    words, counts = hash_words(texts)
    slot = (words % np.uint64(WORD_SLOTS)).astype(np.int64)
    row = np.repeat(np.arange(len(blocks)), counts)
    bags = np.bincount(row * WORD_SLOTS + slot, minlength=len(blocks) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
    bags = bags / np.sqrt(np.maximum((bags**2).sum(axis=1, keepdims=True), 1))
    length = np.log1p([len(t) for t in texts]) / 8
    ends = [t[-1] in ".!?:…。\"" for t in texts]
    shape = np.stack([length, [b[2] for b in blocks], ends, np.minimum(counts, 20) / 20, [t[0] == "©" for t in texts]], axis=1)
    return np.hstack([np.stack([path_vector(b[1]) for b in blocks]), bags, shape]).astype(np.float32)


def flip(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reverse the first ``lengths`` steps of each sequence and leave the padding behind them."""
    step = np.arange(x.shape[1])
    source = np.where(step < lengths[:, None], lengths[:, None] - 1 - step, step)
    return np.take_along_axis(x, source[:, :, None], axis=1)


def read_forward(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, traced: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states of an LSTM after each step and, if ``traced``, what its gradient needs."""
    z = x @ w + b
    h = c = np.zeros((len(x), HIDDEN), np.float32)
    states, trace = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(x.shape[1]):
        a = z[:, t] + h @ u
        gates, new = sigmoid(a[:, : 3 * HIDDEN]), np.tanh(a[:, 3 * HIDDEN :])
        i, f, o = np.split(gates, 3, axis=1)
        before, last = c, h
        c = f * c + i * new
        h = o * np.tanh(c)
        states[:, t] = h
        if traced:
            trace.append((i, f, o, new, before, c, last))
    return states, trace


def read_backward(x: np.ndarray, u: np.ndarray, trace: list, slope: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weights of an LSTM from those of its hidden states."""
    dz = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
    du = np.zeros_like(u)
    dh = dc = np.zeros((len(x), HIDDEN), np.float32)
    for t in reversed(range(x.shape[1])):
        i, f, o, new, before, c, last = trace[t]
        dh = dh + slope[:, t]
        squashed = np.tanh(c)
        dc = dc + dh * o * (1 - squashed**2)
        da = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)])
        du += last.T @ da
        dh, dc, dz[:, t] = da @ u.T, dc * f, da
    return [np.tensordot(x, dz, axes=([0, 1], [0, 1])), du, dz.sum(axis=(0, 1))]


def pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side with zeros behind the shorter ones, and their lengths."""
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), lengths.max(), pages[0].shape[1]), np.float32)
    for row, p in zip(x, pages, strict=True):
        row[: len(p)] = p
    return x, lengths


class BlockLabeller:
    """A bidirectional LSTM that gives each block the probability of belonging to the article."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        shapes = [(INPUTS, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)] * 2 + [(2 * HIDDEN,), (1,)]
        self.weights = [(rng.standard_normal(s) / np.sqrt(s[0]) if len(s) > 1 else np.zeros(s)).astype(np.float32) for s in shapes]

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probabilities of the blocks of each page; pages of like length are read together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            widest = len(pages[order[-1]])
            size = max(1, min(256, 40_000 // widest))
            some, order = order[-size:], order[:-size]
            x, lengths = pad([pages[i] for i in some])
            ahead, _ = read_forward(x, *self.weights[:3])
            behind, _ = read_forward(flip(x, lengths), *self.weights[3:6])
            chance = sigmoid(np.concatenate([ahead, flip(behind, lengths)], axis=2) @ self.weights[6] + self.weights[7])
            for i, row, n in zip(some, chance, lengths, strict=True):
                out[i] = row[:n]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 14, seed: int = 5) -> BlockLabeller:
        """Fit to labelled pages by gradient steps of adaptive size."""
        rng = np.random.default_rng(seed)
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step = 0
        for _ in range(epochs):
            for some in np.array_split(rng.permutation(len(pages)), max(1, len(pages) // 32)):
                x, lengths = pad([pages[i] for i in some])
                y, _ = pad([labels[i][:, None].astype(np.float32) for i in some])
                back = flip(x, lengths)
                ahead, one = read_forward(x, *self.weights[:3], traced=True)
                behind, two = read_forward(back, *self.weights[3:6], traced=True)
                states = np.concatenate([ahead, flip(behind, lengths)], axis=2)
                real = np.arange(x.shape[1]) < lengths[:, None]
                miss = (sigmoid(states @ self.weights[6] + self.weights[7]) - y[:, :, 0]) * real / real.sum()
                slope = miss[:, :, None] * self.weights[6]
                grads = read_backward(x, self.weights[1], one, slope[:, :, :HIDDEN])
                grads += read_backward(back, self.weights[4], two, flip(slope[:, :, HIDDEN:], lengths))
                grads += [np.tensordot(states, miss, axes=([0, 1], [0, 1])), miss.sum(keepdims=True)[0]]
                step += 1
                for w, g, m, s in zip(self.weights, grads, mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
        return self


#: Opening tags of page parts, in the training layouts.
ARTICLE = ["<article>", "<main>", '<div class="content">', '<div id="main-content">', '<div class="post-body">', '<div class="entry-content">', '<section class="article-text">', '<div class="story">', '<main><article class="post">']
MENU = ["<nav>", '<div class="menu">', "<header>", '<div id="navigation">', '<ul class="nav">', '<div class="breadcrumbs">', '<div class="header">']
SIDE = ["<aside>", '<div class="sidebar">', '<div class="related">', '<div class="widget">', '<div class="share">', '<div class="recommended">']
ADVERT = ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="sponsored">', '<div class="promo">', '<div id="banner">']
NOTICE = ['<div class="cookie-notice">', '<div class="notice">', '<div id="consent">', '<div class="popup newsletter">', '<div role="alert">', '<div class="cookie-banner">']
COMMENTS = ['<section id="comments">', '<div class="comments">', '<div class="comment-list">', '<ol class="comment">', '<div class="discussion">', '<div class="replies">']
FOOTER = ["<footer>", '<div class="footer">', '<div id="footer">', '<div class="copyright">']
FORM = ["<form>", '<form class="search">', '<form id="login">', '<div class="subscribe"><form>']
#: Private characters that mark training texts as part of the article or not.
IN_ARTICLE, ELSEWHERE = "\ue000", "\ue001"


def lay_out(rng: np.random.Generator, texts: list[str]) -> str:
    """A page made of corpus texts in which a first character marks each as article or not."""

    def some(mark: str, longest: int = 10_000) -> str:
        text = texts[rng.integers(len(texts))]
        return mark + html.escape(text if len(text) <= longest else text[: max(text.rfind(" ", 0, longest), 4)])

    def one(options: list[str]) -> tuple[str, str]:
        opening = options[rng.integers(len(options))]
        return opening, "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", opening))) if rng.random() < 0.95 else ""

    def part(options: list[str], inner: str) -> str:
        opening, closing = one(options)
        return opening + inner + closing

    def links() -> str:
        item = "<li><a href='/x'>{}</a></li>" if rng.random() < 0.7 else "<a href='/x'>{}</a><hr>"
        return "".join(item.format(some(ELSEWHERE, 25)) for _ in range(rng.integers(2, 9)))

    def prose(mark: str, most: int) -> str:
        tags = ["p"] * 8 + ["div", "li", "blockquote", "h2", "pre", "td"]
        made = []
        for _ in range(rng.integers(1, most + 1)):
            tag = tags[rng.integers(len(tags))]
            text = some(mark, 60 if tag == "h2" else 10_000 if rng.random() < 0.8 else 20)
            made.append(f"<{tag}><b>{text}<br>" if rng.random() < 0.1 else f"<{tag}>{text}</{tag}>")
        return "".join(made)

    def extra(odds: float, options: list[str], inner: Callable[[], str]) -> str:
        return part(options, inner()) if rng.random() < odds else ""

    def plain() -> str:
        return some(ELSEWHERE, 200) if rng.random() < 0.5 else f"<p>{some(ELSEWHERE, 300)}</p>"

    head = f"<head><title>{some(ELSEWHERE, 60)}</title></head><body>"
    above = extra(0.8, MENU, links) + extra(0.3, NOTICE, plain) + extra(0.5, ADVERT, plain) + extra(0.3, FORM, plain) + extra(0.2, SIDE, links)
    title = f"<h1>{some(IN_ARTICLE, 70)}</h1>" if rng.random() < 0.8 else ""
    inner = title + prose(IN_ARTICLE, 12) + extra(0.25, ADVERT + SIDE + NOTICE, plain) + (prose(IN_ARTICLE, 6) if rng.random() < 0.5 else "")
    inner += extra(0.15, COMMENTS, lambda: prose(ELSEWHERE, 6))
    below = extra(0.4, SIDE, lambda: links() if rng.random() < 0.5 else prose(ELSEWHERE, 3)) + extra(0.4, COMMENTS, lambda: prose(ELSEWHERE, 8))
    below += extra(0.2, FORM, plain) + extra(0.8, FOOTER, lambda: "&copy; " * int(rng.random() < 0.5) + plain())
    return head + above + (part(ARTICLE, inner) if rng.random() < 0.95 else "") + below


def fit_labeller(pages: DataFrame, column: str = "html", text_pages: int = TEXT_PAGES, layouts: int = LAYOUTS) -> BlockLabeller:
    """Fit on ``layouts`` random pages with texts of about ``text_pages`` different rows of ``pages``.

    Only the chosen rows leave the executors, copies of a page once.
    """
    source = pages.select(F.col(f"`{column}`").alias("html")).filter("length(html) > 0")
    place = F.xxhash64("html")
    different = source.agg(F.approx_count_distinct(place)).first()[0]
    last = int(min(1.0, text_pages / max(different, 1)) * 2**64) - 2**63 - 1
    chosen = sorted(r["html"] for r in source.filter(place <= last).distinct().collect())
    texts = [t for page in chosen for t, _, _ in read_blocks(page)][:20_000] or ["A text."]
    rng = np.random.default_rng(11)
    inputs, labels = [], []
    for _ in range(layouts):
        blocks = read_blocks(lay_out(rng, texts))
        inside = np.array([IN_ARTICLE in t for t, _, _ in blocks])
        bare = [(t.replace(IN_ARTICLE, "").replace(ELSEWHERE, "") or ".", p, a) for t, p, a in blocks]
        inputs.append(describe(bare))
        labels.append(inside)
    return BlockLabeller().fit(inputs, labels)


def extract_articles(pages: DataFrame, model: BlockLabeller, column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The kept columns of ``pages`` with ``text``, the blocks of the article joined by line breaks."""

    def make() -> Callable[[list[str]], list]:
        def compute(sources: list[str]) -> list:
            blocks = [read_blocks(s) for s in sources]
            every = [b for page in blocks for b in page]
            vectors = np.split(describe(every), np.cumsum([len(b) for b in blocks])[:-1]) if every else [np.zeros((0, INPUTS))] * len(blocks)
            chances = model.predict(vectors)
            texts = ["\n".join(t for (t, _, _), p in zip(b, c, strict=True) if p >= 0.5) for b, c in zip(blocks, chances, strict=True)]
            return [pa.array(texts, pa.string())]

        return compute

    return with_text_columns(pages, [StructField("text", StringType())], make, column, keep)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, sf_dir, "pages", "page_id", "url", "html")
    found = extract_articles(pages, fit_labeller(pages), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
