"""Main text of web pages, found by a recurrent network over each page's blocks.

A page becomes the sequence of its text blocks. A bidirectional LSTM reads for each block the tags and class names it
lies in, its hashed words and a few measures, and decides from the whole page whether the block belongs to the
article. It is trained in numpy on generated page layouts, filled with words of the pages themselves.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|select|textarea|head)\b.*?(?:</\1\s*>|\Z)"
    # A quote only opens a value right after an equals sign.
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
CLOSE_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4",
                   "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}

PATH, WORDS, MEASURES = 96, 16, 10
FEATURES = PATH + WORDS + MEASURES
HIDDEN = 16
# Most blocks, padding included, that are read at once; a longer page is read alone.
GROUP_BLOCKS = 1 << 14


def _slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode()) % slots


class Place(NamedTuple):
    """The block-level tags and class names around a text. However deep it lies, a place has the same size."""

    slots: int = 0  # one bit for each slot that a name falls into
    last: str = ""
    path: int = 0  # equal for equal paths

    def inside(self, names: list[str]) -> Place:
        slots, path = self.slots, self.path
        for name in names:
            slots, path = slots | 1 << _slot(name, PATH), hash((path, name))
        return Place(slots, names[-1], path)


class Block(NamedTuple):
    """One run of text between block-level tags; ``linked`` counts its characters inside of links."""

    place: Place
    text: str
    linked: int


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with white space reduced to single spaces."""
    found: list[Block] = []
    open_tags: list[tuple[str, Place]] = []
    how_many: Counter[str] = Counter()  # open tags by name
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(open_tags[-1][1] if open_tags else Place(), text, linked))
        parts, linked = [], 0

    def close(index: int) -> None:
        closed = [tag for tag, _ in open_tags[index:]]
        if not INLINE.issuperset(closed):
            flush()
        how_many.subtract(closed)
        del open_tags[index:]

    at = 0
    for match in MARKUP.finditer(page):
        if match.start() > at:
            text = html.unescape(page[at:match.start()])
            parts.append(text)
            if how_many["a"]:
                linked += len(text)
        at = match.end()
        if not match[3]:
            if match[1]:
                flush()
            continue
        tag = match[3].lower()
        if match[2]:
            for index in range(len(open_tags) - 1, -1, -1) if how_many[tag] else ():
                if open_tags[index][0] == tag:
                    close(index)
                    break
            continue
        if tag in VOID:
            if tag == "br":
                parts.append(" ")
            elif tag == "hr":
                flush()
            continue
        ended = {"p"} if tag in CLOSE_PARAGRAPH else ENDS.get(tag, set())
        for index in range(len(open_tags) - 1, -1, -1) if any(how_many[name] for name in ended) else ():
            if open_tags[index][0] in ended:
                close(index)
                break
            if open_tags[index][0] not in INLINE:
                break
        if tag not in INLINE:
            flush()
        place = open_tags[-1][1] if open_tags else Place()
        if tag not in INLINE:
            names = [n for groups in NAMES.findall(match[4]) for g in groups for n in re.findall(r"[a-z]+", g.lower())]
            place = place.inside([tag, *names])
        open_tags.append((tag, place))
        how_many[tag] += 1
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    flush()
    return found


def _features(page: list[Block]) -> np.ndarray:
    out = np.zeros((len(page), FEATURES), np.float32)
    for i, block in enumerate(page):
        row = out[i]
        row[:PATH] = np.unpackbits(np.frombuffer(block.place.slots.to_bytes(PATH // 8, "little"), np.uint8), bitorder="little")
        words = block.text.split()
        for word in words:
            row[PATH + _slot(word.lower(), WORDS)] += 1 / len(words)
        size = len(block.text)
        row[PATH + WORDS:] = (np.log1p(len(words)) / 5, min(block.linked / size, 1), sum(c in ".,;:!?" for c in block.text) / size * 10,
                              block.place.last == "li", block.place.last in ("h1", "h2", "h3"), i / len(page),
                              i == 0, i == len(page) - 1, i > 0 and page[i - 1].place == block.place,
                              i < len(page) - 1 and page[i + 1].place == block.place)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, trace: list | None = None) -> np.ndarray:
    """LSTM states after each block; ``x`` is blocks x pages x features."""
    size = u.shape[0]
    h = c = np.zeros((x.shape[1], size), np.float32)
    states = np.empty((*x.shape[:2], size), np.float32)
    given = x @ w + b
    for t in range(len(x)):
        a = given[t] + h @ u
        gates, new = _sigmoid(a[:, :3 * size]), np.tanh(a[:, 3 * size:])
        before, c = (h, c), gates[:, size:2 * size] * c + gates[:, :size] * new
        h = states[t] = gates[:, 2 * size:] * np.tanh(c)
        if trace is not None:
            trace.append((*before, gates, new, c))
    return states


def _back(x: np.ndarray, u: np.ndarray, trace: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the weights of ``_read``, going back from the last block to the first."""
    size = u.shape[0]
    grad_u, inputs = np.zeros_like(u), np.empty((*x.shape[:2], 4 * size), np.float32)
    carry_h = carry_c = np.zeros_like(grad[0])
    for t in range(len(x) - 1, -1, -1):
        h, c_before, gates, new, c = trace[t]
        enter, keep, leave = np.split(gates, 3, axis=1)
        g = grad[t] + carry_h
        bent = np.tanh(c)
        g_c = carry_c + g * leave * (1 - bent * bent)
        slopes = np.hstack([g_c * new * enter * (1 - enter), g_c * c_before * keep * (1 - keep), g * bent * leave * (1 - leave),
                            g_c * enter * (1 - new * new)])
        grad_u += h.T @ slopes
        inputs[t] = slopes
        carry_h, carry_c = slopes @ u.T, g_c * keep
    return np.einsum("tnf,tng->fg", x, inputs, optimize=True), grad_u, inputs.sum(axis=(0, 1))


def _main_probability(x: np.ndarray, inside: np.ndarray, m: dict, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each block is main text, and the states behind it. Padding stands at the end of a page."""
    order = np.where(inside, inside.sum(axis=0) - 1 - np.arange(len(x))[:, None], np.arange(len(x))[:, None])
    pages = np.arange(x.shape[1])
    ahead = _read(x, m["w1"], m["u1"], m["b1"], traces[0])
    behind = _read(x[order, pages], m["w2"], m["u2"], m["b2"], traces[1])[order, pages]
    states = np.concatenate([ahead, behind], axis=2)
    return _sigmoid(states @ m["out"] + m["bias"])[:, :, 0], states


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), FEATURES), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i] = page
    return x, np.arange(longest)[:, None] < np.array([len(p) for p in pages])


# How sites name the parts around an article: tags, class names and typical words.
PARTS = {
    "navigation": ("nav ul div", "nav menu navbar navigation topnav breadcrumb breadcrumbs pagination tabs", "home about products news next previous back"),
    "header": ("header div", "header masthead topbar banner logo branding tagline site", "welcome your daily source official site"),
    "footer": ("footer div", "footer bottom copyright colophon legal credits sitefooter", "© copyright privacy terms contact imprint ·"),
    "sidebar": ("aside div section", "sidebar widget related recommended popular trending aside rail more", "related popular trending most read also"),
    "notice": ("div section aside", "cookie notice consent alert gdpr popup modal overlay announcement", "cookies accept agree we use settings"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored promo promotion sponsor banner", "advertisement sponsored buy now offer sale"),
    "form": ("form div", "form newsletter subscribe signup search login contact", "email subscribe sign up search name send"),
    "comments": ("section div ol", "comments comment reply replies discussion responses thread disqus", "says reply wrote thanks great comment"),
    "share": ("div ul", "share social sharing follow buttons tags meta byline", "share tweet follow facebook"),
}
ARTICLE = ("article main div section", "article post content entry story main body text page blog single")


def _layouts(random: np.random.Generator, words: list[str], pages: int) -> list[tuple[str, str]]:
    """Generated pages; a mark in front of a block says that it is main text."""

    def say(low: int, high: int, extra: str = "") -> str:
        said = [words[i] for i in random.integers(0, len(words), random.integers(low, high))]
        if extra and random.random() < 0.6:
            said[:0] = random.choice(extra.split(), random.integers(1, 4))
        return html.escape(" ".join(said)) + "." * (random.random() < 0.6)

    def element(tags: str, names: str, inner: str) -> str:
        tag = str(random.choice(tags.split()))
        marks = "-".join(random.choice(names.split(), random.integers(1, 3)))
        plain = random.random() < (0.6 if tag not in ("div", "section", "ul", "ol") else 0.0)
        return f"<{tag}>{inner}</{tag}>" if plain else f'<{tag} {random.choice(["class", "id"])}="{marks}">{inner}</{tag}>'

    def around(part: str) -> str:
        tags, names, extra = PARTS[part]
        style, n = random.random(), int(random.integers(1, 7))
        if part == "navigation" or style < 0.25:
            inner = "<ul>" + "".join(f'<li><a href="#">{say(1, 4, extra)}</a></li>' for _ in range(n)) + "</ul>"
        elif style < 0.6 and part != "comments":
            inner = say(2, 40, extra)
        else:
            inner = f"<h3>{say(1, 5, extra)}</h3>" * (random.random() < 0.5) + "".join(f"<p>{say(2, 50, extra)}</p>" for _ in range(n))
        return element(tags, names, inner)

    def article() -> str:
        inner = f"<h1>\1{say(2, 14)}</h1>" * (random.random() < 0.85)
        for _ in range(int(2 ** random.uniform(0, 6))):
            kind = random.random()
            if kind < 0.75:
                inner += f"<p>\1{say(1, int(random.choice([4, 12, 120, 600])))}</p>"
            elif kind < 0.82:
                inner += f"<h2>\1{say(1, 8)}</h2>"
            elif kind < 0.88:
                inner += "<ul>" + "".join(f"<li>\1{say(1, 20)}</li>" for _ in range(int(random.integers(1, 5)))) + "</ul>"
            elif kind < 0.92:
                inner += f"<blockquote>\1{say(4, 40)}</blockquote>"
            elif kind < 0.95:
                inner += f"<table><tr><td>\1{say(1, 5)}</td><td>\1{say(1, 5)}</td></tr></table>"
            else:
                inner += around(str(random.choice(["advert", "share", "form", "sidebar"])))
        return element(*ARTICLE, inner)

    out = []
    for _ in range(pages):
        before = [p for p in ("notice", "header", "navigation", "advert", "share") if random.random() < 0.5]
        after = [p for p in ("share", "comments", "form", "sidebar", "advert", "navigation", "notice", "footer") if random.random() < 0.5]
        random.shuffle(before)
        body = "".join(map(around, before)) + article() + "".join(map(around, after))
        out.append(f"<html><body>{body}</body></html>")
    return out


def train(words: list[str], pages: int = 1000, steps: int = 500, batch: int = 24, rate: float = 0.01, seed: int = 3) -> dict:
    """Train the labeller on ``pages`` generated layouts filled with ``words``."""
    random = np.random.default_rng(seed)
    examples = []
    for page in _layouts(random, words or ["text"], pages):
        found = blocks(page)
        truth = np.array([b.text.startswith("\1") for b in found], np.float32)
        found = [b._replace(text=b.text.replace("\1", "") or ".") for b in found]
        examples.append((_features(found), truth))
    scale = 1 / np.sqrt(HIDDEN)
    model = {name: random.normal(0, s, shape).astype(np.float32) for name, s, shape in (
        ("w1", scale, (FEATURES, 4 * HIDDEN)), ("u1", scale, (HIDDEN, 4 * HIDDEN)), ("b1", 0, (4 * HIDDEN,)),
        ("w2", scale, (FEATURES, 4 * HIDDEN)), ("u2", scale, (HIDDEN, 4 * HIDDEN)), ("b2", 0, (4 * HIDDEN,)),
        ("out", scale, (2 * HIDDEN, 1)), ("bias", 0, (1,)))}
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for step in range(1, steps + 1):
        picked = [examples[i] for i in random.integers(0, len(examples), batch)]
        x, inside = _padded([p for p, _ in picked])
        truth = np.zeros(inside.shape, np.float32)
        for i, (_, labels) in enumerate(picked):
            truth[:len(labels), i] = labels
        traces: tuple[list, list] = ([], [])
        p, states = _main_probability(x, inside, model, traces)
        wrong = ((p - truth) * inside / inside.sum())[:, :, None].astype(np.float32)
        grads = {"out": np.einsum("tns,tnk->sk", states, wrong, optimize=True), "bias": wrong.sum(axis=(0, 1))}
        g = wrong @ model["out"].T
        grads["w1"], grads["u1"], grads["b1"] = _back(x, model["u1"], traces[0], g[:, :, :HIDDEN])
        order = np.where(inside, inside.sum(axis=0) - 1 - np.arange(len(x))[:, None], np.arange(len(x))[:, None])
        turned = (order, np.arange(batch))
        grads["w2"], grads["u2"], grads["b2"] = _back(x[turned], model["u2"], traces[1], g[:, :, HIDDEN:][turned])
        for name, grad in grads.items():
            mean[name] += 0.1 * (grad - mean[name])
            square[name] += 0.01 * (grad * grad - square[name])
            change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
            model[name] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)
    return model


def _texts(pages: list[str], model: dict) -> list[str]:
    found = [blocks(page) for page in pages]
    out = [""] * len(pages)
    filled = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i]))
    while filled:
        # Pages are padded to the longest of their group, so long ones are read in smaller groups.
        size = min(64, max(GROUP_BLOCKS // len(found[filled[-1]]), 1))
        filled, group = filled[:-size], filled[-size:]
        x, inside = _padded([_features(found[i]) for i in group])
        main = _main_probability(x, inside, model)[0] >= 0.5
        for column, i in enumerate(group):
            out[i] = " ".join(b.text for b, keep in zip(found[i], main[:, column]) if keep)
    return out


def extract_main_text(pages: DataFrame, html_col: str = "html", sample: int = 200,
                      sample_characters: int = 4000) -> DataFrame:
    """``pages`` with text, the article of each page without what surrounds it, in place of the html column.

    At most ``sample`` pages, picked by hash, lend the words of their first ``sample_characters`` to the training
    layouts. NULL and empty pages and pages
    without an article have an empty text. Repeated rows are treated alike. Other columns pass through; one named text
    is replaced.
    """
    pages = pages.drop(*[c for c in ("text",) if c != html_col])
    starts = pages.where(F.length(html_col) > 0).select(F.substring(html_col, 1, sample_characters).alias("start"),
                                                       F.xxhash64(html_col).alias("hash"))
    rows = starts.orderBy("hash", "start").limit(sample).collect()
    model = train(sorted({w for r in rows for b in blocks(r.start) for w in b.text.split()}))

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text for s in range(0, len(batch), 512) for text in _texts(list(batch[s:s + 512]), model)], dtype=object)

    return pages.withColumn("_text", main_text(F.coalesce(F.col(html_col), F.lit("")))).drop(html_col).withColumnRenamed("_text", "text")
