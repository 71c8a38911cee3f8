"""Main text of web pages by a linear-chain conditional random field over their blocks.

A page becomes the sequence of its leaf blocks: the stretches of text between
block-level tags.  Each block has features of its text, its ancestors' tags and the words in
their class, id and role attributes.  The model weighs them, and whether neighbours belong together;
Viterbi picks the likeliest labelling of the whole page.

Pages to learn from are plain HTML in which an element's ``data-label`` attribute
(``main`` or ``other``) labels the blocks inside it.  Without any, the model learns from
layouts that ``labelled_pages`` lays out in many variants.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jsonloom.llm.tables import add_columns

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr object math mi mn mo ms mtext mspace mrow mfrac msqrt "
                   "mroot mstyle merror mpadded mphantom menclose msub msup msubsup munder mover munderover "
                   "mmultiscripts mprescripts mtable mtr mtd semantics annotation annotation-xml".split())
SILENT = frozenset("script style noscript template head title svg iframe textarea select canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What a head may hold; anything else ends it, as its end tag is optional.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# An opening tag of the first kind closes an open one of the second.
CLOSES = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


class Blocks(HTMLParser):
    """Collects (text, features, label) of each leaf block of a page."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, list[str], str | None]] = []
        self.open: list[tuple[str, list[str], str | None]] = []
        self.text: list[str] = []
        self.linked = 0
        self.feed(page)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            names = ["bias"]
            for _, cues, _ in self.open:
                names += cues
            words, chars = text.count(" ") + 1, len(text)
            names += [f"words:{min(words.bit_length(), 7)}", f"linked:{min(4, 4 * self.linked // chars)}",
                      f"stop:{text[-1] in '.!?:;'}", f"sign:{text[0] in '©|»•' or '©' in text[:40]}"]
            self.found.append((text, list(dict.fromkeys(names)), next(
                (label for *_, label in reversed(self.open) if label), None)))
        self.text, self.linked = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag, attrs):
        if tag == "body" and any(t == "head" for t, *_ in self.open):
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE and tag != "br":
            self.end_block()
            if tag not in ("input", "hr"):  # a paragraph ends where the next block begins
                while self.open and (self.open[-1][0] == "p" or self.open[-1][0] in INLINE
                                     and any(t == "p" for t, *_ in self.open)):
                    self.open.pop()
            while self.open and self.open[-1][0] in CLOSES.get(tag, ()):
                self.open.pop()
        if tag in VOID:
            return
        named = dict(attrs)
        cues = [] if tag in INLINE and tag != "a" else [f"in:{tag}"]
        for key in ("class", "id", "role"):
            cues += [f"word:{w}" for w in re.findall("[a-z]+", (named.get(key) or "").lower())]
        if "hidden" in named or (named.get("aria-hidden") or "") == "true" or re.search(
                r"display\s*:\s*none", named.get("style") or ""):
            cues.append("hidden")
        self.open.append((tag, cues, named.get("data-label")))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE and tag != "br":
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if self.open[k][0] not in INLINE and tag in INLINE:
                break  # a stray inline end tag closes no block

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if self.open and any(t in SILENT for t, *_ in self.open):
            return
        self.text.append(data)
        if any(t == "a" for t, *_ in self.open):
            self.linked += len(data.strip())


def labelled_pages(pages: int = 240, seed: int = 7) -> list[str]:
    """Page layouts with labelled parts: articles among menus, notices, adverts and comments."""
    rng = random.Random(seed)

    def say(low: int, high: int, stop: str = ".") -> str:
        words = ("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 9)))
                 for _ in range(rng.randint(low, high)))
        return " ".join(words).capitalize() + stop

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{say(1, 3, "")}</a></li>' for i in range(n)) + "</ul>"

    def named(*words: str) -> str:
        return f'{rng.choice(["class", "id"])}="{rng.choice(words)}"'

    def paragraphs(n: int, low: int = 5, high: int = 90) -> str:
        return "".join(rng.choice([f"<p>{say(low, high)}</p>", f"<p>{say(low, high)}", f"<p><b>{say(1, 12)}<br>",
                                   f"<p>{say(low, high)} <a href='#'>{say(1, 4, '')}</a> {say(3, 30)}</p>"])
                       for _ in range(n))

    def other(inside: bool = False) -> str:
        box, text = rng.choice(["div", "section"]), say(3, 40)
        kinds = [lambda: f'<div {named("ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo")}>{text}</div>',
                 lambda: f'<div {named("cookie", "notice", "consent", "cookie-notice", "alert", "popup", "newsletter", "subscribe")}><p>{text}</p></div>',
                 lambda: f"<form><label>{say(1, 4, '')}</label><input><button>{say(1, 2, '')}</button><p>{text}</p></form>",
                 lambda: f"<form>{say(1, 5, '')}<input><button>{say(1, 2, '')}</button></form>",
                 lambda: f'<section {named("comments", "discussion", "replies")}>' + "".join(
                     f'<article class="comment"><p>{say(3, 40)}</p></article>' for _ in range(rng.randint(1, 4))) + "</section>",
                 lambda: f'<{box} {named("comments", "comment", "comment-list", "discussion", "replies", "responses")}><h3>{say(1, 3, "")}</h3>'
                         + "".join(f'<div class="comment"><p>{say(3, 60)}</p></div>' for _ in range(rng.randint(1, 5))) + f"</{box}>",
                 lambda: f"<aside>{rng.choice([links(4), f'<p>{text}</p>', f'<h3>{say(1, 4, str())}</h3>{links(3)}', text])}</aside>",
                 lambda: f'<div {named("sidebar", "related", "share", "social", "widget", "breadcrumb", "menu")}>{rng.choice([links(4), text])}</div>']
        if not inside:
            kinds += [lambda: f"<nav>{links(rng.randint(2, 9))}</nav>", lambda: f"<header><h2>{say(1, 6, '')}</h2>{rng.choice([links(4), text])}</header>",
                      lambda: f'<div {named("header", "topbar", "masthead", "nav", "navigation")}>{rng.choice([links(5), text])}</div>']
        return re.sub(r"^<(\w+)", r'<\1 data-label="other"', rng.choice(kinds)())

    def page() -> str:
        parts = [f"<h1>{say(2, 12, rng.choice(['', '.']))}</h1>"] if rng.random() < 0.9 else []
        for _ in range(rng.randint(1, 8)):
            parts.append(rng.choice([paragraphs(1), paragraphs(2), paragraphs(1, 1, 6), f"<h2>{say(1, 8, '')}</h2>" + paragraphs(1),
                                     f"<ul><li>{say(2, 20)}</li><li>{say(2, 20)}</li></ul>", f"<blockquote>{say(4, 40)}</blockquote>",
                                     f"<table><tr><td>{say(1, 4, '')}</td><td>{say(1, 4, '')}</td></tr></table>", f"<pre>{say(3, 30)}</pre>"]))
            if rng.random() < 0.12:
                parts.append(other(inside=True))
        tag = rng.choice(["article"] * 4 + ["div", "div", "main", f'div {named("content", "article", "post", "entry", "story", "main")}'])
        body = f'<{tag} data-label="main">{"".join(parts)}</{tag.split()[0]}>'
        if rng.random() < 0.3:
            body = f"<div>{body}</div>"
        before, after = ("".join(other() for _ in range(rng.randint(0, 4))) for _ in range(2))
        foot = f'<footer data-label="other">{rng.choice(["&copy; ", ""])}{say(1, 15)}{rng.choice(["", links(4)])}</footer>' * (rng.random() < 0.9)
        return f"<html><head><title>{say(2, 8, '')}</title></head><body>{before}{body}{after}{foot}</body></html>"

    return [page() for _ in range(pages)]


class Field:
    """A two-label chain: weights of features for ``main`` and of neighbouring labels."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.names, self.weights, self.steps = names, weights, steps

    def main(self, blocks: list[tuple[str, list[str], str | None]]) -> list[bool]:
        """Viterbi: which blocks belong to the main text."""
        (aa, ab), (ba, bb) = self.steps.tolist()
        weight = dict(zip(self.names, self.weights.tolist()))
        a = b = 0.0
        back = []
        for _, names, _ in blocks:
            gain = sum(weight.get(n, 0.0) for n in names)
            from_a, from_b = (b + ba > a + aa), (b + bb > a + ab)
            a, b = max(a + aa, b + ba), max(a + ab, b + bb) + gain
            back.append((from_a, from_b))
        state, out = b > a, []
        for choice in reversed(back):
            out.append(state)
            state = choice[state]
        return out[::-1]


def fit_field(pages: Iterable[str], rounds: int = 100, rate: float = 0.3, penalty: float = 1e-3) -> Field:
    """Maximise the likelihood of the labels of ``pages`` by gradient steps over all of them."""
    chains = [[b for b in Blocks(p).found if b[2]] for p in pages]
    chains = [c for c in chains if c]
    names = {n: i for i, n in enumerate(sorted({n for c in chains for _, ns, _ in c for n in ns}))}
    longest = max(map(len, chains))
    here = np.zeros((longest, len(chains)), bool)
    truth = np.zeros((longest, len(chains)), np.int64)
    at, which = [], []
    for j, c in enumerate(chains):
        for i, (_, ns, label) in enumerate(c):
            here[i, j], truth[i, j] = True, label == "main"
            which += [names[n] for n in ns]
            at += [i * len(chains) + j] * len(ns)
    at, which = np.array(at), np.array(which)
    size = longest * len(chains)
    w, t = np.zeros(len(names)), np.zeros((2, 2))
    grown, grown_t = np.zeros_like(w) + 1e-8, np.zeros_like(t) + 1e-8
    pairs = here[1:]
    seen_t = np.array([[((truth[:-1] == a) & (truth[1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        gain = np.zeros((longest, len(chains), 2))
        gain[..., 1] = np.bincount(at, w[which], size).reshape(longest, -1)
        fore, back = gain.copy(), np.zeros_like(gain)
        for i in range(1, longest):
            fore[i] += np.logaddexp.reduce(fore[i - 1][:, :, None] + t, axis=1)
        for i in range(longest - 2, -1, -1):
            ahead = np.logaddexp.reduce(t + (gain[i + 1] + back[i + 1])[:, None, :], axis=2)
            back[i] = np.where(here[i + 1][:, None], ahead, 0.0)
        both = fore + back
        total = np.logaddexp.reduce(both, axis=2)
        p = np.exp(both[..., 1] - total) * here
        slope = np.bincount(which, (truth * here - p).ravel()[at], len(names)) - penalty * len(chains) * w
        joint = fore[:-1, :, :, None] + t + (gain[1:] + back[1:])[:, :, None, :] - total[:-1, :, None, None]
        slope_t = seen_t - (np.exp(joint) * pairs[..., None, None]).sum(axis=(0, 1)) - penalty * len(chains) * t
        grown, grown_t = grown + slope ** 2, grown_t + slope_t ** 2
        w, t = w + rate * slope / np.sqrt(grown), t + rate * slope_t / np.sqrt(grown_t)
    return Field(names, w, t)


def main_text(page: str | None, field: Field) -> str:
    """The main blocks of one page, white space collapsed, two line feeds between them."""
    blocks = Blocks(page).found if page else []
    return "\n\n".join(text for (text, *_), keep in zip(blocks, field.main(blocks)) if keep)


def extract(pages: DataFrame, labelled: Iterable[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of the column ``html``, and ``n_chars``, its length.

    Null and empty pages and pages without main text give an empty text.  All
    columns and rows stay; columns named ``text`` and ``n_chars`` are replaced.
    """
    field = fit_field(labelled_pages() if labelled is None else labelled)
    found = add_columns(pages, "html", [("text", StringType(), pa.string())],
                        lambda: lambda htmls: [[main_text(h, field) for h in htmls]])
    return found.withColumn("n_chars", F.length("text").cast("long"))
