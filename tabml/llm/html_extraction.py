"""Extract the main text of web pages with a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text with no block-level tag inside.
Each block is described by the tags and class names above it and by its text.
The field labels the whole sequence of blocks at once, main text or not, so a
block's neighbours count; Viterbi finds the best labels.

It is trained on labelled pages. The weights begin at, and are pulled towards,
a few plain expectations (text in a menu is no main text), which therefore hold
for kinds of blocks that the labelled pages lack.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TRAIN_PAGES = 400
ROUNDS = 150
PULL = 0.05

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = {"script", "style", "noscript", "template", "title", "head", "textarea", "svg", "iframe", "object"}
#: Tags that can stand in a page's head. Any other tag, or text, ends a head that has no closing tag.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: Tags and words of class names or ids that tell what a part of a page is for, with what to expect of text there.
EXPECTED = {
    "article": 2.0, "main": 2.0, "content": 1.0, "post": 0.5, "entry": 0.5, "story": 1.0,
    "nav": -6.0, "header": -4.0, "footer": -6.0, "aside": -6.0, "form": -6.0, "button": -6.0, "select": -6.0, "menu": -6.0,
    "sidebar": -6.0, "ad": -6.0, "ads": -6.0, "advert": -6.0, "advertisement": -6.0, "banner": -6.0, "promo": -6.0,
    "sponsored": -6.0, "notice": -6.0, "cookie": -6.0, "cookies": -6.0, "consent": -6.0, "popup": -6.0, "newsletter": -6.0,
    "subscribe": -6.0, "comment": -6.0, "comments": -6.0, "reply": -6.0, "breadcrumb": -6.0, "breadcrumbs": -6.0,
    "related": -6.0, "share": -6.0, "social": -6.0, "navigation": -6.0, "disqus": -6.0, "copyright": -6.0, "login": -6.0,
}
MAIN = {"article", "main"}
#: Class names that begin so tell a state of the page, not what an element is for.
STATES = {"has", "no", "not", "is", "with", "without", "show", "hide"}


def purposes(tag: str, names: str) -> set[str]:
    """What an element's class names and ids call it: the last word of each, such as notice for cookie-notice.

    Those of a whole page say what it has somewhere. An article that is called
    a post stays one, whatever else is added.
    """
    words = [re.findall("[a-z]+", name) for name in names.lower().split()]
    found = {w[-1] for w in words if w and w[-1] in EXPECTED and (len(w) == 1 or w[0] not in STATES)}
    if tag in ("html", "body"):
        return set()
    good = {w for w in found if EXPECTED[w] > 0}
    return good if tag in MAIN and good else found


class Blocks(HTMLParser):
    """Collects a page's blocks: (text, the tags and class words above it, the share of its text in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.found: list[tuple[str, frozenset[str], float]] = []
        self.text: list[str] = []
        self.linked = 0

    def _end(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            above = frozenset().union(*[words for _, words in self.open])
            self.found.append((text, above, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append("\n")
        if tag not in IN_HEAD:
            self._close("head", within=IN_HEAD - {"template"} if tag == "body" else {"head"})
        if tag not in INLINE:
            self._end()
            if tag in ("p", "li", "td", "tr", "dt", "dd", "option"):
                self._close(tag, within={"p", *INLINE} if tag == "p" else {tag, "p", *INLINE})
        if tag not in EMPTY:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            self.open.append((tag, frozenset([tag, *purposes(tag, named)])))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end()
        self._close(tag)

    def _close(self, tag: str, within: set[str] | None = None) -> None:
        """Close the innermost open tag of this name and all in it; with ``within``, only through such tags."""
        for n in range(len(self.open) - 1, -1, -1):
            if self.open[n][0] == tag:
                del self.open[n:]
                return
            if within and self.open[n][0] not in within:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._close("head", within={"head"})
        if not any(tag in HIDDEN for tag, _ in self.open):
            self.text.append(data)
            if any(tag == "a" for tag, _ in self.open):
                self.linked += len(data)


def blocks(html: str | None) -> list[tuple[str, frozenset[str], float]]:
    """The leaf blocks of a page in order; none for null."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end()
    return parser.found


def marked_main(above: frozenset[str]) -> bool:
    """Whether a page's own markup calls a block main text: inside an article, and in nothing that is set apart there."""
    return bool(above & MAIN) and all(EXPECTED.get(word, 0) >= 0 for word in above)


def features(text: str, above: frozenset[str], linked: float) -> dict[str, float]:
    """What the field sees of a block."""
    long = min(len(text), 400) / 400
    ends = float(text[-1] in ".!?…")
    return {"any": 1.0, "long": long, "linked": linked, "sentence": ends, **{f"in {word}": 1.0 for word in above}}


@dataclass
class Field:
    """Weights of a two-label chain: each feature's weight for main text, and a weight for each pair of labels."""

    weights: dict[str, float]
    steps: np.ndarray

    def labels(self, page: list[dict[str, float]]) -> list[bool]:
        """The best labels of a page's blocks, by Viterbi; of equal paths the one with less main text."""
        if not page:
            return []
        score = np.zeros(2)
        came = []
        for n, block in enumerate(page):
            gain = np.array([0.0, sum(self.weights.get(k, 0.0) * v for k, v in block.items())])
            if n:
                paths = score[:, None] + self.steps
                came.append(paths.argmax(axis=0))
                score = paths.max(axis=0)
            score = score + gain
        label = int(score.argmax())
        out = [label]
        for back in reversed(came):
            label = int(back[label])
            out.append(label)
        return [bool(x) for x in reversed(out)]


def expectations() -> Field:
    """The weights before any training."""
    weights = {"any": -0.5, "long": 1.0, "linked": -3.0, "sentence": 0.5}
    return Field(weights | {f"in {word}": w for word, w in EXPECTED.items()}, np.array([[0.5, 0.0], [0.0, 0.5]]))


def fit(pages: list[tuple[list[dict[str, float]], list[bool]]], rounds: int = ROUNDS) -> Field:
    """Train by gradient steps on the likelihood of the labels, for all pages at once.

    pages holds each page's block features and labels; pages without blocks are
    passed over, and with none left the expectations are returned.
    """
    start = expectations()
    pages = [(p, y) for p, y in pages if p]
    if not pages:
        return start
    names = sorted({k for p, _ in pages for block in p for k in block} | set(start.weights))
    column = {k: n for n, k in enumerate(names)}
    longest = max(len(p) for p, _ in pages)
    seen = np.zeros((len(pages), longest, len(names)), dtype=np.float32)
    truth = np.zeros((len(pages), longest, 2))
    there = np.zeros((len(pages), longest), dtype=bool)
    for i, (page, labels) in enumerate(pages):
        for t, (block, label) in enumerate(zip(page, labels)):
            there[i, t], truth[i, t, int(label)] = True, 1
            for k, v in block.items():
                seen[i, t, column[k]] = v
    first = np.array([start.weights.get(k, 0.0) for k in names])
    weights, steps = first.copy(), start.steps.copy()
    moved = [np.full_like(weights, 1e-3), np.full_like(steps, 1e-3)]
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    for _ in range(rounds):
        gain = np.stack([np.zeros(there.shape), seen @ weights], axis=-1)
        chance, both = _marginals(gain, steps, there)
        grads = [
            np.einsum("nt,ntf->f", (truth - chance)[..., 1] * there, seen) / len(pages) - PULL * (weights - first),
            (pairs - both) / len(pages) - PULL * (steps - start.steps),
        ]
        for value, grad, sum_of_squares in zip((weights, steps), grads, moved):
            sum_of_squares += grad**2
            value += 0.3 * grad / np.sqrt(sum_of_squares)
    return Field(dict(zip(names, weights.tolist())), steps)


def _marginals(gain: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each label at each block, and the expected number of each pair of neighbouring labels."""
    pages, longest, _ = gain.shape
    ahead, after = np.zeros_like(gain), np.zeros_like(gain)
    ahead[:, 0] = gain[:, 0]
    for t in range(1, longest):
        step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + gain[:, t]
        ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
    for t in range(longest - 2, -1, -1):
        step = np.logaddexp.reduce(steps + (gain[:, t + 1] + after[:, t + 1])[:, None, :], axis=2)
        after[:, t] = np.where(there[:, t + 1, None], step, 0.0)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    chance = np.exp(ahead + after - total[:, None, None]) * there[..., None]
    both = ahead[:, :-1, :, None] + steps + (gain + after)[:, 1:, None, :] - total[:, None, None, None]
    return chance, (np.exp(np.where(there[:, 1:, None, None], both, -np.inf))).sum(axis=(0, 1))


def learn_from_markup(pages: DataFrame, html_col: str = "html", train_pages: int = TRAIN_PAGES) -> Field:
    """Train on pages whose own markup labels their blocks: those with an article or main element.

    ``train_pages`` bounds the pages, which are taken by the hash of their text.
    The field doesn't see the labelling elements on every second page, so it
    also learns to do without them.
    """
    html = F.col(f"`{html_col}`")
    marked = pages.where(html.rlike("(?i)<(article|main)\\b")).select(html.alias("html"))
    picked = marked.orderBy(F.xxhash64("html"), "html").limit(train_pages)
    train = []
    for n, row in enumerate(picked.toLocalIterator()):
        found = blocks(row["html"])
        seen = [features(text, above - MAIN if n % 2 else above, linked) for text, above, linked in found]
        train.append((seen, [marked_main(above) for _, above, _ in found]))
    return fit(train)


def main_text(field: Field, html_col: str = "html"):
    """Column: the blocks of main text of every page, joined by an empty line; empty for null and for pages without any."""

    @F.pandas_udf(StringType())
    def extracted(pages: pd.Series) -> pd.Series:
        out = []
        for html in pages:
            found = blocks(html)
            kept = field.labels([features(*block) for block in found])
            out.append("\n\n".join(text for (text, _, _), keep in zip(found, kept) if keep))
        return pd.Series(out, dtype=object)

    return extracted(F.col(f"`{html_col}`"))
