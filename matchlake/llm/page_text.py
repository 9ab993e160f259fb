"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text between block-level tags.  Each block
is described by the tags and names of the elements around it and by its text, and
is labelled main text or not.  The model weighs features of a block and labels of
neighbours; the best labelling of a page is found by the Viterbi algorithm.

Scripts, styles and titles are never text.  Null, empty and text-free pages give
an empty text.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.page_samples import labelled_pages

#: Tags that begin and end blocks, that have no end tag, and whose content isn't shown.
BLOCK = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav noscript ol option p pre search section select summary table tbody "
    "td textarea tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style title template svg iframe".split())
#: Tags that a new tag of the same kind closes, and those in which an open one stays open.
SELF_CLOSING = {"li": {"ul", "ol", "menu"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
NAMES = re.compile(r"[a-z]+")
TRAINING_PAGES = 600


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset, bool | None]] = []
        # What the open elements amount to, kept up to date so that deep nesting costs no more.
        self.names: dict[str, int] = {}
        self.places: dict[str, list[int]] = {}
        self.marks: list[bool] = []
        self.parts: list[str] = []
        self.linked = self.links = self.hidden = 0

    def flush(self):
        words = "".join(self.parts).split()
        if words:
            text = " ".join(words)
            share = self.linked / max(1, sum(map(len, self.parts)))
            features = ["any", f"words {len(words).bit_length()}", f"links {round(3 * share)}", f"ends {text[-1] in '.!?:'}", f"owned {'©' in text}", *self.names]
            self.blocks.append(Block(text, features, bool(self.marks) and self.marks[-1]))
        self.parts, self.linked = [], 0

    def open_element(self, tag: str, names: frozenset, main: bool | None):
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, names, main))
        for name in names:
            self.names[name] = self.names.get(name, 0) + 1
        if main is not None:
            self.marks.append(main)
        self.links += tag == "a"
        self.hidden += tag in HIDDEN

    def close_to(self, at: int):
        while len(self.open) > at:
            tag, names, main = self.open.pop()
            self.places[tag].pop()
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]
            if main is not None:
                self.marks.pop()
            self.links -= tag == "a"
            self.hidden -= tag in HIDDEN

    def find(self, tag: str, within=frozenset()) -> int | None:
        """Place of the innermost open element of that kind, unless one of within is open inside it."""
        last = lambda t: self.places[t][-1] if self.places.get(t) else -1
        at = last(tag)
        return at if at >= 0 and all(last(t) <= at for t in within) else None

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCK:
            self.flush()
            for old, within in (("p", BLOCK - {"p"}), (tag, SELF_CLOSING.get(tag))):
                if within and (at := self.find(old, within)) is not None:
                    self.close_to(at)
        if tag in VOID:
            return
        given = dict(attrs)
        named = " ".join(given.get(a) or "" for a in ("class", "id", "role")).lower()
        main = True if "data-main" in given else False if "data-other" in given else None
        self.open_element(tag, frozenset([f"<{tag}>", *NAMES.findall(named)]), main)

    def handle_endtag(self, tag):
        if tag in BLOCK:
            self.flush()
        if (at := self.find(tag)) is not None:
            self.close_to(at)

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def page_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page, white space in each turned into single spaces."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


@dataclass
class PageModel:
    """Weights in favour of main text: of each feature, and of each label after each label."""

    weights: dict[str, float]
    steps: np.ndarray

    def scores(self, blocks: list[Block]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks]


def viterbi(scores: list[float], steps: np.ndarray) -> list[bool]:
    """The best labelling; steps[a][b] is the weight of label b after label a."""
    if not scores:
        return []
    (oo, om), (mo, mm) = steps.tolist()
    other, main, back = 0.0, scores[0], []
    for s in scores[1:]:
        back.append((main + mo > other + oo, main + mm >= other + om))
        other, main = max(other + oo, main + mo), max(other + om, main + mm) + s
    labels = [main >= other]
    for from_main in reversed(back):
        labels.append(from_main[labels[-1]])
    return labels[::-1]


def train(pages: list[str], rounds: int = 200, rate: float = 0.1, decay: float = 1e-3) -> PageModel:
    """Fit a model to pages whose main text carries data-main, by gradient ascent on the likelihood.

    Expected labels come from the forward-backward algorithm, over all pages at once.
    """
    parsed = [b for b in map(page_blocks, pages) if b]
    names = sorted({f for blocks in parsed for b in blocks for f in b.features})
    column = {f: i for i, f in enumerate(names)}
    longest = max(map(len, parsed))
    x = np.zeros((len(parsed), longest, len(names)), np.float32)
    truth, there = np.zeros((2, len(parsed), longest))
    for p, blocks in enumerate(parsed):
        for t, b in enumerate(blocks):
            x[p, t, [column[f] for f in b.features]] = 1
            truth[p, t], there[p, t] = b.main, 1
    flat = x.reshape(-1, len(names))
    both = there[:, 1:]
    seen = np.array([[((truth[:, :-1] == a) * (truth[:, 1:] == b) * both).sum() for b in (0, 1)] for a in (0, 1)])
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros(len(names) + 4) for _ in range(2)]
    for n in range(1, rounds + 1):
        score = np.stack([np.zeros_like(truth), (flat @ weights.astype(np.float32)).reshape(truth.shape)], axis=2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
            ahead[:, t] = np.where(there[:, t, None] > 0, ahead[:, t], ahead[:, t - 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        for t in range(longest - 2, -1, -1):
            later = score[:, t + 1] + behind[:, t + 1]
            back = np.logaddexp(steps[:, 0] + later[:, :1], steps[:, 1] + later[:, 1:])
            behind[:, t] = np.where(there[:, t + 1, None] > 0, back, 0)
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * there
        pair = ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, None, None, None]
        expected = (np.exp(np.minimum(pair, 0)) * both[:, :, None, None]).sum(axis=(0, 1))
        slope = np.concatenate([flat.T @ (truth - chance).ravel(), (seen - expected).ravel()]) / len(parsed)
        slope -= decay * np.concatenate([weights, steps.ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = rate * (moments[0] / (1 - 0.9**n)) / (np.sqrt(moments[1] / (1 - 0.99**n)) + 1e-8)
        weights, steps = weights + move[:-4], steps + move[-4:].reshape(2, 2)
    return PageModel(dict(zip(names, weights.tolist())), steps)


@functools.cache
def default_model() -> PageModel:
    """The model of the library's own labelled pages."""
    return train(labelled_pages(TRAINING_PAGES))


def extract(html: str, model: PageModel) -> str:
    """The main text: its blocks in page order, with an empty line between them."""
    blocks = page_blocks(html)
    return "\n\n".join(b.text for b, main in zip(blocks, viterbi(model.scores(blocks), model.steps)) if main)


def main_text(spark: SparkSession, html: Column, model: PageModel | None = None) -> Column:
    """The main text of a page."""
    shared = spark.sparkContext.broadcast(model or default_model())

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p.as_py() or "", shared.value) for p in pages], pa.string())

    return of.asNondeterministic()(html)
