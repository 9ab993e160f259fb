"""Licence texts in documents, by Dice similarity over word bigrams.

Text is normalised to lower-case words and numbers; line breaks don't matter.  A
span of words is a licence if its similarity with a template is high enough.  Of
spans that overlap, the one with the most bigrams in common, times similarity,
stands, and the text left around it is searched again.  A one-line statement also has to name its licence.

Null and empty texts have no licence.  A licence found twice gives two rows.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.licence_templates import FILLERS, TEMPLATES

MIN_SIMILARITY = 0.8
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
#: Templates of fewer bigrams are statements, alike but for the name of the licence.
STATEMENT_SIZE = 16
FOUND = "array<struct<licence:string,similarity:double,first_line:int,last_line:int>>"


def bigrams(text: str) -> list[tuple[str, str]]:
    words = WORD.findall(text.lower())
    return list(zip(words, words[1:]))


@functools.cache
def _templates() -> list[tuple[str, Counter, int]]:
    return [(name, Counter(pairs := bigrams(text)), len(pairs)) for name, text in TEMPLATES]


@functools.cache
def _index() -> tuple[dict[tuple[str, str], int], np.ndarray, np.ndarray, list[frozenset]]:
    """A number for each known bigram, its count in each template, the templates' sizes and the words that name them."""
    numbers = {pair: i for i, pair in enumerate(dict.fromkeys(pair for _, own, _ in _templates() for pair in own))}
    # The last row, number -1, stands for all other bigrams.
    counts = np.zeros((len(numbers) + 1, len(TEMPLATES)), np.int32)
    for t, (_, own, _) in enumerate(_templates()):
        counts[[numbers[pair] for pair in own], t] = list(own.values())
    sizes = np.array([n for _, _, n in _templates()])
    names = [frozenset(w for pair in own for w in pair if n < STATEMENT_SIZE) - FILLERS for _, own, n in _templates()]
    return numbers, counts, sizes, names


def _template_spans(ids: np.ndarray, allowed: np.ndarray, size: int, min_similarity: float) -> list[tuple[float, float, int, int]]:
    """(score, similarity, start, stop) of the best span from each start that can have one.

    allowed says how often the template has the bigram at each place.
    """
    # Similarity 2 * common / (length + size) bounds the length and the common bigrams.
    longest = int((2 - min_similarity) / min_similarity * size + 1e-9)
    places = np.flatnonzero(allowed)
    # In a span, a bigram counts as often as the template has it, so a place counts
    # if the span starts after the place that many occurrences before.
    order = places[np.argsort(ids[places], kind="stable")]
    other = np.arange(len(order)) - allowed[order]
    same = (other >= 0) & (ids[order[other]] == ids[order]) & (order - order[other] <= longest)
    blocked_from = np.full(len(ids), -1)
    blocked_from[order[same]] = order[other[same]]
    surplus = np.zeros(len(ids), bool)
    surplus[order[other[same]]] = True
    fewest = min_similarity * size / (2 - min_similarity) - 1e-9
    hits = np.r_[0, np.cumsum(allowed > 0)]
    within = hits[np.minimum(places + longest, len(ids))] - hits[places]
    # A span gets better by a bigram before it that counts, so the best ones don't start after such a place.
    after = (places > 0) & (allowed[places - 1] > 0) & ~surplus[places - 1]
    found = []
    for start in places[(within >= fewest) & ~after].tolist():
        stop = start + longest
        common = np.cumsum((allowed[start:stop] > 0) & (blocked_from[start:stop] < start))
        total = np.arange(1, len(common) + 1) + size
        similarity = 2 * common / total
        score = np.where(similarity >= min_similarity, common * similarity, 0)
        best = int(score.argmax())
        if score[best] > 0:
            found.append((float(score[best]), float(similarity[best]), start, start + best + 1))
    return found


def _best_spans(ids: np.ndarray, words: list[str], min_similarity: float) -> list[tuple[int, int, str, float]]:
    """(start, stop, licence, similarity) of spans of bigrams without a word in common, best first."""
    _, counts, sizes, names = _index()
    known, times = np.unique(ids[ids >= 0], return_counts=True)
    common = np.minimum(counts[known], times[:, None]).sum(0)
    found = []
    for t in np.flatnonzero(common >= min_similarity * sizes / (2 - min_similarity) - 1e-9).tolist():
        for score, similarity, start, stop in _template_spans(ids, counts[ids, t], int(sizes[t]), min_similarity):
            if names[t].issubset(words[start : stop + 1] if names[t] else ()):
                found.append((-score, start, stop, t, similarity))
    taken, best = np.zeros(len(ids) + 1, bool), []
    for _, start, stop, t, similarity in sorted(found):
        if not taken[start:stop].any():
            taken[max(start - 1, 0) : stop + 1] = True
            best.append((start, stop, TEMPLATES[t][0], similarity))
    return best


def scan_text(text: str, min_similarity: float = MIN_SIMILARITY) -> list[dict]:
    """Every licence in a text, with the first and last line (from 0) it stands on."""
    lowered = text.lower()
    words = WORD.findall(lowered)
    ids = np.fromiter(map(_index()[0].get, zip(words, words[1:]), repeat(-1)), np.int64)
    found, left = [], [(0, len(ids))]
    while left:
        start, end = left.pop()
        spans = [(start + a, start + b, *rest) for a, b, *rest in _best_spans(ids[start:end], words[start : end + 1], min_similarity)]
        found += spans
        for a, b, *_ in sorted(spans):
            left.append((start, a - 1))
            start = b + 1
        if spans:
            left.append((start, end))
        left = [(a, b) for a, b in left if a < b]
    if not found:
        return []
    breaks = [m.start() for m in re.finditer("\n", lowered)]
    lines = np.searchsorted(breaks, [m.start() for m in WORD.finditer(lowered)]).tolist()
    return [
        {"licence": licence, "similarity": similarity, "first_line": lines[start], "last_line": lines[stop]}
        for start, stop, licence, similarity in sorted(found)
    ]


def licences_of(text: Column, min_similarity: float = MIN_SIMILARITY) -> Column:
    """An array of the licences found in a text."""

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        fields = [("licence", pa.string()), ("similarity", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())]
        return pa.array([scan_text(t.as_py() or "", min_similarity) for t in texts], pa.list_(pa.struct(fields)))

    return scan.asNondeterministic()(text)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per licence found: doc_id, licence, similarity, first_line, last_line."""
    found = docs.select(F.col(id_col).alias("doc_id"), licences_of(F.col(text_col), min_similarity).alias("found"))
    return found.select("doc_id", F.inline("found"))
