"""Document quality by weak supervision.

Each rule votes for a document, against it, or abstains.  How far a rule can be
trusted is not set by hand: expectation-maximisation over the votes on the whole
corpus estimates how often good and poor documents get each vote, and with it the
probability that a document is good.  Two plain limits come first: a document of
fewer than MIN_WORDS words, or one of which over MAX_REPEATED % of the words stand
in repeated three-word windows, fails whatever the rules say.

Null texts count as empty and fail.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.session import reliable_checkpoint

MIN_WORDS = 50
MAX_REPEATED = 50
SYMBOLS = "#*$%&|<>"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_shouted", "n_exclaimed", "n_sentences")


def repeated_words(words: list[str]) -> int:
    """Words in three-word windows that occur twice or more in the text, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    again = np.fromiter(map(counts.__getitem__, windows), np.int64, len(windows)) > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum())


def _signals(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        sum(map(str.isupper, words)),
        text.count("!"),
        sum(map(text.count, ".?!")),
    )


def signals(text: Column) -> Column:
    """A struct of counts over the whole text, named in SIGNALS."""

    @F.arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([_signals(t.as_py() or "") for t in texts], np.int64).reshape(-1, len(SIGNALS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(SIGNALS))

    return count.asNondeterministic()(text)


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def rule_votes(s: Column) -> dict[str, Column]:
    """Each rule's vote on a document's signals: 1 for it, -1 against it, 0 abstains."""
    symbols, word_length = _share(s["n_symbols"], s["word_chars"]), _share(s["word_chars"], s["n_words"])
    variety = s["n_distinct"] / F.sqrt(F.greatest(s["n_words"], F.lit(1)))
    sentences = _share(s["n_sentences"], s["n_words"])
    shouted, exclaimed, repeated = (_share(s[c], s["n_words"]) for c in ("n_shouted", "n_exclaimed", "n_repeat_words"))
    # A document without one defect can have another, so rules for defects only speak against it.
    against = {
        "symbols": symbols > 0.03,
        "shouting": shouted > 0.3,
        "exclaiming": exclaimed > 0.3,
        "repeating": repeated > 0.3,
        "same lines": _share(s["n_dup_lines"], s["n_lines"]) > 0.5,
        "few different words": variety < 1,
        "odd word length": (word_length < 2.5) | (word_length > 14),
        "no sentences": sentences < 0.005,
    }
    in_favour = {
        "plain prose": sentences.between(0.02, 0.5) & (symbols < 0.01) & (shouted < 0.1),
        "rich wording": (variety > 3) & word_length.between(3, 10) & (repeated < 0.1) & (symbols < 0.01) & (exclaimed < 0.1),
    }
    return {name: F.when(x, -1).otherwise(0) for name, x in against.items()} | {name: F.when(x, 1).otherwise(0) for name, x in in_favour.items()}


@dataclass
class RuleModel:
    """What the votes say: log-odds of a good document before any vote, and of each rule's votes."""

    prior: float
    against: list[float]
    in_favour: list[float]
    accuracy: list[float]


def fit_rules(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> RuleModel:
    """Estimate the rules' accuracies from distinct vote patterns (rows of -1, 0, 1) and their counts.

    Votes are taken as independent given the document's quality.  No rule is
    believed worse than chance, so votes against never speak for a document.
    """
    seen = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)  # pattern, rule, vote
    good = np.where((votes < 0).any(axis=1), 0.1, 0.95)
    habit = np.array([[[0.5, 1.0, 1.0]], [[0.02, 1.0, 2.0]]])  # pseudo-counts of poor and good documents
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        chance = np.einsum("cp,prv->crv", weight, seen) + habit
        chance /= chance.sum(axis=2, keepdims=True)
        odds = np.log(chance[1] / chance[0])
        odds[:, 0], odds[:, 1], odds[:, 2] = np.minimum(odds[:, 0], 0), 0, np.maximum(odds[:, 2], 0)
        prior = np.log((weight[1].sum() + 9) / (weight[0].sum() + 1))
        good = 1 / (1 + np.exp(-np.clip(prior + np.einsum("prv,rv->p", seen, odds), -50, 50)))
    share = np.stack([counts * (1 - good), counts * good])
    hits = (share[0] @ seen[:, :, 0] + share[1] @ seen[:, :, 2] + 1) / (counts @ (seen[:, :, 0] + seen[:, :, 2]) + 2)
    return RuleModel(float(prior), odds[:, 0].tolist(), odds[:, 2].tolist(), hits.tolist())


def estimate(signalled: DataFrame) -> RuleModel:
    """Fit the rules on all rows of a DataFrame with a column "signals".

    Only vote patterns and their counts reach the driver: at most 3 to the power
    of the number of rules.
    """
    votes = F.array(*rule_votes(F.col("signals")).values())
    patterns = signalled.select(votes.alias("votes")).groupBy("votes").count().collect()
    n_rules = len(rule_votes(F.col("signals")))
    return fit_rules(
        np.array([p["votes"] for p in patterns], int).reshape(-1, n_rules), np.array([p["count"] for p in patterns], float)
    )


def probability(s: Column, model: RuleModel) -> Column:
    """Posterior probability that a document is good, from its signals."""
    votes = rule_votes(s).values()
    odds = sum(
        (F.when(v < 0, F.lit(a)).when(v > 0, F.lit(f)).otherwise(F.lit(0.0)) for v, a, f in zip(votes, model.against, model.in_favour)),
        F.lit(model.prior),
    )
    return 1 / (1 + F.exp(-odds))


def base_failed(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED * s["n_words"])


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, signals, base_failed, probability, kept."""
    s = F.col("signals")
    counted = reliable_checkpoint(docs.select(F.col(id_col).alias("doc_id"), signals(F.col(text_col)).alias("signals")))
    scored = counted.withColumn("base_failed", base_failed(s)).withColumn("probability", probability(s, estimate(counted)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, all columns kept."""
    s = F.col("signals")
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), signals(F.col(text_col)).alias("signals"))
    return held.where(~base_failed(s) & (probability(s, estimate(held)) >= 0.5)).select("doc.*")
