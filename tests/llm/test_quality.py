"""Signals against a plain count, estimated accuracies against known ones, verdicts against labels."""

import os
import random
import re

import numpy as np

from matchlake.llm import quality
from tests.llm.odd_rows import PROSE, TEXTS, documents, no_documents


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    first, again = {}, set()
    for i, w in enumerate(windows):
        if w in first:
            again |= {first[w], i}
        first.setdefault(w, i)
    lines, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in lines
            lines.add(line)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        duplicates,
        len({i + k for i in again for k in range(3)}),
    )


def test_signals_equal_plain_counts():
    r = random.Random(2)
    texts = [t for _, t, _ in TEXTS] + ["".join(r.choices(["a", "b", "c#", " ", " ", "\n", "\x1c", "\xa0"], k=r.randint(0, 60))) for _ in range(2000)]
    for text in texts:
        assert quality._signals(text or "")[:5] == plain_counts(text), repr(text)


def test_accuracies_are_recovered_from_votes_alone():
    r = np.random.default_rng(3)
    good = r.random(40_000) < 0.7
    right = np.array([0.95, 0.9, 0.8, 0.7])
    votes = np.where(r.random((len(good), 4)) < right, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[r.random(votes.shape) < 0.2] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.fit_rules(patterns, counts.astype(float))
    assert np.abs(np.array(model.accuracy) - right).max() < 0.05


def test_verdicts_on_odd_rows(spark):
    rows = quality.score_documents(documents(spark)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        words, _, _, _, repeated = tuple(row.signals)[0], *tuple(row.signals)[1:5]
        assert row.base_failed == (words < 50 or 100 * repeated > 50 * words)
        assert row.kept in (True, False) and not (row.kept and row.base_failed)
    stay = quality.keep_good(documents(spark))
    assert stay.columns == documents(spark).columns
    assert sorted(x.doc_id for x in stay.collect()) == sorted(x.doc_id for x in rows if x.kept)
    assert quality.score_documents(no_documents(spark)).count() == quality.keep_good(no_documents(spark)).count() == 0


def test_clean_prose_stays(spark):
    clean = [(i, " ".join(random.Random(i).sample(PROSE.split(), 55)) + ".") for i in range(200)]
    kept = quality.score_documents(spark.createDataFrame(clean, "doc_id long, text string")).where("not base_failed")
    assert kept.where("not kept").count() == 0 and kept.count() == 200


def test_verdicts_agree_with_labels(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    judged = quality.score_documents(read("documents")).where("not base_failed").join(read("labels"), "doc_id")
    right = judged.where("kept = (quality = 1)").count()
    assert right >= 0.95 * judged.count() > 0
