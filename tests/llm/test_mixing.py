"""The mix against a plain weighted fair queue."""

import re
from collections import Counter, defaultdict

from matchlake.llm import mixing
from tests.llm.odd_rows import TEXTS, documents, no_documents


def plain_targets(sizes):
    """Share by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def test_odd_rows(spark):
    n_words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = defaultdict(int)
    for _, text, source in TEXTS:
        sizes[source] += n_words(text)
    want = plain_targets(sizes)
    rows = mixing.mix_sources(documents(spark)).collect()
    assert sorted(r["size"] for r in rows) == sorted(n_words(t) for _, t, _ in TEXTS)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * sum(sizes.values())
        assert 0 <= r.copies <= 2 and (r["size"] or not r.copies)
    again = mixing.mix_sources(documents(spark).repartition(7)).collect()
    place = lambda r: (str(r.doc_id), r.text_key, r.copies)
    assert sorted(map(place, rows)) == sorted(map(place, again))


def test_taken_words_come_near_their_targets(spark, monkeypatch):
    """Small ranges, so that running sums cross many of them, and one source with most rows."""
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 50)
    rows = [(i, "word " * (1 + i * 31 % 40), "hot" if i % 3 else f"s{i % 7}") for i in range(4000)]
    plan = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target = Counter(), {}
    for r in plan:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 80 for s in target)
    # Within a source, what is taken more often comes first.
    for s in target:
        copies = [r.copies for r in sorted((r for r in plan if r.source == s), key=lambda r: r.finish)]
        assert copies == sorted(copies, reverse=True)


def test_documents_of_the_mix(spark):
    plan = mixing.mix_sources(documents(spark)).collect()
    mix = mixing.mixed_documents(documents(spark))
    assert mix.columns == documents(spark).columns
    wanted = Counter()
    for r in plan:
        wanted[r.doc_id] += r.copies
    found = Counter(r.doc_id for r in mix.collect())
    # Equal rows share their copies, rounded up.
    assert all(wanted[i] <= found[i] <= wanted[i] + 1 for i in wanted)


def test_empty_table(spark):
    assert mixing.mix_sources(no_documents(spark)).count() == mixing.mixed_documents(no_documents(spark)).count() == 0
