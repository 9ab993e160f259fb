"""The distributed running maximum against a plain loop."""

import random

from matchlake.operators.ordered import prefix_max_before


def test_prefix_max_matches_loop(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1, 100_000), 3000)
    rows = [(k, rng.randint(0, 10_000) if rng.random() > 0.05 else None) for k in keys]
    df = spark.createDataFrame(rows, "k long, v long")
    for n in (1, 3, 16, 64):
        got = {r.k: r.ahead for r in prefix_max_before(df, "k", "v", "ahead", n_ranges=n).collect()}
        best = None
        for k, v in sorted(rows):
            assert got[k] == best, (n, k)
            if v is not None:
                best = v if best is None else max(best, v)


def test_prefix_max_single_row(spark):
    df = spark.createDataFrame([(5, 1)], "k long, v long")
    assert [r.ahead for r in prefix_max_before(df, "k", "v", "ahead", n_ranges=8).collect()] == [None]
