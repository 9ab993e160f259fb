"""Range joins over a long list, with reversed, empty and very wide ranges, against plain loops."""

import random

from matchlake.operators import ranges


def test_long_range_list(spark):
    r = random.Random(12)
    spans = [(lo, lo + r.choice([0, 1, 40, 900, -700])) for lo in r.choices(range(-5_000, 100_000), k=2_000)]
    spans += [(-5_000, 90_000), (500, 500), (99_000, 3), spans[0]]
    numbers = r.choices(range(-6_000, 95_000), k=1_500)
    listed = spark.createDataFrame(spans, "lo long, hi long")
    feed = spark.createDataFrame([(n,) for n in numbers] + [(None,)], "match_seq_num long")
    held = {(lo, hi): [n for n in set(numbers) if lo <= n < hi] for lo, hi in spans}

    got = ranges.assign_ranges(feed, listed)
    assert sorted((x.lo, x.hi, x.match_seq_num) for x in got.collect()) == sorted(
        (lo, hi, n) for (lo, hi), found in held.items() for n in found
    )
    assert "NestedLoop" not in got._jdf.queryExecution().toString()

    progress = {(x.lo, x.hi): (x.matches, x.next_seq, x.complete) for x in ranges.range_progress(feed, listed).collect()}
    assert progress == {
        (lo, hi): (len(found), max(found) + 1 if found else lo, max(numbers) >= hi) for (lo, hi), found in held.items()
    }

    few = sorted({s for s in spans[-300:] if s[0] < s[1]})
    overlaps = ranges.range_overlaps(spark.createDataFrame(spans[-300:], "lo long, hi long"))
    assert sorted(tuple(x) for x in overlaps.collect()) == sorted(
        (*a, *b, max(a[0], b[0]), min(a[1], b[1])) for a in few for b in few if a < b and max(a[0], b[0]) < min(a[1], b[1])
    )


def test_no_ranges_and_no_numbers(spark):
    none = spark.createDataFrame([], "lo long, hi long")
    feed = spark.createDataFrame([(5,)], "match_seq_num long")
    assert ranges.assign_ranges(feed, none).count() == ranges.range_overlaps(none).count() == 0
    one = spark.createDataFrame([(1, 9)], "lo long, hi long")
    assert [tuple(x) for x in ranges.range_progress(feed.where("false"), one).collect()] == [(1, 9, 0, 1, False)]
