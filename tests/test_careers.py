"""Streaks, shifts, ladder, parties, suggestions and fetch traces against plain versions."""

import json
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake import entry_points as ep
from matchlake.operators import fetches, form, ladder, parties, shifts, streaks, taste
from matchlake.sources import tables
from matchlake.sources.pages import classify_pages

ANONYMOUS = 4294967295


def _games(records):
    """match_seq_num to its games: (account, hero, won)."""
    games = {}
    for r in records:
        named = [p for p in r.players or [] if p and p.account_id not in (None, ANONYMOUS) and p.player_slot is not None]
        if r.radiant_win is not None:
            games[r.match_seq_num] = [(p.account_id, p.hero_id, bool(p.player_slot & 128) != r.radiant_win) for p in named]
    return games


def test_streaks_cross_stretches(spark, data_root, monkeypatch):
    """Stretches of a few matches give the same streaks as one."""
    matches = tables.match_records(spark, os.path.join(data_root, "sf0.001"), ("account_id", "player_slot", "hero_id"))
    want = sorted(map(tuple, streaks.account_win_streaks(matches).collect()), key=str)
    for module in (form, streaks):
        monkeypatch.setattr(module, "STRETCH", 700)
    assert sorted(map(tuple, streaks.account_win_streaks(matches).collect()), key=str) == want
    assert max(r[1] for r in want) > 2


def test_stream_and_batch_give_the_same_sessions(spark, data_root, workdir):
    source = tables.match_records(spark, os.path.join(data_root, "sf0.001"), ("account_id",))
    want = {tuple(r) for r in streaks.account_play_sessions(source).collect()}
    # A made-up match long after all others closes their sessions.
    last = source.where("size(players) > 0 and start_time is not null").limit(1)
    last = last.withColumns({"start_time": F.lit("2100-01-01").cast("timestamp"), "match_seq_num": F.lit(1).cast("long")})
    source.unionByName(last).write.parquet(f"{workdir}/in")
    stream = spark.readStream.schema(source.schema).parquet(f"{workdir}/in").withWatermark("start_time", "100 days")
    rows = streaks.played_times(stream).dropDuplicates()
    query = (
        streaks.sessions(rows).writeStream.format("memory").queryName("sessions").outputMode("append")
        .option("checkpointLocation", f"{workdir}/state").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert {tuple(r) for r in spark.table("sessions").collect()} == want


def test_best_split_equals_trying_all():
    r = np.random.default_rng(3)
    for _ in range(300):
        n = int(r.integers(1, 9))
        games = r.integers(1, 60, n)
        wins = r.binomial(games, r.choice([0.0, 0.1, 0.5, 0.9, 1.0], n))
        totals = []
        for k in range(n):
            for cut in combinations(range(n - 1), k):
                ends = [*cut, n - 1]
                parts = [(games[a:b + 1].sum(), wins[a:b + 1].sum()) for a, b in zip([0, *(e + 1 for e in ends)], ends)]
                cost = 5 * k - sum(x * np.log(x / g) for g, w in parts for x in (w, g - w) if x)
                totals.append((cost, k, ends))
        least = min(t[0] for t in totals)
        assert shifts.best_split(games, wins) == min(t[1:] for t in totals if t[0] <= least + 1e-9)[1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ladder_equals_a_dense_solve(spark, data_root, folder):
    matches = tables.match_records(spark, os.path.join(data_root, folder), ("account_id", "player_slot", "hero_id"))
    games = _games(matches.collect())
    number = {a: i for i, a in enumerate(sorted({g[0] for m in games.values() for g in m}))}
    beaten = np.zeros((len(number), len(number)))
    for match in games.values():
        for winner, _, won in match:
            for loser, _, also in match:
                if won and not also and winner != loser:
                    beaten[number[winner], number[loser]] += 1
    lost = beaten.sum(axis=0)
    handed = np.where(lost > 0, beaten / np.maximum(lost, 1), 1 / len(number))
    want = np.linalg.solve(np.eye(len(number)) - 0.85 * handed, np.full(len(number), 0.15))
    got = {r.account_id: r.score for r in ladder.account_ladder(matches).collect()}
    assert set(got) == set(number)
    assert all(abs(got[a] - want[i]) <= 1e-4 * want[i] for a, i in number.items())


def test_parties_of_made_up_teams(spark):
    """Five friends, one of whom is missing now and then, and strangers."""
    player = lambda a, slot: (a, slot)
    rows = []
    for n in range(40):
        friends = [a for a in range(1, 6) if (n + a) % 7 or a < 3]
        team = (friends + [100 + n, 200 + n])[:5]
        rows.append((n, n % 3 == 0, [player(a, i) for i, a in enumerate(team)] + [player(300 + 5 * n + i, 128 + i) for i in range(5)] + [None]))
    matches = spark.createDataFrame(rows + rows[:3], "match_seq_num long, radiant_win boolean, players array<struct<account_id: long, player_slot: int>>")
    want, wins = Counter(), Counter()
    for _, won, team in rows:
        for size in (3, 4, 5):
            for side in (team[:5], team[5:10]):
                for group in combinations(sorted(a for a, _ in side), size):
                    want[group] += 1
                    wins[group] += won == (side[0][1] < 128)
    got = {r.party: (r.size, r.matches_together, r.wins_together) for r in parties.account_parties(matches).collect()}
    assert got == {".".join(map(str, g)): (len(g), n, wins[g]) for g, n in want.items() if n >= 3}
    assert any(size == 5 for size, *_ in got.values())


def test_suggestions_equal_a_dense_decomposition(spark, sf001):
    matches = tables.match_records(spark, sf001, ("account_id", "player_slot", "hero_id"))
    played = defaultdict(Counter)
    for match in _games(matches.collect()).values():
        for account, hero, _ in match:
            if hero:
                played[account][hero] += 1
    heroes = sorted({h for c in played.values() for h in c})
    shares = np.array([[c[h] / c.total() for h in heroes] for c in played.values()])
    u, s, v = np.linalg.svd(shares, full_matrices=False)
    close = u[:, :10] * s[:10] @ v[:10]
    got = defaultdict(list)
    for r in taste.hero_suggestions(matches).collect():
        got[r.account_id].append((r.place, r.hero_id, r.score))
    assert set(got) == set(played)
    for account, row in zip(played, close):
        scores = dict(zip(heroes, row))
        fresh = sorted((h for h in heroes if h not in played[account]), key=lambda h: (-round(scores[h], 9), h))[:5]
        assert [h for _, h, _ in sorted(got[account])] == fresh
        assert all(abs(score - scores[h]) < 1e-9 for _, h, score in got[account])


def test_suggestions_beat_the_most_played_heroes(spark):
    """Made-up accounts that each play the heroes of one of four circles; one hero is held back."""
    r = np.random.default_rng(1)
    rows, held = [], {}
    for account in range(400):
        circle = np.arange(8) + 8 * (account % 4) + 1
        # Heroes of the first circle are the most played.
        mine = r.permutation(circle)
        held[account] = int(mine[0])
        for i, hero in enumerate(r.choice(mine[1:7], 12 if account % 4 else 40)):
            rows.append((account * 100 + i, True, [(account, 0, int(hero))]))
    matches = spark.createDataFrame(rows, "match_seq_num long, radiant_win boolean, players array<struct<account_id: long, player_slot: int, hero_id: int>>")
    got = defaultdict(set)
    for row in taste.hero_suggestions(matches, tastes=4).collect():
        got[row.account_id].add(row.hero_id)
    played = Counter(p[2] for _, _, players in rows for p in players)
    top = {h for h, _ in played.most_common(5)}
    assert sum(held[a] in got[a] for a in held) > 3 * sum(held[a] in top for a in held)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fetch_trace_equals_a_nested_loop(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(fetches, "STRETCH", 5_000)
    source = os.path.join(data_root, folder)
    used = classify_pages(tables.api_pages(spark, source)).where("page_kind = 'used'").select("page_id", "landed_at", "start_at_seq", "matches").collect()
    spans = []
    for r in used:
        numbers = {json.loads(m).get("match_seq_num") for m in r.matches if m and m.startswith("{")}
        numbers = {n for n in numbers if type(n) is int}
        if numbers:
            spans.append((r.start_at_seq, max(numbers), r.landed_at, r.page_id, numbers))
    archived = {r.match_seq_num for r in ep.run_parse_match_lines(spark, source).where("parse_status = 'ok'").select("match_seq_num").collect()}
    want = {}
    for n in archived:
        holders = [(landed, page, True) for _, _, landed, page, numbers in spans if n in numbers]
        covers = [(-lo, landed, page) for lo, hi, landed, page, _ in spans if lo <= n <= hi]
        landed, page, held = min(holders) if holders else (*min(covers)[1:], False) if covers else (None, None, None)
        want[n] = (page, landed, held)
    got = {r.match_seq_num: (r.page_id, r.landed_at, r.held) for r in ep.run_archive_fetch_trace(spark, source).collect()}
    assert got == want
    plan = ep.run_archive_fetch_trace(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
