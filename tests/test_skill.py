"""Match skill levels against a dense Newton solve over all accounts at once."""

import os

import numpy as np
import pytest

from matchlake.operators import skill
from matchlake.sources import tables


def _best_skills(records):
    """match_seq_num to (named players, skill), by Newton's method on a dense matrix."""
    games = {}
    for r in records:
        if r.radiant_win is None or r.lobby_type in (None, 4):
            continue
        named = [p for p in r.players or [] if p and p.account_id not in (None, 4294967295) and p.player_slot is not None]
        games[r.match_seq_num] = (r.radiant_win, [(p.account_id, -1 if p.player_slot & 128 else 1) for p in named])
    number = {a: i for i, a in enumerate(sorted({a for _, places in games.values() for a, _ in places}))}
    x, y = np.zeros((len(games), len(number) + 1)), np.zeros(len(games))
    x[:, -1] = 1
    for i, (won, places) in enumerate(games.values()):
        y[i] = won
        for a, side in places:
            x[i, number[a]] += side
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), x.T @ (y - p) - w)
    mean = lambda places: 1500 + 400 / np.log(10) * np.mean([w[number[a]] for a, _ in places]) if places else None
    return {seq: (len(places), mean(places)) for seq, (_, places) in games.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_skills_equal_a_dense_solve(spark, data_root, folder):
    matches = tables.match_records(spark, os.path.join(data_root, folder), ("account_id", "player_slot"))
    want = _best_skills(matches.collect())
    rows = skill.match_skill_ratings(matches).collect()
    assert len(rows) == len(want)
    for r in rows:
        n, level = want[r.match_seq_num]
        assert r.named_players == n
        assert r.skill == level if level is None else abs(r.skill - level) <= 0.0002 * abs(level)


def test_no_matches(spark, data_root):
    matches = tables.match_records(spark, os.path.join(data_root, "sf0.001"), ("account_id", "player_slot"))
    assert skill.match_skill_ratings(matches.limit(0)).count() == 0


def test_skills_do_not_depend_on_blocks_and_players_may_keep_together(spark):
    """Made-up matches: two friends who always play side by side, and many strangers."""
    rows = []
    for n in range(300):
        friends = [(1, 0), (2, 1)] if n % 3 else [(1, 128), (2, 129)]
        rows.append((n, n % 4 > 0, 0, [*friends, (100 + n % 40, 2), (200 + n % 7, 130), None, (4294967295, 3)]))
    rows.append((300, True, 0, []))
    made = spark.createDataFrame(
        rows + rows[:9], "match_seq_num long, radiant_win boolean, lobby_type int, players array<struct<account_id: long, player_slot: int>>"
    )
    want = _best_skills(made.collect())
    for block_places in (200, 10**6):
        got = {r.match_seq_num: (r.named_players, r.skill) for r in skill.match_skill_ratings(made, block_places).collect()}
        assert got.keys() == want.keys()
        for seq, (n, level) in want.items():
            assert got[seq][0] == n
            assert got[seq][1] == level if level is None else abs(got[seq][1] - level) <= 0.0002 * level
