"""Pairs of accounts with similar hero habits, against a comparison of all pairs."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchlake.operators import habits, taste
from matchlake.sources import tables

PLAYERS = "match_seq_num long, radiant_win boolean, players array<struct<account_id: long, player_slot: int, hero_id: int>>"


def _all_pairs(games):
    """games: account to a Counter of heroes."""
    heroes = sorted({h for g in games.values() for h in g})
    ids = np.array(sorted(a for a, g in games.items() if sum(g.values()) >= 20))
    counts = np.array([[games[a][h] for h in heroes] for a in ids], float).reshape(len(ids), len(heroes))
    length = np.sqrt((counts**2).sum(axis=1))
    near = np.triu(counts @ counts.T / np.outer(length, length), 1)
    return {(int(ids[i]), int(ids[j])): near[i, j] for i, j in zip(*np.nonzero(near >= 0.8))}


def _check(rows, want):
    got = {(r.account_a, r.account_b): r.similarity for r in rows}
    assert len(got) == len(rows)
    assert all(abs(want.get(pair, 0.8) - s) < 1e-9 for pair, s in got.items())
    assert len(got) >= 0.9 * len(want)


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up accounts: some near one of 40 habits, many with one hero alone, some with few games."""
    r = np.random.default_rng(5)
    habit = r.dirichlet(np.full(60, 0.15), 40)
    rows, games = [], defaultdict(Counter)
    for account in range(900):
        if account % 3:
            picks = r.choice(60, int(r.integers(15, 90)), p=habit[account % 40]) + 1
        else:
            picks = np.full(int(r.integers(18, 40)), account % 2 + 1)
        for i, hero in enumerate(picks):
            rows.append((account * 100 + i, True, [(account, 0, int(hero))]))
        games[account].update(picks.tolist())
    rows += [(10**6 + i, True, [(5000, 0, None), (5001, 0, 0), None]) for i in range(30)]
    rows += [(10**7, None, None), (10**7 + 1, True, [])]
    return spark.createDataFrame(rows, PLAYERS), _all_pairs(games)


@pytest.mark.parametrize("block", [10, 100, 2_000])
def test_pairs_equal_those_of_all_accounts(made_up, block):
    matches, want = made_up
    assert len(want) > 10_000
    _check(habits.similar_hero_habits(matches, block).collect(), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_of_the_typed_matches(spark, data_root, folder):
    matches = tables.match_records(spark, os.path.join(data_root, folder), ("account_id", "player_slot", "hero_id"))
    games = {r.account_id: Counter(dict(zip(r.heroes, r.games))) for r in taste.hero_games(matches).collect()}
    _check(habits.similar_hero_habits(matches).collect(), _all_pairs(games))


def test_no_account_with_enough_games(made_up):
    assert habits.similar_hero_habits(made_up[0].where("match_seq_num % 100 < 5")).count() == 0
