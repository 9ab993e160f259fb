"""The player table against a plain loop over the match history."""

import os
from collections import defaultdict

import pytest

from matchlake import entry_points as ep


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_named_player_appears_once(spark, data_root, folder, workdir):
    source = os.path.join(data_root, folder)
    want = defaultdict(list)
    for m in ep.run_build_match_history(spark, source).collect():
        for position, p in enumerate(m.players or []):
            if p and p.account_id not in (None, 4294967295):
                known = p.player_slot is not None and m.radiant_win is not None
                won = bool(p.player_slot & 128) != m.radiant_win if known else None
                want[p.account_id].append((m.match_seq_num, position, m.start_time, m.lobby_type, p.hero_id, won, p.kills, p.deaths, p.assists))
    table = ep.run_build_player_table(spark, source, workdir)
    got = {r.account_id: (r.games, [tuple(g) for g in r.history]) for r in table.collect()}
    assert got == {a: (len(games), sorted(games, key=lambda g: g[:2])) for a, games in want.items()}
    one = table.where("account_id = -1")
    assert one.count() == (-1 in want)
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,-1)]" in one._jdf.queryExecution().toString()
