"""One-match cases the hand-traced fixture does not cover (matches made up for
the test)."""

import json

from pyspark.sql import functions as F

from matchlake.functions.schema import MATCH_JSON_SCHEMA
from matchlake.operators import accounts, lineups, players
from matchlake.plans import archive_jobs


def _lines(spark, *matches):
    return spark.createDataFrame(
        [("t.gz", json.dumps(m)) for m in matches], "source_file string, line string"
    )


def _typed(spark, *matches):
    df = spark.createDataFrame([(json.dumps(m),) for m in matches], "line string")
    return df.select(F.from_json("line", MATCH_JSON_SCHEMA).alias("m")).select("m.*")


def _p(slot, hero, account=4294967295, leaver=0):
    return {"account_id": account, "player_slot": slot, "hero_id": hero, "leaver_status": leaver}


def _full(radiant, dire):
    return [_p(i, h) for i, h in enumerate(radiant)] + [_p(128 + i, h) for i, h in enumerate(dire)]


def test_repeated_slot_last_player_wins(spark):
    pl = _full([1, 2, 3, 4, 5], [6, 7, 8, 9, 10]) + [_p(2, 50)]
    m = dict(match_id=1, match_seq_num=1, lobby_type=0, radiant_win=True, players=pl)
    rows = {r.is_radiant: r.lineup for r in lineups.team_lineups(_typed(spark, m)).collect()}
    assert rows == {True: [1, 2, 4, 5, 50], False: [6, 7, 8, 9, 10]}


def test_slot_outside_the_game_only_fails_the_fifth_pick_job(spark):
    pl = _full([1, 2, 3, 4, 5], [6, 7, 8, 9, 10]) + [_p(7, 11)]
    m = dict(match_id=1, match_seq_num=1, lobby_type=0, radiant_win=True, players=pl)
    fp = archive_jobs.fifth_pick_job(_lines(spark, m))
    assert fp.result.count() == 0
    assert [r.parse_status for r in fp.set_aside.collect()] == ["incomplete"]
    wr = archive_jobs.win_rate_job(_lines(spark, m))
    assert wr.result.count() == 11 and wr.set_aside.count() == 0
    # the same slot in a co-op match does not matter to the fifth-pick job
    coop = dict(m, lobby_type=4)
    assert archive_jobs.fifth_pick_job(_lines(spark, coop)).set_aside.count() == 0


def test_empty_players_array(spark):
    m = dict(match_id=1, match_seq_num=1, lobby_type=0, radiant_win=True, players=[])
    rows = lineups.fifth_pick_counts(_typed(spark, m)).collect()
    assert [(r.four, r.fifth_hero, r.games, r.wins) for r in rows] == [("0.0.0.0", 0, 10, 5)]
    assert players.hero_win_rate(_typed(spark, m)).count() == 0
    c = players.win_rate_counters(_typed(spark, m)).first()
    assert (c.skipped, c.bot_players) == (0, 0)


def test_half_marked_bots_follow_each_jobs_rule(spark):
    # account but no leaver_status: a bot to the win-rate job, not to the
    # named-player job; leaver_status but no account: the other way round
    no_leaver = {"account_id": 5, "player_slot": 0, "hero_id": 1}
    no_account = {"player_slot": 1, "hero_id": 2, "leaver_status": 0}
    pl = [no_leaver, no_account, _p(2, 3, account=9)] + [_p(128 + i, 20 + i) for i in range(5)]
    m = dict(match_id=1, match_seq_num=1, lobby_type=0, radiant_win=True, players=pl)
    c = players.win_rate_counters(_typed(spark, m)).first()
    assert c.bot_players == 1
    counts = {r.account_id: r.matches for r in accounts.account_match_counts(_typed(spark, m)).collect()}
    assert counts == {5: 1}
    ac = accounts.account_counters(_typed(spark, m)).first()
    assert (ac.appearances, ac.unique_matches) == (1, 0)
