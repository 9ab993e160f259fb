"""Laws the results must obey whatever the data."""

import os

from pyspark.sql import functions as F

from matchlake import entry_points as ep
from matchlake.functions.columns import lineup_used, win_rate_used
from matchlake.operators import accounts, lineups, players
from matchlake.sources import tables


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_fifth_pick_totals(spark, sf001):
    recs = tables.match_records(spark, sf001)
    used = recs.where(lineup_used()).count()
    counts = lineups.fifth_pick_counts(recs)
    assert _sum(counts, "games") == 10 * used
    assert _sum(counts, "wins") == 5 * used
    assert _sum(lineups.lineup_win_rate(recs), "games") == 2 * used


def test_hero_win_rate_totals_and_splits(spark, sf001):
    recs = tables.match_records(spark, sf001)
    used = recs.where(win_rate_used())
    n_players = used.select(F.sum(F.size("players"))).first()[0]
    hwr = {r.hero_id: (r.games, r.wins) for r in players.hero_win_rate(recs).collect()}
    assert sum(g for g, _ in hwr.values()) == n_players
    assert all(w <= g for g, w in hwr.values())
    by_side = {}
    for r in players.hero_win_rate_by_side(recs).collect():
        g, w = by_side.get(r.hero_id, (0, 0))
        by_side[r.hero_id] = (g + r.games, w + r.wins)
    assert by_side == hwr
    by_lobby = {}
    for r in players.hero_win_rate_by_lobby(recs).where("lobby_type <> 4").collect():
        g, w = by_lobby.get(r.hero_id, (0, 0))
        by_lobby[r.hero_id] = (g + r.games, w + r.wins)
    assert by_lobby == hwr


def test_matchup_symmetry(spark, sf001):
    rows = {(r.hero, r.enemy_hero): (r.games, r.wins)
            for r in ep.run_hero_matchup_win_rate(spark, sf001).collect()}
    for (a, b), (g, w) in rows.items():
        g2, w2 = rows[(b, a)]
        assert g == g2 and w + w2 == g


def test_reordering_players_only_matters_with_a_bot(spark, sf001):
    recs = tables.match_records(spark, sf001)
    no_bot = ~F.exists("players", lambda p: p.isNotNull() & p["account_id"].isNull())
    reversed_ = recs.withColumn(
        "players", F.when(no_bot, F.reverse("players")).otherwise(F.col("players"))
    )
    a = sorted(accounts.account_match_counts(recs).collect())
    b = sorted(accounts.account_match_counts(reversed_).collect())
    assert a == b


def test_distinct_matches_never_exceed_appearances(spark, sf001):
    for r in ep.run_account_distinct_matches(spark, sf001).collect():
        assert 1 <= r.distinct_matches <= r.appearances


def test_status_counts_cover_every_line(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        assert _sum(ep.run_parse_status_counts(spark, d), "lines") == tables.match_lines(spark, d).count()
