"""Team lineups and the statistics built on them.

A lineup is the five hero ids of one side, placed by slot (an empty slot is
hero 0, the last player wins a repeated slot) and sorted numerically.  Every
statistic here fans out a bounded number of rows per lineup (5 for the
fifth pick, at most 10 pairs, at most 25 match-ups) and counts them with a
partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import (
    is_abandoned_player,
    is_bot_player,
    lineup_used,
    ratio,
    team_lineup,
)
from matchlake.functions.schema import (
    DIRE_BIT,
    LOBBY_COOP_BOTS,
    LOBBY_PUBLIC,
    LOBBY_TOURNAMENT,
)


def lineup_sides(matches: DataFrame, *match_cols: str) -> DataFrame:
    """Two rows per used match: is_radiant, won, lineup and the enemy lineup."""
    used = matches.where(lineup_used()).select(
        *match_cols,
        "radiant_win",
        team_lineup(F.col("players"), 0).alias("radiant"),
        team_lineup(F.col("players"), DIRE_BIT).alias("dire"),
    )
    sides = F.array(
        F.struct(
            F.lit(True).alias("is_radiant"),
            F.col("radiant_win").alias("won"),
            F.col("radiant").alias("lineup"),
            F.col("dire").alias("enemy"),
        ),
        F.struct(
            F.lit(False).alias("is_radiant"),
            (~F.col("radiant_win")).alias("won"),
            F.col("dire").alias("lineup"),
            F.col("radiant").alias("enemy"),
        ),
    )
    return used.select(*match_cols, F.inline(sides))


def team_lineups(matches: DataFrame) -> DataFrame:
    """Two rows per used match: keys, side, outcome and the sorted lineup."""
    return lineup_sides(matches, "match_id", "match_seq_num").select(
        "match_id", "match_seq_num", "is_radiant", "won", "lineup"
    )


def leave_one_out(lineups: DataFrame) -> DataFrame:
    """Five rows per lineup: each position in turn is the fifth hero.

    Removal is by position, so a padded lineup keeps its other zero and a
    repeated id yields the same (four, fifth) pair once per position.
    """
    picks = F.transform(
        F.sequence(F.lit(0), F.lit(4)),
        lambda i: F.struct(
            F.filter("lineup", lambda h, j: j != i).alias("four_ids"),
            F.col("lineup")[i].alias("fifth_hero"),
        ),
    )
    return lineups.select("won", F.inline(picks)).select(
        F.array_join("four_ids", ".").alias("four"), "four_ids", "fifth_hero", "won"
    )


def fifth_pick_counts(matches: DataFrame) -> DataFrame:
    """Games and wins per (four-hero team, fifth hero), both sides pooled."""
    rows = leave_one_out(lineup_sides(matches))
    return _count_fifth(rows)


def _count_fifth(rows: DataFrame) -> DataFrame:
    return rows.groupBy("four", "fifth_hero").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins")
    )


def fifth_pick_report(counts: DataFrame) -> DataFrame:
    """One JSON document per four: {"totals":{hero:games},"victories":{hero:wins}}.

    Map keys are decimal strings in string order ("10" before "5"), zero-win
    heroes included.  Each four collects at most one entry per hero.
    """
    entries = F.array_sort(
        F.collect_list(
            F.struct(
                F.col("fifth_hero").cast("string").alias("k"),
                F.col("games").alias("g"),
                F.col("wins").alias("w"),
            )
        )
    )
    grouped = counts.groupBy("four").agg(entries.alias("e"))
    doc = F.struct(
        F.map_from_arrays(F.col("e.k"), F.col("e.g")).alias("totals"),
        F.map_from_arrays(F.col("e.k"), F.col("e.w")).alias("victories"),
    )
    return grouped.select("four", F.to_json(doc).alias("report"))


def fifth_pick_counters(matches: DataFrame) -> DataFrame:
    """Data-quality counters of the fifth-pick rules; one row, never null."""
    used = lineup_used()
    lobby = F.col("lobby_type")
    players = F.col("players")
    bots = F.size(F.filter(players, lambda p: p.isNotNull() & is_bot_player(p)))
    abandoned = F.size(F.filter(players, lambda p: p.isNotNull() & is_abandoned_player(p)))
    competitive = lobby.isin(LOBBY_PUBLIC, LOBBY_TOURNAMENT)
    return matches.agg(
        F.count_if(lobby == LOBBY_COOP_BOTS).alias("coop_matches"),
        F.count_if(lobby == LOBBY_TOURNAMENT).alias("tournament_matches"),
        F.count_if(
            lobby.isNotNull() & ~lobby.isin(LOBBY_PUBLIC, LOBBY_TOURNAMENT, LOBBY_COOP_BOTS)
        ).alias("other_lobby_matches"),
        F.count_if(competitive & ~F.coalesce(used, F.lit(False))).alias("skipped"),
        F.coalesce(F.sum(F.when(used, bots)), F.lit(0)).cast("long").alias("bot_players"),
        F.coalesce(F.sum(F.when(used, abandoned)), F.lit(0)).cast("long").alias(
            "abandoned_players"
        ),
    )


def best_fifth_pick(matches: DataFrame, min_games: int = 3, k: int = 3) -> DataFrame:
    """Per four-hero team, the k fifth heroes with the best win rate among those
    played at least min_games times; fours holding a 0 and fifth hero 0 left out."""
    rows = leave_one_out(lineup_sides(matches)).where(
        ~F.array_contains("four_ids", 0) & (F.col("fifth_hero") != 0)
    )
    cands = _count_fifth(rows).where(F.col("games") >= min_games).withColumn(
        "win_rate", ratio(F.col("wins"), F.col("games"))
    )
    w = Window.partitionBy("four").orderBy(
        F.col("win_rate").desc(), F.col("games").desc(), F.col("fifth_hero").asc()
    )
    return (
        cands.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("four", "rank", "fifth_hero", "games", "wins", "win_rate")
    )


def lineup_win_rate(matches: DataFrame) -> DataFrame:
    """Games and wins of each full five-hero lineup, both sides pooled."""
    return (
        lineup_sides(matches)
        .groupBy(F.array_join("lineup", ".").alias("lineup_key"))
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
        .withColumn("win_rate", ratio(F.col("wins"), F.col("games")))
    )


def _distinct_heroes(c: str):
    return F.array_sort(F.array_distinct(F.filter(c, lambda h: h != 0)))


def hero_pair_win_rate(matches: DataFrame) -> DataFrame:
    """Games and wins of each unordered pair of distinct heroes on one team."""
    sides = lineup_sides(matches).select("won", _distinct_heroes("lineup").alias("h"))
    pairs = sides.select(
        "won",
        F.inline(
            F.flatten(
                F.transform(
                    "h",
                    lambda a, i: F.transform(
                        F.filter("h", lambda b, j: j > i),
                        lambda b: F.struct(a.alias("hero_a"), b.alias("hero_b")),
                    ),
                )
            )
        ),
    )
    return (
        pairs.groupBy("hero_a", "hero_b")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
        .withColumn("win_rate", ratio(F.col("wins"), F.col("games")))
    )


def hero_matchup_win_rate(matches: DataFrame) -> DataFrame:
    """How each hero fares against each different enemy hero."""
    sides = lineup_sides(matches).select(
        "won", _distinct_heroes("lineup").alias("h"), _distinct_heroes("enemy").alias("e")
    )
    pairs = sides.select(
        "won",
        F.inline(
            F.flatten(
                F.transform(
                    "h",
                    lambda a: F.transform(
                        F.filter("e", lambda b: b != a),
                        lambda b: F.struct(a.alias("hero"), b.alias("enemy_hero")),
                    ),
                )
            )
        ),
    )
    return (
        pairs.groupBy("hero", "enemy_hero")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
        .withColumn("win_rate", ratio(F.col("wins"), F.col("games")))
    )


def approx_heavy_four_keys(matches: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The k most played four-hero teams, from one pass of a mergeable
    frequent-items sketch over the fifth-pick rows.

    Each task keeps a sketch of the keys it sees; sketches are merged in groups
    and then into one, so nothing is shuffled by key and no task merges them
    all.  Counts are off by at most a few parts in ``tracked`` of all rows.
    """
    rows = leave_one_out(lineup_sides(matches)).select("four", F.spark_partition_id().alias("task"))
    n_groups = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    sketches = rows.groupBy((F.col("task") % n_groups).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(four, {int(tracked)})").alias("sketch")
    )
    # Grouped by a constant, as combining no sketches at all would fail.
    merged = sketches.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("four"), F.col("count").cast("long").alias("games_estimate")
    )
