"""Player rows and hero statistics over typed matches.

Each operator takes a DataFrame with the typed match columns and returns an
aggregate.  Players are unnested with a generator after the row-level filters,
and every aggregate is algebraic (count, sum, min, max), so Spark computes a
partial aggregate in each task before the single shuffle on the group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import (
    any_lobby_used,
    is_abandoned_player,
    is_bot_player,
    ratio,
    side_won,
    slot_is_radiant,
    utc_day,
    win_rate_used,
)
from matchlake.functions.schema import LEAVER_ABANDONED, LOBBY_COOP_BOTS, LOBBY_TOURNAMENT


def player_rows(matches: DataFrame, *match_cols: str) -> DataFrame:
    """One row per non-null player element, with its 0-based position and the
    requested match columns; the player's fields are top-level columns."""
    exploded = matches.select(
        *match_cols, F.posexplode("players").alias("position", "p")
    ).where(F.col("p").isNotNull())
    return exploded.select(*match_cols, F.col("position").cast("int").alias("position"), "p.*")


def player_outcomes(matches: DataFrame) -> DataFrame:
    """One row per player with side, outcome, bot and abandoned flags."""
    rows = player_rows(matches, "match_id", "match_seq_num", "radiant_win")
    is_radiant = slot_is_radiant(F.col("player_slot"))
    return rows.select(
        "match_id",
        "match_seq_num",
        "position",
        "account_id",
        "hero_id",
        "player_slot",
        is_radiant.alias("is_radiant"),
        side_won(is_radiant, F.col("radiant_win")).alias("won"),
        F.col("leaver_status").isNull().alias("is_bot"),
        F.coalesce(F.col("leaver_status") == LEAVER_ABANDONED, F.lit(False)).alias("abandoned"),
    )


def _games(rows: DataFrame, *keys) -> DataFrame:
    won = side_won(slot_is_radiant(F.col("player_slot")), F.col("radiant_win"))
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(won).alias("wins"))
        .withColumn("win_rate", ratio(F.col("wins"), F.col("games")))
    )


def hero_win_rate(matches: DataFrame) -> DataFrame:
    """Games, wins and win rate per hero; co-op lobbies out, bots and leavers in."""
    rows = player_rows(matches.where(win_rate_used()), "radiant_win")
    return _games(rows, "hero_id").select("hero_id", "games", "wins", "win_rate")


def hero_win_rate_by_lobby(matches: DataFrame) -> DataFrame:
    """Hero win rates per lobby type, co-op included."""
    rows = player_rows(matches.where(any_lobby_used()), "lobby_type", "radiant_win")
    return _games(rows, "lobby_type", "hero_id")


def hero_win_rate_by_side(matches: DataFrame) -> DataFrame:
    """Hero win rates split by side, under the win-rate rules."""
    rows = player_rows(matches.where(win_rate_used()), "radiant_win").withColumn(
        "is_radiant", slot_is_radiant(F.col("player_slot"))
    )
    return _games(rows, "hero_id", "is_radiant")


def daily_hero_win_rate(matches: DataFrame) -> DataFrame:
    """Hero win rates per UTC day of match start."""
    used = matches.where(win_rate_used() & F.col("start_time").isNotNull()).withColumn(
        "start_day", utc_day(F.col("start_time"))
    )
    rows = player_rows(used, "start_day", "radiant_win")
    return _games(rows, "start_day", "hero_id")


def hero_pick_rate(matches: DataFrame) -> DataFrame:
    """Share of used matches in which each hero appears (once per match).

    Every used match also emits one marker row, so the number of used matches
    comes out of the same single pass; the marker total is then spread over the
    at most one-row-per-hero result with a window over that small result.
    """
    used = matches.where(win_rate_used())
    entries = F.concat(
        F.array(F.struct(F.lit(True).alias("marker"), F.lit(None).cast("int").alias("hero_id"))),
        F.transform(
            F.array_distinct(F.col("players.hero_id")),
            lambda h: F.struct(F.lit(False).alias("marker"), h.alias("hero_id")),
        ),
    )
    counted = (
        used.select(F.inline(entries))
        .groupBy("marker", "hero_id")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    total = F.max(F.when(F.col("marker"), F.col("matches"))).over(Window.partitionBy())
    return (
        counted.withColumn("total", total)
        .where(~F.col("marker"))
        .select("hero_id", "matches", (F.col("matches") / F.col("total")).alias("pick_rate"))
    )


def win_rate_counters(matches: DataFrame) -> DataFrame:
    """Data-quality counters of the hero win-rate rules, one row, never null."""
    used = win_rate_used()
    lobby = F.col("lobby_type")
    players = F.col("players")
    bots = F.size(F.filter(players, lambda p: p.isNotNull() & is_bot_player(p)))
    abandoned = F.size(F.filter(players, lambda p: p.isNotNull() & is_abandoned_player(p)))
    return matches.agg(
        F.count_if(lobby == LOBBY_COOP_BOTS).alias("coop_matches"),
        F.count_if(lobby == LOBBY_TOURNAMENT).alias("tournament_matches"),
        F.count_if(~used & (lobby.isNull() | (lobby != LOBBY_COOP_BOTS))).alias("skipped"),
        F.coalesce(F.sum(F.when(used, bots)), F.lit(0)).cast("long").alias("bot_players"),
        F.coalesce(F.sum(F.when(used, abandoned)), F.lit(0)).cast("long").alias(
            "abandoned_players"
        ),
    )


def abandon_rate_by_hero(matches: DataFrame) -> DataFrame:
    """Players, early leavers and abandons per hero, bots left out, every lobby."""
    rows = player_rows(matches.where(F.col("players").isNotNull())).where(
        F.col("hero_id").isNotNull() & F.col("leaver_status").isNotNull()
    )
    return (
        rows.groupBy("hero_id")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.count_if(F.col("leaver_status") >= 1).alias("left_early"),
            F.count_if(F.col("leaver_status") == LEAVER_ABANDONED).alias("abandoned"),
        )
        .withColumn("abandon_rate", ratio(F.col("abandoned"), F.col("players")))
    )


def hero_kda(matches: DataFrame) -> DataFrame:
    """Mean kills, deaths, assists and gold per minute per hero, and a pooled KDA."""
    rows = player_rows(matches).where(F.col("hero_id").isNotNull())

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("double")

    return rows.groupBy("hero_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("kills").alias("avg_kills"),
        F.avg("deaths").alias("avg_deaths"),
        F.avg("assists").alias("avg_assists"),
        F.avg("gold_per_min").alias("avg_gold_per_min"),
        ((total("kills") + total("assists")) / F.greatest(F.lit(1.0), total("deaths"))).alias(
            "kda"
        ),
    )
