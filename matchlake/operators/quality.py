"""Data-quality checks and volume statistics over typed matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions.columns import (
    VALID_SLOTS,
    count_players,
    ratio,
    safe_size,
    tidy_spaces,
    utc_day,
    utc_hour,
)
from matchlake.functions.schema import DIRE_SLOTS, LOBBY_COOP_BOTS, RADIANT_SLOTS
from matchlake.operators.ordered import prefix_max_before


class DuplicateMatchIdsError(AssertionError):
    """Raised when a match id is carried by more than one match row or line."""


def duplicate_match_ids(matches: DataFrame) -> DataFrame:
    """Match ids on two or more rows: copies and distinct sequence numbers.

    Nothing is removed first; distinct_seq 1 means one match loaded twice, more
    means another match reused the id.
    """
    per_seq = (
        matches.where(F.col("match_id").isNotNull())
        .groupBy("match_id", "match_seq_num")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_seq.groupBy("match_id")
        .agg(
            F.sum("n").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("distinct_seq"),
        )
        .where(F.col("copies") >= 2)
    )


def assert_no_duplicates(dupes: DataFrame, sample: int = 10) -> None:
    """Fail the run when any duplicate row exists, quoting a few ids."""
    found = dupes.select("match_id").take(sample)
    if found:
        ids = ", ".join(str(r.match_id) for r in found)
        raise DuplicateMatchIdsError(f"match ids occur more than once, e.g. {ids}")


def exact_duplicate_rows(matches: DataFrame) -> DataFrame:
    """Groups of rows equal in every column, nested players included.

    Rows are compared through a SHA-256 digest of all their values, so only the
    two ids and the digest are shuffled.
    """
    # Timestamps print without their microseconds, so these are added as numbers.
    exact = [F.unix_micros(f.name) for f in matches.schema.fields if isinstance(f.dataType, T.TimestampType)]
    values = F.to_json(F.struct(*matches.columns, F.array(*exact).alias("_exact")), {"ignoreNullFields": "false"})
    return (
        matches.select("match_seq_num", "match_id", F.sha2(values, 256).alias("digest"))
        .groupBy("match_seq_num", "match_id", "digest")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("match_seq_num", "match_id", "copies")
    )


def reused_match_ids(pairs: DataFrame) -> DataFrame:
    """Match ids carried by two or more distinct sequence numbers.

    ``pairs`` holds (match_id, match_seq_num) from any number of sources.
    """
    distinct = (
        pairs.where(F.col("match_id").isNotNull() & F.col("match_seq_num").isNotNull())
        .select("match_id", "match_seq_num")
        .distinct()
    )
    return (
        distinct.groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("seq_count"),
            F.min("match_seq_num").alias("first_seq"),
            F.max("match_seq_num").alias("last_seq"),
        )
        .where(F.col("seq_count") >= 2)
    )


def late_matches(matches: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Matches that start more than max_lag_seconds before the latest start seen
    earlier in the feed (feed order is match_seq_num).

    Copies of a match are collapsed on the three columns read, with a map-side
    step before the shuffle, so even a match loaded very many times reaches the
    ordered scan once; cut points and range maxima come from the raw rows.
    """
    raw = matches.where(F.col("start_time").isNotNull()).select(
        "match_seq_num", "match_id", "start_time"
    )
    dated = raw.dropDuplicates(["match_seq_num"])
    ahead = prefix_max_before(dated, "match_seq_num", "start_time", "ahead", raw=raw)
    lag_us = F.unix_micros(F.col("ahead")) - F.unix_micros(F.col("start_time"))
    whole_seconds = (lag_us / F.lit(1_000_000)).cast("long")
    return ahead.where(lag_us > F.lit(max_lag_seconds * 1_000_000)).select(
        "match_seq_num", "match_id", "start_time", whole_seconds.alias("lag_seconds")
    )


def lineup_anomalies(matches: DataFrame) -> DataFrame:
    """One row per (match, anomaly) for player lists that break the game's shape."""
    players = F.col("players")
    present = F.filter(players, lambda p: p.isNotNull())
    slots = F.filter(F.transform(present, lambda p: p["player_slot"]), lambda s: s.isNotNull())
    heroes = F.transform(present, lambda p: p["hero_id"])
    nonzero = F.filter(heroes, lambda h: h.isNotNull() & (h != 0))

    def all_filled(side):
        return F.forall(F.array(*[F.lit(s) for s in side]), lambda s: F.array_contains(slots, s))

    empty = players.isNull() | (safe_size(players) == 0)
    checks = [
        ("null_player", F.exists(players, lambda p: p.isNull())),
        (
            "bad_slot",
            F.exists(
                present,
                lambda p: p["player_slot"].isNull() | ~p["player_slot"].isin(*VALID_SLOTS),
            ),
        ),
        ("repeated_slot", F.size(slots) != F.size(F.array_distinct(slots))),
        ("short_side", ~(all_filled(RADIANT_SLOTS) & all_filled(DIRE_SLOTS))),
        ("repeated_hero", F.size(nonzero) != F.size(F.array_distinct(nonzero))),
        ("hero_zero", F.exists(heroes, lambda h: h.isNull() | (h == 0))),
        (
            "half_bot",
            F.exists(
                present,
                lambda p: p["account_id"].isNull() != p["leaver_status"].isNull(),
            ),
        ),
    ]
    found = F.when(empty, F.array(F.lit("no_players"))).otherwise(
        F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
            lambda a: a.isNotNull(),
        )
    )
    # Copies of a match are removed last, when only its few anomalies are left.
    return matches.select(
        "match_seq_num", "match_id", F.explode(found).alias("anomaly")
    ).dropDuplicates(["match_seq_num", "anomaly"]).select("match_seq_num", "anomaly", "match_id")


def bot_share_by_lobby(matches: DataFrame) -> DataFrame:
    """Player places and bot places per lobby type (null lobby its own group)."""
    def is_bot(p):
        return p["account_id"].isNull() & p["leaver_status"].isNull()

    # Players are counted first, so that removing copies moves a few numbers.
    counted = matches.select(
        "match_seq_num",
        "lobby_type",
        count_players(F.col("players")).alias("n"),
        count_players(F.col("players"), is_bot).alias("bots"),
    ).distinct()
    return (
        counted.groupBy("lobby_type")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("n").cast("long").alias("players"),
            F.sum("bots").cast("long").alias("bot_players"),
        )
        .withColumn("bot_share", ratio(F.col("bot_players"), F.col("players")))
    )


def radiant_win_share_by_lobby(matches: DataFrame) -> DataFrame:
    """Share of decided matches that Radiant won, per lobby type."""
    return (
        matches.where(F.col("lobby_type").isNotNull() & F.col("radiant_win").isNotNull())
        .groupBy("lobby_type")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if("radiant_win").alias("radiant_wins"),
        )
        .withColumn("radiant_share", ratio(F.col("radiant_wins"), F.col("matches")))
    )


def matches_per_hour(matches: DataFrame) -> DataFrame:
    """Matches, co-op matches and mean length per UTC hour of start."""
    return (
        matches.where(F.col("start_time").isNotNull())
        .groupBy(utc_hour(F.col("start_time")).alias("start_hour"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("lobby_type") == LOBBY_COOP_BOTS).alias("coop_matches"),
            F.avg("duration").alias("avg_duration"),
        )
    )


def duration_stats_by_mode(matches: DataFrame) -> DataFrame:
    """Match length statistics per game mode (null mode its own group)."""
    return matches.groupBy("game_mode").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("duration").alias("timed"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        F.avg("duration").alias("avg_duration"),
    )


def cluster_daily_load(matches: DataFrame) -> DataFrame:
    """Matches, player places, co-op matches and mean length per cluster and UTC day.

    One cluster carries a large share of all matches; the aggregate is
    algebraic, so each task pre-aggregates before the shuffle.
    """
    counted = (
        matches.where(F.col("start_time").isNotNull() & F.col("cluster").isNotNull())
        .select(
            "match_seq_num",
            "cluster",
            utc_day(F.col("start_time")).alias("start_day"),
            count_players(F.col("players")).alias("n"),
            "lobby_type",
            "duration",
        )
        .distinct()
    )
    return (
        counted.groupBy("cluster", "start_day")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("n").cast("long").alias("players"),
            F.count_if(F.col("lobby_type") == LOBBY_COOP_BOTS).alias("coop_matches"),
            F.avg("duration").alias("avg_duration"),
        )
    )


def approx_duration_quantiles(matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of match length per lobby.

    percentile_approx keeps a mergeable summary per task and returns values that
    occur in the data, with rank error about 1/accuracy of the group size.
    """
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        matches.where(F.col("duration").isNotNull())
        .groupBy("lobby_type")
        .agg(q.alias("q"))
        .select(
            "lobby_type",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def league_team_records(matches: DataFrame) -> DataFrame:
    """Games and wins per league team, names compared after tidying white space."""
    used = matches.where(
        F.col("leagueid").isNotNull() & (F.col("leagueid") != 0) & F.col("radiant_win").isNotNull()
    )
    games = used.select("match_seq_num", "radiant_name", "dire_name", "radiant_win").distinct()
    entries = games.select(
        F.inline(
            F.array(
                F.struct(
                    tidy_spaces(F.col("radiant_name")).alias("team"),
                    F.col("radiant_win").alias("won"),
                ),
                F.struct(
                    tidy_spaces(F.col("dire_name")).alias("team"),
                    (~F.col("radiant_win")).alias("won"),
                ),
            )
        )
    ).where(F.col("team").isNotNull() & (F.col("team") != ""))
    return entries.groupBy("team").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins")
    )


def match_volume_report(matches: DataFrame) -> DataFrame:
    """Matches and seconds played by lobby, mode, cluster and day, with every subtotal.

    level names the columns a row is for, since a null can also be a value.  Matches are
    counted once in full detail; the subtotals are added up from those counts.
    """
    sides = ["lobby_type", "game_mode", "cluster", "start_day"]
    once = matches.select("match_seq_num", *sides[:3], utc_day(F.col("start_time")).alias("start_day"), "duration").distinct()
    detail = once.groupBy(*sides).agg(F.count(F.lit(1)).alias("matches"), F.sum("duration").alias("play_seconds"))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in sides])
    totals = detail.cube(*sides).agg(
        level.alias("level"), F.sum("matches").alias("matches"), F.sum("play_seconds").alias("play_seconds")
    )
    # The grand total stands even for no matches at all; every other row needs one.
    return totals.where("matches > 0").select("level", *sides, "matches", "play_seconds")
