"""Per-account statistics over typed matches.

A named player is a non-null player element whose account_id is set and is not
the anonymous id; -1 is an ordinary id.  Hot accounts (a few very active ones
appear everywhere) are handled by partial aggregation before each shuffle and,
for distinct counts, by first de-duplicating on (account, match), which spreads
the hot account over many shuffle keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import (
    count_players,
    is_named,
    players_before_first_bot,
    ratio,
    side_won,
    slot_is_radiant,
    utc_day,
)
from matchlake.functions.schema import ANONYMOUS_ACCOUNT, LEAVER_ABANDONED
from matchlake.operators.players import player_rows


def named_players(matches: DataFrame, *match_cols: str) -> DataFrame:
    """One row per named player, with the requested match columns."""
    kept = matches.select(
        *match_cols, F.filter("players", lambda p: is_named(p)).alias("players")
    )
    return player_rows(kept, *match_cols)


def named_places(matches: DataFrame, *fields: str, match_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per named player of each distinct match, with the given plain fields.

    Copies of a match are removed after its players are reduced to a few numbers,
    by match number and place in the list, so no player list is ever shuffled.
    """
    kept = matches.select("match_seq_num", *match_cols, "players")
    rows = player_rows(kept, "match_seq_num", *match_cols).where(is_named(F.struct("account_id")))
    return rows.select("match_seq_num", "position", "account_id", *match_cols, *fields).distinct()


def appearances(matches: DataFrame) -> DataFrame:
    """Players before a match's first bot, anonymous ones dropped.

    Rows with a null match_id, null players or a null player are not read.
    """
    used = matches.where(
        F.col("match_id").isNotNull()
        & F.col("players").isNotNull()
        & F.forall("players", lambda p: p.isNotNull())
    )
    return used.select(
        "match_id",
        F.filter(
            players_before_first_bot(F.col("players")),
            lambda p: p["account_id"] != F.lit(ANONYMOUS_ACCOUNT),
        ).alias("counted"),
        F.exists("players", lambda p: p["account_id"].isNull()).alias("has_bot"),
    )


def account_match_counts(matches: DataFrame) -> DataFrame:
    """Appearances per account, reading each match up to its first bot."""
    rows = appearances(matches).select(F.explode("counted.account_id").alias("account_id"))
    return rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("matches"))


def account_counters(matches: DataFrame) -> DataFrame:
    """Accounts, appearances and matches with an appearance and no bot; one row.

    One pass: each used match emits one row per appearance and one match row
    carrying the match-level flag, and a single aggregate counts all three.
    """
    app = appearances(matches)
    match_row = F.struct(
        F.lit(None).cast("long").alias("account_id"),
        ((F.size("counted") > 0) & ~F.col("has_bot")).alias("unique"),
    )
    rows = app.select(
        F.inline(
            F.concat(
                F.array(match_row),
                F.transform(
                    "counted",
                    lambda p: F.struct(
                        p["account_id"].alias("account_id"), F.lit(None).cast("boolean").alias("unique")
                    ),
                ),
            )
        )
    )
    return rows.agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count("account_id").alias("appearances"),
        F.count_if(F.coalesce(F.col("unique"), F.lit(False))).alias("unique_matches"),
    )


def account_distinct_matches(matches: DataFrame) -> DataFrame:
    """Raw appearances against distinct matches per account, no stop at bots."""
    rows = named_players(matches, "match_seq_num")
    per_match = rows.groupBy("account_id", "match_seq_num").agg(F.count(F.lit(1)).alias("n"))
    return per_match.groupBy("account_id").agg(
        F.sum("n").cast("long").alias("appearances"),
        F.count(F.lit(1)).alias("distinct_matches"),
    )


def account_win_rate(matches: DataFrame) -> DataFrame:
    """Games, wins and win rate per account (an account twice in a match plays twice)."""
    decided = matches.where(F.col("radiant_win").isNotNull())
    rows = named_places(decided, "player_slot", match_cols=("radiant_win",)).where(F.col("player_slot").isNotNull())
    won = side_won(slot_is_radiant(F.col("player_slot")), F.col("radiant_win"))
    return (
        rows.groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(won).alias("wins"))
        .withColumn("win_rate", ratio(F.col("wins"), F.col("games")))
    )


def account_top_heroes(matches: DataFrame, k: int = 3) -> DataFrame:
    """Each account's k most played heroes (ties to the lower hero id).

    The window runs after the (account, hero) aggregate, so one account's
    partition holds at most one row per hero however active the account is.
    """
    games = (
        named_places(matches, "hero_id")
        .where(F.col("hero_id").isNotNull())
        .groupBy("account_id", "hero_id")
        .agg(F.count(F.lit(1)).alias("games"))
    )
    w = Window.partitionBy("account_id").orderBy(F.col("games").desc(), F.col("hero_id").asc())
    return (
        games.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("account_id", F.col("rank").cast("int").alias("rank"), "hero_id", "games")
    )


def account_match_totals(matches: DataFrame) -> DataFrame:
    """Distinct matches per account."""
    return (
        named_players(matches, "match_seq_num")
        .select("account_id", "match_seq_num")
        .distinct()
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def top_accounts(matches: DataFrame, k: int = 100) -> DataFrame:
    """The k accounts with the most distinct matches (ties to the lower id).

    orderBy + limit plans as a per-task top-k followed by a merge of k rows per
    task, so no task ever sorts the whole account list.
    """
    top = account_match_totals(matches).orderBy(
        F.col("matches").desc(), F.col("account_id").asc()
    ).limit(k)
    w = Window.orderBy(F.col("matches").desc(), F.col("account_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "account_id", "matches"
    )


def account_abandon_rate(matches: DataFrame) -> DataFrame:
    """Games, early leaves and abandons per account, bots' unknown status left out."""
    rows = named_places(matches, "leaver_status").where(F.col("leaver_status").isNotNull())
    return (
        rows.groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("leaver_status") >= 1).alias("left_early"),
            F.count_if(F.col("leaver_status") == LEAVER_ABANDONED).alias("abandoned"),
        )
        .withColumn("abandon_rate", ratio(F.col("abandoned"), F.col("games")))
    )


def account_activity(matches: DataFrame) -> DataFrame:
    """First and last start, distinct matches and distinct UTC days per account."""
    rows = named_players(
        matches.where(F.col("start_time").isNotNull()), "match_seq_num", "start_time"
    )
    per_match = rows.groupBy("account_id", "match_seq_num").agg(
        F.min("start_time").alias("start_time")
    )
    per_day = per_match.withColumn("day", utc_day(F.col("start_time")))
    days = per_day.groupBy("account_id", "day").agg(
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
        F.count(F.lit(1)).alias("matches"),
    )
    return days.groupBy("account_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("matches").cast("long").alias("matches"),
        F.count(F.lit(1)).alias("active_days"),
    )


def side_accounts(matches: DataFrame, min_account: int | None = None) -> DataFrame:
    """Per match and side, the sorted distinct named account ids."""
    def keep(p):
        cond = is_named(p) & p["player_slot"].isNotNull()
        if min_account is not None:
            cond = cond & (p["account_id"] > min_account)
        return cond

    sides = matches.select(
        "*",
        F.explode(F.array(F.lit(True), F.lit(False))).alias("is_radiant"),
    )
    return sides.select(
        *[c for c in matches.columns if c != "players"],
        "is_radiant",
        F.array_sort(
            F.array_distinct(
                F.transform(
                    F.filter(
                        "players",
                        lambda p: keep(p) & (slot_is_radiant(p["player_slot"]) == F.col("is_radiant")),
                    ),
                    lambda p: p["account_id"],
                )
            )
        ).alias("accounts"),
    )


def account_coplay_pairs(matches: DataFrame, min_matches: int = 3) -> DataFrame:
    """Pairs of accounts on the same side of a match, with their joint record.

    Pairs are formed inside one team of one match (at most a handful of
    players), never across a group of matches, so the fan-out per row is bounded
    by the team size.
    """
    sides = side_accounts(
        matches.where(F.col("radiant_win").isNotNull()).select("match_seq_num", "radiant_win", "players")
    )
    pairs = sides.select(
        "match_seq_num",
        "is_radiant",
        side_won(F.col("is_radiant"), F.col("radiant_win")).alias("won"),
        F.inline(
            F.flatten(
                F.transform(
                    "accounts",
                    lambda a, i: F.transform(
                        F.filter("accounts", lambda b, j: j > i),
                        lambda b: F.struct(a.alias("account_a"), b.alias("account_b")),
                    ),
                )
            )
        ),
    )
    # Copies of a match are removed here, where its rows are a few numbers.
    return (
        pairs.distinct()
        .groupBy("account_a", "account_b")
        .agg(
            F.count(F.lit(1)).alias("matches_together"),
            F.count_if("won").alias("wins_together"),
        )
        .where(F.col("matches_together") >= min_matches)
    )


def approx_distinct_named_accounts(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct named accounts per lobby type."""
    return (
        named_players(matches, "lobby_type")
        .groupBy("lobby_type")
        .agg(F.approx_count_distinct("account_id", rsd).alias("accounts"))
    )


def approx_accounts_per_hero(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct named accounts per hero."""
    return (
        named_players(matches)
        .where(F.col("hero_id").isNotNull())
        .groupBy("hero_id")
        .agg(F.approx_count_distinct("account_id", rsd).alias("accounts"))
    )


def daily_active_accounts(matches: DataFrame) -> DataFrame:
    """Matches, distinct named accounts and anonymous places per UTC start day.

    One pass: each match emits one marker row (carrying its anonymous count)
    and one row per named account.  These narrow rows are made distinct, which
    removes copies of a match, and a single aggregate per day counts all three.
    """
    dated = matches.where(F.col("start_time").isNotNull()).withColumn(
        "start_day", utc_day(F.col("start_time"))
    )
    marker = F.struct(
        F.lit(None).cast("long").alias("account_id"),
        count_players(
            F.col("players"), lambda p: p["account_id"] == F.lit(ANONYMOUS_ACCOUNT)
        ).alias("anonymous"),
    )
    named = F.transform(
        F.filter(F.coalesce(F.col("players"), F.array()), lambda p: is_named(p)),
        lambda p: F.struct(
            p["account_id"].alias("account_id"), F.lit(None).cast("long").alias("anonymous")
        ),
    )
    rows = dated.select("match_seq_num", "start_day", F.inline(F.concat(F.array(marker), named))).distinct()
    return rows.groupBy("start_day").agg(
        F.count("anonymous").alias("matches"),
        F.count_distinct("account_id").alias("active_accounts"),
        F.coalesce(F.sum("anonymous"), F.lit(0)).cast("long").alias("anonymous_players"),
    )
