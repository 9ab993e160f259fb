"""Winning streaks and play sessions of named accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.accounts import named_players
from matchlake.operators.form import STRETCH, decided_games
from matchlake.session import reliable_checkpoint

#: Seconds without play that end a session.
PAUSE = 3600


def account_win_streaks(matches: DataFrame) -> DataFrame:
    """account_id, longest_streak, and the first and last match number of that streak.

    Wins belong to one streak if the account had lost equally often before them.  Losses are
    counted within stretches of the feed, each of which starts with the losses of those
    before it, so a very active account is spread over as many tasks as it has stretches.
    Of equally long streaks the earliest counts; an account that never won has 0 and nulls.
    """
    games = reliable_checkpoint(decided_games(matches).withColumn("losses", (~F.col("won")).cast("long")))
    earlier = Window.partitionBy("account_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        games.groupBy("account_id", "stretch").agg(F.sum("losses").alias("n"))
        .select("account_id", "stretch", (F.col("stretch") * STRETCH - 1).alias("match_seq_num"), F.sum("n").over(earlier).alias("losses"))
    )
    order = Window.partitionBy("account_id", "stretch").orderBy("match_seq_num", "position")
    so_far = F.sum("losses").over(order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = games.unionByName(carried, allowMissingColumns=True).withColumn("lost", F.coalesce(so_far, F.lit(0))).where("won is not null")
    number = F.when(F.col("won"), F.col("match_seq_num"))
    streaks = numbered.groupBy("account_id", "lost").agg(F.count_if("won").alias("games"), F.min(number).alias("first"), F.max(number).alias("last"))
    best = F.max(F.struct("games", -F.col("lost"), "first", "last")).alias("best")
    return streaks.groupBy("account_id").agg(best).select(
        "account_id",
        F.col("best.games").alias("longest_streak"),
        F.col("best.first").alias("first_match_seq_num"),
        F.col("best.last").alias("last_match_seq_num"),
    )


def played_times(matches: DataFrame) -> DataFrame:
    """account_id, match_seq_num, start_time and seconds played, a row per named player; matches without a start are left out."""
    timed = matches.where(F.col("start_time").isNotNull())
    seconds = F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0)).alias("seconds")
    return named_players(timed, "match_seq_num", "start_time", "duration").select("account_id", "match_seq_num", "start_time", seconds)


def sessions(times: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Sessions of distinct rows of played_times, which may be a stream with a watermark.

    A match that starts at most pause seconds after the latest end so far goes on with the session.
    """
    # Each match keeps its session open until the pause after its end is over.
    window = F.session_window("start_time", F.concat((F.col("seconds") + pause).cast("string"), F.lit(" seconds")))
    found = times.groupBy("account_id", window.alias("session")).agg(F.count("*").alias("matches"))
    return found.select(
        "account_id",
        F.col("session.start").alias("session_start"),
        (F.col("session.end") - F.make_dt_interval(secs=F.lit(pause))).alias("session_end"),
        "matches",
    )


def account_play_sessions(matches: DataFrame) -> DataFrame:
    """account_id, session_start, session_end and the number of matches of every play session."""
    return sessions(played_times(matches).distinct())
