"""The record every named player brings into a game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import side_won, slot_is_radiant
from matchlake.operators.accounts import named_places
from matchlake.session import reliable_checkpoint

#: Feed positions that one running count spans.  A position holds one match, so this
#: also bounds the games of an account that a single task has to put in order.
STRETCH = 1_000_000


def _before(keys: list[str], order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)


def _total(column: str, window: Window) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0)).cast("long")


def decided_games(matches: DataFrame) -> DataFrame:
    """One row per game of a named player: match_seq_num, position, account_id, hero_id, won and its stretch of the feed."""
    decided = matches.where(F.col("radiant_win").isNotNull())
    places = named_places(decided, "player_slot", "hero_id", match_cols=("radiant_win",)).where("player_slot is not null")
    won = side_won(slot_is_radiant(F.col("player_slot")), F.col("radiant_win"))
    stretch = F.expr(f"(match_seq_num - pmod(match_seq_num, {STRETCH})) div {STRETCH}")
    return places.select("match_seq_num", "position", "account_id", "hero_id", won.alias("won"), stretch.alias("stretch"))


def player_form_history(matches: DataFrame) -> DataFrame:
    """One row per game of a named player, with earlier games and wins, overall and on that hero.

    Games are counted in feed order within stretches of the feed.  What an account
    had played before a stretch enters as an extra row in front of it, so the games of
    a very active account are spread over as many tasks as it has stretches.
    """
    games = reliable_checkpoint(decided_games(matches))

    per_hero = games.groupBy("account_id", "hero_id", "stretch").agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins")
    )
    per_account = per_hero.groupBy("account_id", "stretch").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))

    def carried(totals: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        earlier = _before(keys, "stretch")
        return totals.select(
            *keys,
            "stretch",
            (F.col("stretch") * STRETCH - 1).alias("match_seq_num"),
            _total("games", earlier).alias(f"{prefix}games"),
            _total("wins", earlier).alias(f"{prefix}wins"),
        )

    one, win = F.lit(1).cast("long"), F.col("won").cast("long")
    rows = (
        games.withColumns({"games": one, "wins": win, "hero_games": one, "hero_wins": win})
        .unionByName(carried(per_account, ["account_id"], ""), allowMissingColumns=True)
        .unionByName(carried(per_hero, ["account_id", "hero_id"], "hero_"), allowMissingColumns=True)
    )
    overall = _before(["account_id", "stretch"], "match_seq_num")
    on_hero = _before(["account_id", "stretch", "hero_id"], "match_seq_num")
    known_hero = F.col("hero_id").isNotNull()
    counted = rows.select(
        "match_seq_num",
        "position",
        "account_id",
        "hero_id",
        "won",
        _total("games", overall).alias("games_before"),
        _total("wins", overall).alias("wins_before"),
        F.when(known_hero, _total("hero_games", on_hero)).alias("hero_games_before"),
        F.when(known_hero, _total("hero_wins", on_hero)).alias("hero_wins_before"),
    )
    return counted.where("position is not null")
