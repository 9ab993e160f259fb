"""Which items go with winning, from the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions import status as rules
from matchlake.functions.columns import ratio, side_won, slot_is_radiant
from matchlake.functions.schema import LOBBY_COOP_BOTS
from matchlake.sources.lines import ok_lines

ITEM_FIELDS = [f"item_{place}" for place in range(6)]
ITEMS_SCHEMA = f"players array<struct<{','.join(f'{name}: int' for name in ITEM_FIELDS)}>>"


def hero_item_win_rate(lines: DataFrame) -> DataFrame:
    """Games, wins and win rate of each hero with each item held at the end of the match.

    Matches are those of the win-rate job.  Items are parsed apart from the checked
    fields, since an item of the wrong type is left out but does not spoil its line.
    """
    used = ok_lines(lines, rules.need_for_win_rate).where(F.col("m.lobby_type") != LOBBY_COOP_BOTS)
    held = F.from_json("line", ITEMS_SCHEMA, {"mode": "PERMISSIVE"})["players"]
    players = used.select("m.radiant_win", F.inline(F.arrays_zip(F.col("m.players").alias("p"), held.alias("held"))))
    items = F.array_distinct(F.filter(F.array(*[F.col(f"held.{name}") for name in ITEM_FIELDS]), lambda item: item != 0))
    won = side_won(slot_is_radiant(F.col("p.player_slot")), F.col("radiant_win"))
    games = players.select(F.col("p.hero_id").alias("hero_id"), won.alias("won"), F.explode(items).alias("item_id"))
    counted = games.groupBy("hero_id", "item_id").agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    return counted.withColumn("win_rate", ratio(F.col("wins"), F.col("games")))
