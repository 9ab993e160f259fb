"""One record per player, holding all their games in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import is_named, side_won, slot_is_radiant
from matchlake.operators.players import player_rows

MATCH_FIELDS = ("match_seq_num", "start_time", "lobby_type", "radiant_win")
GAME_FIELDS = ("match_seq_num", "position", "start_time", "lobby_type", "hero_id", "won", "kills", "deaths", "assists")


def player_table(matches: DataFrame) -> DataFrame:
    """account_id, games and history: every named player's games, by match number and place in the match.

    matches has one row per match number.  won is null if the side or the result is unknown.
    """
    places = player_rows(matches, *MATCH_FIELDS).where(is_named(F.struct("account_id"))).withColumn(
        "won", side_won(slot_is_radiant(F.col("player_slot")), F.col("radiant_win"))
    )
    history = F.sort_array(F.collect_list(F.struct(*GAME_FIELDS)))
    return places.groupBy("account_id").agg(F.count("*").alias("games"), history.alias("history"))


def write_player_table(players: DataFrame, path: str) -> DataFrame:
    """Write the table in order of account ids and read it back.

    Files and their row groups hold ranges of ids, so a filter on account_id reads one of them.
    """
    players.repartitionByRange("account_id").sortWithinPartitions("account_id").write.option(
        "parquet.block.size", 16 << 20
    ).parquet(path)
    return players.sparkSession.read.parquet(path)
