"""Parties: groups of accounts that keep playing on the same team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import side_won
from matchlake.operators.accounts import account_coplay_pairs, side_accounts
from matchlake.session import reliable_checkpoint

SMALLEST, LARGEST = 3, 5


def _grown(groups: Column, pairs: Column) -> Column:
    """Every group with one more account after its last, if each member forms one of the pairs with it."""

    def larger(group: Column) -> Column:
        after = F.filter(pairs, lambda p: p["a"] == F.element_at(group, -1))
        fits = F.filter(after, lambda p: F.forall(group, lambda a: F.exists(pairs, lambda q: (q["a"] == a) & (q["b"] == p["b"]))))
        return F.transform(fits, lambda p: F.concat(group, F.array(p["b"])))

    return F.flatten(F.transform(groups, larger))


def account_parties(matches: DataFrame, min_matches: int = 3) -> DataFrame:
    """party (account ids joined by dots), size, matches_together and wins_together.

    A party can't have played more often than any two of its members, so a team's groups
    are only built from pairs that played together often enough.  Most teams have none,
    and their groups are never made or shuffled.
    """
    decided = matches.where(F.col("radiant_win").isNotNull()).select("match_seq_num", "radiant_win", "players")
    frequent = account_coplay_pairs(decided, min_matches).select(F.col("account_a").alias("a"), F.col("account_b").alias("b"))
    teams = side_accounts(decided).where(F.size("accounts") >= SMALLEST)
    pairs = teams.select(
        "match_seq_num",
        "is_radiant",
        side_won(F.col("is_radiant"), F.col("radiant_win")).alias("won"),
        F.explode("accounts").alias("a"),
        "accounts",
    ).select("match_seq_num", "is_radiant", "won", "a", F.explode("accounts").alias("b"))
    kept = reliable_checkpoint(pairs.where("a < b").distinct()).join(reliable_checkpoint(frequent), ["a", "b"])
    close = kept.groupBy("match_seq_num", "is_radiant", "won").agg(F.collect_list(F.struct("a", "b")).alias("pairs")).where(F.size("pairs") >= SMALLEST)
    groups = close.select("won", "pairs", F.transform("pairs", lambda p: F.array(p["a"], p["b"])).alias("groups2"))
    sizes = range(SMALLEST, LARGEST + 1)
    for size in sizes:
        groups = groups.withColumn(f"groups{size}", _grown(F.col(f"groups{size - 1}"), F.col("pairs")))
    found = groups.select("won", F.explode(F.concat(*[f"groups{size}" for size in sizes])).alias("party"))
    counted = found.groupBy("party").agg(F.count("*").alias("matches_together"), F.count_if("won").alias("wins_together"))
    return counted.where(F.col("matches_together") >= min_matches).select(
        F.array_join(F.col("party").cast("array<string>"), ".").alias("party"), F.size("party").alias("size"), "matches_together", "wins_together"
    )
