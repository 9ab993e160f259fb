"""Heroes an account may like, judged by what accounts with similar tastes play."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.form import decided_games
from matchlake.session import reliable_checkpoint

#: Tastes that explain what everybody plays, and heroes suggested to each account.
TASTES, SUGGESTIONS = 10, 5


def hero_games(matches: DataFrame) -> DataFrame:
    """account_id, heroes and games: how often an account played each of its heroes, in hero order."""
    games = decided_games(matches).where("hero_id <> 0").groupBy("account_id", "hero_id").agg(F.count("*").alias("n"))
    played = games.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct("hero_id", "n"))).alias("p"))
    return played.select("account_id", F.col("p.hero_id").alias("heroes"), F.col("p.n").alias("games"))


def game_counts(batch: pa.RecordBatch, heroes: np.ndarray) -> np.ndarray:
    """Games of a batch of hero_games as a matrix of accounts by heroes."""
    lists = batch.column("heroes")
    rows = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
    counts = np.zeros((len(batch), len(heroes)))
    counts[rows, np.searchsorted(heroes, lists.flatten().to_numpy())] = batch.column("games").flatten().to_numpy()
    return counts


def hero_suggestions(matches: DataFrame, tastes: int = TASTES, suggestions: int = SUGGESTIONS) -> DataFrame:
    """account_id, place, hero_id and score of the heroes suggested to each account.

    The table of every account's share of games on every hero is replaced by the closest
    one of rank tastes.  It follows from how heroes go together, a table of heroes by
    heroes that tasks add up, so only that small table reaches the driver.  Heroes an
    account has played are left out; scores equal to nine digits go by smaller hero id.
    """
    profiles = reliable_checkpoint(hero_games(matches))
    heroes = np.array(sorted(r.h for r in profiles.select(F.explode("heroes").alias("h")).distinct().collect()), np.int32)

    def together(batches):
        total = np.zeros((len(heroes), len(heroes)))
        for batch in batches:
            counts = game_counts(batch, heroes)
            shares = counts / counts.sum(axis=1, keepdims=True)
            total += shares.T @ shares
        yield pa.RecordBatch.from_arrays([pa.array(range(len(heroes)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["hero", "row"])

    sums = profiles.mapInArrow(together, "hero int, row array<double>").select("hero", F.posexplode("row").alias("other", "x"))
    table = np.zeros((len(heroes), len(heroes)))
    for r in sums.groupBy("hero", "other").agg(F.sum("x").alias("x")).collect():
        table[r.hero, r.other] = r.x
    directions = np.linalg.eigh(table)[1][:, -tastes:]

    def suggest(batches):
        for batch in batches:
            counts = game_counts(batch, heroes)
            scores = counts / counts.sum(axis=1, keepdims=True) @ directions @ directions.T
            ranked = np.where(counts > 0, -np.inf, np.round(scores, 9))
            order = np.argsort(-ranked, axis=1, kind="stable")[:, :suggestions]
            account, place = np.nonzero(np.take_along_axis(counts, order, axis=1) == 0)
            hero = order[account, place]
            yield pa.RecordBatch.from_arrays(
                [batch.column("account_id").take(pa.array(account)), pa.array(place + 1, pa.int32()), pa.array(heroes[hero]), pa.array(scores[account, hero])],
                ["account_id", "place", "hero_id", "score"],
            )

    return profiles.mapInArrow(suggest, "account_id long, place int, hero_id int, score double")
