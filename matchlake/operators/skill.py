"""A skill level for every match, estimated from its players' results.

Each named account has a rating.  The chance that Radiant wins is the logistic
function of a common side advantage plus the ratings of Radiant's named players
minus those of Dire's.  Ratings maximise the likelihood of all results less half
the sum of their squares, which keeps accounts with few games near zero.

There are as many ratings as accounts, so they stay in tables.  Every step follows
the gradient, scaled by how much of it each account's games can account for, and is as
long as the last change of the gradient suggests (the method of Barzilai and Borwein).
Only a few totals reach the driver.  The penalty makes the objective so curved that the
ratings are no further from the best ones than the length of the gradient, which is
therefore a safe rule for stopping.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.schema import ANONYMOUS_ACCOUNT, LOBBY_COOP_BOTS
from matchlake.operators.contests import BLOCK_PLACES, Contests, named_results

#: Ratings are shown on a scale on which 400 points are odds of ten to one.
MEAN_SKILL, POINTS = 1500.0, 400 / math.log(10)
#: Largest distance of the ratings from the best ones: under 0.1 points of skill.
TOLERANCE = 5e-4
#: The side advantage counts like a Radiant player of every match, under the one id that no named account has.
SIDE = ANONYMOUS_ACCOUNT


def _pulls(games, values: np.ndarray) -> np.ndarray:
    """How much each place's rating should grow, judged by its match's result."""
    side = np.where(games.won, 1.0, -1.0)
    lead = games.totals(side * values)  # of the side that won
    return side / (1 + np.exp(np.minimum(lead, 700.0)))


def fit_ratings(contests: Contests, tolerance: float = TOLERANCE) -> DataFrame:
    """The state of contests whose first vector holds the best rating of every account."""

    def first(_, sums):
        gradient, scale = sums[0], 1 + sums[1]
        return (np.zeros(len(scale)), gradient, scale), (gradient @ gradient, gradient @ (gradient / scale), 0, 0, 0)

    # No result can bend the likelihood by more than a quarter for each of its places.
    state = contests.step(None, lambda v: np.zeros(v.shape[1]), lambda games, values: [_pulls(games, values), np.full(len(values), 0.25)], first)
    least, best, steps = math.inf, state, 0
    while True:
        length, scaled, moved, turned, both = state.agg(*[F.sum(F.col("figures")[i]) for i in range(5)]).first()
        if length is None or length <= tolerance**2:
            return state
        if scaled < least:
            least, best = scaled, state
        steps += 1
        if scaled > 100 * least or both <= 0:
            # Too far: a step this short from the best ratings so far never lengthens the gradient.
            state, share = best, 1 / contests.largest
        else:
            share = both / turned if steps % 2 else moved / both

        def after(vectors, sums, share=share):
            value, before, scale = vectors
            step = share * before / scale
            gradient = sums[0] - value - step
            turn = before - gradient
            figures = gradient @ gradient, gradient @ (gradient / scale), step @ (step * scale), turn @ (turn / scale), step @ turn
            return (value + step, gradient, scale), figures

        state = contests.step(state, lambda v, share=share: v[0] + share * v[1] / v[2], lambda games, values: [_pulls(games, values)], after)


def match_skill_ratings(matches: DataFrame, block_places: int = BLOCK_PLACES) -> DataFrame:
    """match_seq_num, named_players and skill: the mean rating of a match's named players, null if it has none.

    One row per decided match outside the co-op lobby; an account listed twice counts twice.
    """
    used = matches.where(F.col("lobby_type") != LOBBY_COOP_BOTS)
    side = F.struct(F.lit(SIDE).cast("long").alias("account_id"), F.col("radiant_win").alias("won"))

    def levels(games, values, accounts):
        named = accounts != SIDE
        count = np.add.reduceat(named.astype(np.int64), games.starts)
        total = np.add.reduceat(named * values, games.starts)
        return pa.array(count), pa.array(MEAN_SKILL + POINTS * total / np.maximum(count, 1), mask=count == 0)

    with Contests(named_results(used, side), "skill", block_places) as contests:
        ratings = fit_ratings(contests)
        return contests.per_match(ratings, lambda v: v[0], levels, "match_seq_num long, named_players long, skill double")
