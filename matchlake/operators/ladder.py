"""Ranking accounts by whom they beat."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.contests import BLOCK_PLACES, Contests, named_results

#: Share of its score that an account hands to those that beat it; the rest is dealt to all alike.
HANDED_ON = 0.85
#: Largest relative error of a score.
TOLERANCE = 1e-4


def account_ladder(matches: DataFrame, tolerance: float = TOLERANCE, block_places: int = BLOCK_PLACES) -> DataFrame:
    """account_id and score; scores average 1, and a win counts for more over an account with a high score.

    Every lost game of an account hands an equal part of its score to each won game of
    another account in that match; accounts that never lost to anyone share with all.
    What a match hands out is added up once and then dealt to its winners, so no pairs of
    players are made.

    The scores solve an equation in which every account has a fixed part of 1 - HANDED_ON, and
    are in proportion to it.  So if a step changes no score by more than some share of that
    part, every score is within that share of its own solution.
    """

    def figures(score, defeats):
        return len(score), score[defeats == 0].sum()

    def first(_, sums):
        score = np.ones(sums.shape[1])
        return (score, sums[0]), (*figures(score, sums[0]), np.inf)

    with Contests(named_results(matches), "ladder", block_places) as contests:
        # Defeats are lost games times the games that others won in the same match.
        beaten = lambda games, _: [~games.won * games.of_others(games.won.astype(float))]
        state = contests.step(None, lambda v: np.zeros(v.shape[1]), beaten, first)
        while True:
            accounts, kept, change = state.agg(*[f(F.col("figures")[i]) for i, f in enumerate((F.sum, F.sum, F.max))]).first()
            if not accounts or change <= tolerance * (1 - HANDED_ON):
                return contests.per_account(state, "account_id long, score double")
            dealt = 1 - HANDED_ON + HANDED_ON * kept / accounts

            def after(vectors, sums, dealt=dealt):
                before, defeats = vectors
                score = dealt + HANDED_ON * sums[0]
                return (score, defeats), (*figures(score, defeats), np.abs(score - before).max())

            handed = lambda v: np.divide(v[0], v[1], out=np.zeros(v.shape[1]), where=v[1] > 0)
            won_over = lambda games, handed: [games.won * games.of_others(~games.won * handed)]
            state = contests.step(state, handed, won_over, after)
