"""Days on which a hero's win rate shifted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: What a further stretch costs; it must explain the results by more than that to be worth it.
SHIFT_COST = 5.0
#: Totals that differ by less count as equal.
EQUAL = 1e-9


def _surprise(games: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """Minus the log-likelihood of the wins at their own win rate."""
    losses = games - wins
    part = lambda n: np.where(n > 0, n * np.log(np.maximum(n, 1) / games), 0.0)
    return -(part(wins) + part(losses))


def best_split(games: np.ndarray, wins: np.ndarray, shift_cost: float = SHIFT_COST) -> list[int]:
    """The last index of each stretch of the cheapest split of a series.

    Works from the end: the best split of what follows a stretch doesn't depend on what
    came before.  Of equally cheap splits the one with fewest stretches is taken, then the
    one whose first differing stretch ends earliest.
    """
    n = len(games)
    all_games, all_wins = np.r_[0, np.cumsum(games)], np.r_[0, np.cumsum(wins)]
    cost, stretches, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for start in range(n - 1, -1, -1):
        total = _surprise(all_games[start + 1 :] - all_games[start], all_wins[start + 1 :] - all_wins[start]) + cost[start + 1 :]
        total[:-1] += shift_cost
        best = np.flatnonzero(total <= total.min() + EQUAL)
        end = best[np.argmin(stretches[start + 1 :][best])]
        cost[start], stretches[start], ends[start] = total[end], stretches[start + 1 + end] + 1, start + end
    found = []
    while not found or found[-1] < n - 1:
        found.append(int(ends[found[-1] + 1 if found else 0]))
    return found


def hero_win_rate_shifts(daily: DataFrame) -> DataFrame:
    """hero_id, from_day, to_day, games, wins and win_rate of every stretch of days with one win rate.

    daily has hero_id, start_day, games and wins.  A task gets a row per day of a hero,
    however many games were played.
    """

    def split(days: pa.Table) -> pa.Table:
        days = days.sort_by("start_day")
        games, wins = (days[c].to_numpy() for c in ("games", "wins"))
        last = np.array(best_split(games, wins))
        first = np.r_[0, last[:-1] + 1]
        games, wins = (np.add.reduceat(x, first) for x in (games, wins))
        columns = [days["hero_id"].take(first), days["start_day"].take(first), days["start_day"].take(last), games, wins, wins / games]
        return pa.table(columns, ["hero_id", "from_day", "to_day", "games", "wins", "win_rate"])

    schema = "hero_id int, from_day date, to_day date, games long, wins long, win_rate double"
    return daily.select("hero_id", "start_day", "games", "wins").groupBy("hero_id").applyInArrow(split, schema)
