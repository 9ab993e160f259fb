"""Sums over matches and accounts in blocks."""

import os
import re

import numpy as np
import pytest

from matchlake.operators import ladder
from matchlake.operators.contests import Contests, named_results
from matchlake.sources import tables


@pytest.fixture(scope="module")
def matches(spark, data_root):
    return tables.match_records(spark, os.path.join(data_root, "sf0.001"), ("account_id", "player_slot"))


def test_steps_leave_the_places_where_they_are(matches):
    with Contests(named_results(matches), "test", 300) as contests:
        assert contests.blocks > 3
        joined = contests._at_matches(None, lambda v: np.zeros(v.shape[1]))
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryTableScan" in plan
    assert not re.search(r"Exchange.*\n(.*(Filter|Project|Sort|ColumnarToRow|TableCacheQueryStage).*\n)*.*InMemoryTableScan \[block#\d+L, matches", plan)


def test_ladder_does_not_depend_on_blocks(matches):
    one, many = ({r.account_id: r.score for r in ladder.account_ladder(matches, block_places=n).collect()} for n in (10**6, 300))
    assert one.keys() == many.keys()
    assert all(abs(many[a] - s) <= 1e-9 * s for a, s in one.items())


def test_an_account_on_both_sides_beats_only_others(spark):
    """Made-up matches: account 1 is listed on both sides of the first."""
    player = lambda account, slot: (account, slot)
    rows = [(1, True, [player(1, 0), player(1, 128), player(2, 129), player(3, 1)]), (2, False, [player(2, 0), player(3, 128)])]
    made = spark.createDataFrame(rows + rows[:1], "match_seq_num long, radiant_win boolean, players array<struct<account_id: long, player_slot: int>>")
    beaten = np.array([[0, 1, 0], [0, 0, 0], [1, 2, 0]])  # winner by loser
    lost = beaten.sum(axis=0)
    handed = np.where(lost > 0, beaten / np.maximum(lost, 1), 1 / 3)
    want = np.linalg.solve(np.eye(3) - 0.85 * handed, np.full(3, 0.15))
    got = {r.account_id: r.score for r in ladder.account_ladder(made).collect()}
    assert got == pytest.approx(dict(zip((1, 2, 3), want)), rel=1e-4)
