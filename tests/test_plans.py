"""Physical plans: no Python in the batch queries, partial aggregation before
every aggregate shuffle, one JSON parse per archive scan, narrow scans and
filters pushed into them."""

import contextlib
import io
import re

import pytest

from matchlake import entry_points as ep

BATCH_QUERIES = [
    "hero_win_rate", "fifth_pick_counts", "fifth_pick_report", "account_match_counts",
    "account_coplay_pairs", "hero_matchup_win_rate", "lineup_anomalies", "duplicate_match_ids",
    "win_rate_job", "fifth_pick_job", "named_player_job", "sanity_check_job", "archive_file_check",
    "load_match_store", "archive_pages_job", "merge_pages_into_store", "page_fetch_health",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_partial_aggregation(spark, sf001, name):
    plan = _plan(getattr(ep, f"run_{name}")(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)
    aggregates = re.findall(r"\((\d+)\) (HashAggregate|ObjectHashAggregate|SortAggregate)", plan)
    if aggregates:
        assert "partial_" in plan


@pytest.mark.parametrize("name", ["win_rate_job", "fifth_pick_job", "named_player_job", "parse_match_lines"])
def test_one_line_parse_per_scan(spark, sf001, name):
    plan = _plan(getattr(ep, f"run_{name}")(spark, sf001))
    scans = len(re.findall(r"Scan parquet", plan.split("\n\n")[0]))
    generators = re.findall(r"Arguments: inline\(array\(struct\(m, from_json", plan)
    assert len(generators) == scans


def test_narrow_scans_and_pushed_filters(spark, sf001):
    plan = _plan(ep.run_hero_win_rate(spark, sf001))
    read = re.search(r"ReadSchema: (.*)", plan).group(1)
    assert "hero_id" in read and "kills" not in read and "account_id" not in read
    assert re.search(r"PushedFilters: \[.*IsNotNull\(lobby_type\)", plan)
    plan = _plan(ep.run_select_seq_range(spark, sf001))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(match_seq_num,1040000000\)", plan)
    assert re.search(r"LessThan\(match_seq_num,1060000000\)", plan)
    read = re.search(r"ReadSchema: (.*)", plan).group(1)
    assert "players" not in read


@pytest.mark.parametrize(
    "name",
    ["account_win_rate", "account_top_heroes", "top_accounts", "account_abandon_rate", "account_activity",
     "account_coplay_pairs", "daily_active_accounts", "lineup_anomalies", "bot_share_by_lobby",
     "cluster_daily_load", "league_team_records"],
)
def test_copies_are_removed_from_narrow_rows(spark, sf001, name):
    plan = _plan(getattr(ep, f"run_{name}")(spark, sf001))
    assert "SortAggregate" not in plan
    assert not re.search(r"Arguments: hashpartitioning[^\n]*\n[^\n]*players", plan)


@pytest.mark.parametrize("name", ["merge_pages_into_store", "build_match_history"])
def test_whole_rows_are_shuffled_once(spark, sf001, name):
    plan = _plan(getattr(ep, f"run_{name}")(spark, sf001))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
