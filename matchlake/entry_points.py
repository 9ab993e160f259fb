"""Runnable entry points: each reads the stored tables in one folder and
returns one result DataFrame.

``tables_dir`` holds the tables as ``<name>.parquet`` datasets (match_records,
match_lines, api_pages, seq_ranges, range_done).  Entry points that keep state
(the streaming jobs, the model) put it in a new folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import status as rules
from matchlake.functions.columns import lineup_used
from matchlake.functions.schema import MATCH_COLUMNS
from matchlake.operators import (
    accounts,
    components,
    fetches,
    form,
    gaps,
    habits,
    items,
    ladder,
    lineups,
    parties,
    players,
    quality,
    ranges,
    ratings,
    revisions,
    shifts,
    skill,
    streaks,
    taste,
)
from matchlake.plans import archive_jobs, player_table, store
from matchlake.session import scratch_dir
from matchlake.sources import inventory, tables
from matchlake.sources import pages as page_src
from matchlake.sources.lines import ok_lines, typed_rows, with_status
from matchlake.streaming import common as stream_common
from matchlake.streaming import lines as stream_lines
from matchlake.streaming import pages as stream_pages

# Player fields each family of statistics reads; the scan reads no others.
OUTCOME_FIELDS = ("hero_id", "player_slot", "leaver_status")
ACCOUNT_FIELDS = ("account_id", "player_slot", "hero_id", "leaver_status")


def _records(spark, tables_dir, fields=None):
    return tables.match_records(spark, tables_dir, fields)


def _unique(spark, tables_dir, fields=None):
    return tables.unique_records(spark, tables_dir, fields)


# --- players and heroes -------------------------------------------------------


def run_player_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per player of every typed match: side, outcome, bot and abandoned flags."""
    return players.player_outcomes(_records(spark, tables_dir, ACCOUNT_FIELDS))


def run_hero_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, wins and win rate per hero; co-op lobbies out, bots and leavers in."""
    return players.hero_win_rate(_records(spark, tables_dir, OUTCOME_FIELDS))


def run_win_rate_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counters of the hero win-rate rules over the typed matches."""
    return players.win_rate_counters(_records(spark, tables_dir, OUTCOME_FIELDS))


def run_hero_win_rate_by_lobby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hero win rates per lobby type, co-op included."""
    return players.hero_win_rate_by_lobby(_records(spark, tables_dir, OUTCOME_FIELDS))


def run_hero_win_rate_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hero win rates split into Radiant and Dire games."""
    return players.hero_win_rate_by_side(_records(spark, tables_dir, OUTCOME_FIELDS))


def run_hero_pick_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of used matches in which each hero is picked."""
    return players.hero_pick_rate(_records(spark, tables_dir, OUTCOME_FIELDS))


def run_daily_hero_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hero win rates per UTC day of match start, for trend charts."""
    return players.daily_hero_win_rate(_records(spark, tables_dir, OUTCOME_FIELDS))


def run_abandon_rate_by_hero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often players of each hero leave or abandon, bots left out."""
    return players.abandon_rate_by_hero(_records(spark, tables_dir, ("hero_id", "leaver_status")))


def run_hero_kda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean kills, deaths, assists and gold per minute per hero, and a pooled KDA."""
    fields = ("hero_id", "kills", "deaths", "assists", "gold_per_min")
    return players.hero_kda(_records(spark, tables_dir, fields))


# --- accounts -----------------------------------------------------------------


def run_account_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances per named account, each match read up to its first bot."""
    return accounts.account_match_counts(_records(spark, tables_dir, ("account_id",)))


def run_account_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts, appearances and bot-free matches of the named-account rules."""
    return accounts.account_counters(_records(spark, tables_dir, ("account_id",)))


def run_account_distinct_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw appearances against distinct matches per named account."""
    return accounts.account_distinct_matches(_records(spark, tables_dir, ("account_id",)))


def run_account_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, wins and win rate per named account, one row per match."""
    return accounts.account_win_rate(_records(spark, tables_dir, ("account_id", "player_slot")))


def run_player_form_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game of every named player with the games and wins before it."""
    return form.player_form_history(_records(spark, tables_dir, ("account_id", "player_slot", "hero_id")))


def run_account_top_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each named account's three most played heroes."""
    return accounts.account_top_heroes(_records(spark, tables_dir, ("account_id", "hero_id")))


def run_top_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred named accounts with the most distinct matches."""
    return accounts.top_accounts(_records(spark, tables_dir, ("account_id",)))


def run_account_abandon_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early leaves and abandons per named account."""
    return accounts.account_abandon_rate(
        _records(spark, tables_dir, ("account_id", "leaver_status"))
    )


def run_account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last start, distinct matches and active UTC days per account."""
    return accounts.account_activity(_records(spark, tables_dir, ("account_id",)))


def run_account_coplay_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts often on the same team, with their joint record."""
    return accounts.account_coplay_pairs(
        _records(spark, tables_dir, ("account_id", "player_slot"))
    )


def run_account_coplay_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of accounts connected by playing on the same team."""
    return components.account_coplay_components(
        _records(spark, tables_dir, ("account_id", "player_slot"))
    )


def run_approx_distinct_named_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct named accounts per lobby type (HyperLogLog++)."""
    return accounts.approx_distinct_named_accounts(_records(spark, tables_dir, ("account_id",)))


def run_approx_accounts_per_hero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct named accounts per hero (HyperLogLog++)."""
    return accounts.approx_accounts_per_hero(
        _records(spark, tables_dir, ("account_id", "hero_id"))
    )


def run_daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, distinct named accounts and anonymous places per UTC day."""
    return accounts.daily_active_accounts(_records(spark, tables_dir, ("account_id",)))


# --- lineups ------------------------------------------------------------------

LINEUP_FIELDS = ("hero_id", "player_slot")


def run_team_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sorted five-hero lineups per public or tournament match."""
    return lineups.team_lineups(_records(spark, tables_dir, LINEUP_FIELDS))


def run_fifth_pick_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and wins of every fifth hero for every four-hero team."""
    return lineups.fifth_pick_counts(_records(spark, tables_dir, LINEUP_FIELDS))


def run_fifth_pick_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifth-pick counts as one JSON document per four-hero team."""
    return lineups.fifth_pick_report(run_fifth_pick_counts(spark, tables_dir))


def run_fifth_pick_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counters of the fifth-pick rules over the typed matches."""
    return lineups.fifth_pick_counters(_records(spark, tables_dir, OUTCOME_FIELDS))


def run_best_fifth_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best fifth heroes per four-hero team among those played often."""
    return lineups.best_fifth_pick(_records(spark, tables_dir, LINEUP_FIELDS))


def run_lineup_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and wins of every full five-hero lineup."""
    return lineups.lineup_win_rate(_records(spark, tables_dir, LINEUP_FIELDS))


def run_hero_pair_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and wins of every pair of heroes on one team."""
    return lineups.hero_pair_win_rate(_records(spark, tables_dir, LINEUP_FIELDS))


def run_hero_matchup_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each hero fares against each enemy hero."""
    return lineups.hero_matchup_win_rate(_records(spark, tables_dir, LINEUP_FIELDS))


def run_approx_heavy_four_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most played four-hero teams from a one-pass sketch."""
    return lineups.approx_heavy_four_keys(_records(spark, tables_dir, LINEUP_FIELDS))


def run_hero_strength_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A strength rating per hero from a penalised logistic model of outcomes."""
    return ratings.hero_strength_rating(_records(spark, tables_dir, LINEUP_FIELDS))


def usable_page_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page match with usable lineups once, from the first landed copy that has them."""
    elements = page_src.page_elements(tables.api_pages(spark, tables_dir)).where(F.col("match_seq_num").isNotNull())
    usable = page_src.typed_page_matches(elements).where(lineup_used())
    match = F.struct("lobby_type", "radiant_win", "players")
    first = usable.groupBy("match_seq_num").agg(F.min_by(match, F.struct("landed_at", "page_id", "position")).alias("m"))
    return first.select("match_seq_num", "m.*")


def run_match_skill_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A skill level for every decided match: the mean rating of its named players."""
    return skill.match_skill_ratings(_records(spark, tables_dir, ("account_id", "player_slot")))


def run_draft_win_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on the typed history, save the model and the log-loss report, and
    return the Radiant win chance of every usable page match."""
    train = _records(spark, tables_dir, LINEUP_FIELDS)
    score = usable_page_matches(spark, tables_dir)
    scored, model, report = ratings.train_and_score(train, score)
    out_dir = out_dir or scratch_dir(spark, "draft_win_model")
    if model:
        model.write().overwrite().save(os.path.join(out_dir, "model"))
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(os.path.join(out_dir, "report"))
    return scored


# --- careers ------------------------------------------------------------------


def run_account_win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest winning streak of every named account, and where in the feed it happened."""
    return streaks.account_win_streaks(_records(spark, tables_dir, ("account_id", "player_slot", "hero_id")))


def run_account_play_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named account's matches grouped into sessions without long pauses."""
    return streaks.account_play_sessions(_records(spark, tables_dir, ("account_id",)))


def run_account_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named accounts scored by whom they beat."""
    return ladder.account_ladder(_records(spark, tables_dir, ("account_id", "player_slot", "hero_id")))


def run_account_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of three to five accounts that keep playing on the same team."""
    return parties.account_parties(_records(spark, tables_dir, ("account_id", "player_slot")))


def run_hero_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five heroes each named account has never played but may like."""
    return taste.hero_suggestions(_records(spark, tables_dir, ("account_id", "player_slot", "hero_id")))


def run_similar_hero_habits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts that play the same heroes in the same proportions, as second accounts of one person do."""
    return habits.similar_hero_habits(_records(spark, tables_dir, ("account_id", "player_slot", "hero_id")))


def run_hero_win_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hero's days cut where its win rate shifted."""
    return shifts.hero_win_rate_shifts(run_daily_hero_win_rate(spark, tables_dir))


def run_archive_fetch_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed fetch that delivered, or should have delivered, each archived match."""
    return fetches.archive_fetch_trace(tables.match_lines(spark, tables_dir), tables.api_pages(spark, tables_dir))


# --- quality and volume -------------------------------------------------------


def run_duplicate_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids on two or more typed rows, with copies and distinct numbers."""
    recs = tables.match_records(spark, tables_dir).select("match_id", "match_seq_num")
    return quality.duplicate_match_ids(recs)


def run_exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows loaded more than once (equal in every column)."""
    return quality.exact_duplicate_rows(tables.match_records(spark, tables_dir))


def _ok_line_keys(spark, tables_dir, rule=rules.need_id_and_seq):
    st = with_status(tables.match_lines(spark, tables_dir), rule)
    return st.where(F.col("parse_status") == "ok").select(
        F.col("m.match_id").alias("match_id"), F.col("m.match_seq_num").alias("match_seq_num")
    )


def _page_keys(spark, tables_dir):
    return page_src.page_elements(tables.api_pages(spark, tables_dir)).select(
        "match_id", "match_seq_num"
    )


def run_reused_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids carried by two or more matches across all three sources."""
    recs = tables.match_records(spark, tables_dir).select("match_id", "match_seq_num")
    pairs = recs.unionByName(_ok_line_keys(spark, tables_dir)).unionByName(
        _page_keys(spark, tables_dir)
    )
    return quality.reused_match_ids(pairs)


def run_revised_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields on which copies of a match in the typed table, the archive and pages disagree."""
    records = tables.match_records(spark, tables_dir).select(*MATCH_COLUMNS)
    archived = typed_rows(ok_lines(tables.match_lines(spark, tables_dir), rules.need_id_and_seq), "line")
    elements = page_src.page_elements(tables.api_pages(spark, tables_dir)).where("match_id is not null and match_seq_num is not null")
    landed = page_src.typed_page_matches(elements).select(*MATCH_COLUMNS)
    return revisions.revised_matches(records.unionByName(archived).unionByName(landed))


def run_late_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches starting more than an hour behind the feed so far."""
    return quality.late_matches(_records(spark, tables_dir, ("hero_id",)))


def run_lineup_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed matches whose player list breaks the game's shape."""
    return quality.lineup_anomalies(_records(spark, tables_dir, ACCOUNT_FIELDS))


def run_bot_share_by_lobby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player places and bot places per lobby type."""
    return quality.bot_share_by_lobby(_records(spark, tables_dir, ("account_id", "leaver_status")))


def run_radiant_win_share_by_lobby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of decided matches Radiant won, per lobby type."""
    return quality.radiant_win_share_by_lobby(_unique(spark, tables_dir, ("hero_id",)))


def run_matches_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match volume, co-op matches and mean length per UTC hour."""
    return quality.matches_per_hour(_unique(spark, tables_dir, ("hero_id",)))


def run_duration_stats_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match length statistics per game mode."""
    return quality.duration_stats_by_mode(_unique(spark, tables_dir, ("hero_id",)))


def run_match_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match volume and play time by lobby, mode, cluster and day, with every subtotal."""
    return quality.match_volume_report(_records(spark, tables_dir))


def run_cluster_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, player places and co-op matches per cluster and UTC day."""
    return quality.cluster_daily_load(_records(spark, tables_dir, ("hero_id",)))


def run_approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile length per lobby."""
    return quality.approx_duration_quantiles(_unique(spark, tables_dir, ("hero_id",)))


def run_league_team_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and wins per league team, names tidied of extra white space."""
    return quality.league_team_records(_records(spark, tables_dir, ("hero_id",)))


# --- raw archive lines ----------------------------------------------------------


def run_parse_match_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive line with its parse status and, when ok, its keys."""
    return archive_jobs.parse_match_lines(tables.match_lines(spark, tables_dir))


def run_parse_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines per parse status under the duplicate check's rule."""
    return archive_jobs.parse_status_counts(tables.match_lines(spark, tables_dir))


def run_win_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hero win rates from the raw archive (the win-rate job's result)."""
    return archive_jobs.win_rate_job(tables.match_lines(spark, tables_dir)).result


def run_fifth_pick_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifth-pick counts from the raw archive (the fifth-pick job's result)."""
    return archive_jobs.fifth_pick_job(tables.match_lines(spark, tables_dir)).result


def run_named_player_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances per named account from the raw archive."""
    return archive_jobs.named_player_job(tables.match_lines(spark, tables_dir)).result


def run_sanity_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids carried by more than one ok archive line."""
    return archive_jobs.sanity_check_job(tables.match_lines(spark, tables_dir)).result


def run_fifth_pick_job_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifth-pick job's report over the raw archive: one JSON document of
    totals and victories per four-hero team, as its text report carries it."""
    return lineups.fifth_pick_report(run_fifth_pick_job(spark, tables_dir))


def run_win_rate_job_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The win-rate job's counters over the raw archive: malformed lines, co-op
    and tournament matches, bot and abandoned players in the matches it reads."""
    return archive_jobs.win_rate_job(tables.match_lines(spark, tables_dir)).counters


def run_fifth_pick_job_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifth-pick job's counters over the raw archive."""
    return archive_jobs.fifth_pick_job(tables.match_lines(spark, tables_dir)).counters


def run_named_player_job_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named-player job's counters over the raw archive."""
    return archive_jobs.named_player_job(tables.match_lines(spark, tables_dir)).counters


def run_sanity_check_job_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines under the duplicate check's rule."""
    return archive_jobs.sanity_check_job(tables.match_lines(spark, tables_dir)).counters


def run_archive_pages_job_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages the page-archiving job skips: failed, truncated and error objects."""
    return store.page_skip_counts(tables.api_pages(spark, tables_dir))


def run_archive_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: bad, misplaced and repeated lines and the span held."""
    st = with_status(tables.match_lines(spark, tables_dir), rules.need_id_and_seq)
    return ranges.archive_file_check(st)


def run_load_match_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw archive as a typed table, one row per sequence number."""
    return store.load_match_store(tables.match_lines(spark, tables_dir))


def run_build_match_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match from stored rows, the archive and landed pages, with its origin."""
    return store.build_match_history(
        _records(spark, tables_dir), tables.match_lines(spark, tables_dir), tables.api_pages(spark, tables_dir)
    )


def run_build_player_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per named player with all their games, written so that one can be read by itself."""
    players_seen = player_table.player_table(run_build_match_history(spark, tables_dir))
    return player_table.write_player_table(players_seen, os.path.join(out_dir or scratch_dir(spark, "players"), "players"))


def run_hero_item_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and win rate of each hero with each item held at the end, from the raw archive."""
    return items.hero_item_win_rate(tables.match_lines(spark, tables_dir))


def run_archive_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the archived matches with its JSON types and how often it occurs."""
    return inventory.field_inventory(tables.match_lines(spark, tables_dir))


def run_rearchive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok archive lines placed under the current ranges, one per (range, number)."""
    return store.rearchive_lines(
        tables.match_lines(spark, tables_dir), tables.seq_ranges(spark, tables_dir)
    )


# --- pages and ranges -----------------------------------------------------------


def run_unnest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match element of a used landed page."""
    return page_src.unnest_pages(tables.api_pages(spark, tables_dir))


def run_page_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the landed fetches."""
    return page_src.page_fetch_health(tables.api_pages(spark, tables_dir))


def run_archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page matches placed in every requested range holding them."""
    return store.archive_pages(
        tables.api_pages(spark, tables_dir), tables.seq_ranges(spark, tables_dir)
    )


def run_merge_pages_into_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table with page matches upserted, latest landing winning."""
    return store.merge_pages_into_store(
        tables.match_records(spark, tables_dir), tables.api_pages(spark, tables_dir)
    )


def run_select_seq_range(
    spark: SparkSession, tables_dir: str, lo: int = 1040000000, hi: int = 1060000000
) -> DataFrame:
    """Typed matches with lo <= match_seq_num < hi; the filter reaches the scan."""
    recs = tables.match_records(spark, tables_dir)
    return ranges.select_seq_range(recs, lo, hi).select("match_id", "match_seq_num", "start_time")


def run_assign_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived number tagged with each requested range holding it."""
    return ranges.assign_ranges(_ok_line_keys(spark, tables_dir), tables.seq_ranges(spark, tables_dir))


def run_pending_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ranges with no finished record."""
    return ranges.pending_ranges(
        tables.seq_ranges(spark, tables_dir), tables.range_done(spark, tables_dir)
    )


def _feed(spark, tables_dir):
    lines = _ok_line_keys(spark, tables_dir, rules.need_seq).select("match_seq_num")
    pages = _page_keys(spark, tables_dir).select("match_seq_num")
    return lines.unionByName(pages)


def run_range_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested range: matches held, where to resume, whether passed."""
    return ranges.range_progress(_feed(spark, tables_dir), tables.seq_ranges(spark, tables_dir))


def run_resume_download_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress of the requested ranges not yet recorded as finished."""
    pending = run_pending_ranges(spark, tables_dir)
    return ranges.range_progress(_feed(spark, tables_dir), pending)


def run_feed_gap_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested stretches of the feed never fully delivered, without overlaps."""
    return gaps.feed_gap_plan(
        tables.seq_ranges(spark, tables_dir),
        tables.range_done(spark, tables_dir),
        page_src.page_spans(tables.api_pages(spark, tables_dir)),
    )


def run_range_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of requested ranges that share sequence numbers."""
    return ranges.range_overlaps(tables.seq_ranges(spark, tables_dir))


# --- streaming --------------------------------------------------------------------


# Each takes the folder that holds its checkpoint, state and outputs: given the same
# one again it goes on where it stopped; without one it starts afresh.


def _stream(spark, tables_dir, name, schema):
    # The braces make the path a pattern, which a stream can read whether the table is a folder or one file.
    return stream_common.read_parquet_stream(spark, tables.table_path(tables_dir, f"{{{name}}}"), schema)


def _page_stream(spark, tables_dir):
    return _stream(spark, tables_dir, tables.API_PAGES, stream_common.PAGE_SCHEMA)


def run_stream_dedup_feed(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Clean feed from the page stream: each number once, first landing kept."""
    return stream_pages.stream_dedup_feed(
        _page_stream(spark, tables_dir), state_dir or scratch_dir(spark, "stream_dedup_feed")
    )


def run_stream_hero_win_rate(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hero win rates kept current from the page stream."""
    return stream_pages.stream_hero_win_rate(
        _page_stream(spark, tables_dir), state_dir or scratch_dir(spark, "stream_hero_win_rate")
    )


def run_stream_duplicate_match_ids(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ids the page stream carries on more than one match, alerted once."""
    return stream_pages.stream_duplicate_match_ids(
        _page_stream(spark, tables_dir), state_dir or scratch_dir(spark, "stream_duplicate_match_ids")
    )


def run_stream_hourly_match_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Matches per start hour from the page stream, closed by a watermark."""
    return stream_pages.stream_hourly_match_counts(
        _page_stream(spark, tables_dir), state_dir or scratch_dir(spark, "stream_hourly_match_counts")
    )


def existing_archive_index(lines: DataFrame) -> DataFrame:
    """(range_label, match_seq_num) of ok archive lines, under their file's range."""
    st = with_status(lines, rules.need_seq).where(F.col("parse_status") == "ok")
    return st.select(
        ranges.archive_label(F.col("source_file")).alias("range_label"),
        F.col("m.match_seq_num").alias("match_seq_num"),
    ).where(F.col("range_label").isNotNull())


def run_stream_archive_pages(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Page matches the archive lacks, archived as pages stream in."""
    have = existing_archive_index(tables.match_lines(spark, tables_dir))
    return stream_pages.stream_archive_pages(
        _page_stream(spark, tables_dir),
        tables.seq_ranges(spark, tables_dir),
        have,
        state_dir or scratch_dir(spark, "stream_archive_pages"),
    )


def run_stream_merge_into_store(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The typed store kept current by upserting each batch of pages."""
    work = state_dir or scratch_dir(spark, "stream_merge_into_store")
    return stream_pages.stream_merge_into_store(
        _page_stream(spark, tables_dir),
        tables.match_records(spark, tables_dir),
        os.path.join(work, "store"),
        work,
    )


def run_stream_line_quality(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running line counts per archive file and status as lines stream in."""
    lines = _stream(spark, tables_dir, tables.MATCH_LINES, stream_common.LINE_SCHEMA)
    return stream_lines.stream_line_quality(lines, state_dir or scratch_dir(spark, "stream_line_quality"))
