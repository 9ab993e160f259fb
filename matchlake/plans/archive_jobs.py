"""The four jobs over the raw archive.

Each job reads archive lines (source_file, line), gives every line a parse
status under its own rule of required fields, sets the lines that are not ok
aside, and computes its result and data-quality counters from the ok lines.
``run_*`` functions also write the outputs: the result table, the text report,
the counters and the set-aside lines.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions import status as rules
from matchlake.functions.columns import (
    is_abandoned_player,
    is_bot_player,
    players_before_first_bot,
    safe_size,
)
from matchlake.functions.schema import (
    ANONYMOUS_ACCOUNT,
    LOBBY_COOP_BOTS,
    LOBBY_PUBLIC,
    LOBBY_TOURNAMENT,
)
from matchlake.operators import accounts, lineups, players
from matchlake.operators.quality import assert_no_duplicates
from matchlake.session import reliable_checkpoint
from matchlake.sources.lines import split_statuses, with_status
from matchlake.sources.writers import write_counters, write_report, write_table


@dataclass
class JobOutput:
    result: DataFrame
    counters: DataFrame
    set_aside: DataFrame
    statuses: DataFrame


def _split(lines: DataFrame, rule, on_error: str, once: bool):
    """Statuses, ok matches and set-aside lines; in fail mode any bad line raises.

    With ``once`` the lines are parsed once, into the checkpoint folder, which
    keeps the text of bad lines only; everything else is derived from there.
    """
    st = with_status(lines, rule)
    if once:
        text = F.when(F.col("parse_status") != "ok", F.col("line"))
        st = reliable_checkpoint(st.select("source_file", text.alias("line"), "m", "parse_status"))
    ok, bad = split_statuses(st, on_error)
    return st, ok.drop("source_file"), bad


def _malformed(st: DataFrame):
    return F.count_if(F.col("parse_status") != "ok").alias("malformed_lines")


def _player_counts(used) -> list:
    pl = F.col("players")
    bots = F.size(F.filter(pl, lambda p: p.isNotNull() & is_bot_player(p)))
    abandoned = F.size(F.filter(pl, lambda p: p.isNotNull() & is_abandoned_player(p)))
    return [
        F.coalesce(F.sum(F.when(used, bots)), F.lit(0)).cast("long").alias("bot_players"),
        F.coalesce(F.sum(F.when(used, abandoned)), F.lit(0)).cast("long").alias(
            "abandoned_players"
        ),
    ]


def parse_match_lines(lines: DataFrame) -> DataFrame:
    """Every line with its status and, when ok, its match id and sequence number."""
    st = with_status(lines, rules.need_id_and_seq)
    ok = F.col("parse_status") == "ok"
    return st.select(
        "source_file",
        "line",
        "parse_status",
        F.when(ok, F.col("m.match_id")).alias("match_id"),
        F.when(ok, F.col("m.match_seq_num")).alias("match_seq_num"),
    )


def parse_status_counts(lines: DataFrame) -> DataFrame:
    """Lines per status under the duplicate check's rule (match id required)."""
    return (
        with_status(lines, rules.need_id)
        .groupBy("parse_status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def win_rate_job(lines: DataFrame, on_error: str = "set_aside", once: bool = False) -> JobOutput:
    """Hero win rates from raw lines: every lobby but co-op, bots and leavers in."""
    st, ok, bad = _split(lines, rules.need_for_win_rate, on_error, once)
    lobby = F.col("lobby_type")
    used = ok.where(lobby != LOBBY_COOP_BOTS)
    result = players.hero_win_rate(used)
    counters = st.select("parse_status", "m.*").agg(
        _malformed(st),
        F.count_if((F.col("parse_status") == "ok") & (lobby == LOBBY_COOP_BOTS)).alias(
            "coop_matches"
        ),
        F.count_if((F.col("parse_status") == "ok") & (lobby == LOBBY_TOURNAMENT)).alias(
            "tournament_matches"
        ),
        *_player_counts((F.col("parse_status") == "ok") & (lobby != LOBBY_COOP_BOTS)),
    )
    return JobOutput(result, counters, bad, st)


def fifth_pick_job(lines: DataFrame, on_error: str = "set_aside", once: bool = False) -> JobOutput:
    """Fifth-pick counts from raw lines, public and tournament lobbies only."""
    st, ok, bad = _split(lines, rules.need_for_fifth_pick, on_error, once)
    lobby = F.col("lobby_type")
    result = lineups.fifth_pick_counts(ok)
    is_ok = F.col("parse_status") == "ok"
    counters = st.select("parse_status", "m.*").agg(
        _malformed(st),
        F.count_if(is_ok & (lobby == LOBBY_COOP_BOTS)).alias("coop_matches"),
        F.count_if(is_ok & (lobby == LOBBY_TOURNAMENT)).alias("tournament_matches"),
        F.count_if(
            is_ok & ~lobby.isin(LOBBY_PUBLIC, LOBBY_TOURNAMENT, LOBBY_COOP_BOTS)
        ).alias("other_lobby_matches"),
        *_player_counts(is_ok & lobby.isin(LOBBY_PUBLIC, LOBBY_TOURNAMENT)),
    )
    return JobOutput(result, counters, bad, st)


def named_player_job(lines: DataFrame, on_error: str = "set_aside", once: bool = False) -> JobOutput:
    """Appearances per named account, each match read up to its first bot.

    The counters come from one pass over the parsed lines: each line emits a
    marker row (bad line; match with an appearance and no bot) and one row per
    appearance, and a single aggregate counts them.
    """
    st, ok, bad = _split(lines, rules.need_id_and_players, on_error, once)
    result = accounts.account_match_counts(ok)
    is_ok = F.col("parse_status") == "ok"
    players_col = F.col("m.players")
    counted = F.when(
        is_ok,
        F.filter(
            players_before_first_bot(players_col),
            lambda p: p["account_id"] != F.lit(ANONYMOUS_ACCOUNT),
        ),
    )
    has_bot = F.exists(players_col, lambda p: p["account_id"].isNull())
    marker = F.struct(
        F.lit(None).cast("long").alias("account_id"),
        (~is_ok).alias("bad"),
        (is_ok & (safe_size(counted) > 0) & ~F.coalesce(has_bot, F.lit(False))).alias("unique"),
    )
    appearance_rows = F.transform(
        F.coalesce(counted, F.array()),
        lambda p: F.struct(
            p["account_id"].alias("account_id"),
            F.lit(None).cast("boolean").alias("bad"),
            F.lit(None).cast("boolean").alias("unique"),
        ),
    )
    rows = st.select(F.inline(F.concat(F.array(marker), appearance_rows)))
    counters = rows.agg(
        F.count_if(F.coalesce(F.col("bad"), F.lit(False))).alias("malformed_lines"),
        F.count_distinct("account_id").alias("accounts"),
        F.count("account_id").alias("appearances"),
        F.count_if(F.coalesce(F.col("unique"), F.lit(False))).alias("unique_matches"),
    )
    return JobOutput(result, counters, bad, st)


def sanity_check_job(lines: DataFrame, on_error: str = "set_aside", once: bool = False) -> JobOutput:
    """Match ids carried by more than one ok line (64-bit ids, nothing removed)."""
    st, ok, bad = _split(lines, rules.need_id, on_error, once)
    result = (
        ok.groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    counters = st.agg(_malformed(st))
    return JobOutput(result, counters, bad, st)


def _write_common(out: JobOutput, out_dir: str) -> DataFrame:
    spark = out.result.sparkSession
    write_table(out.result, os.path.join(out_dir, "result"))
    write_table(out.set_aside, os.path.join(out_dir, "set_aside"))
    write_counters(out.counters, os.path.join(out_dir, "counters"))
    return spark.read.parquet(os.path.join(out_dir, "result"))


def run_win_rate_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write result, set-aside lines, counters and the report hero_id TAB win_rate."""
    result = _write_common(win_rate_job(lines, once=True), out_dir)
    write_report(result, "hero_id", "win_rate", os.path.join(out_dir, "report"))
    return result


def run_fifth_pick_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write result, set-aside lines, counters and the report four TAB document."""
    result = _write_common(fifth_pick_job(lines, once=True), out_dir)
    report = lineups.fifth_pick_report(result)
    write_report(report, "four", "report", os.path.join(out_dir, "report"))
    return result


def run_named_player_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write result, set-aside lines, counters and the report account_id TAB matches."""
    result = _write_common(named_player_job(lines, once=True), out_dir)
    write_report(result, "account_id", "matches", os.path.join(out_dir, "report"))
    return result


def run_sanity_check_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the offending ids and counters, then fail if any id repeats."""
    result = _write_common(sanity_check_job(lines, once=True), out_dir)
    assert_no_duplicates(result)
    return result
