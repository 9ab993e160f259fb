"""Hand-traced expectations for the four archive jobs and the typed queries."""

import os

from pyspark.sql import functions as F

import golden
from matchlake.functions.schema import MATCH_JSON_SCHEMA
from matchlake.operators import accounts, lineups, players, ranges
from matchlake.plans import archive_jobs
from matchlake.sources.lines import read_archive_text


def _lines(spark):
    return spark.createDataFrame([("g.gz", l) for l in golden.lines()], "source_file string, line string")


def _typed(spark):
    lines = spark.createDataFrame([(l,) for l in golden.lines()[:6]], "line string")
    m = F.from_json("line", MATCH_JSON_SCHEMA)
    return lines.select(m.alias("m")).select("m.*")


def test_win_rate_job(spark):
    out = archive_jobs.win_rate_job(_lines(spark))
    got = {r.hero_id: (r.games, r.wins) for r in out.result.collect()}
    assert got == golden.HERO_WIN_RATE
    c = out.counters.first().asDict()
    assert c == dict(malformed_lines=3, coop_matches=1, tournament_matches=1,
                     bot_players=1, abandoned_players=2)


def test_typed_hero_win_rate_matches_job(spark):
    got = {r.hero_id: (r.games, r.wins) for r in players.hero_win_rate(_typed(spark)).collect()}
    assert got == golden.HERO_WIN_RATE


def test_fifth_pick_job_report(spark, workdir):
    out = archive_jobs.fifth_pick_job(_lines(spark))
    assert out.result.count() == 19
    assert sum(r.games for r in out.result.collect()) == 40
    c = out.counters.first().asDict()
    assert c == dict(malformed_lines=3, coop_matches=1, tournament_matches=1,
                     other_lobby_matches=1, bot_players=1, abandoned_players=2)
    archive_jobs.run_fifth_pick_job(_lines(spark), os.path.join(workdir, "fp"))
    text = [r.value for r in spark.read.text(os.path.join(workdir, "fp", "report")).collect()]
    assert text == golden.FIFTH_PICK_REPORT


def test_named_player_job(spark, workdir):
    out = archive_jobs.named_player_job(_lines(spark))
    assert {r.account_id: r.matches for r in out.result.collect()} == golden.ACCOUNT_MATCHES
    c = out.counters.first().asDict()
    assert c == dict(malformed_lines=3, accounts=4, appearances=7, unique_matches=3)
    archive_jobs.run_named_player_job(_lines(spark), os.path.join(workdir, "np"))
    text = [r.value for r in spark.read.text(os.path.join(workdir, "np", "report")).collect()]
    assert text == ["7\t3", "8\t1", "9\t2", "3000000000\t1"]


def test_typed_account_counts(spark):
    got = {r.account_id: r.matches for r in accounts.account_match_counts(_typed(spark)).collect()}
    assert got == golden.ACCOUNT_MATCHES
    c = accounts.account_counters(_typed(spark)).first().asDict()
    assert c == dict(accounts=4, appearances=7, unique_matches=3)


def test_sanity_check_fails_on_repeat(spark, workdir):
    ok = archive_jobs.sanity_check_job(_lines(spark))
    assert ok.result.count() == 0
    repeated = golden.lines() + [golden.lines()[1]]
    df = spark.createDataFrame([("g.gz", l) for l in repeated], "source_file string, line string")
    out = archive_jobs.sanity_check_job(df)
    assert [(r.match_id, r.copies) for r in out.result.collect()] == [(102, 2)]
    try:
        archive_jobs.run_sanity_check_job(df, os.path.join(workdir, "sc"))
    except AssertionError as e:
        assert "102" in str(e)
    else:
        raise AssertionError("the duplicate check should fail")


def test_win_rate_report_and_gzip_input(spark, workdir):
    import gzip

    folder = os.path.join(workdir, "archive")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "matches_0-30.gz"), "wt") as f:
        f.write("\n".join(golden.lines()) + "\n")
    lines = read_archive_text(spark, folder)
    assert lines.select("source_file").distinct().first()[0] == "matches_0-30.gz"
    archive_jobs.run_win_rate_job(lines, os.path.join(workdir, "wr"))
    text = [r.value for r in spark.read.text(os.path.join(workdir, "wr", "report")).collect()]
    assert [t.split("\t")[0] for t in text] == [str(h) for h in sorted(golden.HERO_WIN_RATE)]
    assert text[0] == "1\t0.6"


def test_fifth_pick_counts_on_typed(spark):
    counts = lineups.fifth_pick_counts(_typed(spark))
    rep = lineups.fifth_pick_report(counts).orderBy("four").collect()
    assert [f"{r.four}\t{r.report}" for r in rep] == golden.FIFTH_PICK_REPORT


def test_range_progress_fixture(spark):
    feed = spark.createDataFrame([(m["match_seq_num"],) for m in golden.MATCHES], "match_seq_num long")
    rs = spark.createDataFrame(list(golden.RANGES), "lo long, hi long")
    got = {(r.lo, r.hi): (r.matches, r.next_seq, r.complete)
           for r in ranges.range_progress(feed, rs).collect()}
    assert got == golden.RANGES
    assert ranges.assign_ranges(feed, rs).count() == 7
