"""The four archive jobs against plain-Python versions over whole tables."""

import json
import os
from collections import Counter

import pytest

from matchlake import entry_points as ep
from matchlake.plans import archive_jobs
from matchlake.sources import tables
from test_parsing import brute_status

VALID_SLOTS = {0, 1, 2, 3, 4, 128, 129, 130, 131, 132}
ANON = 4294967295


def _obj(line):
    return json.JSONDecoder().raw_decode(line.strip())[0]


def job_status(line, complete):
    """Syntax and type checks as for every job, then the job's own fields."""
    base = brute_status(line, required=())
    if base != "ok":
        return base
    return "ok" if complete(_obj(line)) else "incomplete"


def _players_ok(o, slots=False):
    pl = o.get("players")
    if pl is None or any(p is None for p in pl):
        return False
    if any(p.get("hero_id") is None or p.get("player_slot") is None for p in pl):
        return False
    return not slots or all(p["player_slot"] in VALID_SLOTS for p in pl)


def win_rate_complete(o):
    lobby = o.get("lobby_type")
    return lobby is not None and (lobby == 4 or (o.get("radiant_win") is not None and _players_ok(o)))


def fifth_pick_complete(o):
    lobby = o.get("lobby_type")
    if lobby is None:
        return False
    return lobby not in (0, 2) or (o.get("radiant_win") is not None and _players_ok(o, slots=True))


def named_complete(o):
    pl = o.get("players")
    return o.get("match_id") is not None and pl is not None and all(p is not None for p in pl)


def _rows(spark, d):
    return [r.line for r in tables.match_lines(spark, d).select("line").collect()]


def _won(p, radiant_win):
    return ((p["player_slot"] & 128) == 0) == radiant_win


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_win_rate_job(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    games, wins = Counter(), Counter()
    bad = coop = tour = bots = aband = 0
    for line in _rows(spark, d):
        if job_status(line, win_rate_complete) != "ok":
            bad += 1
            continue
        o = _obj(line)
        coop += o["lobby_type"] == 4
        tour += o["lobby_type"] == 2
        if o["lobby_type"] == 4:
            continue
        for p in o["players"]:
            games[p["hero_id"]] += 1
            wins[p["hero_id"]] += _won(p, o["radiant_win"])
            bots += p.get("leaver_status") is None
            aband += p.get("leaver_status") == 2
    out = archive_jobs.win_rate_job(tables.match_lines(spark, d))
    got = {r.hero_id: (r.games, r.wins) for r in out.result.collect()}
    assert got == {h: (games[h], wins[h]) for h in games}
    assert out.counters.first().asDict() == dict(
        malformed_lines=bad, coop_matches=coop, tournament_matches=tour,
        bot_players=bots, abandoned_players=aband)


def _lineup(players, base):
    heroes = []
    for s in range(5):
        h = 0
        for p in players:
            if p["player_slot"] == base + s:
                h = p["hero_id"]
        heroes.append(h)
    return sorted(heroes)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fifth_pick_job(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    games, wins = Counter(), Counter()
    bad = other = 0
    for line in _rows(spark, d):
        if job_status(line, fifth_pick_complete) != "ok":
            bad += 1
            continue
        o = _obj(line)
        if o["lobby_type"] not in (0, 2, 4):
            other += 1
        if o["lobby_type"] not in (0, 2):
            continue
        for base, side_won in ((0, o["radiant_win"]), (128, not o["radiant_win"])):
            lu = _lineup(o["players"], base)
            for i in range(5):
                key = (".".join(str(h) for j, h in enumerate(lu) if j != i), lu[i])
                games[key] += 1
                wins[key] += side_won
    out = archive_jobs.fifth_pick_job(tables.match_lines(spark, d))
    got = {(r.four, r.fifth_hero): (r.games, r.wins) for r in out.result.collect()}
    assert got == {k: (games[k], wins[k]) for k in games}
    docs = {}
    for (four, hero), g in games.items():
        docs.setdefault(four, []).append((str(hero), g, wins[(four, hero)]))
    want_report = {
        four: json.dumps(
            {"totals": {k: g for k, g, _ in sorted(e)}, "victories": {k: w for k, _, w in sorted(e)}},
            separators=(",", ":"),
        )
        for four, e in docs.items()
    }
    report = {r.four: r.report for r in ep.run_fifth_pick_job_report(spark, d).collect()}
    assert report == want_report
    c = out.counters.first()
    assert (c.malformed_lines, c.other_lobby_matches) == (bad, other)


@pytest.mark.parametrize("folder", FOLDERS)
def test_named_player_job(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    counts = Counter()
    bad = unique = 0
    for line in _rows(spark, d):
        if job_status(line, named_complete) != "ok":
            bad += 1
            continue
        o = _obj(line)
        seen = 0
        for p in o["players"]:
            if p.get("account_id") is None:
                break
            if p["account_id"] != ANON:
                counts[p["account_id"]] += 1
                seen += 1
        if seen and all(p.get("account_id") is not None for p in o["players"]):
            unique += 1
    out = archive_jobs.named_player_job(tables.match_lines(spark, d))
    assert {r.account_id: r.matches for r in out.result.collect()} == dict(counts)
    assert out.counters.first().asDict() == dict(
        malformed_lines=bad, accounts=len(counts), appearances=sum(counts.values()),
        unique_matches=unique)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sanity_check_and_status_counts(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    ids = Counter()
    statuses = Counter()
    for line in _rows(spark, d):
        st = brute_status(line, required=("match_id",))
        statuses[st] += 1
        if st == "ok":
            ids[_obj(line)["match_id"]] += 1
    got = {r.match_id: r.copies for r in ep.run_sanity_check_job(spark, d).collect()}
    assert got == {m: n for m, n in ids.items() if n > 1}
    got_st = {r.parse_status: r.lines for r in ep.run_parse_status_counts(spark, d).collect()}
    assert got_st == dict(statuses)


@pytest.mark.parametrize("folder", FOLDERS)
def test_job_counter_queries(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lines = _rows(spark, d)
    bad = sum(job_status(l, named_complete) != "ok" for l in lines)
    assert ep.run_named_player_job_counters(spark, d).first().malformed_lines == bad
    bad = sum(brute_status(l, required=("match_id",)) != "ok" for l in lines)
    assert ep.run_sanity_check_job_counters(spark, d).first().malformed_lines == bad
    wr = ep.run_win_rate_job_counters(spark, d).first()
    assert wr.malformed_lines == sum(job_status(l, win_rate_complete) != "ok" for l in lines)
    fp = ep.run_fifth_pick_job_counters(spark, d).first()
    assert fp.malformed_lines == sum(job_status(l, fifth_pick_complete) != "ok" for l in lines)
    from test_parsing import _page_kind

    kinds = Counter(_page_kind(r) for r in tables.api_pages(spark, d).collect())
    skips = ep.run_archive_pages_job_counters(spark, d).first().asDict()
    assert skips == dict(failed_pages=kinds["failed"], truncated_pages=kinds["truncated"],
                         error_object_pages=kinds["error_object"])
