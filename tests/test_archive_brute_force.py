"""Archive, range and store queries against plain-Python versions over the
same rows (sf0.01 and the odd table set)."""

import datetime as dt
import json
import os
import re

import pytest

from matchlake import entry_points as ep
from matchlake.sources import tables
from test_parsing import _is_int, _page_kind, brute_status, INT64

FOLDERS = ["sf0.01", "odd"]


def _decode(text):
    return json.JSONDecoder().raw_decode(text.strip())[0]


def _lines(spark, d):
    return [(r.source_file, r.line) for r in tables.match_lines(spark, d).collect()]


def _page_matches(spark, d):
    """(page_id, landed_at, position, element) of object elements of used pages."""
    out = []
    for r in tables.api_pages(spark, d).collect():
        if _page_kind(r) != "used":
            continue
        for i, e in enumerate(_decode(r.body)["result"]["matches"]):
            if isinstance(e, dict):
                out.append((r.page_id, r.landed_at, i, e))
    return out


def _int(v):
    return v if _is_int(v, INT64) else None


def _ranges(spark, d):
    return sorted({(r.lo, r.hi) for r in tables.seq_ranges(spark, d).collect()})


@pytest.mark.parametrize("folder", FOLDERS)
def test_reused_match_ids(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    pairs = set()
    for r in tables.match_records(spark, d).select("match_id", "match_seq_num").collect():
        if r.match_id is not None and r.match_seq_num is not None:
            pairs.add((r.match_id, r.match_seq_num))
    for _, line in _lines(spark, d):
        if brute_status(line) == "ok":
            o = _decode(line)
            pairs.add((o["match_id"], o["match_seq_num"]))
    for _, _, _, e in _page_matches(spark, d):
        if _int(e.get("match_id")) is not None and _int(e.get("match_seq_num")) is not None:
            pairs.add((e["match_id"], e["match_seq_num"]))
    by_id = {}
    for mid, s in pairs:
        by_id.setdefault(mid, []).append(s)
    want = {m: (len(s), min(s), max(s)) for m, s in by_id.items() if len(s) >= 2}
    got = {r.match_id: (r.seq_count, r.first_seq, r.last_seq)
           for r in ep.run_reused_match_ids(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_file_check(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    files = {}
    for f, line in _lines(spark, d):
        files.setdefault(f, []).append(line)
    want = {}
    for f, ls in files.items():
        m = re.match(r"^matches_(-?\d+)-(-?\d+)\.gz$", f)
        ok = [_decode(l)["match_seq_num"] for l in ls if brute_status(l) == "ok"]
        if m:
            lo, hi = int(m.group(1)), int(m.group(2))
            mis = sum(1 for s in ok if not lo <= s < hi)
        else:
            mis = len(ok)
        want[f] = (len(ls), len(ls) - len(ok), mis, len(ls) - len(set(ls)),
                   min(ok) if ok else None, max(ok) if ok else None)
    got = {r.source_file: (r.lines, r.bad_lines, r.misplaced, r.repeated, r.min_seq, r.max_seq)
           for r in ep.run_archive_file_check(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_match_store(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    best = {}
    for _, line in _lines(spark, d):
        if brute_status(line) == "ok":
            s = _decode(line)["match_seq_num"]
            if s not in best or line.encode() < best[s].encode():
                best[s] = line
    got = {r.match_seq_num: r for r in ep.run_load_match_store(spark, d).collect()}
    assert set(got) == set(best)
    for s, line in best.items():
        o, r = _decode(line), got[s]
        assert r.match_id == o["match_id"]
        st = o.get("start_time")
        if _is_int(st, INT64):
            assert r.start_time.replace(tzinfo=dt.timezone.utc).timestamp() == st
        else:
            assert r.start_time is None
        for k in ("duration", "lobby_type", "game_mode", "cluster", "leagueid"):
            v = o.get(k)
            assert getattr(r, k) == (v if _is_int(v, (-(2**31), 2**31 - 1)) else None), k
        pl = o.get("players")
        if pl is None:
            assert r.players is None
        else:
            assert len(r.players) == len(pl)
            for a, b in zip(r.players, pl):
                if b is None:
                    assert a is None
                else:
                    assert a.hero_id == b.get("hero_id") and a.account_id == b.get("account_id")
                    k = b.get("kills")
                    assert a.kills == (k if _is_int(k, (-(2**31), 2**31 - 1)) else None)


def _feed(spark, d, lines_rule_needs_id=False):
    seqs = set()
    for _, line in _lines(spark, d):
        req = ("match_id", "match_seq_num") if lines_rule_needs_id else ("match_seq_num",)
        if brute_status(line, req) == "ok":
            seqs.add(_decode(line)["match_seq_num"])
    return seqs


@pytest.mark.parametrize("folder", FOLDERS)
def test_range_progress_and_resume(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    feed = _feed(spark, d)
    feed |= {e["match_seq_num"] for _, _, _, e in _page_matches(spark, d)
             if _int(e.get("match_seq_num")) is not None}
    done = {(r.lo, r.hi) for r in tables.range_done(spark, d).collect()}
    top = max(feed) if feed else None

    def row(lo, hi):
        held = [s for s in feed if lo <= s < hi]
        return (len(held), (max(held) + 1) if held else lo, top is not None and top >= hi)

    want = {r: row(*r) for r in _ranges(spark, d)}
    got = {(r.lo, r.hi): (r.matches, r.next_seq, r.complete)
           for r in ep.run_range_progress(spark, d).collect()}
    assert got == want
    got2 = {(r.lo, r.hi): (r.matches, r.next_seq, r.complete)
            for r in ep.run_resume_download_plan(spark, d).collect()}
    assert got2 == {k: v for k, v in want.items() if k not in done}


@pytest.mark.parametrize("folder", FOLDERS)
def test_assign_and_rearchive(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rs = _ranges(spark, d)
    best = {}
    for _, line in _lines(spark, d):
        if brute_status(line) == "ok":
            s = _decode(line)["match_seq_num"]
            if s not in best or line.encode() < best[s].encode():
                best[s] = line
    want = {(s, lo, hi) for s in best for lo, hi in rs if lo <= s < hi}
    got = {(r.match_seq_num, r.lo, r.hi) for r in ep.run_assign_ranges(spark, d).collect()}
    assert got == want
    re_rows = ep.run_rearchive_lines(spark, d).collect()
    assert {(r.match_seq_num, r.lo, r.hi) for r in re_rows} == want
    assert all(r.line == best[r.match_seq_num] and r.range_label == f"{r.lo}-{r.hi}" for r in re_rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_pages_and_merge(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rs = _ranges(spark, d)
    pm = _page_matches(spark, d)
    seqs = {e["match_seq_num"] for _, _, _, e in pm if _int(e.get("match_seq_num")) is not None}
    want = {(f"{lo}-{hi}", s) for s in seqs for lo, hi in rs if lo <= s < hi}
    got = ep.run_archive_pages_job(spark, d).collect()
    assert {(r.range_label, r.match_seq_num) for r in got} == want
    assert len(got) == len(want)
    for r in got:
        assert json.loads(r.line)["match_seq_num"] == r.match_seq_num

    latest = {}
    for pid, landed, pos, e in pm:
        if _int(e.get("match_id")) is None or _int(e.get("match_seq_num")) is None:
            continue
        key = (landed, pid, pos)
        s = e["match_seq_num"]
        if s not in latest or key > latest[s][0]:
            latest[s] = (key, e)
    merged = {r.match_seq_num: r for r in ep.run_merge_pages_into_store(spark, d).collect()}
    recs = {r.match_seq_num for r in tables.match_records(spark, d).select("match_seq_num").collect()}
    assert set(merged) == recs | set(latest)
    for s, (_, e) in latest.items():
        assert merged[s].match_id == e["match_id"]
        assert merged[s].duration == (e.get("duration") if _is_int(e.get("duration"), INT64) else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_fetch_health_counts(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = tables.api_pages(spark, d).collect()
    kinds = [_page_kind(r) for r in rows]
    pm = _page_matches(spark, d)
    first = {}
    for r in sorted(rows, key=lambda r: (r.landed_at, r.page_id)):
        first.setdefault((r.start_at_seq, r.body), r.page_id)
    used_empty = sum(1 for r, k in zip(rows, kinds)
                     if k == "used" and len(_decode(r.body)["result"]["matches"]) == 0)
    want = dict(
        pages=len(rows), failed=kinds.count("failed"), truncated=kinds.count("truncated"),
        error_object=kinds.count("error_object"), used=kinds.count("used"), empty=used_empty,
        refetched=len(rows) - len(first), matches=len(pm),
        distinct_matches=len({e["match_seq_num"] for _, _, _, e in pm
                              if _int(e.get("match_seq_num")) is not None}),
    )
    assert ep.run_page_fetch_health(spark, d).first().asDict() == want
