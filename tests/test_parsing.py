"""Parse statuses: the bad-line table and a brute-force check on the archive table."""

import json
import os

import pytest

from matchlake.functions import status as rules
from matchlake.operators import ranges
from matchlake.plans import archive_jobs, store
from matchlake.sources import pages as page_src
from matchlake.sources import tables
from matchlake.sources.lines import with_status

# Deliberately broken lines, made up for the test, with the status they get
# under a rule that needs match_id and players.
BAD_LINES = [
    ("", "not_object"),
    ("null", "not_object"),
    ("42", "not_object"),
    ("garbage", "not_object"),
    ("not json", "not_object"),
    ('[{"match_id":1,"players":[]}]', "not_object"),
    ('{"match_id":1,', "corrupt"),
    ('{"match_id":1,"players":7}', "corrupt"),
    ('{"match_id":1,"players":[{"hero_id":1},7]}', "corrupt"),
    ("{match_id:1,players:[]}", "corrupt"),
    ('{"match_id":"5","players":[]}', "corrupt"),
    ("{}", "incomplete"),
    ('{"match_id":1,"players":null}', "incomplete"),
    ('{"match_id":1,"players":[{"hero_id":1},null]}', "incomplete"),
    ('{"match_id":1,"players":[]} x', "ok"),
    ('{"match_id":4294967297,"players":[]}', "ok"),
    ('{"match_id":1,"players":[],"radiant_win":1}', "corrupt"),
    ('{"match_id":1,"players":[{"hero_id":3000000000}]}', "corrupt"),
    ('{"match_id":1,"players":[],"duration":"long"}', "ok"),
    ('  {"match_id":1,"players":[]}', "ok"),
]


def test_bad_line_table(spark):
    df = spark.createDataFrame([(l,) for l, _ in BAD_LINES], "line string")
    got = [r.parse_status for r in with_status(df, rules.need_id_and_players).collect()]
    assert got == [s for _, s in BAD_LINES]


INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


def _is_int(v, bounds):
    return isinstance(v, int) and not isinstance(v, bool) and bounds[0] <= v <= bounds[1]


def brute_status(line, required=("match_id", "match_seq_num")):
    """The status rule written directly over Python's JSON decoder."""
    if line is None or not line.lstrip(" \t\n\r\x0b\x0c").startswith("{"):
        return "not_object"
    try:
        obj, _ = json.JSONDecoder().raw_decode(line.lstrip(" \t\n\r\x0b\x0c"))
    except ValueError:
        return "corrupt"
    for k, b in (("match_id", INT64), ("match_seq_num", INT64), ("lobby_type", INT32)):
        if obj.get(k) is not None and not _is_int(obj[k], b):
            return "corrupt"
    if obj.get("radiant_win") is not None and not isinstance(obj["radiant_win"], bool):
        return "corrupt"
    pl = obj.get("players")
    if pl is not None:
        if not isinstance(pl, list):
            return "corrupt"
        for p in pl:
            if p is None:
                continue
            if not isinstance(p, dict):
                return "corrupt"
            for k, b in (("account_id", INT64), ("player_slot", INT32), ("hero_id", INT32),
                         ("leaver_status", INT32)):
                if p.get(k) is not None and not _is_int(p[k], b):
                    return "corrupt"
    if any(obj.get(k) is None for k in required):
        return "incomplete"
    return "ok"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statuses_match_brute_force(spark, data_root, folder):
    lines = tables.match_lines(spark, os.path.join(data_root, folder))
    got = archive_jobs.parse_match_lines(lines).select("line", "parse_status", "match_seq_num").collect()
    for r in got:
        assert r.parse_status == brute_status(r.line), r.line[:200]
        if r.parse_status == "ok":
            assert r.match_seq_num == json.JSONDecoder().raw_decode(r.line.strip())[0]["match_seq_num"]


def _page_kind(row):
    if row.http_status != 200:
        return "failed"
    body = row.body.lstrip(" \t\n\r")
    if not body.startswith("{"):
        return "truncated"
    try:
        obj, _ = json.JSONDecoder().raw_decode(body)
    except ValueError:
        return "truncated"
    res = obj.get("result")
    if not isinstance(res, dict) or not isinstance(res.get("matches"), list):
        return "error_object"
    return "used"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_kinds_and_elements_brute_force(spark, data_root, folder):
    pages = tables.api_pages(spark, os.path.join(data_root, folder))
    rows = pages.collect()
    kinds = {r.page_id: r.page_kind for r in page_src.classify_pages(pages).collect()}
    expected_elems = []
    for r in rows:
        assert kinds[r.page_id] == _page_kind(r), r.body[:200]
        if _page_kind(r) == "used":
            obj = json.JSONDecoder().raw_decode(r.body.lstrip())[0]
            for i, e in enumerate(obj["result"]["matches"]):
                if isinstance(e, dict):
                    s = e.get("match_seq_num")
                    expected_elems.append((r.page_id, i, s if _is_int(s, INT64) else None, e))
    got = page_src.unnest_pages(pages).collect()
    assert len(got) == len(expected_elems)
    exp = {(p, i): (s, e) for p, i, s, e in expected_elems}
    for r in got:
        s, e = exp[(r.page_id, r.position)]
        assert r.match_seq_num == s
        assert json.loads(r.match) == e


def test_page_fetch_health_adds_up(spark, sf001):
    h = page_src.page_fetch_health(tables.api_pages(spark, sf001)).first()
    assert h.failed + h.truncated + h.error_object + h.used == h.pages
    assert h.distinct_matches <= h.matches
    assert h.refetched >= 0 and h.empty <= h.used


def test_fail_mode_raises_on_bad_lines(spark):
    from matchlake.sources.lines import MalformedLinesError, parse_matches

    df = spark.createDataFrame([("f", l) for l, _ in BAD_LINES], "source_file string, line string")
    ok, bad = parse_matches(df, rules.need_id_and_players)
    assert ok.count() == sum(s == "ok" for _, s in BAD_LINES)
    assert bad.count() == sum(s != "ok" for _, s in BAD_LINES)
    with pytest.raises(MalformedLinesError):
        parse_matches(df, rules.need_id_and_players, on_error="fail")
    good = df.where(df.line.startswith('{"match_id":4294967297'))
    ok, bad = parse_matches(good, rules.need_id_and_players, on_error="fail")
    assert ok.count() == 1 and bad.count() == 0


def test_only_standard_json_is_ok(spark):
    """Lines made up for the test."""
    good = '{"match_id":1,"match_seq_num":2,"x":%s}'
    lines = {good % "1": "ok", good % "NaN": "corrupt", good % "-Infinity": "corrupt", (good % "1").replace('"', "'"): "corrupt"}
    df = spark.createDataFrame([("f", line) for line in lines], "source_file string, line string")
    assert {r.line: r.parse_status for r in archive_jobs.parse_match_lines(df).collect()} == lines


def test_extreme_and_wrongly_typed_values(spark):
    """Lines made up for the test."""
    line = '{"match_id":1,"match_seq_num":%d,"start_time":%d,"radiant_name":%s,"dire_name":"17"}'
    rows = [(0, 1_400_000_000, '"A \\"b\\""'), (1, 99999999999999999, "17"), (2, -99999999999999999, "true"), (3, 253402300800, '{"a":1}'), (4, 0, '"true"')]
    df = spark.createDataFrame([("f", line % r) for r in rows], "source_file string, line string")
    got = {r.match_seq_num: r for r in store.load_match_store(df).collect()}
    assert [got[i].radiant_name for i in range(5)] == ['A "b"', None, None, None, "true"]
    assert [got[i].start_time is None for i in range(5)] == [False, True, True, True, False]
    assert {r.dire_name for r in got.values()} == {"17"}


def test_very_long_number_in_a_file_name(spark):
    line = '{"match_id":1,"match_seq_num":25}'
    names = {"matches_10-99999999999999999999999.gz": 0, f"matches_10-{'9' * 60}.gz": 1, "matches_10-20.gz": 1}
    df = spark.createDataFrame([(n, line) for n in names], "source_file string, line string")
    got = ranges.archive_file_check(with_status(df, rules.need_id_and_seq)).collect()
    assert {r.source_file: r.misplaced for r in got} == names
