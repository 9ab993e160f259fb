"""Randomised lines (made up for the test, many deliberately broken) must get
the same parse status from Spark as from the rule written over Python's JSON
decoder."""

import json
import random

from matchlake.functions import status as rules
from matchlake.sources.lines import with_status
from test_parsing import brute_status

VALUES = [
    lambda r: r.randint(-5, 140),
    lambda r: r.randint(2**31 - 2, 2**31 + 2),
    lambda r: 4294967295,
    lambda r: r.randint(2**63 - 2, 2**63 + 5),
    lambda r: -r.randint(0, 2**40),
    lambda r: float(r.randint(0, 9)),
    lambda r: r.random() * 10,
    lambda r: str(r.randint(0, 99)),
    lambda r: r.choice([True, False]),
    lambda r: None,
    lambda r: [],
    lambda r: {},
]


def _value(r, p_odd):
    if r.random() < p_odd:
        return r.choice(VALUES)(r)
    return r.randint(0, 130)


def _player(r, p_odd):
    if r.random() < 0.03:
        return r.choice([None, 7, "x", [1]])
    p = {}
    for k in ("account_id", "player_slot", "hero_id", "leaver_status", "kills"):
        if r.random() > 0.05:
            p[k] = _value(r, p_odd)
    return p


def _match(r):
    p_odd = r.choice([0.0, 0.05, 0.3])
    m = {}
    for k in ("match_id", "match_seq_num", "lobby_type", "duration", "start_time"):
        if r.random() > 0.05:
            m[k] = _value(r, p_odd)
    if r.random() > 0.05:
        m["radiant_win"] = r.choice([True, False]) if r.random() > p_odd else _value(r, 1.0)
    if r.random() > 0.05:
        m["players"] = (
            [_player(r, p_odd) for _ in range(r.randint(0, 11))]
            if r.random() > 0.05
            else r.choice([None, 5, "p", {}])
        )
    return m


def _line(r):
    text = json.dumps(_match(r), separators=r.choice([(",", ":"), (", ", ": ")]))
    roll = r.random()
    if roll < 0.08:
        text = text[: r.randint(0, len(text))]
    elif roll < 0.12:
        text += r.choice([" x", "}", " {}", "\n"])
    elif roll < 0.16:
        text = r.choice([" ", "\t", "  \r"]) + text
    elif roll < 0.18:
        text = "[" + text + "]"
    elif roll < 0.20:
        text = text.replace('"match_id"', "match_id", 1)
    return text


def test_random_lines_match_rule(spark):
    r = random.Random(20240611)
    lines = [_line(r) for _ in range(600)]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [row.parse_status for row in with_status(df, rules.need_id_and_seq).collect()]
    want = [brute_status(l) for l in lines]
    mismatches = [(l, g, w) for l, g, w in zip(lines, got, want) if g != w]
    assert not mismatches, mismatches[:5]
    assert len(set(want)) == 4


def _body(r):
    """A page body: usually a well-formed response, sometimes broken on purpose."""
    elems = []
    for _ in range(r.randint(0, 6)):
        roll = r.random()
        if roll < 0.8:
            m = {"match_seq_num": r.choice([r.randint(1, 10**9), str(r.randint(1, 9)), None, 1.5]),
                 "match_id": r.randint(1, 10**10), "players": [], "radiant_name": r.choice(["{brace}", "x"])}
            if r.random() < 0.1:
                del m["match_seq_num"]
            elems.append(m)
        else:
            elems.append(r.choice([None, 3, "text", [1, 2], '{"match_seq_num": 5}', ' \n{"match_id": 1}', '\t{', 'a {"b": 1}']))
    result = {"status": 1, "matches": elems}
    roll = r.random()
    if roll < 0.08:
        result.pop("matches")
    elif roll < 0.14:
        result["matches"] = r.choice(["none", 5, {"a": 1}, None])
    doc = {"result": result} if r.random() > 0.05 else {"result": r.choice([[], "x", None])}
    text = json.dumps(doc)
    roll = r.random()
    if roll < 0.08:
        text = text[: r.randint(0, len(text) - 1)]
    elif roll < 0.12:
        text += " trailing"
    elif roll < 0.15:
        text = "<html>503</html>"
    return text


def test_random_pages_match_rule(spark):
    from test_parsing import _is_int, _page_kind, INT64
    from matchlake.sources import pages as page_src

    r = random.Random(99)
    rows = [(i, 200 if r.random() > 0.05 else 503, _body(r)) for i in range(400)]
    df = spark.createDataFrame(
        [(i, None, 0, s, b) for i, s, b in rows],
        "page_id long, landed_at timestamp, start_at_seq long, http_status int, body string",
    )
    kinds = {row.page_id: row.page_kind for row in page_src.classify_pages(df).collect()}

    class P:
        def __init__(self, s, b):
            self.http_status, self.body = s, b

    want_elems = {}
    for i, s, b in rows:
        k = _page_kind(P(s, b))
        assert kinds[i] == k, (b[:200], kinds[i], k)
        if k == "used":
            for pos, e in enumerate(json.JSONDecoder().raw_decode(b.lstrip())[0]["result"]["matches"]):
                if isinstance(e, dict):
                    seq = e.get("match_seq_num")
                    want_elems[(i, pos)] = seq if _is_int(seq, INT64) else None
    got = {(row.page_id, row.position): row.match_seq_num
           for row in page_src.unnest_pages(df).collect()}
    assert got == want_elems
    assert len(set(kinds.values())) == 4
