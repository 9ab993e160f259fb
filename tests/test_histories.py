"""Histories, gaps, items, fields and revisions against plain-Python versions."""

import json
import os
import random
from collections import Counter, defaultdict

import pytest

import compare
from matchlake import entry_points as ep
from matchlake.__main__ import main
from matchlake.functions.schema import MATCH_COLUMNS, MATCH_SCHEMA
from matchlake.operators import form, gaps, items
from matchlake.plans import store
from matchlake.sources import inventory, tables
from matchlake.sources import pages as page_src
from test_jobs_brute_force import _obj, _rows, _won, job_status, win_rate_complete
from test_parsing import brute_status

FOLDERS = ["sf0.01", "odd"]


def _lines(spark, *lines):
    return spark.createDataFrame([("t.gz", line) for line in lines], "source_file string, line string")


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_match_comes_whole_from_the_best_source(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = {}
    sources = {
        "store": tables.match_records(spark, d),
        "archive": ep.run_load_match_store(spark, d),
        "page": store.latest_page_copies(tables.api_pages(spark, d)),
    }
    for origin, df in sources.items():
        for r in df.select(*MATCH_COLUMNS).collect():
            want[r.match_seq_num] = (*r, origin)
    found = ep.run_build_match_history(spark, d)
    assert found.columns == [*MATCH_COLUMNS, "origin"]
    assert {r.match_seq_num: tuple(r) for r in found.collect()} == want
    assert found.count() == len(want)


def test_later_pages_merge_into_a_built_history(spark, sf001, workdir):
    out = os.path.join(workdir, "history")
    args = ["--matches", tables.table_path(sf001, "match_records"), "--pages", tables.table_path(sf001, "api_pages")]
    assert main(["build-history", *args, "--lines-table", tables.table_path(sf001, "match_lines"), "--out", out]) == 0
    before = spark.read.parquet(os.path.join(out, "matches")).select(*MATCH_COLUMNS)
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert bad.columns == ["source_file", "line", "parse_status"] and bad.where("parse_status = 'ok'").isEmpty()
    want = compare.rows_of_spark(before)
    merged = store.run_merge_pages_into_store(spark, os.path.join(out, "matches"), tables.api_pages(spark, sf001))
    assert compare.rows_of_spark(merged) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_revised_fields(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    values = defaultdict(set)

    def add(df):
        for r in df.select(*MATCH_COLUMNS).collect():
            for name in MATCH_COLUMNS:
                values[r.match_seq_num, name].add(repr(r[name]))

    add(tables.match_records(spark, d))
    ok = [line for line in _rows(spark, d) if brute_status(line) == "ok"]
    add(store.typed_rows(_lines(spark, *ok), "line"))
    elements = page_src.page_elements(tables.api_pages(spark, d)).where("match_id is not null and match_seq_num is not null")
    add(page_src.typed_page_matches(elements))
    want = {key: len(found) for key, found in values.items() if len(found) > 1}
    got = {(r.match_seq_num, r.field): r.value_count for r in ep.run_revised_matches(spark, d).collect()}
    assert got == want


def test_players_that_lack_different_fields_differ(spark):
    from matchlake.operators.revisions import revised_matches

    # Made up for the test: the same number under another name, and null against an empty list.
    player = lambda **known: {f.name: known.get(f.name) for f in MATCH_SCHEMA["players"].dataType.elementType.fields}
    rows = [
        {"match_seq_num": 1, "players": [player(kills=3)]},
        {"match_seq_num": 1, "players": [player(deaths=3)]},
        {"match_seq_num": 1, "players": None},
        {"match_seq_num": 1, "players": []},
        {"match_seq_num": 2, "players": [None, player()]},
        {"match_seq_num": 2, "players": [player(), None]},
        {"match_seq_num": 3, "players": None},
        {"match_seq_num": 3, "players": None},
    ]
    copies = spark.createDataFrame([tuple(r.get(c) for c in MATCH_COLUMNS) for r in rows], MATCH_SCHEMA)
    assert sorted(map(tuple, revised_matches(copies).collect())) == [(1, "players", 4), (2, "players", 2)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_win_rates(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert _item_counts(ep.run_hero_item_win_rate(spark, d)) == _brute_items(_rows(spark, d))


def _item_counts(df):
    return {(r.hero_id, r.item_id): (r.games, r.wins) for r in df.collect()}


def _brute_items(lines):
    games, wins = Counter(), Counter()
    for line in lines:
        if job_status(line, win_rate_complete) != "ok" or _obj(line)["lobby_type"] == 4:
            continue
        match = _obj(line)
        for p in match["players"]:
            held = {p.get(f"item_{i}") for i in range(6) if type(p.get(f"item_{i}")) is int}
            for item in held - {0}:
                if -(2**31) <= item < 2**31:
                    games[p["hero_id"], item] += 1
                    wins[p["hero_id"], item] += _won(p, match["radiant_win"])
    return {key: (n, wins[key]) for key, n in games.items()}


def test_wrongly_typed_items_are_left_out_alone(spark):
    # Matches made up for the test.
    odd = ["7", 2**40, 1.5, None, [3], {"a": 1}, True, -4]
    players = [
        {"hero_id": h, "player_slot": slot, "item_0": 5, "item_1": value, "item_2": 5, "item_3": 9, "item_5": 0}
        for h, (slot, value) in enumerate(zip([0, 1, 2, 3, 128, 129, 130, 131], odd), 1)
    ]
    match = {"match_id": 1, "match_seq_num": 1, "lobby_type": 0, "radiant_win": True, "players": players}
    lines = [json.dumps(match), json.dumps(match | {"players": []}), json.dumps(match | {"lobby_type": 4})]
    assert _item_counts(items.hero_item_win_rate(_lines(spark, *lines))) == _brute_items(lines)


def test_field_inventory_of_odd_lines(spark):
    # Lines made up for the test.
    lines = [
        '{"a": 1, "a": "x", "b": {"c": [1, 2.5, {"D": null}], "": true}} trailing',
        '\t{"a": "y", "b": [], "n": ' + "9" * 5000 + "}",
        '{"a": NaN}', "{'a': 1}", '[{"a": 1}]', '{"a": 1', "", None, "null",
    ]
    got = {(r.path, r.json_type): (r.lines, r.occurrences) for r in inventory.field_inventory(_lines(spark, *lines)).collect()}
    assert got == {
        ("a", "string"): (2, 2), ("b", "object"): (1, 1), ("b", "array"): (1, 1), ("n", "number"): (1, 1),
        ("b.c", "array"): (1, 1), ("b.", "boolean"): (1, 1), ("b.c[]", "number"): (1, 2),
        ("b.c[]", "object"): (1, 1), ("b.c[].D", "null"): (1, 1),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_inventory_of_the_archive(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    kinds = {"dict": "object", "list": "array", "str": "string", "int": "number", "float": "number", "bool": "boolean", "NoneType": "null"}

    def fields(path, value):
        yield path, kinds[type(value).__name__]
        if isinstance(value, dict):
            for name, inner in value.items():
                yield from fields(f"{path}.{name}", inner)
        elif isinstance(value, list):
            for inner in value:
                yield from fields(f"{path}[]", inner)

    lines, occurrences = Counter(), Counter()
    for line in _rows(spark, d):
        try:
            found = Counter(f for name, value in _obj(line).items() for f in fields(name, value))
        except (ValueError, AttributeError):
            continue
        lines.update(found.keys())
        occurrences.update(found)
    got = {(r.path, r.json_type): (r.lines, r.occurrences) for r in ep.run_archive_field_inventory(spark, d).collect()}
    assert got == {f: (lines[f], n) for f, n in occurrences.items()}


def _runs(positions):
    starts = sorted(p for p in positions if p - 1 not in positions)
    ends = sorted(p + 1 for p in positions if p + 1 not in positions)
    return list(zip(starts, ends))


def test_gaps_of_random_spans(spark):
    r = random.Random(3)
    span = lambda longest: (lo := r.randint(0, 120), lo + r.randint(-3, longest))
    for n in (0, 1, 4, 25):
        asked, done, pages = ([span(longest) for _ in range(n)] for longest in (40, 15, 6))
        table = lambda rows: spark.createDataFrame(rows, "lo long, hi long")
        held = lambda rows: {p for lo, hi in rows for p in range(lo, hi)}
        want = _runs(held(asked) - held(done) - held(pages))
        found = gaps.feed_gap_plan(table(asked), table(done), table(pages))
        assert sorted(map(tuple, found.collect())) == want


def test_pages_deliver_up_to_their_last_match(spark, workdir):
    # Pages made up for the test.
    body = lambda *seqs: json.dumps({"result": {"matches": [{"match_seq_num": s} for s in seqs]}})
    rows = [(1, 200, 10, body(12, 15)), (2, 200, 20, body(5)), (3, 503, 30, body(35)), (4, 200, 40, body()), (5, 200, 50, body("52", 51))]
    pages = spark.createDataFrame(rows, "page_id long, http_status int, start_at_seq long, body string")
    ranges = spark.createDataFrame([(8, 60)], "lo long, hi long")
    plan = gaps.feed_gap_plan(ranges, ranges.limit(0), page_src.page_spans(pages))
    assert sorted(map(tuple, plan.collect())) == [(8, 10), (16, 50), (52, 60)]
    gaps.write_download_config(plan, os.path.join(workdir, "config"))
    (document,) = spark.read.text(os.path.join(workdir, "config")).collect()
    assert json.loads(document.value) == {"ranges": [[8, 10], [16, 50], [52, 60]]}


def test_form_across_stretches_of_the_feed(spark, sf001, monkeypatch):
    whole = compare.rows_of_spark(ep.run_player_form_history(spark, sf001))
    monkeypatch.setattr(form, "STRETCH", 50_000)
    assert compare.rows_of_spark(ep.run_player_form_history(spark, sf001)) == whole
