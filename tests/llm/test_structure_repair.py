"""Conversation repair against a search that remembers every way in full."""

import random

from matchlake.llm.structure_repair import Repair, repair_conversations, repair_report

NEXT = {"s": {"": "s"}, "u": {"": "u", "s": "u", "a": "u"}, "a": {"u": "a"}}


def _cheapest(rows):
    """(cost, letters) of the best edits of (role, fault) rows."""

    def with_insertions(ways):
        for _ in range(3):
            for end, (cost, letters) in list(ways.items()):
                to = "a" if end == "u" else "u"
                ways[to] = min(ways.get(to, (10**9, "")), (cost + 3, letters + "I"))
        return ways

    ways = with_insertions({"": (0, "")})
    for role, fault in rows:
        found = {}
        for end, (cost, letters) in ways.items():
            offers = [(end, cost + 4, "D")]
            if fault not in ("blank", "duplicate"):
                more = cost + (3 if fault else 0)
                offers.append(("a" if end == "u" else "u", more + 3, "R"))
                if end in NEXT.get(role[:1], {}):
                    offers.append((NEXT[role[:1]][end], more, "K"))
            for to, price, letter in offers:
                found[to] = min(found.get(to, (10**9, "")), (price, letters + letter))
        ways = with_insertions(found)
    return min(ways[end] for end in ("", "a") if end in ways)


def test_random_conversations_get_the_cheapest_edits():
    r = random.Random(5)
    for _ in range(3000):
        rows = [
            (r.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), r.choice([None, None, "blank", "duplicate", "truncated"]))
            for _ in range(r.randint(0, 14))
        ]
        search = Repair()
        edits = [e.letter for role, fault in rows for e in search.add(0, role, "text", fault)]
        edits += [e.letter for e in search.finish()]
        assert "".join(edits) == _cheapest(rows)[1], rows


def test_decided_edits_are_passed_on():
    search, held, passed = Repair(), 0, 0
    for i in range(20_000):
        passed += sum(1 for _ in search.add(i, ("user", "assistant")[i % 2], "Fine.", "truncated" if i % 7 == 0 else None))
        held = max(held, next(iter(search.ways.values()))[1].number - search.root.number)
    assert passed > 19_000 and held < 200


def test_odd_turns(spark):
    """Chat turns made up for the test."""
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi there."), (1, 2, "assistant", "Hello."),
        (2, 0, "user", None), (2, 5, None, "Lost role."), (2, 5, None, "Lost role."),
        (3, None, "assistant", "First."), (3, 4, "user", "Second"),
        (None, 0, "user", "No id."), (None, 1, "assistant", "None."),
        *[(4, i, "system", "word " * 2000 + f"{i}.") for i in range(300)],
    ]
    turns = spark.createDataFrame([(*r, "x", "x") for r in rows], "conv_id long, turn long, role string, text string, fault string, copy string")
    got = {r.conv_id: r for r in repair_report(repair_conversations(turns)).collect()}
    assert set(got) == {None, 1, 2, 3, 4}
    assert (got[1].audit, got[1].cost, got[1].gaps) == ("KKK", 0, 0)
    assert (got[2].blank, got[2].duplicate, got[2].gaps, got[2].illegal) == (1, 1, 4, 2)
    assert got[2].audit == _cheapest([("user", "blank"), ("", None), ("", "duplicate")])[1]
    assert got[3].audit == _cheapest([("assistant", None), ("user", "truncated")])[1]
    assert got[None].audit == "KK"
    assert got[4].audit == _cheapest([("system", None)] * 300)[1]


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(repair_conversations(turns)).count() == 0
