"""Preference pairs, over conversations made up for the test."""

import re

from matchlake.llm.preferences import conversations, preference_examples

PAIRS = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
ASK, GOOD, BAD = ("user", "Which way?"), ("assistant", "Left."), ("assistant", "Who knows.")


def shown(turns):
    return "".join(f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in turns)


def test_pairs(spark):
    rows = [
        (1, [ASK, GOOD], [ASK, BAD]),
        (2, [ASK, GOOD, ASK, GOOD], [ASK, GOOD, ASK, BAD, ASK]),
        (3, [ASK, GOOD], [ASK, GOOD]),
        (4, [ASK], [ASK, GOOD]),
        (5, None, []),
        (6, [(None, None), GOOD], [(None, None), BAD]),
        (7, [GOOD], [BAD]),
        (None, [ASK, GOOD], None),
    ]
    found = {r.pair_id: r for r in preference_examples(spark.createDataFrame(rows, PAIRS)).collect()}
    for pair, chosen, rejected in rows:
        chosen, rejected, r = chosen or [], rejected or [], found[pair]
        n = 0
        while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
            n += 1
        assert r.prompt_turns == n and r.prompt == shown(chosen[:n])
        for turns, segments in ((chosen[n:], r.chosen), (rejected[n:], r.rejected)):
            assert "".join(s.text for s in segments) == shown(turns)
            assert [s.text for s in segments if s.learned] == [(text or "") + "<|im_end|>\n" for role, text in turns if role == "assistant"]
        assert r.usable == all(any(role == "assistant" for role, _ in turns[n:]) for turns in (chosen, rejected))


def test_turns_in_order(spark):
    rows = [(1, 1, *GOOD), (1, 0, *ASK), (1, 1, *GOOD), (None, 0, *ASK), (2, None, None, None)]
    found = conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {1: [ASK, GOOD], 2: [(None, None)]}


def test_no_python_in_the_plan(spark, capsys):
    preference_examples(spark.createDataFrame([(1, [ASK], [ASK])], PAIRS)).explain("formatted")
    assert not re.search("EvalPython|InPandas|InArrow", capsys.readouterr().out)
