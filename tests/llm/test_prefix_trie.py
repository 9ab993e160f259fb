"""The prefix trie against one built in memory."""

import hashlib
import random
from collections import Counter, defaultdict

from matchlake.llm.prefix_trie import MessageQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, ids string"


def _plain(conversations):
    """The trie's rows, from conversation ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, ids in members.items()
    }


def test_random_conversations(spark):
    """Chat turns made up for the test; many share their beginnings."""
    r = random.Random(11)
    texts = ["Hi.", "Hello, how are you?", "", "é" * 50]
    conversations = {c: [(r.choice(["user", "assistant"]), r.choice(texts)) for _ in range(r.randint(0, 6))] for c in range(-20, 400)}
    conversations |= {1000 + i: [("system", "The same."), ("user", str(i % 90))] for i in range(300)}
    conversations[5000] = [("user", "long " * 1000)] * 200
    rows = [(c, t, role or None, text or None, "x", "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    for top in (5_000, 20, 1):
        got = [tuple(x) for x in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, max_top=top).collect()]
        assert len(got) == len(set(got)) and set(got) == _plain(conversations)


def test_rows_without_ids_and_no_rows(spark):
    turns = spark.createDataFrame([(None, None, "user", "a", "", ""), (None, 1, None, None, "", ""), (3, 1, "user", "a", "", "")], SCHEMA)
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(turns).collect()}
    assert got == {(3, 0): 2, (3, 1): 2, (None, 2): 1}
    assert prefix_trie(turns.limit(0)).count() == 0


def test_queue_spills_and_keeps_its_order():
    r, queue = random.Random(2), MessageQueue(in_memory=50)
    sent = defaultdict(list)
    for key in range(300):
        for message in range(r.randint(0, 5)):
            to = key + r.randint(1, 40)
            sent[to].append(message)
            queue.push((to, message))
        assert sorted(m for m, in queue.take((key,))) == sorted(sent[key])
    assert queue.runs
