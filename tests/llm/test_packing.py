"""Packed sequences hold every token once, without gaps."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm import packing
from matchlake.llm.tokens import token_ids, tokenizer_definition
from tests.llm.odd_rows import TEXTS, documents, no_documents


def test_tree_finds_the_first_fit():
    r = random.Random(7)
    for n in (1, 2, 3, 50, 300):
        lengths = sorted((r.randint(1, 100) for _ in range(n)), reverse=True)
        room, want = [], []
        for length in lengths:
            at = next((i for i, free in enumerate(room) if free >= length), len(room))
            if at == len(room):
                room.append(100)
            want.append((at, 100 - room[at]))
            room[at] -= length
        assert list(zip(*packing.first_fit_decreasing(lengths, 100))) == want


def packed(spark, docs, groups=2):
    return packing.pack(packing.cut(docs, token_ids(spark, F.col("text"), 2)), groups)


def test_round_trip_of_odd_rows(spark):
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    want = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for _, t, _ in TEXTS)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packed(spark, documents(spark)).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, ids))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    found = []
    for (_, total), parts in pieces.items():
        ids = sum((ids for _, ids in sorted(parts)), [])
        found += [ids[i : i + total] for i in range(0, len(ids), total)]
    # Rows with the same id and length can't be told apart, but their ids are all there.
    assert sum(map(len, found)) == sum(map(len, want)) and sorted(sum(found, [])) == sorted(sum(want, []))


def test_little_padding(spark):
    rows = [(i, "word " * (1 + i * 97 % 1500)) for i in range(1500)]
    found = packed(spark, spark.createDataFrame(rows, "doc_id long, text string"), 1)
    tokens, sequences = found.agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert tokens > 0.98 * packing.CAPACITY * sequences


def test_empty_table(spark):
    assert packed(spark, no_documents(spark), packing.group_count(no_documents(spark))).count() == 0
