"""Token files: exact round trips, damage is noticed, boundaries are found without an index."""

import os
import zlib

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from matchlake.llm import separator_scan, token_blocks
from matchlake.llm.tokens import tokenizer_definition
from tests.llm.odd_rows import TEXTS, documents, no_documents


@pytest.mark.parametrize("kind", ["one id", "one token", "skewed", "even", "many rare"])
def test_blocks_round_trip(kind):
    r = np.random.default_rng(8)
    ids = {
        "one id": np.full(100_000, 7),
        "one token": np.array([49_407]),
        "skewed": np.minimum(r.zipf(1.3, 200_001), 49_407),
        "even": r.integers(0, 49_408, 70_000),
        "many rare": np.r_[np.zeros(3_000_000, int), np.arange(49_408)],
    }[kind].astype(np.uint32)
    table = token_blocks.frequency_table(ids)
    assert table.sum() == 1 << token_blocks.SCALE and (table[np.unique(ids)] > 0).all()
    block = token_blocks.encode_block(ids, table)
    assert (token_blocks.decode_block(len(ids), table, **block) == ids).all()
    if len(block["words"]) > 100:
        damaged = block["words"][:50] + bytes([block["words"][50] ^ 1]) + block["words"][51:]
        with pytest.raises((ValueError, IndexError)):
            token_blocks.decode_block(len(ids), table, **block | {"words": damaged})


def test_a_shard_of_many_blocks_and_tables(monkeypatch):
    monkeypatch.setattr(token_blocks, "BLOCK_TOKENS", 200)
    monkeypatch.setattr(token_blocks, "TABLE_TOKENS", 1000)
    r = np.random.default_rng(11)
    docs = [(i, r.integers(0, 300, n).astype(np.uint32)) for i, n in enumerate([*r.integers(1, 90, 100), 5000, 1, 1])]
    found, start = [], 0
    blocks = list(token_blocks._coded(iter(docs), 3))
    for number, b in enumerate(blocks):
        assert (b["shard"], b["block"], b["start"]) == (3, number, start)
        table = np.frombuffer(zlib.decompress(b["frequencies"]), "<u4").astype(np.uint64)
        ids = token_blocks.decode_block(b["n_tokens"], table, *(b[k] for k in ("states", "words", "segment_words", "checksums")))
        found += zip(b["doc_ids"], np.split(ids, np.cumsum(b["doc_tokens"])[:-1]))
        start += b["n_tokens"]
    assert len(blocks) > 10 and len(found) == len(docs)
    assert all(i == j and (a == b).all() for (i, a), (j, b) in zip(found, docs))


def test_files_of_odd_rows(spark, workdir):
    path = os.path.join(workdir, "tokens")
    token_blocks.write_token_blocks(documents(spark), path, 1)
    rows = token_blocks.read_token_blocks(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    ids = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    order = lambda x: (x[0] is not None, x[0] or 0, x[1])
    want = sorted(((i, ids(t)) for i, t, _ in TEXTS), key=order)
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows), key=order) == want
    assert [r.doc_id for r in rows] == [i for i, _ in want]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]


def test_empty_files(spark, workdir):
    path = os.path.join(workdir, "tokens")
    token_blocks.write_token_blocks(no_documents(spark), path, 1)
    assert token_blocks.read_token_blocks(spark, path).count() == 0


def test_separators_across_blocks(spark, workdir):
    r = np.random.default_rng(9)
    want = []
    for name, n in (("a", 1000), ("b", 64), ("c", 1), ("d", 0), ("e", 500)):
        ids = r.choice([5, 6, 9], n, p=[0.5, 0.45, 0.05]).astype("<u2")
        if name == "e":
            ids[ids == 9] = 5  # a file without a separator
        ids.tofile(os.path.join(workdir, name))
        start = 0
        for end in np.flatnonzero(ids == 9):
            want.append((name, start, int(end) - start, True))
            start = int(end) + 1
        if start < n:
            want.append((name, start, n - start, False))
    for block in (1, 7, 64, 1 << 20):
        rows = separator_scan.document_lengths(spark, workdir, 9, block_tokens=block).collect()
        assert sorted((os.path.basename(x.file), x.start, x.n_tokens, x.ended) for x in rows) == sorted(want)


def test_a_file_of_more_than_2_gb(spark, workdir):
    """A sparse file, which takes no room on disk."""
    n, ends = (1 << 30) + 1000, [5, 1 << 20, (1 << 30) + 7]
    with open(os.path.join(workdir, "large"), "wb") as f:
        for end in ends:
            f.seek(2 * end)
            f.write(b"\x09\x00")
        f.truncate(2 * n)
    rows = separator_scan.document_lengths(spark, workdir, 9).orderBy("start").collect()
    starts = [0, *(end + 1 for end in ends)]
    assert [(r.start, r.n_tokens, r.ended) for r in rows] == [(s, e - s, e < n) for s, e in zip(starts, [*ends, n])]


def test_a_store_that_only_spark_reads(spark, workdir):
    np.array([5, 9, 6, 6, 9, 5], "<u2").tofile(os.path.join(workdir, "ids"))
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tokens.link./ids", f"file:{workdir}")
    rows = separator_scan.document_lengths(spark, "viewfs://tokens/ids", 9, block_tokens=2).orderBy("start").collect()
    assert [(r.start, r.n_tokens, r.ended) for r in rows] == [(0, 1, True), (2, 2, True), (5, 1, False)]


def test_blocks_of_a_file_in_another_store(spark, workdir):
    """A store with a name of its own, which Spark and the workers each reach by their own client."""
    ids = np.full(10_000, 5, "<u2")
    ids[[70, 4_000, 9_998]] = 9
    ids.tofile(os.path.join(workdir, "ids"))
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.blocks.link./ids", f"file:{workdir}")

    def opener(name):
        return fs.SubTreeFileSystem(workdir, fs.LocalFileSystem()), name.removeprefix("viewfs://blocks/ids/")

    found = separator_scan.document_lengths(spark, "viewfs://blocks/ids", 9, block_tokens=500, opener=opener)
    assert [(r.start, r.n_tokens, r.ended) for r in found.orderBy("start").collect()] == [(0, 70, True), (71, 3929, True), (4001, 5997, True), (9999, 1, False)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "substring(content" not in plan and "Repartition" in plan


def test_names_of_stores():
    store, path = separator_scan.open_store("file:/data/a b")
    assert isinstance(store, fs.LocalFileSystem) and path == "/data/a b"
    assert not separator_scan.can_read_ranges("viewfs://tokens/ids/a", separator_scan.open_store)


def test_half_an_id_is_an_error(spark, workdir):
    with open(os.path.join(workdir, "odd"), "wb") as f:
        f.write(b"\x01\x00\x02")
    with pytest.raises(Exception, match="not whole ids"):
        separator_scan.document_lengths(spark, workdir, 9).collect()
