"""Exact copies against a plain grouping."""

import hashlib

import pytest
from pyspark.sql import functions as F

from matchlake.llm import exact_dedup
from tests.llm.odd_rows import TEXTS, documents, no_documents


def bare(text):
    return (text or "").translate(dict.fromkeys([0x20, *range(9, 14)]))


@pytest.mark.parametrize("full", [False, True])
def test_copies_equal_plain_groups(spark, monkeypatch, full):
    """A full filter lets every row into the comparison; the result stays the same."""
    if full:
        monkeypatch.setattr(exact_dedup, "hash_filter", lambda hashes: (b"\xff" * 8192, 1 << 16))
    groups = {}
    for i, text, _ in TEXTS:
        groups.setdefault(bare(text), []).append((-len(text or ""), i is None, i or 0, i))
    found = exact_dedup.mark_copies(documents(spark)).collect()
    digest = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[3], len(v)) for k, v in groups.items()}
    assert len(found) == len(TEXTS)
    assert all((r.keep_id, r.group_size) == digest[r.text_sha256] for r in found)
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found if r.kept}) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)

    stay = exact_dedup.drop_copies(documents(spark))
    assert stay.columns == documents(spark).columns
    key = lambda x: (x is not None, x or 0)
    assert sorted((r.doc_id for r in stay.collect()), key=key) == sorted((r.doc_id for r in found if r.kept), key=key)


def test_empty_table(spark):
    assert exact_dedup.mark_copies(no_documents(spark)).count() == exact_dedup.drop_copies(no_documents(spark)).count() == 0


@pytest.mark.parametrize("part_rows", [10_000_000, 7_000])
def test_few_unique_rows_are_marked_at_any_size(spark, monkeypatch, workdir, part_rows):
    """Hashes repeat within and across files, one very often; the table fills many blocks."""
    monkeypatch.setattr(exact_dedup, "PART_ROWS", part_rows)
    key = "case when id % 3 = 0 then 0 when id % 10 = 1 then id % 1000 else id end"
    spark.range(0, 40_000, 1, 13).selectExpr(f"{key} as key", "'text' as text").write.parquet(f"{workdir}/rows")
    for table in (spark.read.parquet(f"{workdir}/rows"), spark.read.parquet(f"{workdir}/rows").repartition(5)):
        assert len(exact_dedup._parts(table.select("key"), 40_000)) in ((1,) if part_rows > 40_000 else (5, 7))
        tested = exact_dedup.with_repeats_marked(table, F.xxhash64("key"))
        counts = tested.groupBy("key").agg(F.count("*").alias("n"), F.min("again").alias("again"))
        assert tested.count() == 40_000
        assert counts.where("n > 1 and not again").count() == 0
        assert counts.where("n = 1 and again").count() < 0.01 * counts.count()


def test_parts_give_the_same_documents(spark, monkeypatch, workdir):
    documents(spark).repartition(6).write.parquet(f"{workdir}/docs")
    docs = spark.read.parquet(f"{workdir}/docs")
    whole = sorted(map(str, exact_dedup.drop_copies(docs).collect()))
    monkeypatch.setattr(exact_dedup, "PART_ROWS", 8)
    assert len(exact_dedup._parts(docs, 47)) > 3
    assert sorted(map(str, exact_dedup.drop_copies(docs).collect())) == whole
