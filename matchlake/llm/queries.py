"""The corpus operators as queries over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import exact_dedup, licences, mixing, packing, page_text, quality, secret_scan, simhash, token_blocks
from matchlake.llm.tokens import token_ids
from matchlake.session import scratch_dir

#: Ids that end a document in packed sequences and in token files.
PACKED_END, WRITTEN_END = 2, 1


def _table(spark: SparkSession, tables: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet").select(*columns)


def licence_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence texts and notices found in documents, with their similarity and lines."""
    return licences.find_licences(_table(spark, tables, "documents", "doc_id", "text"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, limits and the rules' verdict for every document."""
    scored = quality.score_documents(_table(spark, tables, "documents", "doc_id", "text"))
    counts = [F.col(f"signals.{c}") for c in quality.SIGNALS[:5]]
    return scored.select("doc_id", *counts, "base_failed", "kept", "probability")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the copy that stays and the size of its group."""
    return exact_dedup.mark_copies(_table(spark, tables, "documents", "doc_id", "text"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    docs = _table(spark, tables, "documents", "doc_id", "text")
    pieces = packing.cut(docs, token_ids(spark, F.col("text"), PACKED_END))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests, packing.group_count(docs))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes."""
    plan = mixing.mix_sources(_table(spark, tables, "documents", "doc_id", "text", "source"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "finish")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, tables, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables, "pages", "page_id", "url", "html")
    texts = pages.select("page_id", "url", page_text.main_text(spark, F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's ids, written to compressed token files and read back."""
    path = os.path.join(scratch_dir(spark, "token-blocks"), "blocks")
    token_blocks.write_token_blocks(_table(spark, tables, "documents", "doc_id", "text"), path, WRITTEN_END)
    docs = token_blocks.read_token_blocks(spark, path)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and where all of them are."""
    found = secret_scan.find_secrets(_table(spark, tables, "documents", "doc_id", "text"))
    patterns = secret_scan.KINDS[:3]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in patterns],
        F.sha2(written(of(*patterns)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
