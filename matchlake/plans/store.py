"""Archiving matches by range, loading the typed store and merging pages into it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions import status as rules
from matchlake.functions.columns import range_label
from matchlake.functions.schema import MATCH_COLUMNS, MATCH_SCHEMA
from matchlake.operators.ranges import distinct_ranges, join_points_to_ranges
from matchlake.sources.lines import typed_rows, with_status
from matchlake.sources.pages import (
    ERROR_OBJECT,
    FAILED,
    TRUNCATED,
    classify_pages,
    elements_of,
    page_elements,
    typed_page_matches,
)
from matchlake.session import reliable_checkpoint
from matchlake.sources.writers import (
    committed_versions,
    version_path,
    write_archive,
    write_counters,
    write_table,
)


def place_in_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Tag rows with every range holding their match_seq_num (gaps drop, overlaps copy)."""
    placed = join_points_to_ranges(rows, distinct_ranges(ranges), "match_seq_num")
    return placed.select(
        range_label(F.col("lo"), F.col("hi")).alias("range_label"),
        "lo",
        "hi",
        "match_seq_num",
        "line",
    )


def archive_pages(pages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Whole page matches placed in each requested range, one row per (range, number).

    A number fetched twice, or in overlapping pages, is kept once: copies are
    reduced per number before the range join, so the join sees each match once.
    """
    return _archived(page_elements(pages), ranges)


def _archived(elements: DataFrame, ranges: DataFrame) -> DataFrame:
    elems = elements.where(F.col("match_seq_num").isNotNull())
    one = elems.groupBy("match_seq_num").agg(F.min("match").alias("line"))
    return place_in_ranges(one, ranges)


def page_skip_counts(pages: DataFrame) -> DataFrame:
    """Pages skipped as failed, truncated or error objects; one row."""
    return _skipped(classify_pages(pages))


def _skipped(kinds: DataFrame) -> DataFrame:
    return kinds.agg(
        F.count_if(F.col("page_kind") == FAILED).alias("failed_pages"),
        F.count_if(F.col("page_kind") == TRUNCATED).alias("truncated_pages"),
        F.count_if(F.col("page_kind") == ERROR_OBJECT).alias("error_object_pages"),
    )


def run_archive_pages(pages: DataFrame, ranges: DataFrame, out_dir: str) -> DataFrame:
    """Write one gzip JSON-lines folder per non-empty range and the skip counters.

    Pages are parsed once, into the checkpoint folder; both outputs come from there.
    """
    kinds = reliable_checkpoint(classify_pages(pages).select("page_id", "landed_at", "page_kind", "matches"))
    rows = _archived(elements_of(kinds), ranges)
    write_table(rows, os.path.join(out_dir, "archived"))
    archived = rows.sparkSession.read.parquet(os.path.join(out_dir, "archived"))
    write_archive(archived, os.path.join(out_dir, "archive"))
    write_counters(_skipped(kinds), os.path.join(out_dir, "counters"))
    return archived


def _ok_archive_lines(lines: DataFrame, once: bool = False) -> tuple[DataFrame, DataFrame]:
    """Ok lines with their number, and the others with their status.

    With ``once`` the lines are parsed once, into the checkpoint folder.
    """
    st = with_status(lines, rules.need_id_and_seq).select(
        "source_file", "line", "parse_status", F.col("m.match_seq_num").alias("match_seq_num")
    )
    if once:
        st = reliable_checkpoint(st)
    ok = st.where(F.col("parse_status") == "ok").select("source_file", "line", "match_seq_num")
    bad = st.where(F.col("parse_status") != "ok").select("source_file", "line", "parse_status")
    return ok, bad


def smallest_copy(ok: DataFrame) -> DataFrame:
    """One line per sequence number: the bytewise smallest of its copies."""
    return ok.groupBy("match_seq_num").agg(F.min("line").alias("line"))


def rearchive_lines(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Ok archive lines re-placed under the current ranges, one per (range, number)."""
    ok, _ = _ok_archive_lines(lines)
    return place_in_ranges(smallest_copy(ok), ranges)


def run_rearchive_lines(lines: DataFrame, ranges: DataFrame, out_dir: str) -> DataFrame:
    """Write the re-archived lines as gzip folders per range, with the set-aside lines."""
    ok, bad = _ok_archive_lines(lines, once=True)
    rows = place_in_ranges(smallest_copy(ok), ranges)
    write_table(rows, os.path.join(out_dir, "archived"))
    write_table(bad, os.path.join(out_dir, "set_aside"))
    archived = rows.sparkSession.read.parquet(os.path.join(out_dir, "archived"))
    write_archive(archived, os.path.join(out_dir, "archive"))
    return archived


def load_match_store(lines: DataFrame) -> DataFrame:
    """Typed match table from archive lines, one row per sequence number.

    Copies are reduced to the smallest line first, so only one line per match
    goes through the full typed parse.
    """
    ok, _ = _ok_archive_lines(lines)
    return typed_rows(smallest_copy(ok), "line")


def run_load_match_store(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed table and the quarantine of lines that are not ok."""
    ok, bad = _ok_archive_lines(lines, once=True)
    typed = typed_rows(smallest_copy(ok), "line")
    write_table(typed, os.path.join(out_dir, "matches"))
    write_table(bad, os.path.join(out_dir, "quarantine"))
    return typed.sparkSession.read.parquet(os.path.join(out_dir, "matches"))


def latest_page_copies(pages: DataFrame) -> DataFrame:
    """Per sequence number, the copy from the latest landed page (ties: larger
    page_id, then later position), typed; provenance columns kept."""
    elems = page_elements(pages).where(
        F.col("match_id").isNotNull() & F.col("match_seq_num").isNotNull()
    )
    order = F.struct("landed_at", "page_id", "position")
    best = elems.groupBy("match_seq_num").agg(
        F.max_by(F.struct("page_id", "landed_at", "position", "match"), order).alias("b")
    )
    return typed_page_matches(best.select("b.*"))


def _one_row_each(records: DataFrame, ok: DataFrame, pages: DataFrame) -> DataFrame:
    """One typed row per sequence number of any source, with the source's name as origin.

    The latest landed page copy comes before the smallest archived line, and that before
    the stored record, repeated rows collapsing to one.  Each source has its own column in
    one aggregate, so whole rows are shuffled once, and only texts that win are parsed.
    """
    elems = page_elements(pages).where(F.col("match_id").isNotNull() & F.col("match_seq_num").isNotNull())
    rows = (
        records.select(F.col("match_seq_num").alias("seq"), F.struct(*MATCH_COLUMNS).alias("stored"))
        .unionByName(ok.select(F.col("match_seq_num").alias("seq"), "line"), True)
        .unionByName(elems.select(F.col("match_seq_num").alias("seq"), "match", F.struct("landed_at", "page_id", "position").alias("landing")), True)
    )
    best = rows.groupBy("seq").agg(
        F.first("stored", ignorenulls=True).alias("stored"), F.min("line").alias("line"), F.max_by("match", "landing").alias("match")
    )
    origin = F.when(F.col("match").isNotNull(), "page").when(F.col("line").isNotNull(), "archive").otherwise("store")
    text = F.coalesce("match", "line")
    typed = typed_rows(best.select("stored", origin.alias("origin"), text.alias("text")), "text", "stored", "origin")
    taken = [F.when(F.col("origin") == "store", F.col(f"stored.{c}")).otherwise(F.col(c)).alias(c) for c in MATCH_COLUMNS]
    return typed.select(*taken, "origin")


def merge_pages_into_store(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Typed records with the latest landed copy of every page match upserted."""
    no_lines = records.sparkSession.createDataFrame([], "match_seq_num long, line string")
    return _one_row_each(records, no_lines, pages).drop("origin")


def build_match_history(records: DataFrame, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored records, archive lines and landed pages as one typed table, with the source of each row as origin."""
    ok, _ = _ok_archive_lines(lines)
    return _one_row_each(records, ok, pages)


def run_build_match_history(records: DataFrame, lines: DataFrame, pages: DataFrame, out_dir: str) -> DataFrame:
    """Write the history, which later pages can be merged into, and the quarantine of lines that are not ok."""
    ok, bad = _ok_archive_lines(lines, once=True)
    history = _one_row_each(records, ok, pages)
    write_table(history, os.path.join(out_dir, "matches"))
    write_table(bad, os.path.join(out_dir, "quarantine"))
    return records.sparkSession.read.parquet(os.path.join(out_dir, "matches"))


STORE_SCHEMA = T.StructType(
    list(MATCH_SCHEMA.fields)
    + [
        T.StructField("_landed_at", T.TimestampType()),
        T.StructField("_page_id", T.LongType()),
        T.StructField("_position", T.IntegerType()),
    ]
)


# Sequence numbers per store bucket: a micro-batch of newly landed pages covers
# a narrow stretch of the feed, so it touches only a few buckets.
STORE_BUCKET_WIDTH = 1_000_000


def _bucket(seq):
    return F.floor(seq / F.lit(STORE_BUCKET_WIDTH)).cast("long")


def _bucket_paths(spark: SparkSession, root: str, at_most: int | None = None) -> dict:
    """Newest committed folder of every bucket, among versions numbered at most at_most."""
    newest = {}
    jvm = spark.sparkContext._jvm
    for number, vpath in committed_versions(spark, root):
        if at_most is not None and number > at_most:
            continue
        hpath = jvm.org.apache.hadoop.fs.Path(vpath)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("bucket="):
                newest[int(name.split("=", 1)[1])] = os.path.join(vpath, name)
    return newest


def _read_buckets(spark: SparkSession, root: str, at_most: int | None = None) -> DataFrame:
    """The store as of version at_most: the newest committed folder of every bucket."""
    paths = sorted(_bucket_paths(spark, root, at_most).values())
    if not paths:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(*paths)


def _write_buckets(df: DataFrame, root: str, number: int) -> None:
    # Range partitioning on (bucket, number): a bucket holding a large share of
    # the rows is written by several tasks, each producing its own files.
    (
        df.withColumn("bucket", _bucket(F.col("match_seq_num")))
        .repartitionByRange("bucket", "match_seq_num")
        .write.mode("overwrite")
        .partitionBy("bucket")
        .parquet(version_path(root, number))
    )


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The typed matches of a store: the newest committed folder of every bucket."""
    return _read_buckets(spark, root).select(*MATCH_COLUMNS)


def start_store(records: DataFrame, root: str) -> None:
    """Write typed records as version 0 of a store, one row per sequence number.

    The store is split into buckets of STORE_BUCKET_WIDTH sequence numbers.
    """
    base = records.dropDuplicates(["match_seq_num"]).select(
        *MATCH_COLUMNS,
        F.lit(None).cast("timestamp").alias("_landed_at"),
        F.lit(None).cast("long").alias("_page_id"),
        F.lit(None).cast("int").alias("_position"),
    )
    _write_buckets(base, root, 0)


def upsert_pages(pages: DataFrame, root: str, number: int) -> None:
    """Upsert page matches into a store as the given version.

    Only the buckets the matches fall in are read, as of the version before, and
    written.  A page copy replaces the stored row when it landed later (ties:
    larger page_id, then later position); rows from typed records have no landing
    and always yield.  Pages that change nothing write nothing.
    """
    spark = pages.sparkSession
    typed = (
        latest_page_copies(pages)
        .select(
            *MATCH_COLUMNS,
            F.col("landed_at").alias("_landed_at"),
            F.col("page_id").alias("_page_id"),
            F.col("position").alias("_position"),
        )
        .persist()
    )
    touched = [r[0] for r in typed.select(_bucket(F.col("match_seq_num"))).distinct().collect()]
    paths = _bucket_paths(spark, root, number - 1)
    current_paths = sorted(paths[b] for b in touched if b in paths)
    reader = spark.read.schema(STORE_SCHEMA)
    current = reader.parquet(*current_paths) if current_paths else spark.createDataFrame([], STORE_SCHEMA)
    landing = F.struct("_landed_at", "_page_id", "_position")
    stored = current.select("match_seq_num", landing.alias("stored_landing"))
    winners = (
        typed.join(stored, "match_seq_num", "left")
        .where(
            F.col("stored_landing._landed_at").isNull()  # not stored, or from the typed records
            | (landing > F.col("stored_landing"))
        )
        .select(*STORE_SCHEMA.fieldNames())
        .persist()
    )
    if not winners.isEmpty():
        kept = current.join(winners.select("match_seq_num"), "match_seq_num", "left_anti")
        _write_buckets(kept.unionByName(winners), root, number)
    winners.unpersist()
    typed.unpersist()


def run_merge_pages_into_store(spark: SparkSession, store_root: str, pages: DataFrame) -> DataFrame:
    """Merge page matches into the store at a folder and return its new content.

    A folder with a plain typed table, as run_load_match_store writes it, becomes
    the store's first version.  A missing or empty folder is an error.  Earlier
    versions are read, never overwritten; the same pages again change nothing.
    """
    versions = committed_versions(spark, store_root)
    if not versions:
        start_store(spark.read.schema(MATCH_SCHEMA).parquet(os.path.join(store_root, "*.parquet")), store_root)
    upsert_pages(pages, store_root, versions[-1][0] + 1 if versions else 1)
    return read_store(spark, store_root)
