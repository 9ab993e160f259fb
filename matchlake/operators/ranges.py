"""Requested download ranges: placing matches in ranges and tracking progress.

Ranges are half-open ``[lo, hi)`` over match_seq_num.  Joins against them are
equi-joins on key buckets as wide as the average range: a range meets only the
numbers of the buckets it touches, and all ranges together touch at most three
buckets each on average, however long the list is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import range_label
from matchlake.session import reliable_checkpoint

# Archive files are named for the range they hold: matches_<lo>-<hi>.gz
ARCHIVE_NAME = r"^matches_(-?[0-9]+)-(-?[0-9]+)\.gz$"


def distinct_ranges(ranges: DataFrame) -> DataFrame:
    """Each requested (lo, hi) once."""
    return ranges.select("lo", "hi").distinct()


def _bucketed(ranges: DataFrame) -> tuple[DataFrame, int]:
    """Non-empty ranges, once for each key bucket (column _b) they touch, and the buckets' width."""
    filled = ranges.where(F.col("lo") < F.col("hi"))
    width = max(1, int(filled.agg(F.avg(F.col("hi") - F.col("lo"))).first()[0] or 1))
    buckets = F.sequence(_bucket(F.col("lo"), width), _bucket(F.col("hi") - 1, width))
    return filled.withColumn("_b", F.explode(buckets)), width


def _bucket(number, width: int):
    return F.floor(number / F.lit(width)).cast("long")


def join_points_to_ranges(points: DataFrame, ranges: DataFrame, key: str) -> DataFrame:
    """Every (point, range) with lo <= point < hi; ranges columns lo, hi kept."""
    rb, width = _bucketed(ranges)
    pb = points.withColumn("_b", _bucket(F.col(key), width))
    return pb.join(rb, "_b").where((F.col(key) >= F.col("lo")) & (F.col(key) < F.col("hi"))).drop("_b")


def select_seq_range(matches: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows with lo <= match_seq_num < hi (hi excluded, unlike ``between``).

    A plain comparison on a column, so the filter reaches the Parquet scan and
    row groups outside the range are skipped by their statistics.
    """
    seq = F.col("match_seq_num")
    return matches.where((seq >= lo) & (seq < hi))


def assign_ranges(seqs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each distinct sequence number tagged with every range that holds it."""
    points = seqs.select("match_seq_num").distinct()
    joined = join_points_to_ranges(points, distinct_ranges(ranges), "match_seq_num")
    return joined.select(
        "match_seq_num", "lo", "hi", range_label(F.col("lo"), F.col("hi")).alias("range_label")
    )


def pending_ranges(ranges: DataFrame, done: DataFrame) -> DataFrame:
    """Requested ranges with no finished record of the same (lo, hi)."""
    return distinct_ranges(ranges).join(
        distinct_ranges(done), ["lo", "hi"], "left_anti"
    )


def range_progress(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per distinct range: matches held, next number to fetch, and whether the
    feed has passed the range's end."""
    seqs = feed.select("match_seq_num").where(F.col("match_seq_num").isNotNull()).distinct()
    # Written once, so that the feed is parsed once for its maximum and for the join.
    seqs = reliable_checkpoint(seqs)
    rs = distinct_ranges(ranges)
    held = (
        join_points_to_ranges(seqs, rs, "match_seq_num")
        .groupBy("lo", "hi")
        .agg(F.count(F.lit(1)).alias("matches"), F.max("match_seq_num").alias("last"))
    )
    feed_max = seqs.agg(F.max("match_seq_num")).first()[0]
    rs = rs.withColumn("passed", F.lit(feed_max).cast("long") >= F.col("hi"))
    return rs.join(held, ["lo", "hi"], "left").select(
        "lo",
        "hi",
        F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"),
        F.coalesce(F.col("last") + 1, F.col("lo")).alias("next_seq"),
        F.coalesce(F.col("passed"), F.lit(False)).alias("complete"),
    )


def range_overlaps(ranges: DataFrame) -> DataFrame:
    """Pairs of different non-empty ranges that share at least one number."""
    rs, width = _bucketed(distinct_ranges(ranges))
    a = rs.select("_b", F.col("lo").alias("lo1"), F.col("hi").alias("hi1"))
    b = rs.select("_b", F.col("lo").alias("lo2"), F.col("hi").alias("hi2"))
    ordered = (F.col("lo1") < F.col("lo2")) | (
        (F.col("lo1") == F.col("lo2")) & (F.col("hi1") < F.col("hi2"))
    )
    first_shared = F.greatest("lo1", "lo2")
    # Ranges that share several buckets meet in the bucket of their first shared number.
    meets = (first_shared < F.least("hi1", "hi2")) & (F.col("_b") == _bucket(first_shared, width))
    pairs = a.join(b, "_b").where(ordered & meets)
    return pairs.select(
        "lo1",
        "hi1",
        "lo2",
        "hi2",
        F.greatest("lo1", "lo2").alias("overlap_lo"),
        F.least("hi1", "hi2").alias("overlap_hi"),
    )


def file_range(source_file):
    """(lo, hi) read from an archive file name, both null for another name form."""
    name = F.element_at(F.split(source_file, "/"), -1)
    ok = name.rlike(ARCHIVE_NAME)
    # Decimals hold numbers beyond 64 bits; longer ones than that are null, like another name form.
    lo, hi = (F.when(ok, F.regexp_extract(name, ARCHIVE_NAME, i).try_cast("decimal(38,0)")) for i in (1, 2))
    return lo, hi


def archive_file_check(status_lines: DataFrame) -> DataFrame:
    """Per archive file: lines, bad lines, misplaced and repeated lines, seq span.

    ``status_lines`` carries source_file, line, parse_status and the parsed
    struct ``m``.  Repeats are counted on SHA-256 digests of the line text, so
    the distinct step shuffles 32 bytes per line rather than the line itself;
    one hot file is spread over many tasks because the digest is part of the key.
    """
    lo, hi = file_range(F.col("source_file"))
    seq = F.col("m.match_seq_num")
    ok = F.col("parse_status") == "ok"
    tagged = status_lines.select(
        "source_file",
        ok.alias("ok"),
        F.when(ok, seq).alias("seq"),
        lo.alias("lo"),
        hi.alias("hi"),
        F.sha2(F.col("line"), 256).alias("digest"),
    )
    per_text = tagged.groupBy("source_file", "digest").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("ok")).alias("bad"),
        F.count_if(
            F.col("ok")
            & (F.col("lo").isNull() | F.col("hi").isNull() | (F.col("seq") < F.col("lo")) | (F.col("seq") >= F.col("hi")))
        ).alias("misplaced"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )
    return per_text.groupBy("source_file").agg(
        F.sum("rows").cast("long").alias("lines"),
        F.sum("bad").cast("long").alias("bad_lines"),
        F.sum("misplaced").cast("long").alias("misplaced"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.min("min_seq").alias("min_seq"),
        F.max("max_seq").alias("max_seq"),
    )


def archive_label(source_file) -> object:
    """Range label named by an archive file, null for another name form."""
    lo, hi = file_range(source_file)
    return F.when(lo.isNotNull() & hi.isNotNull(), range_label(lo, hi))


__all__ = [
    "select_seq_range",
    "assign_ranges",
    "pending_ranges",
    "range_progress",
    "range_overlaps",
    "archive_file_check",
    "archive_label",
    "file_range",
    "join_points_to_ranges",
    "distinct_ranges",
]
