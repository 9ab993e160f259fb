"""Streaming jobs over landed API pages.

All waiting pages make up one micro-batch.  In it the first (or, for the store,
the latest) landed copy of each sequence number is picked by an aggregate over
(landed_at, page_id, position), so the order in which pages arrive never matters;
across batches, each job keeps the numbers it has already seen, with their
landing, as state tables keyed by batch, and an older page that arrives later
takes its place.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions.columns import ratio, side_won, slot_is_radiant, win_rate_used
from matchlake.plans.store import archive_pages, read_store, start_store, upsert_pages
from matchlake.sources.pages import page_elements, typed_page_matches
from matchlake.sources.writers import latest_version
from matchlake.streaming.common import (
    batch_path,
    earlier_batches_with_id,
    exists,
    newest_batch,
    read_all_batches,
    read_all_batches_with_id,
    run_until_caught_up,
    state_near,
    write_batch,
    write_state,
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("match_seq_num", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def first_copies(pages: DataFrame) -> DataFrame:
    """Per sequence number in these pages, the first landed copy (ties: smaller
    page_id, then earlier position), with its JSON text."""
    elems = page_elements(pages).where(F.col("match_seq_num").isNotNull())
    order = F.struct("landed_at", "page_id", "position")
    best = elems.groupBy("match_seq_num").agg(
        F.min_by(F.struct("match_id", "page_id", "landed_at", "position", "match"), order).alias(
            "b"
        )
    )
    return best.select("match_seq_num", "b.*")


LANDING = ("landed_at", "page_id")


def _earliest(rows: DataFrame) -> DataFrame:
    """Per sequence number, the row of the earliest landed page."""
    rest = [c for c in rows.columns if c != "match_seq_num"]
    best = rows.groupBy("match_seq_num").agg(F.min_by(F.struct(*rest), F.struct(*LANDING)).alias("b"))
    return best.select("match_seq_num", *[F.col(f"b.{c}").alias(c) for c in rest])


def _improved(found: DataFrame, seen_root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Rows of this batch's numbers that no earlier batch has seen from an earlier page.

    Pages can arrive out of order, so a number counts again if an older page
    brings it; ``old`` then holds the row that it replaces.
    """
    seen = _earliest(state_near(found, seen_root, batch_id, schema, "match_seq_num"))
    old = seen.select("match_seq_num", F.struct(*[c for c in seen.columns if c != "match_seq_num"]).alias("old"))
    earlier_page = F.struct(*LANDING) < F.struct(*[F.col(f"old.{c}").alias(c) for c in LANDING])
    return found.join(old, "match_seq_num", "left").where(F.col("old").isNull() | earlier_page)


def stream_dedup_feed(pages_stream: DataFrame, state_dir: str) -> DataFrame:
    """Clean feed: each sequence number once, from its first landed copy."""
    feed_root = os.path.join(state_dir, "feed")
    columns = FEED_SCHEMA.fieldNames()

    def process(batch: DataFrame, batch_id: int) -> None:
        # Read twice: the stretches it touches, then the new copies.
        found = first_copies(batch).select(*columns).persist()
        new = _improved(found, feed_root, batch_id, FEED_SCHEMA)
        write_state(new.select(*columns), feed_root, batch_id, "match_seq_num")
        found.unpersist()

    run_until_caught_up(pages_stream, process, os.path.join(state_dir, "_checkpoint"), "dedup_feed")
    return _earliest(read_all_batches(pages_stream.sparkSession, feed_root, FEED_SCHEMA)).select(*columns)


HERO_TOTALS = T.StructType(
    [
        T.StructField("hero_id", T.IntegerType()),
        T.StructField("games", T.LongType()),
        T.StructField("wins", T.LongType()),
    ]
)
PICK = T.StructType([T.StructField("hero_id", T.IntegerType()), T.StructField("won", T.BooleanType())])
COUNTED_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("picks", T.ArrayType(PICK))])


def _counted_picks(first: DataFrame) -> DataFrame:
    """What each first copy adds to the hero totals; nothing if the win-rate rules skip it."""
    typed = typed_page_matches(first.select("page_id", "landed_at", "position", "match"))
    won = lambda p: side_won(slot_is_radiant(p["player_slot"]), F.col("radiant_win"))
    picks = F.transform("players", lambda p: F.struct(p["hero_id"].alias("hero_id"), won(p).alias("won")))
    return typed.select(
        *FEED_SCHEMA.fieldNames(),
        F.coalesce(F.when(win_rate_used(), picks), F.array().cast(T.ArrayType(PICK))).alias("picks"),
    )


def stream_hero_win_rate(pages_stream: DataFrame, state_dir: str) -> DataFrame:
    """Hero win rates kept current as pages land, each match counted once.

    Every batch adds its new matches to the totals and takes back those that an
    older page replaces, then publishes the current totals (at most one row per
    hero), so a reader takes the newest published table as it stands.
    """
    seen_root = os.path.join(state_dir, "seen")
    current_root = os.path.join(state_dir, "current")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = _counted_picks(first_copies(batch)).persist()
        new = _improved(found, seen_root, batch_id, COUNTED_SCHEMA).persist()
        signed = new.select(F.lit(1).alias("sign"), F.inline("picks")).union(
            new.select(F.lit(-1).alias("sign"), F.inline("old.picks"))
        )
        change = signed.groupBy("hero_id").agg(
            F.sum("sign").alias("games"), F.sum(F.when(F.col("won"), F.col("sign")).otherwise(0)).alias("wins")
        )
        earlier = newest_batch(earlier_batches_with_id(spark, current_root, batch_id, HERO_TOTALS))
        current = (
            earlier.unionByName(change)
            .groupBy("hero_id")
            .agg(F.sum("games").cast("long").alias("games"), F.sum("wins").cast("long").alias("wins"))
            .where(F.col("games") > 0)
        )
        write_batch(current, current_root, batch_id)
        write_state(new.select(*COUNTED_SCHEMA.fieldNames()), seen_root, batch_id, "match_seq_num")
        new.unpersist()
        found.unpersist()

    run_until_caught_up(
        pages_stream, process, os.path.join(state_dir, "_checkpoint"), "hero_win_rate"
    )
    spark = pages_stream.sparkSession
    published = newest_batch(read_all_batches_with_id(spark, current_root, HERO_TOTALS))
    return published.withColumn("win_rate", ratio(F.col("wins"), F.col("games")))


def duplicate_ids(pairs: DataFrame) -> DataFrame:
    """Batch form of the duplicate-id tracker, over (match_id, match_seq_num,
    landed_at) pairs holding each number's earliest landing: per id with two or
    more numbers, the count and the second-earliest of those landings (when it
    became a duplicate).  Algebraic aggregates only; no id's rows are collected."""
    first = pairs.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("seq_count"),
        F.min(F.struct("landed_at", "match_seq_num")).alias("f"),
    ).where(F.col("seq_count") >= 2)
    second = (
        pairs.join(first, "match_id")
        .where(F.struct("landed_at", "match_seq_num") > F.col("f"))
        .groupBy("match_id")
        .agg(F.min("landed_at").alias("first_seen"))
    )
    return first.join(second, "match_id").select("match_id", "seq_count", "first_seen")


PAIR_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("match_seq_num", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def _first_landings(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("match_id", "match_seq_num").agg(F.min("landed_at").alias("landed_at"))


def stream_duplicate_match_ids(pages_stream: DataFrame, state_dir: str) -> DataFrame:
    """Alert once per match id when pages carry it on a second distinct match.

    The state holds the earliest landing of each number that an id was seen with.
    A batch reads the stretches of it that its ids fall in, adds what is new, and
    writes an alert for every id that goes from one number to more.
    """
    pairs_root, alerts_root = os.path.join(state_dir, "pairs"), os.path.join(state_dir, "alerts")
    log = logging.getLogger(__name__)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        elems = page_elements(batch).where(F.col("match_id").isNotNull() & F.col("match_seq_num").isNotNull())
        found = _first_landings(elems).persist()
        known = _first_landings(state_near(found, pairs_root, batch_id, PAIR_SCHEMA, "match_id"))
        seen = known.withColumnRenamed("landed_at", "seen_at")
        joined = found.join(seen, ["match_id", "match_seq_num"], "left").persist()
        new = joined.where(F.col("seen_at").isNull() | (F.col("landed_at") < F.col("seen_at")))
        write_state(new.select(*PAIR_SCHEMA.fieldNames()), pairs_root, batch_id, "match_id")
        before = known.groupBy("match_id").agg(F.count(F.lit(1)).alias("before"))
        added = joined.where(F.col("seen_at").isNull()).groupBy("match_id").agg(F.count(F.lit(1)).alias("added"))
        had = F.coalesce(F.col("before"), F.lit(0))
        alerts = added.join(before, "match_id", "left").where((had < 2) & (had + F.col("added") >= 2))
        write_batch(alerts.select("match_id"), alerts_root, batch_id)
        raised = spark.read.parquet(batch_path(alerts_root, batch_id)).take(20)
        if raised:
            log.warning(
                "match ids now carried by more than one match: %s", ", ".join(str(r.match_id) for r in raised)
            )
        joined.unpersist()
        found.unpersist()

    run_until_caught_up(
        pages_stream, process, os.path.join(state_dir, "_checkpoint"), "duplicate_match_ids"
    )
    return duplicate_ids(_first_landings(read_all_batches(pages_stream.sparkSession, pairs_root, PAIR_SCHEMA)))


ARCHIVED_KEY = T.StructType([T.StructField("range_label", T.StringType()), T.StructField("match_seq_num", T.LongType())])
ARCHIVED_SCHEMA = T.StructType([*ARCHIVED_KEY.fields, T.StructField("line", T.StringType())])


def stream_archive_pages(
    pages_stream: DataFrame, ranges: DataFrame, archived: DataFrame, state_dir: str
) -> DataFrame:
    """Archive page matches the archive lacks, as pages land.

    ``archived`` holds (range_label, match_seq_num) already in the archive.
    Added lines are appended under ``archive/range_label=<label>/batch_id=<n>``
    as gzip JSON lines; the added rows are also kept as a table.
    """
    added_root = os.path.join(state_dir, "added")
    archive_root = os.path.join(state_dir, "archive")
    index_root = os.path.join(state_dir, "archive_index")
    spark = pages_stream.sparkSession
    if not exists(spark, os.path.join(index_root, "_SUCCESS")):
        # What the archive holds before the stream's first batch.
        write_state(archived.select(*ARCHIVED_KEY.fieldNames()).distinct(), index_root, -1, "match_seq_num")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cands = archive_pages(batch, ranges).select("range_label", "match_seq_num", "line").persist()
        have = [state_near(cands, root, batch_id, ARCHIVED_KEY, "match_seq_num") for root in (index_root, added_root)]
        new = cands.join(have[0].unionByName(have[1]), ARCHIVED_KEY.fieldNames(), "left_anti")
        new = new.persist()
        write_state(new, added_root, batch_id, "match_seq_num")
        # Range partitioning on (range, number) splits a hot range over tasks
        # and keeps each file in feed order.
        (
            new.withColumn("batch_id", F.lit(batch_id))
            .repartitionByRange("range_label", "match_seq_num")
            .sortWithinPartitions("range_label", "match_seq_num")
            .select("range_label", "batch_id", "line")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("range_label", "batch_id")
            .text(archive_root, compression="gzip")
        )
        new.unpersist()
        cands.unpersist()

    run_until_caught_up(
        pages_stream, process, os.path.join(state_dir, "_checkpoint"), "archive_pages"
    )
    spark = pages_stream.sparkSession
    return read_all_batches(spark, added_root, ARCHIVED_SCHEMA).select(
        *ARCHIVED_SCHEMA.fieldNames()
    )


def stream_merge_into_store(
    pages_stream: DataFrame, records: DataFrame, store_root: str, state_dir: str
) -> DataFrame:
    """Keep the typed store current by upserting each batch's page matches.

    Version 0 of the store holds the typed records; batch n writes version n + 1
    of the buckets its matches fall in, so a batch costs what it touches, not the
    size of the store.

    Version numbers follow the stream's batch ids, so a store folder belongs to
    one checkpoint: restart with the same ``state_dir``, and give a new
    checkpoint a new ``store_root``.
    """
    spark = pages_stream.sparkSession
    if latest_version(spark, store_root) is None:
        start_store(records, store_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_pages(batch, store_root, batch_id + 1)

    run_until_caught_up(
        pages_stream, process, os.path.join(state_dir, "_checkpoint"), "merge_into_store"
    )
    return read_store(spark, store_root)


def stream_hourly_match_counts(
    pages_stream: DataFrame, state_dir: str, lateness: str = "2 hours"
) -> DataFrame:
    """Matches per UTC hour of start, each hour emitted once the watermark on
    start time passes it; matches starting further behind are dropped."""
    out_root = os.path.join(state_dir, "hours")
    elems = page_elements(pages_stream).where(F.col("match_seq_num").isNotNull())
    typed = typed_page_matches(elems).where(F.col("start_time").isNotNull())
    counts = (
        typed.withWatermark("start_time", lateness)
        .dropDuplicatesWithinWatermark(["match_seq_num"])
        .groupBy(F.window("start_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("matches"))
        .select(F.col("w.start").alias("start_hour"), "matches")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    q = (
        counts.writeStream.queryName("hourly_match_counts")
        .outputMode("append")
        .foreachBatch(process)
        .option("checkpointLocation", os.path.join(state_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    spark = pages_stream.sparkSession
    schema = T.StructType(
        [T.StructField("start_hour", T.TimestampType()), T.StructField("matches", T.LongType())]
    )
    return read_all_batches(spark, out_root, schema).select("start_hour", "matches")
