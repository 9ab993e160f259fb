"""Streaming jobs: stopped and restarted as pages land, each must end with the
same rows as the batch computation over all pages, and a rerun adds nothing."""

import os
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import compare
from matchlake.operators import players
from matchlake.plans import store
from matchlake.sources import pages as page_src
from matchlake.sources import tables
from matchlake.sources.lines import with_status
from matchlake.functions import status as rules
from matchlake.streaming import common, lines as stream_lines, pages as stream_pages
from matchlake import entry_points as ep


def _land(src_table, landing, parts, order_col):
    """Split a table into `parts` files in `order_col` order, oldest first."""
    t = pq.read_table(src_table).sort_by(order_col)
    n = t.num_rows
    os.makedirs(landing, exist_ok=True)
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        paths.append(path)
    return paths


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture()
def landed(tables_dir, workdir):
    hidden = os.path.join(workdir, "incoming")
    paths = _land(os.path.join(tables_dir, "api_pages.parquet"), hidden, 3, "landed_at")
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)

    def release(k):
        for i, p in enumerate(paths[:k]):
            dst = os.path.join(landing, os.path.basename(p))
            if not os.path.exists(dst):
                os.link(p, dst)
                t = time.time() - 1000 + i
                os.utime(dst, (t, t))

    return landing, release


def _stream(spark, landing):
    return common.read_parquet_stream(spark, landing, common.PAGE_SCHEMA, None, 1)


def _same(a, b):
    ra, rb = compare.rows_of_spark(a), compare.rows_of_spark(b)
    assert ra == rb, compare.diff(ra, rb)


def _run_twice(spark, landed, state, job):
    landing, release = landed
    release(2)
    job(_stream(spark, landing), state)
    release(3)
    job(_stream(spark, landing), state)
    final = job(_stream(spark, landing), state)
    return final


def test_dedup_feed(spark, tables_dir, landed, workdir):
    sf001 = tables_dir
    state = os.path.join(workdir, "state")
    got = _run_twice(spark, landed, state, stream_pages.stream_dedup_feed)
    want = stream_pages.first_copies(tables.api_pages(spark, sf001)).select(
        "match_seq_num", "match_id", "page_id", "landed_at"
    )
    _same(got, want)


def test_hero_win_rate(spark, tables_dir, landed, workdir):
    sf001 = tables_dir
    state = os.path.join(workdir, "state")
    got = _run_twice(spark, landed, state, stream_pages.stream_hero_win_rate)
    first = stream_pages.first_copies(tables.api_pages(spark, sf001))
    typed = page_src.typed_page_matches(first.select("page_id", "landed_at", "position", "match"))
    _same(got.select("hero_id", "games", "wins", "win_rate"), players.hero_win_rate(typed))


def test_duplicate_match_ids(spark, tables_dir, landed, workdir):
    sf001 = tables_dir
    state = os.path.join(workdir, "state")
    got = _run_twice(spark, landed, state, stream_pages.stream_duplicate_match_ids)
    elems = page_src.page_elements(tables.api_pages(spark, sf001)).where(
        F.col("match_id").isNotNull() & F.col("match_seq_num").isNotNull()
    )
    pairs = elems.groupBy("match_id", "match_seq_num").agg(F.min("landed_at").alias("landed_at"))
    _same(got, stream_pages.duplicate_ids(pairs))
    alerts = spark.read.parquet(os.path.join(state, "alerts"))
    assert alerts.count() == alerts.select("match_id").distinct().count() == got.count()


def test_merge_into_store(spark, tables_dir, landed, workdir):
    sf001 = tables_dir
    landing, release = landed
    state = os.path.join(workdir, "state")
    recs = tables.match_records(spark, sf001)
    root = os.path.join(state, "store")

    def job(stream, st):
        return stream_pages.stream_merge_into_store(stream, recs, root, st)

    got = _run_twice(spark, landed, state, job)
    _same(got, store.merge_pages_into_store(recs, tables.api_pages(spark, sf001)))


def test_archive_pages(spark, tables_dir, landed, workdir):
    sf001 = tables_dir
    state = os.path.join(workdir, "state")
    have = ep.existing_archive_index(tables.match_lines(spark, sf001))
    rs = tables.seq_ranges(spark, sf001)

    def job(stream, st):
        return stream_pages.stream_archive_pages(stream, rs, have, st)

    got = _run_twice(spark, landed, state, job)
    want = store.archive_pages(tables.api_pages(spark, sf001), rs).join(
        have, ["range_label", "match_seq_num"], "left_anti"
    )
    _same(got.select("range_label", "match_seq_num"), want.select("range_label", "match_seq_num"))
    text = spark.read.text(os.path.join(state, "archive"))
    assert text.count() == got.count()


def test_line_quality(spark, tables_dir, workdir):
    sf001 = tables_dir
    hidden = os.path.join(workdir, "incoming")
    paths = _land(os.path.join(sf001, "match_lines.parquet"), hidden, 3, "source_file")
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    state = os.path.join(workdir, "state")
    for k in (2, 3):
        for i, p in enumerate(paths[:k]):
            dst = os.path.join(landing, os.path.basename(p))
            if not os.path.exists(dst):
                os.link(p, dst)
        got = stream_lines.stream_line_quality(
            common.read_parquet_stream(spark, landing, common.LINE_SCHEMA, None, 1), state
        )
    want = (
        with_status(tables.match_lines(spark, sf001), rules.need_id_and_seq)
        .groupBy("source_file", "parse_status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    _same(got, want)


def _matches_of_hours(spark, tables_dir):
    """Distinct page matches per start hour, and the latest start."""
    elems = page_src.page_elements(tables.api_pages(spark, tables_dir)).where("match_seq_num is not null")
    starts = {r.match_seq_num: r.start_time for r in page_src.typed_page_matches(elems).collect() if r.start_time}
    hours = {}
    for start in starts.values():
        hour = start.replace(minute=0, second=0, microsecond=0)
        hours[hour] = hours.get(hour, 0) + 1
    return hours, max(starts.values())


@pytest.fixture()
def split_tables(tables_dir, workdir):
    """The tables with both streamed ones as folders; files land newest pages first, the last one only on release."""
    folder = os.path.join(workdir, "tables")
    os.makedirs(folder)
    late = []
    for name in ("match_records", "seq_ranges", "match_lines", "api_pages"):
        src = os.path.join(tables_dir, f"{name}.parquet")
        if name in ("match_lines", "api_pages"):
            order = "source_file" if name == "match_lines" else "landed_at"
            paths = _land(src, os.path.join(workdir, name), 4, order)
            os.makedirs(os.path.join(folder, f"{name}.parquet"))
            for i, path in enumerate(reversed(paths)):
                t = time.time() - 1000 + i
                os.utime(path, (t, t))
                moved = os.path.join(folder, f"{name}.parquet", os.path.basename(path))
                late.append((path, moved)) if i == 3 else os.link(path, moved)
        else:
            os.symlink(src, os.path.join(folder, f"{name}.parquet"))
    return folder, lambda: [os.link(*pair) for pair in late]


def _expected(spark, name, d):
    pages, lines = tables.api_pages(spark, d), tables.match_lines(spark, d)
    first = stream_pages.first_copies(pages)
    if name == "dedup_feed":
        return first.select("match_seq_num", "match_id", "page_id", "landed_at")
    if name == "hero_win_rate":
        return players.hero_win_rate(
            page_src.typed_page_matches(first.select("page_id", "landed_at", "position", "match"))
        )
    if name == "duplicate_match_ids":
        elems = page_src.page_elements(pages).where("match_id is not null and match_seq_num is not null")
        pairs = elems.groupBy("match_id", "match_seq_num").agg(F.min("landed_at").alias("landed_at"))
        return stream_pages.duplicate_ids(pairs)
    if name == "archive_pages":
        rows = store.archive_pages(pages, tables.seq_ranges(spark, d)).select("range_label", "match_seq_num")
        return rows.join(ep.existing_archive_index(lines), ["range_label", "match_seq_num"], "left_anti")
    if name == "merge_into_store":
        return store.merge_pages_into_store(tables.match_records(spark, d), pages)
    return (
        with_status(lines, rules.need_id_and_seq)
        .groupBy("source_file", "parse_status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


@pytest.mark.parametrize(
    "name", ["dedup_feed", "hero_win_rate", "duplicate_match_ids", "archive_pages", "merge_into_store", "line_quality"]
)
def test_entry_points_resume_over_folder_tables(spark, tables_dir, split_tables, workdir, name):
    """Older pages arrive last; a second run goes on from the state of the first."""
    folder, release = split_tables
    run, state = getattr(ep, f"run_stream_{name}"), os.path.join(workdir, "state")
    if name == "archive_pages":
        # The archive is indexed when the stream starts; only pages arrive later.
        release()
    run(spark, folder, state).collect()
    if name != "archive_pages":
        release()
    got, want = run(spark, folder, state), _expected(spark, name, tables_dir)
    _same(got.select(*want.columns), want)


def test_hourly_counts_of_closed_hours(spark, tables_dir):
    """Every hour that ended two hours before the latest start is closed, with all its matches."""
    hours, latest = _matches_of_hours(spark, tables_dir)
    got = {r.start_hour: r.matches for r in ep.run_stream_hourly_match_counts(spark, tables_dir).collect()}
    closed = {h: n for h, n in hours.items() if h + timedelta(hours=1) <= latest - timedelta(hours=2)}
    assert got == closed and len(got) > 1


def test_an_old_page_reads_only_its_own_part_of_the_state(spark, workdir):
    state = T.StructType([T.StructField("match_seq_num", T.LongType()), T.StructField("page_id", T.LongType())])
    root = os.path.join(workdir, "seen")
    for batch_id, start in enumerate([5_000_000, 900_000_000, 901_000_000]):
        rows = spark.range(start, start + 3_000_000, 1000).select(F.col("id").alias("match_seq_num"), F.lit(batch_id).cast("long").alias("page_id"))
        common.write_state(rows, root, batch_id, "match_seq_num")
    # One match from long ago among new ones.
    found = spark.createDataFrame([(5_000_007,), (902_500_000,), (990_000_000,)], "match_seq_num long")
    near = common.state_near(found, root, 3, state, "match_seq_num")
    assert {f.split("stretch=")[1].split("/")[0] for f in near.inputFiles()} == {"5", "902"}
    assert near.count() == 3000
    # A batch that runs again does not see its own rows, and writes them once.
    assert common.state_near(found, root, 2, state, "match_seq_num").count() == 2000
    common.write_state(rows, root, 2, "match_seq_num")
    assert common.state_near(found, root, 3, state, "match_seq_num").count() == 3000
