"""Archive writes read back exactly; reports come back in key order."""

import json
import os

import compare
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from matchlake import entry_points as ep
from matchlake.__main__ import main
from matchlake.operators.quality import DuplicateMatchIdsError
from matchlake.plans import archive_jobs, store
from matchlake.sources import tables
from matchlake.sources.lines import read_archive_text


def test_archive_pages_round_trip(spark, sf001, workdir):
    pages = tables.api_pages(spark, sf001)
    ranges = tables.seq_ranges(spark, sf001)
    out = os.path.join(workdir, "pages")
    archived = store.run_archive_pages(pages, ranges, out)
    back = read_archive_text(spark, os.path.join(out, "archive"))
    # folders are named by range label; every archived line comes back whole
    labelled = spark.read.text(os.path.join(out, "archive")).select(
        F.col("range_label").cast("string").alias("label"), F.col("value").alias("line")
    )
    got = sorted((r.label, r.line) for r in labelled.collect())
    want = sorted((r.range_label, r.line) for r in archived.collect())
    assert got == want
    assert back.count() == len(want)
    # lines keep every field of the page element, names and values
    sample = archived.first()
    assert json.loads(sample.line)["match_seq_num"] == sample.match_seq_num
    counters = spark.read.json(os.path.join(out, "counters")).first().asDict()
    assert set(counters) == {"failed_pages", "truncated_pages", "error_object_pages"}


def test_archive_files_are_in_feed_order(spark, sf001, workdir):
    out = os.path.join(workdir, "re")
    store.run_rearchive_lines(tables.match_lines(spark, sf001), tables.seq_ranges(spark, sf001), out)
    root = os.path.join(out, "archive")
    for label in sorted(os.listdir(root)):
        if not label.startswith("range_label="):
            continue
        files = sorted(f for f in os.listdir(os.path.join(root, label)) if f.endswith(".gz"))
        seqs = []
        for f in files:
            # lines are kept exactly as downloaded, text after the object included
            seqs += [
                json.JSONDecoder().raw_decode(r.value.strip())[0]["match_seq_num"]
                for r in spark.read.text(os.path.join(root, label, f)).collect()
            ]
        assert seqs == sorted(seqs) and len(seqs) == len(set(seqs))


def test_load_and_merge_store_versions(spark, sf001, workdir):
    lines = tables.match_lines(spark, sf001)
    loaded = store.run_load_match_store(lines, os.path.join(workdir, "load"))
    quarantine = spark.read.parquet(os.path.join(workdir, "load", "quarantine"))
    assert loaded.count() + quarantine.count() <= lines.count()
    assert set(quarantine.columns) == {"source_file", "line", "parse_status"}
    root = os.path.join(workdir, "load", "matches")
    pages = tables.api_pages(spark, sf001)
    want = store.merge_pages_into_store(loaded, pages)
    first = store.run_merge_pages_into_store(spark, root, pages)
    numbers = {r.match_seq_num for r in first.select("match_seq_num").collect()}
    assert {r.match_seq_num for r in loaded.select("match_seq_num").collect()} < numbers
    assert compare.rows_of_spark(first) == compare.rows_of_spark(want)
    again = store.run_merge_pages_into_store(spark, root, pages)
    assert compare.rows_of_spark(again) == compare.rows_of_spark(want)


def test_merging_into_a_missing_store_fails(spark, sf001, workdir):
    with pytest.raises(AnalysisException):
        store.run_merge_pages_into_store(spark, os.path.join(workdir, "none"), tables.api_pages(spark, sf001))


def test_jobs_parse_their_input_once(spark, sf001, workdir):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    count = F.udf(counted, "string").asNondeterministic()
    lines = tables.match_lines(spark, sf001)
    ranges = tables.seq_ranges(spark, sf001)
    jobs = [
        archive_jobs.run_win_rate_job,
        archive_jobs.run_fifth_pick_job,
        archive_jobs.run_named_player_job,
        store.run_load_match_store,
        lambda ls, out: store.run_rearchive_lines(ls, ranges, out),
    ]
    for number, job in enumerate(jobs):
        before = read.value
        job(lines.withColumn("line", count("line")), os.path.join(workdir, str(number)))
        assert read.value - before == lines.count(), number
    pages, before = tables.api_pages(spark, sf001), read.value
    store.run_archive_pages(pages.withColumn("body", count("body")), ranges, os.path.join(workdir, "pages"))
    assert read.value - before == pages.count()


def test_jobs_over_typed_matches(spark, sf001, workdir):
    matches = os.path.join(sf001, "match_records.parquet")
    with pytest.raises(DuplicateMatchIdsError, match=r"\d"):
        main(["duplicate-check", "--matches", matches, "--out", os.path.join(workdir, "ids")])
    main(["fifth-pick-report", "--matches", matches, "--out", os.path.join(workdir, "five")])
    report = [r.value.split("\t") for r in spark.read.text(os.path.join(workdir, "five", "report")).collect()]
    assert sorted(report) == report
    assert dict(report) == dict(ep.run_fifth_pick_report(spark, sf001).select("four", "report").collect())


def test_report_refuses_to_overwrite(spark, workdir):
    from matchlake.sources.writers import write_report

    df = spark.createDataFrame([(10, 0.5), (2, 1.0), (1, 0.25)], "hero_id int, win_rate double")
    path = os.path.join(workdir, "report")
    write_report(df, "hero_id", "win_rate", path)
    assert [r.value for r in spark.read.text(path).collect()] == ["1\t0.25", "2\t1.0", "10\t0.5"]
    with pytest.raises(Exception):
        write_report(df, "hero_id", "win_rate", path)
