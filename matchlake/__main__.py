"""Command line: run a job or any query and write its outputs.

    python -m matchlake query hero_win_rate --tables /data/tables --out /data/out/hwr
    python -m matchlake win-rate --archive '/data/archive/*.gz' --out /data/out/win_rate
    python -m matchlake fifth-pick --lines-table /data/tables/match_lines.parquet --out ...
    python -m matchlake named-players --archive ... --out ...
    python -m matchlake sanity-check --archive ... --out ...
    python -m matchlake archive-pages --pages P --ranges R --out ...
    python -m matchlake rearchive --lines-table L --ranges R --out ...
    python -m matchlake load-store --archive ... --out ...
    python -m matchlake merge-pages --store /data/store --pages P
    python -m matchlake build-history --matches M --archive ... --pages P --out ...
    python -m matchlake gap-plan --tables /data/tables --out ...
    python -m matchlake duplicate-check --matches M --out ...
    python -m matchlake fifth-pick-report --matches M --out ...
    python -m matchlake stream dedup_feed --tables /data/tables --state /data/state/feed --out ...
"""

from __future__ import annotations

import argparse
import sys

from matchlake import entry_points as ep
from matchlake.operators import gaps
from matchlake.plans import archive_jobs, store, typed_jobs
from matchlake.session import build_session
from matchlake.sources.lines import read_archive_text

LINE_JOBS = {
    "win-rate": archive_jobs.run_win_rate_job,
    "fifth-pick": archive_jobs.run_fifth_pick_job,
    "named-players": archive_jobs.run_named_player_job,
    "sanity-check": archive_jobs.run_sanity_check_job,
    "load-store": store.run_load_match_store,
}

MATCH_JOBS = {
    "duplicate-check": typed_jobs.run_duplicate_check,
    "fifth-pick-report": typed_jobs.run_fifth_pick_report,
}


def _lines(spark, args):
    if args.archive:
        return read_archive_text(spark, args.archive)
    return spark.read.parquet(args.lines_table).select("source_file", "line")


def main(argv=None) -> int:
    """Parse the command line and run one job or query."""
    parser = argparse.ArgumentParser(prog="matchlake")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a query over a folder of tables and write it as Parquet")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)

    for name in LINE_JOBS:
        p = sub.add_parser(name)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--archive", help="text or gzip JSON-lines files (path or pattern)")
        src.add_argument("--lines-table", help="Parquet table with source_file and line")
        p.add_argument("--out", required=True)

    a = sub.add_parser("archive-pages")
    a.add_argument("--pages", required=True)
    a.add_argument("--ranges", required=True)
    a.add_argument("--out", required=True)

    r = sub.add_parser("rearchive")
    src = r.add_mutually_exclusive_group(required=True)
    src.add_argument("--archive")
    src.add_argument("--lines-table")
    r.add_argument("--ranges", required=True)
    r.add_argument("--out", required=True)

    h = sub.add_parser("build-history", help="start the typed store from stored rows, archive and pages")
    src = h.add_mutually_exclusive_group(required=True)
    src.add_argument("--archive")
    src.add_argument("--lines-table")
    h.add_argument("--matches", required=True)
    h.add_argument("--pages", required=True)
    h.add_argument("--out", required=True)

    g = sub.add_parser("gap-plan", help="write the downloader's config of stretches never delivered")
    g.add_argument("--tables", required=True)
    g.add_argument("--out", required=True)

    m = sub.add_parser("merge-pages")
    m.add_argument("--store", required=True)
    m.add_argument("--pages", required=True)

    for name in MATCH_JOBS:
        p = sub.add_parser(name)
        p.add_argument("--matches", required=True, help="typed match table (Parquet)")
        p.add_argument("--out", required=True)

    s = sub.add_parser("stream", help="process all waiting input of a stream, then write its current result")
    s.add_argument("name")
    s.add_argument("--tables", required=True)
    s.add_argument("--state", required=True, help="folder of checkpoint and state; the same one resumes")
    s.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "query":
        fn = getattr(ep, f"run_{args.name}", None)
        if fn is None:
            parser.error(f"unknown query {args.name}")
        fn(spark, args.tables).write.parquet(args.out)
    elif args.command == "stream":
        fn = getattr(ep, f"run_stream_{args.name}", None)
        if fn is None:
            parser.error(f"unknown stream {args.name}")
        fn(spark, args.tables, args.state).write.parquet(args.out)
    elif args.command in MATCH_JOBS:
        MATCH_JOBS[args.command](spark.read.parquet(args.matches), args.out)
    elif args.command in LINE_JOBS:
        LINE_JOBS[args.command](_lines(spark, args), args.out)
    elif args.command == "archive-pages":
        store.run_archive_pages(
            spark.read.parquet(args.pages), spark.read.parquet(args.ranges), args.out
        )
    elif args.command == "rearchive":
        store.run_rearchive_lines(_lines(spark, args), spark.read.parquet(args.ranges), args.out)
    elif args.command == "build-history":
        store.run_build_match_history(
            spark.read.parquet(args.matches), _lines(spark, args), spark.read.parquet(args.pages), args.out
        )
    elif args.command == "gap-plan":
        gaps.write_download_config(ep.run_feed_gap_plan(spark, args.tables), args.out)
    elif args.command == "merge-pages":
        store.run_merge_pages_into_store(spark, args.store, spark.read.parquet(args.pages))
    return 0


if __name__ == "__main__":
    sys.exit(main())
