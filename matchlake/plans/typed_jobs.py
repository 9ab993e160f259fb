"""Jobs over the typed match table that write their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from matchlake.operators import lineups
from matchlake.operators.quality import assert_no_duplicates, duplicate_match_ids
from matchlake.sources.writers import write_report, write_table


def run_duplicate_check(matches: DataFrame, out_dir: str) -> DataFrame:
    """Write the match ids that occur on several rows, then fail if there are any, quoting some."""
    path = os.path.join(out_dir, "result")
    write_table(duplicate_match_ids(matches.select("match_id", "match_seq_num")), path)
    found = matches.sparkSession.read.parquet(path)
    assert_no_duplicates(found)
    return found


def run_fifth_pick_report(matches: DataFrame, out_dir: str) -> DataFrame:
    """Write the fifth-pick counts and their text report, four TAB document, ordered by four."""
    path = os.path.join(out_dir, "result")
    write_table(lineups.fifth_pick_counts(matches), path)
    counts = matches.sparkSession.read.parquet(path)
    write_report(lineups.fifth_pick_report(counts), "four", "report", os.path.join(out_dir, "report"))
    return counts
