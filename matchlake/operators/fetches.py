"""Which landed fetch delivered each archived match."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.status import need_id_and_seq
from matchlake.session import reliable_checkpoint
from matchlake.sources.lines import ok_lines
from matchlake.sources.pages import page_elements

#: Feed positions that one task covers at a time; a position holds one match.
STRETCH = 1_000_000


def latest_covering(numbers: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """For each of the sorted numbers, the last span lo..hi (both included) that holds it; -1 if none does.

    Spans are laid over the numbers in order, so later ones hide earlier ones.
    """
    found = np.full(len(numbers), -1)
    for i, (a, b) in enumerate(zip(np.searchsorted(numbers, lo), np.searchsorted(numbers, hi, "right"))):
        found[a:b] = i
    return found


def archive_fetch_trace(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """match_seq_num, page_id, landed_at and held for every archived number.

    The first fetch to land that holds the match, with held true.  If none does, the fetch
    that should have held it: of those whose span covers the number, the one that starts
    last; held is then false.  All three are null if no fetch covers the number.
    """
    numbers = ok_lines(lines, need_id_and_seq).select(F.col("m.match_seq_num").alias("match_seq_num")).distinct()
    matches = page_elements(pages).where("match_seq_num is not null").select("page_id", "landed_at", "match_seq_num")
    matches = reliable_checkpoint(matches)
    fetch = F.struct("landed_at", "page_id")
    holders = matches.groupBy("match_seq_num").agg(F.min(fetch).alias("fetch"))
    traced = reliable_checkpoint(numbers.join(holders, "match_seq_num", "left"))

    missing = traced.where("fetch is null").select("match_seq_num")
    first, last = missing.agg(F.min("match_seq_num"), F.max("match_seq_num")).first()
    ends = matches.groupBy("page_id").agg(F.max("match_seq_num").alias("hi"))
    spans = pages.select("page_id", "landed_at", F.col("start_at_seq").alias("lo")).join(ends, "page_id")
    # One fetch of each span is enough; it is cut to where numbers are missing and dealt to the stretches it touches.
    spans = spans.groupBy("lo", "hi").agg(F.min(fetch).alias("fetch"))
    stretch = lambda c: F.expr(f"({c} - pmod({c}, {STRETCH})) div {STRETCH}")
    cut = spans.withColumns({"a": F.greatest("lo", F.lit(first)), "b": F.least("hi", F.lit(last))}).where("a <= b")
    dealt = cut.select("lo", "hi", "fetch.*", F.explode(F.sequence(stretch("a"), stretch("b"))).alias("stretch"))

    def cover(numbers: pa.Table, spans: pa.Table) -> pa.Table:
        numbers = np.sort(numbers["match_seq_num"].to_numpy())
        # Of fetches that start together, the first to land comes last and so stays on top.
        spans = spans.sort_by([("lo", "ascending"), ("landed_at", "descending"), ("page_id", "descending")])
        at = latest_covering(numbers, spans["lo"].to_numpy(), spans["hi"].to_numpy())
        rows = spans.select(["page_id", "landed_at"]).take(pa.array(at, mask=at < 0))
        return rows.add_column(0, "match_seq_num", pa.array(numbers))

    covered = (
        missing.withColumn("stretch", stretch("match_seq_num"))
        .groupBy("stretch")
        .cogroup(dealt.groupBy("stretch"))
        .applyInArrow(cover, "match_seq_num long, page_id long, landed_at timestamp")
    )
    held = traced.where("fetch is not null").select("match_seq_num", "fetch.page_id", "fetch.landed_at", F.lit(True).alias("held"))
    return held.unionByName(covered.withColumn("held", F.when(F.col("page_id").isNotNull(), False)))
