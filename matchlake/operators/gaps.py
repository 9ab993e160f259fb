"""Stretches of the feed that were asked for but never fully delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.ordered import prefix_max_before
from matchlake.session import reliable_checkpoint


def uncovered(spans: DataFrame, first: int, last: int) -> DataFrame:
    """Maximal runs (lo, hi) of positions first <= p < last that no half-open span (lo, hi) holds.

    In order of their start, a span leaves a gap before it if it starts beyond the
    furthest end so far.
    """
    inside = spans.where((F.col("lo") < F.col("hi")) & (F.col("hi") > first) & (F.col("lo") < last)).select(
        F.greatest("lo", F.lit(first)).alias("lo"), F.least("hi", F.lit(last)).alias("hi")
    )
    borders = spans.sparkSession.createDataFrame([(first, first), (last, last)], "lo long, hi long")
    furthest = reliable_checkpoint(inside.union(borders).groupBy("lo").agg(F.max("hi").alias("hi")))
    reached = prefix_max_before(furthest, "lo", "hi", "reached")
    return reached.where("lo > reached").select(F.col("reached").alias("lo"), F.col("lo").alias("hi"))


def feed_gap_plan(ranges: DataFrame, done: DataFrame, page_spans: DataFrame) -> DataFrame:
    """Requested stretches (lo, hi) that neither a finished range nor a page covers.

    What nobody requested counts as covered, so one pass over all spans leaves the
    requested gaps, without overlaps and with touching ones joined.
    """
    asked = ranges.select("lo", "hi").where("lo < hi")
    first, last = asked.agg(F.min("lo"), F.max("hi")).first()
    if first is None:
        return asked
    covered = done.select("lo", "hi").union(page_spans.select("lo", "hi")).union(uncovered(asked, first, last))
    return uncovered(covered, first, last)


def write_download_config(gaps: DataFrame, path: str) -> None:
    """Write gaps as the downloader's config document, {"ranges": [[lo, hi], ...]} in ascending order."""
    listed = F.sort_array(F.collect_list(F.array("lo", "hi")))
    gaps.agg(F.to_json(F.struct(listed.alias("ranges"))).alias("value")).write.text(path)
