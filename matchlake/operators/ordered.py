"""Order-dependent operators that stay distributed.

A running value over the whole feed (in match_seq_num order) would need a
window with no partition key, which puts every row in one task.  Instead the
feed is cut into contiguous key ranges at approximate quantiles, each range is
scanned by its own task, and the per-range results are combined through a
prefix over the few range totals.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _range_bucket(key: str, n_ranges: int, bounds_from: DataFrame):
    """A function that tags each row of a DataFrame with the index of its contiguous key range."""
    one_range = lambda df: df.withColumn("_bucket", F.lit(0))
    if n_ranges <= 1:
        return one_range
    probs = [i / n_ranges for i in range(1, n_ranges)]
    # An error of a quarter of a range keeps neighbouring cut points apart.
    bounds = sorted(set(bounds_from.approxQuantile(key, probs, 0.25 / n_ranges)))
    if not bounds:
        return one_range
    # Bucketizer maps [split_i, split_i+1) to i, so the index grows with the key.
    splits = [float("-inf")] + [float(b) for b in bounds] + [float("inf")]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_key", outputCol="_bucket_d", handleInvalid="keep"
    )

    def tag(df: DataFrame) -> DataFrame:
        tagged = bucketizer.transform(df.withColumn("_key", F.col(key).cast("double")))
        return tagged.withColumn("_bucket", F.col("_bucket_d").cast("int")).drop("_key", "_bucket_d")

    return tag


def prefix_max_before(
    df: DataFrame,
    key: str,
    value: str,
    out: str,
    n_ranges: int | None = None,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows with a smaller ``key`` (null if none).

    Keys should be distinct.  The work is split into ``n_ranges`` contiguous
    key ranges (default: the shuffle partition count), so it scales with the
    cluster instead of running in one task.  The cut points are approximate
    quantiles.  ``raw`` (default: df itself) holds the same keys and values before
    repeated rows were removed; cut points and range maxima come from it, since
    repeats don't change them and df then runs only once.
    """
    if n_ranges is None:
        n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    raw = df if raw is None else raw
    tag = _range_bucket(key, n_ranges, raw)
    within = Window.partitionBy("_bucket").orderBy(key).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = tag(df).withColumn("_local", F.max(value).over(within))
    # At most n_ranges rows: the maximum of each range, then the maximum of all
    # earlier ranges.  The bound on its size is the range count itself.
    totals = tag(raw).groupBy("_bucket").agg(F.max(value).alias("_range_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_bucket", F.max("_range_max").over(earlier).alias("_carry"))
    joined = local.join(F.broadcast(carried), "_bucket", "left")
    return joined.withColumn(out, F.greatest(F.col("_carry"), F.col("_local"))).drop(
        "_bucket", "_local", "_carry"
    )
