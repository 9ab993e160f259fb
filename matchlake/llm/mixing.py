"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a fixed random order.  A document's virtual
finish time is the number of its source's words up to and including it, divided
by the source's target.  Taking documents in order of that time serves all
sources in proportion to their targets; the mix is cut where it reaches its
total budget.  A source that has to give more words than it holds starts over,
up to max_repeats times, which also bounds its target.

Built-in functions only.  No window spans a whole source: running sums are made
within small ranges and then shifted by the sums of the ranges before.  Rows
without a word are never taken.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.llm.text import text_key, word_count
from matchlake.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
SEED = 42
#: Rows that one running sum spans, on average.
ROWS_PER_RANGE = 5_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size and target (double), one row per source of sizes (source, size).

    Weights go round the sources in code point order, null last.  The targets add
    up to share times all words.  A target stops at max_repeats times its source's
    words, and what it can't take is shared by weight among the others.
    """
    if share > max_repeats:
        raise ValueError("the sources can't fill that share")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats))
    # The sources that stop at their limit are those with the smallest limits for their weight.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    leveled = limited.withColumn("level", left / weights_left)
    # What a unit of weight gets: the level at the first source that stays below its limit.
    below = F.when(F.col("limit") > F.col("weight") * F.col("level"), F.col("level"))
    level = F.first(below, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return leveled.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _running(rows: DataFrame, size: str, place: Column, ranges: int, order: list, by: tuple[str, ...] = ()) -> DataFrame:
    """rows with "total": the sum of size up to and including each row, in order, for each value of by.

    place is the row's position along that order, mostly in 0 .. 1; it deals the rows into ranges.
    """
    dealt = rows.withColumn("range", F.floor(place * ranges).cast("long"))
    sums = dealt.groupBy(*by, "range").agg(F.sum(size).alias("in_range"))
    earlier = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(*[F.col(c).alias(f"_{c}") for c in (*by, "range")], F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("shift"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*by, "range")]
    within = Window.partitionBy(*by, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = dealt.withColumn("so_far", F.sum(size).over(within)).join(shifts, same)
    return joined.withColumn("total", F.col("so_far") + F.col("shift")).select(*rows.columns, "total")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights=WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """One row per input row: doc_id, text_key, size, source, source_size, target, copies, finish.

    copies says how often the mix takes the document; finish is its first virtual
    finish time, by which the mix is ordered.  The same rows and seed give the
    same mix.
    """
    key = text_key(F.col(text_col))
    sized = reliable_checkpoint(
        docs.select(
            F.col(id_col).alias("doc_id"),
            key.alias("text_key"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col), key).alias("shuffled"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    ranges = max(1, sized.count() // ROWS_PER_RANGE)
    targets = reliable_checkpoint(source_targets(sized, weights, share, max_repeats))
    place = F.shiftrightunsigned("shuffled", 1) / F.lit(2.0**63)
    queued = _running(sized, "size", place, ranges, [place, "doc_id", "row"], ("source",))
    shares = targets.withColumnRenamed("source", "of")
    timed = queued.join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    finish = lambda turn: F.when(F.col("size") > 0, (F.col("total") + turn * F.col("source_size")) / F.col("target"))
    timed = reliable_checkpoint(timed.withColumn("finish", finish(F.lit(0))))

    turns = timed.where("size > 0").select("size", "row", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("turn"), "total", "source_size", "target")
    turns = turns.select("size", "row", finish(F.col("turn")).alias("time"))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    taken = _running(turns, "size", F.col("time"), ranges, ["time", "row"]).where(F.col("total") <= budget)
    last = taken.agg(F.max(F.struct("time", "row")).alias("last")).first()["last"]
    if last is None:
        copies = F.lit(0)
    else:
        end = F.struct(F.lit(last["time"]).alias("time"), F.lit(last["row"]).alias("row"))
        copies = sum(
            F.coalesce((F.struct(finish(F.lit(turn)).alias("time"), "row") <= end) & (F.col("size") > 0), F.lit(False)).cast("int")
            for turn in range(max_repeats)
        )
    return timed.select("doc_id", "text_key", "size", "source", "source_size", "target", copies.alias("copies"), "finish")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, all columns kept.

    Rows with equal id and text share their copies evenly, rounded up.
    """
    plan = mix_sources(docs, id_col, text_col, **options)
    taken = plan.groupBy("doc_id", "text_key").agg(F.ceil(F.avg("copies")).cast("int").alias("copies")).where("copies > 0")
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"))
    found = held.join(taken, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    return found.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
