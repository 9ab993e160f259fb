"""Pairs of accounts that play the same heroes in the same proportions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.taste import game_counts, hero_games
from matchlake.session import reliable_checkpoint

#: Games an account needs to be compared, and the least similarity of a pair.
MIN_GAMES, SIMILAR = 20, 0.8
#: Chance that a pair which is only just similar enough is found; closer pairs are found more often.
FOUND = 0.97
#: Profiles that a task compares with each other at once.
BLOCK = 2_000


def tables_needed(bits: int, similar: float = SIMILAR, found: float = FOUND) -> int:
    """Hash tables of so many bits in which a just similar pair shares a bucket at least once."""
    same_bit = 1 - math.acos(similar) / math.pi
    return math.ceil(math.log(1 - found) / math.log(1 - same_bit**bits))


def similar_hero_habits(matches: DataFrame, block: int = BLOCK) -> DataFrame:
    """account_a, account_b and similarity of accounts with similar shares of games on every hero.

    Similarity is the cosine of both accounts' games per hero.  Random planes cut the
    space of heroes into buckets, several times over, and only profiles of one bucket are
    compared.  Planes are added as profiles become more, so buckets keep their size; one
    that is still too full is compared block by block in separate tasks.  Accounts with
    equal shares are compared as one profile and told apart again at the end.
    """
    played = hero_games(matches).withColumn("total", F.aggregate("games", F.lit(0).cast("long"), lambda s, n: s + n))
    shares = F.transform("games", lambda n: n / F.col("total")).cast("array<string>")
    profile = F.sha2(F.concat_ws(",", F.col("heroes").cast("array<string>"), shares), 256)
    accounts = reliable_checkpoint(played.where(F.col("total") >= MIN_GAMES).withColumn("profile", profile))
    profiles = accounts.groupBy("profile").agg(F.min_by(F.struct("heroes", "games"), "account_id").alias("p")).select("profile", "p.*")
    heroes = np.array(sorted(r.h for r in accounts.select(F.explode("heroes").alias("h")).distinct().collect()), np.int32)
    bits = max(1, math.ceil(math.log2(max(profiles.count(), 1) / block)))
    tables = tables_needed(bits)
    planes = np.random.default_rng(0).standard_normal((len(heroes), tables * bits))

    def with_buckets(batches):
        for batch in batches:
            sides = (game_counts(batch, heroes) @ planes > 0).reshape(len(batch), tables, bits)
            yield batch.append_column("buckets", pa.array(list(sides @ (1 << np.arange(bits))), pa.list_(pa.int64())))

    hashed = reliable_checkpoint(profiles.mapInArrow(with_buckets, "profile string, heroes array<int>, games array<long>, buckets array<long>"))
    placed = hashed.select("profile", "heroes", "games", F.posexplode("buckets").alias("table", "bucket"))
    full = placed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / block).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    split = placed.join(full, ["table", "bucket"], "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("profile"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    met = split.withColumn("other", other).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compare(key, rows):
        batch = rows.combine_chunks().to_batches()[0]
        counts, part = game_counts(batch, heroes), batch.column("part").to_numpy()
        low, high = (np.flatnonzero(part == k.as_py()) for k in key[2:])
        squares = (counts**2).sum(axis=1)
        similarity = counts[low] @ counts[high].T / np.sqrt(np.outer(squares[low], squares[high]))
        if key[2] == key[3]:
            similarity = np.triu(similarity, 1)
        a, b = np.nonzero(similarity >= SIMILAR)
        names = batch.column("profile")
        return pa.table({"a": names.take(pa.array(low[a])), "b": names.take(pa.array(high[b])), "similarity": similarity[a, b]})

    columns = ["table", "bucket", "low", "high"]
    found = met.select(*columns, "part", "profile", "heroes", "games").groupBy(*columns).applyInArrow(compare, "a string, b string, similarity double")
    # A pair can share a bucket in several tables.
    links = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity").dropDuplicates(["a", "b"])
    equal = hashed.select(F.col("profile").alias("a"), F.col("profile").alias("b"), F.lit(1.0).alias("similarity"))
    one, two = (accounts.select(F.col("profile").alias(side), F.col("account_id").alias(f"account_{side}")) for side in "ab")
    pairs = links.unionByName(equal).join(one, "a").join(two, "b").where("a <> b or account_a < account_b")
    return pairs.select(F.least("account_a", "account_b").alias("account_a"), F.greatest("account_a", "account_b").alias("account_b"), "similarity")
