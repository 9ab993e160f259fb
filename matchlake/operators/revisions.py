"""Matches whose copies disagree, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.schema import MATCH_COLUMNS


def _digest(name: str) -> Column:
    """64-bit digest of a field's value.

    Hashing the value itself would skip nulls and so mix up players that lack
    different fields; as JSON every value stands under its name.
    """
    value = F.unix_micros(name) if name == "start_time" else F.col(name)
    return F.xxhash64(F.to_json(F.struct(value.alias("value"))))


def revised_matches(copies: DataFrame) -> DataFrame:
    """match_seq_num, field and value_count for every field on which typed copies of a match differ.

    Null is a value of its own.  Only digests are shuffled, and equal copies are
    reduced to one before that.
    """
    fields = [F.struct(F.lit(name).alias("field"), _digest(name).alias("value")) for name in MATCH_COLUMNS if name != "match_seq_num"]
    values = copies.select("match_seq_num", F.inline(F.array(*fields)))
    counted = values.groupBy("match_seq_num", "field").agg(F.count_distinct("value").alias("value_count"))
    return counted.where("value_count > 1")
