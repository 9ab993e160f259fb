"""Packing token sequences by first-fit decreasing.

Documents are cut at multiples of the sequence length, so only their last pieces
have to be fitted.  Pieces are dealt at random into groups, which are packed
independently: longest first, each into the first sequence with room for it.  A
tournament tree over the room left in a group's sequences finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPACITY = 4096
PIECES_PER_GROUP = 4_000
#: Bytes of text that make a token, at a low estimate.
BYTES_PER_TOKEN = 3


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence of each piece and its offset there; lengths are descending and at most capacity."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    places, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        places.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return places, offsets


def cut(docs: DataFrame, ids: Column, capacity: int = CAPACITY, width: int = 4) -> DataFrame:
    """One row per piece of at most capacity ids: doc_id, start, length, doc_tokens, ids (binary)."""
    whole = docs.select("doc_id", ids.alias("whole")).withColumn("doc_tokens", F.expr(f"octet_length(whole) div {width}"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("doc_tokens") - 1, F.lit(0)), F.lit(capacity).cast("long"))
    pieces = whole.select(
        "doc_id",
        "doc_tokens",
        F.posexplode(F.transform(starts, lambda s: F.substring("whole", (s * width + 1).cast("int"), F.lit(capacity * width)))).alias("n", "ids"),
    )
    return pieces.select(
        "doc_id",
        (F.col("n").cast("long") * capacity).alias("start"),
        F.expr(f"octet_length(ids) div {width}").alias("length"),
        "doc_tokens",
        "ids",
    )


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY, seed: int = 42) -> DataFrame:
    """pieces with sequence_id and offset; needs the columns doc_id, start and length.

    Sequences are filled from offset 0 without gaps.  Any other columns go along.
    An empty table gives an empty result.
    """
    keys = ("doc_id", "start", "length")
    rest = [c for c in pieces.columns if c not in keys]
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", *rest), F.lit(groups))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        places, offsets = first_fit_decreasing(table["length"].to_pylist(), capacity)
        sequences = (table["pack_group"][0].as_py() << 32) + np.array(places, np.int64)
        table = table.drop_columns(["pack_group"])
        return table.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets, pa.int64()))

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInArrow(fit, schema)


def group_count(docs: DataFrame, text_col: str = "text") -> int:
    """Groups for a table of documents: about PIECES_PER_GROUP pieces each, so long documents need more of them."""
    full = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") / (BYTES_PER_TOKEN * CAPACITY)
    pieces = docs.agg(F.sum(F.floor(full) + 1)).first()[0] or 0
    return max(1, pieces // PIECES_PER_GROUP)
