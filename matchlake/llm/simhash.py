"""Near-duplicates by SimHash and covering locality-sensitive hashing.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Texts are linked if their fingerprints differ in at most RADIUS bits, and groups
are the connected components of those links.

Candidates come from 2^(RADIUS+1) - 1 tables, each of which keeps the bits of one
mask.  Bit i has a nonzero label in 0 .. 2^(RADIUS+1) - 1, and mask v keeps the
bits whose label has an odd number of ones in common with v.  For any RADIUS
labels there is a v that is orthogonal to all of them, so every pair within the
radius agrees in some table: no link is missed.

Null and blank texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.text import text_key
from matchlake.operators.components import component_labels
from matchlake.session import reliable_checkpoint

RADIUS = 3
SHINGLE_WORDS = 3
#: Fingerprints in one bucket above which neighbours are looked up by flipping bits
#: instead of by comparing; both ways find the same components.
FLIP_ABOVE = 200_000


def _fingerprint(text: str | None, shingle_words: int) -> int:
    from xxhash import xxh64_digest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    total, hashed = np.zeros(64, np.int64), 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    digests = b"".join(map(xxh64_digest, shingles, repeat(42)))
    for start in range(0, len(digests), 1 << 20):
        part = np.frombuffer(digests[start : start + (1 << 20)], np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
        hashed += len(part)
    return int.from_bytes(np.packbits(2 * total > hashed).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text as a signed long.

    A-Z are lower-cased; shingles are runs of shingle_words words, repeats
    included; a text of fewer words is one shingle.
    """

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of.asNondeterministic()(text)


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Signed 64-bit masks of which at least one agrees on any two values within radius."""
    labels = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    masks = [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all values within radius of each other, at most one per value joined."""
    left = values
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.bitwise_count(left ^ frontier[0]) <= radius
            found = left[near]
            if len(found):
                yield np.repeat(frontier[0], len(found)), found
                left = left[~near]
            frontier = np.r_[frontier[1:], found]


def _flipped_links(values: np.ndarray, mask: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same components for a large bucket, in time linear in its size.

    All values of a bucket agree on the mask's bits, so neighbours differ in up
    to radius of the others; each such change is looked up for all values at once.
    """
    free = [np.uint64(1 << i) for i in range(64) if not mask >> i & 1]
    label = np.arange(len(values))
    for n in range(1, radius + 1):
        for bits in combinations(free, n):
            other = values ^ np.bitwise_or.reduce(bits)
            at = np.minimum(np.searchsorted(values, other), len(values) - 1)
            i = np.flatnonzero((values[at] == other) & (label != label[at]))
            if len(i):
                yield values[i], other[i]
                parent = np.arange(len(values))
                a, b = label[i], label[at[i]]
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
                label = parent[label]


def near_links(fingerprints: DataFrame, radius: int = RADIUS, flip_above: int = FLIP_ABOVE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within radius bits of each other.

    fingerprints has one column, fingerprint, of distinct values.  A bucket yields
    at most one link per value it joins, not all its pairs.
    """
    masks = covering_masks(radius)
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    buckets = fingerprints.select(F.explode(keys).alias("k"), "fingerprint").select("k.mask", "k.key", "fingerprint")

    def links(batches):
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.r_[h, c.to_numpy(zero_copy_only=False)] for h, c in zip(held, batch.columns)]
            cuts = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            last = cuts[-1] if len(cuts) else 0  # the last bucket may go on in the next batch
            yield from bucket_links([r[:last] for r in rows], np.r_[0, cuts])
            held = [r[last:] for r in rows]
        if len(held[0]):
            yield from bucket_links(held, np.array([0, len(held[0])]))

    def bucket_links(rows, cuts):
        found = [(np.empty(0, np.uint64),) * 2]
        values = rows[2].view(np.uint64)
        for i in np.flatnonzero(np.diff(cuts) > 1):
            bucket = values[cuts[i] : cuts[i + 1]]
            if len(bucket) > flip_above:
                found += _flipped_links(np.sort(bucket), masks[rows[0][cuts[i]]], radius)
            else:
                found += _spanning_links(bucket, radius)
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    dealt = buckets.repartition("mask", "key").sortWithinPartitions("mask", "key")
    return dealt.mapInArrow(links, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One row per input row: doc_id, text_key, fingerprint (long), component, component_id.

    component is a fingerprint that names the row's component, component_id the
    smallest id in it (null if none of its rows has an id).
    Rows with equal fingerprints are reduced to one before any comparison.
    """
    rows = reliable_checkpoint(
        docs.select(
            F.col(id_col).alias("doc_id"),
            text_key(F.col(text_col)).alias("text_key"),
            fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
        )
    )
    distinct = reliable_checkpoint(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    labels = component_labels(near_links(distinct.select("fingerprint"), radius))
    labelled = reliable_checkpoint(
        distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", F.coalesce("label", "fingerprint").alias("label"), "first_id"
        )
    )
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = reliable_checkpoint(
        labelled.join(smallest, "label").select("fingerprint", F.col("label").alias("component"), "component_id")
    )
    return rows.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with one of each near-duplicate group, that of the smallest id; all columns kept.

    A row without an id stays only in a group in which no row has one.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    stay = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("stay")
    )
    # One key that is never null serves the join and the removal of equal rows, so documents are shuffled once.
    pair = lambda id, key: F.concat_ws(":", F.coalesce(id.cast("string"), F.lit("none")), key.cast("string")).alias("pair")
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), pair(F.col(id_col), text_key(F.col(text_col))))
    kept = held.join(stay.select(pair(F.col("stay.doc_id"), F.col("stay.text_key"))), "pair", "left_semi")
    return kept.dropDuplicates(["pair"]).select("doc.*")
