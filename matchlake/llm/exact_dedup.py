"""Exact duplicates by two passes of a Bloom filter.

The filter finds text hashes that may occur more than once.  It is cut into blocks,
chosen by a hash's first bits, and has as many blocks as the table needs, so its error
rate stays the same at any size.  Only hashes are sent to the task that holds their
block; it marks in a first pass where they fall, once or more often, and in a second
pass keeps those that met others everywhere.

Rows then learn whether theirs is among them from a filter of those hashes alone.  Rows
whose hash isn't pass straight through; only the others, copies and a few false alarms,
are shuffled and compared.  A table of more than PART_ROWS rows is read in parts, by
files, each with a filter for its own rows, which bounds what a worker has to hold.

Texts are equal if they are the same without spaces, tabs and line breaks; null
counts as empty.  Of equal texts the longest original stays, then the smallest id (null
last); of rows alike in both, any one.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.text import SPACES
from matchlake.session import reliable_checkpoint, written_table

BITS_PER_ROW = 16
#: Bits of a block of the first filter, and of a piece in which the second is sent to the driver.
BLOCK_BITS = 1 << 16
PROBES = 4
#: Rows that share a second filter, which thus has at most 32 MB.
PART_ROWS = 1 << 24


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text without its white space."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), SPACES, ""), 256)


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The PROBES filter positions of each 64-bit hash, one row per probe."""
    h = hashes.view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(PROBES)]).astype(np.int64)


def _repeats(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which hashes of one block may occur more than once; counts says how often each was seen already."""
    positions = np.sort(_positions(hashes, BLOCK_BITS), axis=0)
    # A hash's own probes can meet; they count once.
    fresh = np.r_[np.ones((1, len(hashes)), bool), np.diff(positions, axis=0) != 0]
    hits = np.bincount(positions[fresh], np.broadcast_to(counts, positions.shape)[fresh], BLOCK_BITS)
    return (hits[positions] > 1).all(axis=0)


def possibly_repeated(hashes: DataFrame, rows: int) -> DataFrame:
    """The rows (hash, part) of hashes whose hash may occur more than once in the whole table; a few repeats are left."""
    blocks = max(1, rows * BITS_PER_ROW // BLOCK_BITS)
    names = ["block", "hash", "part", "n"]

    def gather(batches):
        # Very common hashes are counted before they are sent.
        for batch in batches:
            found, n = np.unique(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]), axis=1, return_counts=True)
            block = ((found[0].view(np.uint64) >> np.uint64(20)) % np.uint64(blocks)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (block, *found, n)], names)

    def test(batches):
        held = np.empty((4, 0), np.int64)
        for batch in batches:
            held = np.c_[held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])]
            # The last block may go on in the next batch.
            last = np.searchsorted(held[0], held[0][-1]) if held.shape[1] else 0
            yield from tested(held[:, :last])
            held = held[:, last:]
        yield from tested(held)

    def tested(held):
        if held.shape[1]:
            cuts = np.flatnonzero(np.diff(held[0])) + 1
            keep = np.concatenate([_repeats(h, n) for h, n in zip(np.split(held[1], cuts), np.split(held[3], cuts))])
            yield pa.RecordBatch.from_arrays([pa.array(held[1][keep]), pa.array(held[2][keep])], ["hash", "part"])

    sent = hashes.select("hash", "part").mapInArrow(gather, "block long, hash long, part long, n long")
    return sent.repartition("block").sortWithinPartitions("block").mapInArrow(test, "hash long, part long")


def _pieces(hits: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Sorted distinct positions as compressed bit maps of the pieces they fall in."""
    for at in np.split(hits, np.flatnonzero(np.diff(hits // BLOCK_BITS)) + 1):
        marked = np.zeros(BLOCK_BITS, bool)
        marked[at % BLOCK_BITS] = True
        yield int(at[0] // BLOCK_BITS), zlib.compress(np.packbits(marked).tobytes(), 1)


def hash_filter(hashes: DataFrame) -> tuple[bytes, int]:
    """A Bloom filter of a one-column DataFrame of hashes, and its size in bits; tasks send bit maps, not hashes."""
    bits, rows = BLOCK_BITS, hashes.count()
    while bits < rows * BITS_PER_ROW:
        bits *= 2

    def mark(batches):
        hits = np.empty(0, np.int64)
        for batch in batches:
            hits = np.union1d(hits, _positions(batch.column(0).to_numpy(zero_copy_only=False), bits))
        if len(hits):
            pieces, maps = zip(*_pieces(hits))
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.int32()), pa.array(maps, pa.binary())], ["piece", "marked"])

    marked = np.zeros(bits // 8, np.uint8)
    for row in hashes.mapInArrow(mark, "piece int, marked binary").toLocalIterator():
        marked[row.piece * BLOCK_BITS // 8 :][: BLOCK_BITS // 8] |= np.frombuffer(zlib.decompress(row.marked), np.uint8)
    return marked.tobytes(), bits


def _parts(table: DataFrame, rows: int) -> list[DataFrame]:
    """The table in parts of about PART_ROWS rows at most, each made of whole files."""
    if rows <= PART_ROWS:
        return [table]
    try:
        path = table.metadataColumn("_metadata")["file_path"]
        files = table.groupBy(path.alias("path")).count().collect()
    except AnalysisException:  # not read from files
        table = written_table(table, "exact-dedup")
        path = table.metadataColumn("_metadata")["file_path"]
        files = table.groupBy(path.alias("path")).count().collect()
    parts, held = [[]], 0
    for file in sorted(files):
        if held and held + file["count"] > PART_ROWS:
            parts.append([])
            held = 0
        parts[-1].append(file["path"])
        held += file["count"]
    return [table.where(path.isin(part)) for part in parts]


def with_repeats_marked(table: DataFrame, hashed: Column) -> DataFrame:
    """The table with "again": whether a row's hash may occur more than once; never false if it does."""
    rows = table.count()
    parts = _parts(table, rows)
    hashes = [part.select(hashed.alias("hash"), F.lit(i).cast("long").alias("part")) for i, part in enumerate(parts)]
    found = reliable_checkpoint(possibly_repeated(reduce(DataFrame.union, hashes), rows))
    filters = [hash_filter(found.where(F.col("part") == i).select("hash")) for i in range(len(parts))]
    return reduce(DataFrame.union, [part.withColumn("again", maybe_repeated(table.sparkSession, hashed, f)) for part, f in zip(parts, filters)])


def maybe_repeated(spark: SparkSession, hashed: Column, repeated: tuple[bytes, int]) -> Column:
    """Whether a hash may be in the filter; never false for one that is."""
    shared, bits = spark.sparkContext.broadcast(repeated[0]), repeated[1]

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        twice = np.frombuffer(shared.value, np.uint8)
        at = _positions(hashes.to_numpy(zero_copy_only=False), bits)
        return pa.array(((twice[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0))

    return test.asNondeterministic()(hashed)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Hashes, lengths and ids are written once to the checkpoint folder, so texts
    are read once and no text is ever shuffled.
    """
    text = F.col(text_col)
    rows = reliable_checkpoint(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
            text_digest(text).alias("text_sha256"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    tested = with_repeats_marked(rows, F.xxhash64("text_sha256"))
    alone = tested.where("not again").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    again = tested.where("again")
    first = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    # Written before the join, so that adaptive execution can split a group that holds many rows.
    groups = reliable_checkpoint(
        again.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.min(first).alias("first"))
    )
    compared = again.join(groups, "text_sha256").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
    return alone.unionByName(compared)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, all columns kept.

    Whole rows of unique texts pass without a shuffle.  Possible copies are
    reduced to one row per text within each task before they are shuffled.
    """
    text = F.col(text_col)
    held = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        text_digest(text).alias("digest"),
        F.struct(
            F.coalesce(F.length(text), F.lit(0)),
            F.col(id_col).isNotNull(),
            F.bitwise_not(F.col(id_col).cast("long")),
            F.xxhash64(text),
        ).alias("rank"),
    )
    tested = with_repeats_marked(held, F.xxhash64("digest"))
    best = tested.where("again").groupBy("digest").agg(F.max_by("doc", "rank").alias("doc"))
    return tested.where("not again").select("doc.*").unionByName(best.select("doc.*"))
