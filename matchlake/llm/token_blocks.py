"""Compressed token files: range asymmetric numeral systems (rANS) in Parquet.

A token folder holds one row per block of about a million ids.  Shards are runs
of documents in ascending order of id; within a shard, the blocks of up to
TABLE_TOKENS ids share a static frequency table.  A block is cut into segments,
each coded by LANES interleaved coders.  Every segment has a checkpoint (the
coders' states and the place of its words) and a checksum, so blocks are read
independently and the segments of a block are decoded side by side.

Null and empty texts hold only the end id.  Rows with equal ids stand next to each
other, in order of their text.  An empty table gives an empty folder.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.llm.tokens import tokenizer_definition, word_encoder

TABLE_TOKENS = 8_000_000
BLOCK_TOKENS = 1_000_000
SEGMENT_TOKENS = 65_536
LANES = 256
#: Frequencies add up to 2^SCALE; states stay in [2^31, 2^63) and give off 32-bit words.
SCALE = 20
LOW = np.uint64(1 << 31)

BLOCK_SCHEMA = (
    "shard int, block int, start long, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "frequencies binary, states binary, words binary, segment_words array<bigint>, checksums array<bigint>"
)


def frequency_table(ids: np.ndarray) -> np.ndarray:
    """Frequencies of the ids 0, 1, ... that add up to 2^SCALE; each id that occurs has one."""
    counts = np.bincount(ids)
    table = np.where(counts > 0, np.maximum(1, counts * (1 << SCALE) // max(1, counts.sum())), 0)
    over = int(table.sum()) - (1 << SCALE)
    if over < 0:
        table[table.argmax()] -= over
    elif over:
        largest = np.argsort(-table, kind="stable")
        room = table[largest] // 2
        table[largest] -= np.clip(over - (np.cumsum(room) - room), 0, room)
    return table.astype(np.uint64)


def encode_block(ids: np.ndarray, table: np.ndarray) -> dict:
    """states, words, segment_words and checksums of ids."""
    segments = max(1, round(len(ids) / SEGMENT_TOKENS))
    steps = -(-len(ids) // (segments * LANES))
    padded = np.full(segments * steps * LANES, table.argmax(), np.uint32)
    padded[: len(ids)] = ids
    parts = padded.reshape(segments, steps * LANES)
    lanes = padded.reshape(segments, steps, LANES).transpose(1, 0, 2).reshape(steps, segments * LANES)
    first = np.cumsum(table) - table
    segment = np.repeat(np.arange(segments), LANES)
    state, words, owners = np.full(segments * LANES, LOW), [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    for step in lanes[::-1]:
        share = table[step]
        full = state >= share << np.uint64(63 - SCALE)
        words.append(state[full].astype(np.uint32))
        owners.append(segment[full])
        state[full] >>= np.uint64(32)
        quotient, rest = np.divmod(state, share)
        state = (quotient << np.uint64(SCALE)) + rest + first[step]
    words, owners = np.concatenate(words[::-1]), np.concatenate(owners[::-1])
    return {
        "states": state.astype("<u8").tobytes(),
        "words": words[np.argsort(owners, kind="stable")].astype("<u4").tobytes(),
        "segment_words": np.bincount(owners, minlength=segments),
        "checksums": [zlib.crc32(p.astype("<u4").tobytes()) for p in parts],
    }


def decode_block(n_tokens: int, table: np.ndarray, states: bytes, words: bytes, segment_words, checksums) -> np.ndarray:
    """The ids of a block; raises ValueError if a segment's checksum differs."""
    state, given = np.frombuffer(states, "<u8").copy(), np.frombuffer(words, "<u4").astype(np.uint64)
    segments = len(state) // LANES
    steps = -(-n_tokens // (segments * LANES))
    first, symbol = np.cumsum(table) - table, np.repeat(np.arange(len(table), dtype=np.uint32), table.astype(np.int64))
    next_word = np.cumsum(segment_words) - np.asarray(segment_words)
    out = np.empty((steps, segments * LANES), np.uint32)
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE) - 1)
        out[step] = found = symbol[slot]
        state = table[found] * (state >> np.uint64(SCALE)) + slot - first[found]
        low = (state < LOW).reshape(segments, LANES)
        at = (np.cumsum(low, axis=1) - 1 + next_word[:, None])[low]
        low_lanes = low.ravel()
        state[low_lanes] = state[low_lanes] << np.uint64(32) | given[at]
        next_word = next_word + low.sum(axis=1)
    parts = out.reshape(steps, segments, LANES).transpose(1, 0, 2).reshape(segments, steps * LANES)
    if [zlib.crc32(p.astype("<u4").tobytes()) for p in parts] != list(checksums):
        raise ValueError("a segment's checksum differs")
    return parts.ravel()[:n_tokens]


def _coded(docs: Iterator[tuple], shard: int) -> Iterator[dict]:
    """Blocks of a shard's documents (id, ids), a frequency table for each TABLE_TOKENS ids."""
    start = block = 0

    def coded(held):
        nonlocal start, block
        table = frequency_table(np.concatenate([ids for _, ids in held]))
        packed = zlib.compress(table.astype("<u4").tobytes())
        sizes = np.cumsum([len(ids) for _, ids in held])
        for part in np.split(np.arange(len(held)), np.flatnonzero(np.diff(sizes // BLOCK_TOKENS)) + 1):
            ids = np.concatenate([held[i][1] for i in part])
            yield {
                "shard": shard, "block": block, "start": start, "n_tokens": len(ids), "frequencies": packed,
                "doc_ids": [held[i][0] for i in part], "doc_tokens": [len(held[i][1]) for i in part],
            } | encode_block(ids, table)
            start, block = start + len(ids), block + 1

    held, size = [], 0
    for doc in docs:
        held.append(doc)
        size += len(doc[1])
        if size >= TABLE_TOKENS:
            yield from coded(held)
            held, size = [], 0
    if held:
        yield from coded(held)


def write_token_blocks(docs: DataFrame, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", definition: str | None = None) -> None:
    """Write the ids of every text, end_id after each, to a new token folder in ascending order of id."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition or tokenizer_definition())
    types = {f.name: pa.list_(pa.int64()) if "array" in f.dataType.simpleString() else None for f in spark.createDataFrame([], BLOCK_SCHEMA).schema}
    types |= {"shard": pa.int32(), "block": pa.int32(), "start": pa.int64(), "n_tokens": pa.int64(), "frequencies": pa.binary(), "states": pa.binary(), "words": pa.binary()}

    def encode(batches):
        def documents():
            for batch in batches:
                ids, counts = word_encoder(shared.value).encode_ended(batch.column(1), end_id)
                yield from zip(batch.column(0).to_pylist(), np.split(ids, np.cumsum(counts)[:-1]))

        for row in _coded(documents(), TaskContext.get().partitionId()):
            yield pa.RecordBatch.from_arrays([pa.array([row[name]], kind) for name, kind in types.items()], list(types))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]
    texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit) per document."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                table = np.frombuffer(zlib.decompress(row["frequencies"]), "<u4").astype(np.uint64)
                ids = decode_block(row["n_tokens"], table, row["states"], row["words"], row["segment_words"], row["checksums"])
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.concatenate([[0], np.cumsum(counts)])
                data = pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), row["shard"], np.int32)), pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends[:-1]), pa.array(counts), data],
                    ["shard", "doc_id", "start", "n_tokens", "ids"],
                )

    docs = blocks.mapInArrow(decode, "shard int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(before), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
