"""The trie of conversation beginnings, with totals for every subtree.

A node is a distinct sequence of first turns; conversations that begin alike share it,
so the trie tells how much text a cache of prefixes would save.  Totals of subtrees are
found by time-forward processing: nodes are sorted by falling depth, each takes what its
children have left for it in a priority queue, and leaves its own totals for its parent.
The queue spills to disk, so memory does not depend on the trie.

Tasks work on shards.  Nodes that very many conversations share are the top of the trie;
every subtree that hangs from it belongs to one shard.  As a node counts as shared only
above a fixed part of all turns, the top has at most MAX_TOP nodes, which are processed
after the shards, starting with the sums of the shard roots below them.

Turns are taken by number, null first; those of equal number in a fixed order.  Null roles and texts count
as empty; rows without a conversation id form one conversation, whose id sorts first.  An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.session import reliable_checkpoint

#: Most nodes in the top of the trie, which one task works on.
MAX_TOP = 5_000
#: Messages a queue holds before it writes them to a file of the task's own.
MESSAGES_IN_MEMORY = 500_000
#: Conversation ids a task holds before it passes them on as text.
IDS_IN_MEMORY = 200_000
ROWS_PER_BATCH = 10_000

PATHS = pa.schema(
    [
        ("node", pa.binary()),
        ("parent", pa.binary()),
        ("depth", pa.int64()),
        ("conv_id", pa.int64()),
        ("bytes", pa.int64()),
        ("first_id", pa.int64()),
        ("ids", pa.string()),
    ]
)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


class MessageQueue:
    """A priority queue of tuples that keeps only a part of them in memory."""

    def __init__(self, in_memory: int = MESSAGES_IN_MEMORY):
        self.heap: list[tuple] = []
        self.heads: list[tuple] = []
        self.runs: list[Iterator[tuple]] = []
        self.in_memory = in_memory

    def push(self, message: tuple):
        heapq.heappush(self.heap, message)
        if len(self.heap) >= self.in_memory:
            self._spill()

    def _spill(self):
        # The file has no name and is gone when the task ends, however it ends.
        file = tempfile.TemporaryFile()
        self.heap.sort()
        for start in range(0, len(self.heap), 1000):
            pickle.dump(self.heap[start : start + 1000], file)
        file.seek(0)
        self.heap = []
        self.runs.append(self._read(file))
        self._next(len(self.runs) - 1)

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _next(self, run: int):
        head = next(self.runs[run], None)
        if head is not None:
            heapq.heappush(self.heads, (head, run))

    def take(self, key: tuple) -> Iterator[tuple]:
        """All messages that start with key, which must be the smallest still held."""
        n = len(key)
        while self.heap and self.heap[0][:n] == key:
            yield heapq.heappop(self.heap)[n:]
        while self.heads and self.heads[0][0][:n] == key:
            message, run = heapq.heappop(self.heads)
            self._next(run)
            yield message[n:]


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """nodes with n_children, n_leaves and saved_tokens of their subtrees.

    nodes has node, parent, depth, saved, and children, leaves and below: what subtrees
    outside of the partition have added up to.  Partitions hold whole subtrees, sorted
    by falling depth and then by node.
    """
    schema = pa.schema([("node", pa.binary()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())])

    def totals(rows, queue):
        for node, parent, depth, saved, children, leaves, below in rows:
            saved += below
            for more_leaves, more_saved in queue.take((-depth, node)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            if parent is not None:
                queue.push((1 - depth, parent, leaves, saved))
            yield node, children, leaves, saved

    columns = ("node", "parent", "depth", "saved", "children", "leaves", "below")
    return nodes.select(*columns).mapInArrow(
        lambda batches: _batches(totals(_rows(batches), MessageQueue()), schema),
        "node binary, n_children long, n_leaves long, saved_tokens long",
    )


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for every node on every conversation's way, from the root on.

    Rows with ids carry conversations that end at the node, joined by commas, instead.
    Partitions hold ranges of conversation ids in order, so the texts of a node's ids
    follow each other by their first ids.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    step = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    steps = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), step.alias("step"), F.octet_length(text).cast("long").alias("bytes"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "step"]
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows without a step stand for conversations, so that those without turns are there as well.
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = steps.repartitionByRange(n, F.col("conv_id").asc_nulls_first()).sortWithinPartitions(*order).select("conv_id", "step", "bytes")

    def walk(rows):
        root = hashlib.blake2b(digest_size=16).digest()
        current, node, depth, started = None, root, 0, False
        ends: dict[tuple, list] = {}
        held = 0

        def ended():
            nonlocal held
            ends.setdefault((node, depth), []).append(current)
            held += 1
            if held >= IDS_IN_MEMORY:
                yield from passed_on()

        def passed_on():
            nonlocal held
            for (at, deep), ids in ends.items():
                yield at, None, deep, None, None, ids[0], ",".join("" if i is None else str(i) for i in ids)
            ends.clear()
            held = 0

        for conv, step, size in rows:
            if not started or conv != current:
                if started:
                    yield from ended()
                current, node, depth, started = conv, root, 0, True
                yield root, None, 0, conv, 0, None, None
            if step is not None:
                before, node, depth = node, hashlib.blake2b(node + step, digest_size=16).digest(), depth + 1
                yield node, before, depth, conv, size, None, None
        if started:
            yield from ended()
            yield from passed_on()

    return ordered.mapInArrow(
        lambda batches: _batches(walk(_rows(batches)), PATHS),
        "node binary, parent binary, depth long, conv_id long, bytes long, first_id long, ids string",
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256, from texts of ids that are hashed one after another."""
    schema = pa.schema([("end_node", pa.binary()), ("ends_sha256", pa.string())])

    def digests(rows):
        current, digest = None, None
        for node, ids in rows:
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                yield current, digest.hexdigest()
            current, digest = node, hashlib.sha256(ids.encode())
        if digest:
            yield current, digest.hexdigest()

    dealt = ends.repartition("node").sortWithinPartitions("node", F.col("first_id").asc_nulls_first()).select("node", "ids")
    return dealt.mapInArrow(lambda batches: _batches(digests(_rows(batches)), schema), "end_node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, max_top: int = MAX_TOP) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    conv_id is the smallest id among the node's conversations and names the node together
    with depth.  saved_tokens adds up, over the subtree, the bytes of each node's last text
    times the conversations that needn't repeat it.  ends_sha256 covers the ids of the
    conversations that end here, in ascending order.  conversations may name ids that have
    no turns; they end at the root.
    """
    paths = reliable_checkpoint(_paths(turns, conversations))
    steps = paths.where("ids is null")
    shared_by = steps.count() // max_top
    root = hashlib.blake2b(digest_size=16).digest()
    counted = steps.groupBy("node").count().where(F.col("count") > shared_by)
    top = {bytes(r.node) for r in counted.select("node").toLocalIterator()} | {root}
    shared_top = turns.sparkSession.sparkContext.broadcast(top)
    schema = pa.schema([*list(PATHS)[:5], ("shard", pa.binary())])

    def sharded(rows):
        above, shard = shared_top.value, None
        for node, parent, depth, conv, size in rows:
            if node in above:
                shard = None
            elif parent in above:
                shard = node
            yield node, parent, depth, conv, size, shard

    # Paths stay whole and in order, as a checkpoint is read the way it was written.
    placed = steps.select("node", "parent", "depth", "conv_id", "bytes").mapInArrow(
        lambda batches: _batches(sharded(_rows(batches)), schema), "node binary, parent binary, depth long, conv_id long, bytes long, shard binary"
    )
    same = [F.first(c).alias(c) for c in ("parent", "depth", "bytes", "shard")]
    nodes = reliable_checkpoint(placed.groupBy("node").agg(*same, F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")))

    saved = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    nothing = {c: F.lit(0).cast("long") for c in ("children", "leaves", "below")}
    order = [F.desc("depth"), F.asc("node")]
    below = saved.where("shard is not null").repartition("shard").sortWithinPartitions(*order).withColumns(nothing)
    below = reliable_checkpoint(_subtree_totals(below))
    roots = nodes.where("shard = node").select("node", F.col("parent").alias("of")).join(below, "node")
    sums = roots.groupBy("of").agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("below"))
    above = saved.where("shard is null").join(sums, F.col("node") == F.col("of"), "left").na.fill(0, ["children", "leaves", "below"])
    totals = below.unionByName(_subtree_totals(above.repartition(1).sortWithinPartitions(*order)))

    # A node of the top can have very many children, one below it can't.
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("shard").alias("of"))
    inner = F.col("shard").isNotNull() & (F.col("shard") != F.col("node"))
    named = nodes.where(inner).join(parents.where("of is not null"), "parent").unionByName(
        nodes.where(~inner | F.col("shard").isNull()).join(F.broadcast(parents.where("of is null")), "parent", "left")
    )
    ends = _end_digests(paths.where("ids is not null"))
    found = named.join(totals, "node").join(ends, F.col("node") == F.col("end_node"), "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
