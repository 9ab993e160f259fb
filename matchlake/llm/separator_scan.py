"""Document boundaries of flat token files.

A flat token file is nothing but ids of equal width, each document ended by a
separator id; there is no index.  Files are cut into blocks by their sizes, each
task reads only its own blocks and finds their separators by one vectorised
comparison, and documents that span blocks are put together by a prefix scan: each
block takes over the last separator before it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_TOKENS = 1 << 20
BLOCKS_PER_TASK = 16

#: Gives the store of a file and the file's path in it.
Opener = Callable[[str], tuple[fs.FileSystem, str]]


def separator_positions(block: Column, separator_id: int, width: int) -> Column:
    """Positions of the separator in a block of ids."""

    @F.arrow_udf("array<int>")
    def find(blocks: pa.Array) -> pa.Array:
        hits = [np.flatnonzero(np.frombuffer(b.as_buffer(), f"<u{width}") == separator_id) for b in blocks]
        return pa.array(hits, pa.list_(pa.int32()))

    return find.asNondeterministic()(block)


def open_store(name: str) -> tuple[fs.FileSystem, str]:
    """The store of a file that Spark names, and the file's path in it: a mounted disk, HDFS, S3, GCS or Azure."""
    scheme, _, rest = name.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    place, _, path = rest.removeprefix("//").partition("/")
    store, root = fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{place}/")
    return store, f"{root.rstrip('/')}/{path}"


def can_read_ranges(name: str, opener: Opener) -> bool:
    """Whether Arrow has a client for a file's store; without one, only Spark can read the file."""
    try:
        store, path = opener(name)
        return store.get_file_info(path).is_file
    except (OSError, ValueError, NotImplementedError):
        return False


def separators_in_file(file: Column, block: Column, separator_id: int, width: int, block_tokens: int, opener: Opener) -> Column:
    """Positions of the separator in a block of a file; nothing else of it is read."""
    size = block_tokens * width

    @F.arrow_udf("array<int>")
    def find(files: pa.Array, blocks: pa.Array) -> pa.Array:
        hits = []
        for name, number in zip(files.to_pylist(), blocks.to_pylist()):
            store, path = opener(name)
            with store.open_input_file(path) as f:
                left = min(size, f.size() - number * size)
                ids = np.frombuffer(f.read_at(left, number * size), f"<u{width}")
            hits.append(np.flatnonzero(ids == separator_id))
        return pa.array(hits, pa.list_(pa.int32()))

    return find.asNondeterministic()(file, block)


def document_lengths(
    spark: SparkSession, path: str, separator_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS, opener: Opener = open_store
) -> DataFrame:
    """One row per document of the token files at path: file, start, n_tokens, ended.

    start counts the file's ids before the document; n_tokens leaves out the
    separator.  Ids after a file's last separator are one more document, with
    ended false.  Empty files have none; bytes after the last whole id raise an error.

    Files can have any size where opener, which workers call with a file's name, gives
    a store that Arrow reads.  In stores that only Spark reads, a file is held by one
    task and can have up to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).withColumnRenamed("path", "file").where("length > 0")
    whole = F.when(F.col("length") % width == 0, F.col("length")).otherwise(F.raise_error(F.concat(F.lit("not whole ids: "), "file")).cast("long"))
    numbers = F.sequence(F.lit(0), F.floor((whole - 1) / (block_tokens * width)).cast("int"))
    file_tokens = F.expr(f"length div {width}").alias("file_tokens")
    shift = F.col("block").cast("long") * block_tokens
    stop = F.least(shift + block_tokens, "file_tokens").alias("stop")
    # Names and sizes alone; contents are not read for these.
    listed = files.agg(F.min("file").alias("first"), F.sum(F.ceil(F.col("length") / (block_tokens * width))).alias("blocks")).first()
    if listed["first"] and can_read_ranges(listed["first"], opener):
        tasks = max(min(listed["blocks"], spark.sparkContext.defaultParallelism), listed["blocks"] // BLOCKS_PER_TASK)
        blocks = files.select("file", file_tokens, F.explode(numbers).alias("block")).repartition(tasks, "file", "block")
        hits = separators_in_file(F.col("file"), F.col("block"), separator_id, width, block_tokens, opener)
    else:
        cut = F.transform(numbers, lambda i: F.substring("content", i * (block_tokens * width) + 1, F.lit(block_tokens * width)))
        blocks = files.select("file", file_tokens, F.posexplode(cut).alias("block", "ids"))
        hits = separator_positions(F.col("ids"), separator_id, width)
    found = blocks.select("file", "block", "file_tokens", stop, hits.alias("hits"))
    ends = F.transform("hits", lambda p: p + shift)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.withColumn("ends", ends).withColumn("opened", F.coalesce(F.max(F.array_max("ends") + 1).over(before), F.lit(0)))
    # The file's last block also closes what no separator ends.
    rest = F.coalesce(F.array_max("ends") + 1, "opened")
    end = lambda at, ended: F.struct(at.alias("stop"), F.lit(ended).alias("ended"))
    open_end = F.array(end(F.col("stop"), False))
    closing = F.when((F.col("stop") == F.col("file_tokens")) & (rest < F.col("stop")), open_end).otherwise(F.slice(open_end, 1, 0))
    stops = F.concat(F.transform("ends", lambda e: end(e, True)), closing)
    starts = F.concat(F.array("opened"), F.transform("ends", lambda e: e + 1))
    docs = stitched.select("file", F.explode(F.zip_with(stops, F.slice(starts, F.lit(1), F.size(stops)), lambda e, s: F.struct(s.alias("start"), (e["stop"] - s).alias("n_tokens"), e["ended"].alias("ended")))).alias("d"))
    return docs.select("file", "d.*")
