"""Shared pieces of the streaming jobs.

Every job writes its state and results as Parquet folders keyed by micro-batch
id (``.../batch_id=<n>``), overwritten when a batch is replayed.  A batch reads
only the state of earlier batches, so replaying batch n after a failure yields
exactly what its first attempt would have, and the checkpoint decides which
batches have committed.

State that grows with the feed is split by stretches of its key as well
(``.../stretch=<k>/batch_id=<n>``), so a batch costs what its own rows touch,
however old they are and however long the stream has run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.sources.writers import path_exists

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("start_at_seq", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
LINE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line", T.StringType())]
)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one batch's rows under a batch-keyed table."""
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows of a batch-keyed table."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


#: Sequence numbers or ids that one folder of a state table spans.
STRETCH = 1_000_000


def _stretch(key: str) -> Column:
    return F.expr(f"{key} div {STRETCH}").alias("stretch")


def write_state(df: DataFrame, root: str, batch_id: int, key: str) -> None:
    """Write one batch's rows of a state table, in one folder for each stretch of the key."""
    (
        df.select("*", _stretch(key), F.lit(batch_id).cast("long").alias("batch_id"))
        .repartitionByRange("stretch", key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stretch", "batch_id")
        .parquet(root)
    )


def state_near(rows: DataFrame, root: str, batch_id: int, schema: T.StructType, key: str) -> DataFrame:
    """What batches before batch_id wrote in the stretches of these rows; no other folder is listed or read."""
    spark = rows.sparkSession
    touched = rows.select(_stretch(key)).distinct().collect() if exists(spark, root) else []
    folders = [os.path.join(root, f"stretch={r.stretch}") for r in touched]
    folders = [f for f in folders if exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(_with_batch(schema)).option("basePath", root).parquet(*folders)
    return df.where(F.col("batch_id") < batch_id).select(*schema.fieldNames())


def exists(spark: SparkSession, root: str) -> bool:
    """Whether a path exists on its file system."""
    return path_exists(spark, root)


def read_all_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every batch's rows of a batch-keyed table (empty if none yet)."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(T.StructType(list(schema.fields))).parquet(root)


def run_until_caught_up(stream_df: DataFrame, process, checkpoint: str, name: str) -> None:
    """Process everything available now through foreachBatch, then stop."""
    q = (
        stream_df.writeStream.queryName(name)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


def earlier_batches_with_id(
    spark: SparkSession, root: str, batch_id: int, schema: T.StructType
) -> DataFrame:
    """What batches before batch_id wrote, with its batch_id column (empty if none)."""
    if not exists(spark, root):
        return spark.createDataFrame([], _with_batch(schema))
    df = spark.read.schema(_with_batch(schema)).parquet(root)
    return df.where(F.col("batch_id") < batch_id)


def read_all_batches_with_id(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Like read_all_batches, keeping the batch_id column."""
    if not exists(spark, root):
        return spark.createDataFrame([], _with_batch(schema))
    return spark.read.schema(_with_batch(schema)).parquet(root)


def newest_batch(df: DataFrame) -> DataFrame:
    """Rows of the newest batch in a batch-keyed table (empty stays empty)."""
    newest = df.agg(F.max("batch_id")).scalar()
    return df.where(F.col("batch_id") == newest).drop("batch_id")
