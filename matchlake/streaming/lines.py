"""Streaming parse-quality counts over archive lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions import status as rules
from matchlake.sources.lines import with_status
from matchlake.streaming.common import newest_batch, read_all_batches_with_id, write_batch

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("parse_status", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)


def stream_line_quality(lines_stream: DataFrame, state_dir: str) -> DataFrame:
    """Running line counts per (archive file, parse status).

    A streaming aggregation keeps the counts in the state store, so a restart
    from the checkpoint neither repeats nor skips a line; every batch publishes
    the full current table under its batch id, and readers take the newest.
    """
    out_root = os.path.join(state_dir, "published")
    counts = (
        with_status(lines_stream, rules.need_id_and_seq)
        .groupBy("source_file", "parse_status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    q = (
        counts.writeStream.queryName("line_quality")
        .outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", os.path.join(state_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    spark = lines_stream.sparkSession
    published = read_all_batches_with_id(spark, out_root, COUNT_SCHEMA)
    return newest_batch(published).select(*COUNT_SCHEMA.fieldNames())
