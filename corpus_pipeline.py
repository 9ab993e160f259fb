"""A training corpus from raw documents: filter, remove copies, mix and pack.

STAGES names each stage and its function of (spark, docs, tables_dir); run applies
them to the documents table.  Every stage's result is written as Parquet to the
folder in spark.checkpoint.dir and read again, so a failed run repeats one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import exact_dedup, mixing, packing, quality, simhash
from matchlake.llm.tokens import token_ids
from matchlake.session import scratch_dir

#: The id that ends a document in packed sequences.
END_ID = 2


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of token ids, each with its sequence and offset; a repeated document has its pieces repeated."""
    pieces = packing.cut(docs, token_ids(spark, F.col("text"), END_ID))
    return packing.pack(pieces, packing.group_count(docs))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order over the documents table of the folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
