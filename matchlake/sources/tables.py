"""Reading the stored tables.

Every table is a Parquet dataset named ``<name>.parquet`` inside one folder.
Reads go through ``spark.read.parquet`` so that column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchlake.functions.schema import MATCH_SCHEMA, PLAYER_TYPE

MATCH_RECORDS = "match_records"
MATCH_LINES = "match_lines"
API_PAGES = "api_pages"
SEQ_RANGES = "seq_ranges"
RANGE_DONE = "range_done"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def match_records(
    spark: SparkSession,
    tables_dir: str,
    player_fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """The typed match table.

    With ``player_fields`` the scan reads only those fields of each player:
    Spark does not prune nested fields once a whole player struct is referenced
    (a null test on the element, for one), so the read schema is narrowed
    explicitly.  Null player elements stay null under the narrowed schema.
    """
    if player_fields is None:
        return read_table(spark, tables_dir, MATCH_RECORDS)
    return spark.read.schema(narrow_schema(player_fields)).parquet(table_path(tables_dir, MATCH_RECORDS))


def narrow_schema(player_fields: tuple[str, ...]) -> T.StructType:
    """Match schema whose players keep only the given fields."""
    player = T.StructType([f for f in PLAYER_TYPE.fields if f.name in player_fields])
    return T.StructType(
        [
            T.StructField(f.name, T.ArrayType(player)) if f.name == "players" else f
            for f in MATCH_SCHEMA.fields
        ]
    )


def distinct_matches(matches: DataFrame) -> DataFrame:
    """One row per match_seq_num.

    Rows that share a sequence number are copies of one load, so any of them
    stands for the match; dropDuplicates keeps the first of each group with a
    partial (map-side) step before the shuffle on match_seq_num.
    """
    return matches.dropDuplicates(["match_seq_num"])


def unique_records(
    spark: SparkSession, tables_dir: str, player_fields: tuple[str, ...] | None = None
) -> DataFrame:
    """The typed match table, one row per sequence number."""
    return distinct_matches(match_records(spark, tables_dir, player_fields))


def match_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw archive lines: source_file and line."""
    return read_table(spark, tables_dir, MATCH_LINES)


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API responses, one row per fetch."""
    return read_table(spark, tables_dir, API_PAGES)


def seq_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested download ranges."""
    return read_table(spark, tables_dir, SEQ_RANGES)


def range_done(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges the downloader reported finished."""
    return read_table(spark, tables_dir, RANGE_DONE)
