"""Writers for reports, counters, typed tables and the gzip JSON-lines archive."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Cap on lines per archive file: gzip cannot be split, so one file is one task
# on the next read.
ARCHIVE_LINES_PER_FILE = 200_000


def write_report(df: DataFrame, key: str, value: str, path: str, numeric_key: bool = True) -> None:
    """Write ``key<TAB>value`` text lines, no header, ordered by key.

    A numeric key orders numerically, a string key bytewise.  The sort is a
    range-partitioned global sort, so part files follow each other in key order.
    The write fails if the path exists.
    """
    ordered = df.orderBy(F.col(key).asc())
    ordered.select(
        F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")
    ).write.text(path)


def write_counters(counters: DataFrame, path: str) -> None:
    """Write a one-row counters DataFrame as one JSON line."""
    counters.coalesce(1).write.json(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as Parquet (fails if the path exists unless told otherwise)."""
    df.write.mode(mode).parquet(path)


def write_archive(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write whole matches as gzip JSON lines, one folder per range label.

    ``rows`` has range_label, match_seq_num and line.  Rows are range-partitioned
    on (range_label, match_seq_num), so a large range is split over several
    tasks and its part files follow feed order; each file holds at most
    ARCHIVE_LINES_PER_FILE lines.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        rows.repartitionByRange(n, "range_label", "match_seq_num")
        .sortWithinPartitions("range_label", "match_seq_num")
        .select("range_label", "line")
        .write.mode(mode)
        .option("maxRecordsPerFile", ARCHIVE_LINES_PER_FILE)
        .partitionBy("range_label")
        .text(path, compression="gzip")
    )


VERSION_DIR = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, path) of every committed version folder, oldest first.

    Listing goes through the Hadoop FileSystem of the path, so the same code
    serves local folders, HDFS and object stores.
    """
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        m = VERSION_DIR.match(name)
        if m and st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append((int(m.group(1)), os.path.join(root, name)))
    return sorted(found)


def latest_version(spark: SparkSession, root: str, at_most: int | None = None) -> str | None:
    """Newest committed version folder (numbered at most ``at_most``), or None."""
    versions = [v for v in committed_versions(spark, root) if at_most is None or v[0] <= at_most]
    return versions[-1][1] if versions else None


def version_path(root: str, number: int) -> str:
    """Folder of one numbered version of a versioned table."""
    return os.path.join(root, f"v{number:08d}")
