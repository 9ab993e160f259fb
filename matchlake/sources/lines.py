"""Raw archive lines: reading gzip JSON-lines files and giving each line a status.

The archive is read as text, never with ``spark.read.json``: that reader drops
blank lines and turns a top-level array into rows, which would hide bad lines.
Each line is parsed once with ``from_json`` against the checked fields only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions.schema import MATCH_JSON_SCHEMA
from matchlake.functions.status import Completeness, parse_checked, status_of


def read_archive_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an archive folder or file pattern, with the file each came from.

    Gzip files are decompressed by extension.  A gzip file cannot be split, so
    each one is read by a single task; the archive writer caps file sizes.
    """
    return spark.read.text(path).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
        F.col("value").alias("line"),
    )


def with_status(lines: DataFrame, complete: Completeness) -> DataFrame:
    """Add parse_status and the parsed checked fields (struct column ``m``).

    The parse is placed in a generator so that later filters on ``m`` are not
    pushed below it, which would repeat the JSON parse once per predicate.
    """
    parsed = lines.select(
        "*", F.inline(F.array(F.struct(parse_checked(F.col("line")).alias("m"))))
    )
    return parsed.withColumn("parse_status", status_of(F.col("line"), F.col("m"), complete))


def ok_lines(lines: DataFrame, complete: Completeness) -> DataFrame:
    """Lines whose status under the rule is ok, with the parsed struct."""
    return with_status(lines, complete).where(F.col("parse_status") == "ok")


class MalformedLinesError(ValueError):
    """Raised in fail mode when any archive line is not ok."""


def parse_matches(
    lines: DataFrame, complete: Completeness, on_error: str = "set_aside"
) -> tuple[DataFrame, DataFrame]:
    """Split lines into parsed ok matches and set-aside lines with their status.

    ``on_error="set_aside"`` (the default) keeps going and returns the bad lines
    beside the good ones; ``on_error="fail"`` raises MalformedLinesError,
    quoting a few bad lines, when there is any.
    """
    return split_statuses(with_status(lines, complete), on_error)


def split_statuses(st: DataFrame, on_error: str = "set_aside") -> tuple[DataFrame, DataFrame]:
    """parse_matches for lines that already have their status."""
    if on_error not in ("set_aside", "fail"):
        raise ValueError(f"on_error must be 'set_aside' or 'fail', not {on_error!r}")
    bad = st.where(F.col("parse_status") != "ok").select("source_file", "line", "parse_status")
    if on_error == "fail":
        sample = bad.take(5)
        if sample:
            shown = "; ".join(f"{r.source_file}: {r.parse_status}: {r.line[:80]!r}" for r in sample)
            raise MalformedLinesError(f"archive lines that are not ok, e.g. {shown}")
    ok = st.where(F.col("parse_status") == "ok").select("source_file", "m.*")
    return ok, bad


# First and last second of the years 1 to 9999, which timestamps can hold.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _start_time(seconds: Column) -> Column:
    """Unix seconds as a timestamp; null outside the years 1 to 9999."""
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))


def _text_field(parsed: Column) -> Column:
    """The text of a field parsed as a variant, null if its JSON value is not a string."""
    return F.when(F.schema_of_variant(parsed) == "STRING", F.try_variant_get(parsed, "$", "string"))


def typed_rows(df: DataFrame, text: str, *keep: str) -> DataFrame:
    """Typed match columns parsed from JSON text, with the ``keep`` columns.

    Absent, null and wrongly typed fields become null; start_time turns from
    Unix seconds into a timestamp.  The text is parsed once per row: the parse
    sits in a generator, so neither field accesses nor later filters repeat it.
    """
    m = F.from_json(F.col(text), MATCH_JSON_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = df.select(*keep, F.inline(F.array(F.struct(m.alias("_t")))))

    def column(field):
        value = F.col(f"_t.{field.name}")
        if field.name == "start_time":
            return _start_time(value)
        return _text_field(value) if isinstance(field.dataType, T.VariantType) else value

    return parsed.select(*keep, *[column(f).alias(f.name) for f in MATCH_JSON_SCHEMA.fields])


def status_counts(lines: DataFrame, complete: Completeness) -> DataFrame:
    """Lines per parse status."""
    return (
        with_status(lines, complete)
        .groupBy("parse_status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


__all__ = [
    "read_archive_text",
    "with_status",
    "ok_lines",
    "parse_matches",
    "split_statuses",
    "MalformedLinesError",
    "typed_rows",
    "status_counts",
]
