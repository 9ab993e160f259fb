"""Landed API pages: classifying fetches and unpacking their matches.

A page is used when the fetch returned HTTP 200 and its body is a JSON object
whose ``result.matches`` is an array.  Each array element that is a JSON object
is one match, kept as JSON text with all its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions.columns import safe_size
from matchlake.functions.schema import CORRUPT_FIELD, PAGE_SCHEMA, SYNTAX_ONLY_SCHEMA
from matchlake.functions.status import JSON_OPTIONS, starts_object
from matchlake.sources.lines import typed_rows

ELEMENT_KEYS = T.StructType(
    [T.StructField("match_id", T.LongType()), T.StructField("match_seq_num", T.LongType())]
)

#: The start of a JSON string whose text starts like an object; such a string is no match.
OBJECT_IN_STRING = r'"(?=(?:\s|\\[bfnrt]|\\u00[0-2][0-9a-fA-F])*(?:\{|\\u007[bB]))'

FAILED = "failed"
TRUNCATED = "truncated"
ERROR_OBJECT = "error_object"
USED = "used"


def _without_texts(matches: Column, body: Column) -> Column:
    """The array with null for every string that could be taken for an object.

    Parsed elements are texts either way.  Where the body holds such a string, a copy in
    which those strings start with another character is parsed to tell them apart.
    """
    marked = F.from_json(F.regexp_replace(body, OBJECT_IN_STRING, '"_'), PAGE_SCHEMA, JSON_OPTIONS)
    told_apart = F.zip_with(matches, marked["result"]["matches"], lambda m, k: F.when(starts_object(k), m))
    return F.when(body.rlike(OBJECT_IN_STRING), told_apart).otherwise(matches)


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``page_kind`` (failed, truncated, error_object or used) and ``matches``.

    The body is parsed once against the page shape.  Only bodies flagged by that
    parse are parsed again, for syntax alone, to tell a cut-off body from a
    well-formed object whose ``result.matches`` is missing or not an array.
    """
    body = F.col("body")
    parsed = pages.select(
        "*", F.inline(F.array(F.struct(F.from_json(body, PAGE_SCHEMA, JSON_OPTIONS).alias("p"))))
    )
    p = F.col("p")
    flagged = p.isNull() | p[CORRUPT_FIELD].isNotNull()
    well_formed = F.from_json(body, SYNTAX_ONLY_SCHEMA, JSON_OPTIONS)
    syntax_ok = well_formed.isNotNull() & well_formed[CORRUPT_FIELD].isNull()
    kind = (
        F.when(F.col("http_status") != 200, F.lit(FAILED))
        .when(~F.coalesce(starts_object(body), F.lit(False)), F.lit(TRUNCATED))
        .when(flagged & ~syntax_ok, F.lit(TRUNCATED))
        .when(flagged | p["result"]["matches"].isNull(), F.lit(ERROR_OBJECT))
        .otherwise(F.lit(USED))
    )
    # A generator again, so that filters on page_kind do not copy the
    # syntax-only parse into themselves.
    matches = _without_texts(p["result"]["matches"], body)
    kinds = parsed.select("*", F.inline(F.array(F.struct(kind.alias("page_kind"), matches.alias("_matches")))))
    return kinds.select(
        *pages.columns,
        "page_kind",
        F.when(F.col("page_kind") == USED, F.col("_matches")).alias("matches"),
    )


def page_elements(pages: DataFrame) -> DataFrame:
    """Every object element of a used page, with its position and integer keys.

    Columns: page_id, landed_at, position (0-based, counting every element),
    match (JSON text), match_id and match_seq_num (null unless JSON integers).
    """
    return elements_of(classify_pages(pages))


def elements_of(classified: DataFrame) -> DataFrame:
    """page_elements for pages that are already classified."""
    used = classified.where(F.col("page_kind") == USED)
    elems = used.select(
        "page_id", "landed_at", F.posexplode("matches").alias("position", "match")
    ).where(starts_object(F.col("match")))
    keys = F.from_json(F.col("match"), ELEMENT_KEYS, {"mode": "PERMISSIVE"})
    parsed = elems.select("*", F.inline(F.array(F.struct(keys.alias("k")))))
    return parsed.select(
        "page_id",
        "landed_at",
        F.col("position").cast("int").alias("position"),
        "match",
        F.col("k.match_id").alias("match_id"),
        F.col("k.match_seq_num").alias("match_seq_num"),
    )


def unnest_pages(pages: DataFrame) -> DataFrame:
    """One row per match element of a used page: page_id, position, match_seq_num, match."""
    return page_elements(pages).select("page_id", "position", "match_seq_num", "match")


def page_spans(pages: DataFrame) -> DataFrame:
    """Half-open stretches (lo, hi) of the feed that used pages delivered.

    A page holds every match from start_at_seq to its last one.  Each match gives
    the stretch up to itself; together they cover what the page does.
    """
    used = classify_pages(pages).where(F.col("page_kind") == USED)
    elems = used.select("start_at_seq", F.explode("matches").alias("match")).where(starts_object(F.col("match")))
    seq = F.from_json(F.col("match"), ELEMENT_KEYS, {"mode": "PERMISSIVE"})["match_seq_num"]
    spans = elems.select(F.col("start_at_seq").alias("lo"), F.inline(F.array(F.struct(F.try_add(seq, F.lit(1)).alias("hi")))))
    return spans.where("lo < hi")


def typed_page_matches(elements: DataFrame) -> DataFrame:
    """Typed matches of page elements, with page provenance columns kept."""
    return typed_rows(elements, "match", "page_id", "landed_at", "position")


def page_fetch_health(pages: DataFrame) -> DataFrame:
    """One-row summary of the landed fetches, from a single scan and parse.

    Each page becomes one row per array element (one row if it has none);
    page-level counts read the first row of each page.  A page is a refetch
    when an earlier page has the same (start_at_seq, body), so refetched is
    the page count minus the number of distinct such pairs; bodies are
    compared through SHA-256 digests so the distinct step carries 32 bytes.
    """
    kinds = classify_pages(pages).withColumn("digest", F.sha2(F.col("body"), 256))
    rows = kinds.select(
        "page_kind",
        "start_at_seq",
        "digest",
        safe_size(F.col("matches")).alias("n_elems"),
        F.posexplode_outer("matches").alias("position", "element"),
    )
    keys = F.from_json(F.col("element"), ELEMENT_KEYS, {"mode": "PERMISSIVE"})
    rows = rows.select(
        "*",
        F.inline(F.array(F.struct(
            F.when(starts_object(F.col("element")), keys["match_seq_num"]).alias("seq")
        ))),
    )
    first = F.coalesce(F.col("position"), F.lit(0)) == 0
    is_match = F.coalesce(starts_object(F.col("element")), F.lit(False))
    used = F.col("page_kind") == USED
    return rows.agg(
        F.count_if(first).alias("pages"),
        F.count_if(first & (F.col("page_kind") == FAILED)).alias("failed"),
        F.count_if(first & (F.col("page_kind") == TRUNCATED)).alias("truncated"),
        F.count_if(first & (F.col("page_kind") == ERROR_OBJECT)).alias("error_object"),
        F.count_if(first & used).alias("used"),
        F.count_if(first & used & (F.col("n_elems") == 0)).alias("empty"),
        (
            F.count_if(first)
            - F.count_distinct(F.when(first, F.struct("start_at_seq", "digest")))
        ).alias("refetched"),
        F.count_if(used & is_match).alias("matches"),
        F.count_distinct(F.when(used, F.col("seq"))).alias("distinct_matches"),
    )
