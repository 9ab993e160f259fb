"""Secrets in texts: fixed patterns, and strings that nothing around them explains.

Three patterns find assigned passwords and keys, access key ids and long hexadecimal
strings.  Beyond them, every long string that follows a sensitive word is compressed
together with the text around it, after names common in code and the words common near
sensitive words in the whole corpus.  Names, paths and placeholders repeat what is
known and add few bytes; random keys add nearly their full length and are reported.

Null texts count as empty.  An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "novel")

# Letters of the words before an assigned value can be in either case, but only A to Z.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST_VALUE, SHORTEST_ACCESS_KEY = 8, 16

SENSITIVE = re.compile(
    r"passw|passphrase|secret|token|api.?key|private.?key|access.?key|credential|authoriz|bearer|signature|webhook", re.ASCII | re.IGNORECASE
)
#: How far after a sensitive word a string may start, and what it looks like.
REACH = 60
SHORTEST_STRING = 16
STRING = re.compile(r"[A-Za-z0-9+/_=.~-]{%d,}" % SHORTEST_STRING)
#: Characters on each side of a string that are compressed with it.
AROUND = 300
#: Share of a string's bytes that it must add to the compressed text to be reported.
NOVELTY = 0.78
#: Words of the corpus that the compressor knows beforehand.
KNOWN_WORDS = 1000
#: Names common in code, known whatever the corpus holds.
IDENTIFIERS = b"""
access account action address admin algorithm allow application args array async auth authentication authorization
authorize aws backup base64 bearer branch browser bucket build bytes cache callback catch certificate check class client
cloud cluster code command common config configuration connection console const container content context cookie create
credentials current data database date default delete deploy description development digest directory docker document
domain download email enable encode encryption endpoint environment error event example exception expires export false
field file filter format function gateway generate github global group handler header home host http https identifier
import index info input install instance integration interface internal key language length library link local login
manager master message metadata method model module name network node null number object option organization output
package page parameter params passphrase password path permission placeholder plugin policy private process production
profile project property provider proxy public query read refresh region register release remote replace repository
request require reset resource response result return role root schema script secret security select server service
session settings signature source staging status storage string sync system table target template test text timeout
token true type undefined update upload user username validate value variable verify version webhook website write your
"""
WORD = re.compile(r"[A-Za-z_]{5,}")


def sensitive_strings(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each long string that starts at most REACH characters after a sensitive word."""
    done = 0
    for word in SENSITIVE.finditer(text):
        at, last = max(word.end(), done), word.end() + REACH
        while at <= last and (found := STRING.search(text, at, last + SHORTEST_STRING)):
            # Only the search ends there; the string goes on to its own end.
            span = STRING.match(text, found.start()).span()
            yield span
            at = done = span[1]


@functools.lru_cache(maxsize=1)
def _compressor():
    import zstandard

    return zstandard.ZstdCompressor(level=3, write_content_size=False)


def novelty(text: str, start: int, end: int, words: bytes) -> float:
    """Compressed bytes that text[start:end] adds to known words and the text around it, per byte of its own.

    A string in capitals is taken in small letters, as names are written in both.
    """
    compress = _compressor().compress
    own = text[start:end].encode()
    own = own.lower() if own.isupper() else own
    before, after = text[max(0, start - AROUND) : start].encode(), text[end : end + AROUND].encode()
    known = b"\n".join((words, IDENTIFIERS, before, after, b""))
    return (len(compress(known + own)) - len(compress(known))) / len(own)


def scan(text: str, words: bytes) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in order; ends are exclusive."""
    spans = [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    spans += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= SHORTEST_ACCESS_KEY]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = sorted((start, end) for start, end, _ in spans)
    i = 0
    for start, end in sensitive_strings(text):
        while i < len(known) and known[i][1] <= start:
            i += 1
        # What a pattern has found already isn't reported again.
        if not (i < len(known) and known[i][0] < end) and novelty(text, start, end, words) >= NOVELTY:
            spans.append((start, end, "novel"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def known_words(docs: DataFrame, text_col: str = "text", limit: int = KNOWN_WORDS) -> bytes:
    """The words most common near sensitive words in all texts, the commonest last."""

    def count(batches):
        for batch in batches:
            words: Counter = Counter()
            for text in batch.column(0):
                text, done = text.as_py() or "", 0
                for m in SENSITIVE.finditer(text):
                    start = max(done, m.start() - REACH)
                    done = max(start, m.end() + REACH)
                    words.update(WORD.findall(text, start, done))
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    counts = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.where("n > 1 and length(word) <= 40").orderBy(F.desc("n"), "word").limit(limit).collect()
    return " ".join(r.word for r in reversed(top)).encode()


def secrets(text: Column, words: bytes) -> Column:
    """Secrets of a text, in order: array of start, end (exclusive, both in characters) and kind."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    @F.arrow_udf("array<struct<start: long, end: long, kind: string>>")
    def find(texts: pa.Array) -> pa.Array:
        found = (scan(t.as_py() or "", words) for t in texts)
        return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in spans] for spans in found], kind)

    return find.asNondeterministic()(text)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and secrets (see there) of every document, those without any included."""
    return docs.select(F.col(id_col).alias("doc_id"), secrets(F.col(text_col), known_words(docs, text_col)).alias("secrets"))
