"""Token ids of texts.

The tokenizer's rules never join characters across white space, so a text's ids
are those of its words in a row.  Each distinct word is encoded once and its ids
are reused, which saves most of the work: a few words make up most of any text.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Distinct words a worker remembers before it starts afresh, and characters encoded at a time.
REMEMBERED_WORDS = 600_000
SLICE_CHARS = 2_000_000


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's content; by default that of word_bpe_49k.json in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


class _Letters(dict):
    """What the model sees of a Latin, Greek or Cyrillic letter; other characters raise ValueError."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(code)))
        if code >= 0x500 or not chr(code).lower().isalpha() or len(pieces) != 1:
            raise ValueError(chr(code))
        self[code] = pieces[0][0]
        return self[code]


class WordEncoder:
    """Encodes Arrow string arrays, remembering the ids of each distinct word."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()
        self.letters = _Letters(self.tokenizer)
        self.marks = {m: self.tokenizer.encode(m, add_special_tokens=False).ids for m in ".,"}
        # Words of letters can go straight to the model if the tokenizer keeps letters together.
        self.direct = self.tokenizer.normalizer is not None and all(
            self._plain_word(w) == self.tokenizer.encode(w, add_special_tokens=False).ids
            for w in ("Letters", "together,", "étés.", "don")
        )

    def _plain_word(self, word: str) -> list[int] | None:
        """Ids of a word of letters, perhaps with a full stop or comma after it; None for any other."""
        end = self.marks.get(word[-1:], [])
        stem = word[:-1] if end else word
        if not stem.isalpha() or not unicodedata.is_normalized("NFC", stem):
            return None
        try:
            return [t.id for t in self.tokenizer.model.tokenize(stem.translate(self.letters))] + end
        except ValueError:
            return None

    def _forget(self):
        # An Arrow array takes a tenth of the memory of a dict of words.
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, np.uint32)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)

    def _learn(self, words: list[str]) -> dict[str, int]:
        """Remember the ids of new words; returns their places."""
        ids, counts, others = [self.ids], [self.count], words
        if self.direct:
            plain = [(w, self._plain_word(w)) for w in words]
            others = [w for w, found in plain if found is None]
            plain = [x for x in plain if x[1] is not None]
            ids.append(np.fromiter(chain.from_iterable(found for _, found in plain), np.uint32))
            counts.append(np.fromiter((len(found) for _, found in plain), np.int64, len(plain)))
            words = [w for w, _ in plain] + others
        for i in range(0, len(others), 4096):
            part = others[i : i + 4096]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
        places = dict(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.words = pa.concat_arrays([self.words, pa.array(words, pa.string())])
        self.ids, self.count = np.concatenate(ids), np.concatenate(counts)
        self.first = np.cumsum(self.count) - self.count
        return places

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        if len(self.words) + len(words.dictionary) > REMEMBERED_WORDS:
            self._forget()
        found = pc.index_in(words.dictionary, value_set=self.words)
        place = pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        fresh = words.dictionary.filter(found.is_null()).to_pylist()
        places = self._learn(fresh)
        place[place < 0] = np.fromiter(map(places.__getitem__, fresh), np.int64, len(fresh))
        at = place[words.indices.to_numpy(zero_copy_only=False)]
        n = self.count[at]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = self.ids[np.repeat(self.first[at] - ends[:-1], n) + np.arange(ends[-1])]
        per_text = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False)
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(per_text)])])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's number of ids (null: none)."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        ids, counts, start = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], 0
        while start < len(texts):
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + SLICE_CHARS)))
            part = self._encode_slice(texts.slice(start, stop - start))
            ids.append(part[0])
            counts.append(part[1])
            start = stop
        return np.concatenate(ids), np.concatenate(counts)

    def encode_ended(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Like encode, with end_id after each text's ids."""
        ids, counts = self.encode(texts)
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    return WordEncoder(definition)


def token_ids(spark: SparkSession, text: Column, end_id: int, definition: str | None = None, width: int = 4) -> Column:
    """A text's ids with end_id after them, as little-endian unsigned integers of width bytes.

    Null and empty texts give end_id alone.
    """
    shared = spark.sparkContext.broadcast(definition or tokenizer_definition())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = word_encoder(shared.value).encode_ended(texts, end_id)
        offsets = np.concatenate([[0], np.cumsum(counts) * width]).astype(np.int32)
        data = ids.astype(f"<u{width}")
        return pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    return encode.asNondeterministic()(text)
