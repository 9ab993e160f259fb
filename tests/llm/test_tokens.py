"""Token ids must be those the tokenizer gives for the whole text."""

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from matchlake.llm.tokens import WordEncoder, tokenizer_definition

from tests.llm.odd_rows import TEXTS

PIECES = [
    "the", "Don't", "it's", "'", "'S", "123", ".", ",", "...", "-", "_", " ", "  ", "\n", "\t", "\x0b",
    "\u00e9", "e\u0301", "\u0301", "\u017f", "\u212a", "\u03a3\u03c2", "\u0130", "\u00df", "\u01c5", "\u4e2d\u6587", "\u00bd", "\u00b2", "\ufb01", "\u00aa", "\u0627", "\u0434",
    "\u200b", "\u00a0", "\x1c", "\x85", "\u2028", "\x00", "\U0001f600", "<|endoftext|>", "<|startoftext|>", "</w>",
]


def test_word_by_word_ids_equal_whole_text_ids():
    r = random.Random(1)
    texts = ["".join(r.choices(PIECES, k=r.randint(0, 12))) for _ in range(20_000)] + [t for _, t, _ in TEXTS]
    encoder, whole = WordEncoder(tokenizer_definition()), Tokenizer.from_str(tokenizer_definition())
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    ids, at = ids.tolist(), 0
    for text, n in zip(texts, counts.tolist()):
        assert ids[at : at + n] == whole.encode(text or "", add_special_tokens=False).ids, repr(text)
        at += n
    assert at == len(ids)


def test_tokenizer_file_is_a_parameter():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert tokenizer_definition(path) == tokenizer_definition()
