"""Documents made up for the tests: every kind of row the corpus operators must survive."""

PROSE = (
    "The river was high that spring, and the old bridge did not hold. Men came from the town to mend it, but they found no "
    "stone that was large enough. So the miller gave his barn, beam by beam, and before summer the first carts crossed again. "
    "Nobody asked who would pay for it, since everyone had something to sell on the other side. "
)
#: Columns that operators might be tempted to use for themselves.
CLASHING = ("signals", "doc", "digest", "rank", "row", "size", "key", "id", "text_key", "copies", "fingerprint", "ids", "again", "total")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def long_text(words: int = 60_000) -> str:
    return " ".join(f"w{i * 7919 % 9973}{'.' if i % 12 == 11 else ''}" for i in range(words))


TEXTS = [
    (0, PROSE + "One ending.", "b"),
    (1, PROSE + "One ending.", "b"),
    (2, PROSE + "One  ending.\n", "a"),
    (3, None, "a"),
    (4, "", None),
    (5, " \t\n\x0b\f\r ", "a"),
    (6, "word", "c"),
    (7, "two words", "é"),
    (7, "two words", "é"),
    (7, "another text under the same id", "a"),
    (None, "a text without an id", None),
    (None, "a text without an id", None),
    (None, None, None),
    (-5, "Ünïcode and odd\x1cspaces \U0001f600 ß ſ İ <|endoftext|> x", "a"),
    (2**62, "#*$%&|<> " * 40, "a"),
    (11, "same line here\n" * 30, "b"),
    (12, long_text(), "hot"),
    *[(100 + i, f"{PROSE}Number {i} of the many texts of one source. {i * i}", "hot") for i in range(30)],
]


def documents(spark):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), *["x"] * len(CLASHING)) for i, t, s in TEXTS], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
