"""Page extraction: Viterbi against all labellings, held-out accuracy, odd pages."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from matchlake.llm import page_text
from matchlake.llm.page_samples import labelled_pages


def test_viterbi_finds_the_best_labelling():
    r = np.random.default_rng(10)
    for n in range(1, 8):
        scores, steps = r.normal(size=n).tolist(), r.normal(size=(2, 2))
        value = lambda labels: sum(s for s, m in zip(scores, labels) if m) + sum(steps[a][b] for a, b in zip(labels, labels[1:]))
        assert abs(value([int(x) for x in page_text.viterbi(scores, steps)]) - max(map(value, product((0, 1), repeat=n)))) < 1e-9


def test_held_out_accuracy():
    model, right, total = page_text.default_model(), 0, 0
    for page in labelled_pages(300, seed=1):
        blocks = page_text.page_blocks(page)
        labels = page_text.viterbi(model.scores(blocks), model.steps)
        right += sum(b.main == m for b, m in zip(blocks, labels))
        total += len(blocks)
    assert right > 0.95 * total


def test_a_page_made_up_for_the_test(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body><script>var t = "</p>";</script>
        <nav><ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul></nav>
        <article><h1>A &amp; B</h1><p>First&nbsp;part,\n   with <b>bold</b> text.<br>Same block.
        <p>Second part &#233;&lt;x&gt;, which is long enough to read.</p><div class="ad">Buy now!</div>
        <p>Third part, after the advert, ends the article.</p></article>
        <div class="comments"><p>I don't agree with this at all.</p></div><footer>&copy; 2020 Someone</footer></body></html>"""
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<nav><a href=x>Menu</a></nav>"), (5, "</p><<b")], "page_id int, html string")
    found = dict(pages.select("page_id", page_text.main_text(spark, F.col("html"))).collect())
    assert found[1].split("\n\n") == [
        "A & B",
        "First part, with bold text. Same block.",
        "Second part é<x>, which is long enough to read.",
        "Third part, after the advert, ends the article.",
    ]
    assert found[2] == found[3] == found[4] == "" and found[5] is not None


def test_unclosed_tags_take_linear_time():
    """A broken page made up for the test; nesting this deep took hours when every block looked at all open tags."""
    blocks = page_text.page_blocks("<div>a" + "<font class='x'><div>b</div>" * 100_000)
    assert len(blocks) == 100_001 and {"<font>", "x"} <= set(blocks[-1].features)
