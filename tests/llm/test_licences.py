"""Licence scans against a comparison with every template."""

import random
from collections import Counter

from matchlake.llm import licences
from matchlake.llm.licence_templates import MIT, TEMPLATES
from tests.llm.odd_rows import PROSE, documents, no_documents


def best_span(words, pairs):
    """(score, start, stop, licence, similarity) of the best of all spans, compared with every template."""
    best = (0, 0, 0, None, 0)
    for (name, text), needed in zip(TEMPLATES, licences._index()[3]):
        own = Counter(licences.bigrams(text))
        size = own.total()
        for start in range(len(pairs)):
            seen, common = Counter(), 0
            for stop in range(start, len(pairs)):
                seen[pairs[stop]] += 1
                common += seen[pairs[stop]] <= own[pairs[stop]]
                similarity = 2 * common / (size + stop - start + 1)
                if similarity >= 0.8 and common * similarity > best[0] + 1e-9 and needed <= set(words[start : stop + 2]):
                    best = (common * similarity, start, stop + 1, name, similarity)
    return best


def all_licences(words):
    """Licences and similarities in order: the best span, then those left of it and right of it."""
    score, start, stop, name, similarity = best_span(words, list(zip(words, words[1:])))
    if not score:
        return []
    return [*all_licences(words[:start]), (name, round(similarity, 9)), *all_licences(words[stop + 1 :])]


def test_scan_equals_a_comparison_of_all_spans():
    r = random.Random(6)
    short = [text.split() for _, text in TEMPLATES if len(text.split()) < 30]
    found = 0
    for _ in range(40):
        words = []
        for _ in range(r.randint(1, 3)):
            statement = list(r.choice(short))
            for _ in range(r.randint(0, 2)):
                statement[r.randrange(len(statement))] = r.choice(["other", "the"])
            words += PROSE.split()[: r.randint(0, 6)] + statement
        text = " ".join(words)
        want = all_licences(licences.WORD.findall(text.lower()))
        assert [(x["licence"], round(x["similarity"], 9)) for x in licences.scan_text(text)] == want, text
        found += len(want)
    assert found > 40


def test_licences_within_documents(spark):
    rewrapped = MIT.replace("\n", " ").replace("free of charge,", "free of charge,\n\n")
    texts = [
        (1, PROSE + "\n" + rewrapped.upper() + "\n" + PROSE),
        (2, PROSE + "\nReleased under the MIT License.\nLicensed under CC BY 4.0."),
        (3, "He had a license to drive. " + PROSE * 50),
        (4, None),
    ]
    found = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.first_line, r.last_line) for r in found) == [(1, "MIT", 1, 3), (2, "CC-BY-4.0", 2, 2), (2, "MIT", 1, 1)]
    assert all(0.8 <= r.similarity <= 1 for r in found)


def names(text):
    return [x["licence"] for x in licences.scan_text(text)]


def test_licences_inside_paragraphs():
    # A made-up notice.
    notice = "(c) Example Ltd. All articles on this site are licensed under CC BY 4.0. Write to the editor for more."
    assert names(notice) == ["CC-BY-4.0"]
    prose = " ".join((PROSE * 20).split())
    assert names(f"{prose} {' '.join(MIT.split())} {prose}") == ["MIT"]
    assert names("This project is licensed under the terms of the Example license, as is all of our work.") == []


def test_every_licence_of_a_passage():
    bsd = dict(TEMPLATES)["BSD-3-Clause"]
    gpl = "This work is licensed under the GNU General Public License, version 3."
    assert names(f"{gpl}\nReleased under the MIT License.") == ["GPL-3.0-only", "MIT"]
    assert names(MIT + bsd) == ["MIT", "BSD-3-Clause"]
    assert names(MIT * 3) == ["MIT"] * 3
    # Between two whole copies, a copy that has lost its end.
    assert names(MIT + MIT[:900] + MIT) == ["MIT"] * 3


def test_every_template_is_told_from_the_others():
    for name, text in TEMPLATES:
        assert names(f"{PROSE}\n{text}\n{PROSE}") == [name], text[:300]
    assert names("This work is licensed under the GNU Lesser General Public License, version 3.") == ["LGPL-3.0-only"]
    assert {"AGPL-3.0", "Apache-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "Unlicense", "Zlib", "BSL-1.0"} <= {name for name, _ in TEMPLATES}


def test_odd_rows(spark):
    assert licences.find_licences(documents(spark)).count() == licences.find_licences(no_documents(spark)).count() == 0
