"""Fingerprints, masks and groups against their plain definitions."""

import random
import re
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from matchlake.llm import simhash
from matchlake.operators.components import component_labels
from tests.llm.odd_rows import TEXTS, documents, no_documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius=3):
    label = {v: v for v in values}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for a, b in combinations(sorted(label), 2):
        if (a ^ b).bit_count() <= radius:
            label[max(root(a), root(b))] = min(root(a), root(b))
    return {v: root(v) for v in label}


def test_fingerprints():
    for _, text, _ in TEXTS:
        assert simhash._fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def test_every_close_pair_meets_in_some_table():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for bits in combinations(range(64), radius):
            assert any(not m % 2**64 & sum(1 << b for b in bits) for m in masks)


def test_groups_of_clustered_fingerprints(spark):
    """Chains, stars and strangers; large buckets by the other way must join the same values."""
    r, values = random.Random(4), set()
    for _ in range(40):
        v = r.getrandbits(64)
        for _ in range(r.randint(1, 12)):
            values.add(v)
            for bit in r.sample(range(64), r.randint(1, 5)):
                v ^= 1 << bit
    want = plain_components(values)
    table = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    for flip_above in (simhash.FLIP_ABOVE, 1):
        found = {r.node % 2**64: r.label for r in component_labels(simhash.near_links(table, flip_above=flip_above)).collect()}
        groups = {}
        for v in values:
            groups.setdefault(found.get(v, v), set()).add(want[v])
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want.values()))


def test_large_bucket_by_flipping_equals_comparing():
    r = np.random.default_rng(5)
    mask = simhash.covering_masks(3)[0] % 2**64
    free = [b for b in range(64) if not mask >> b & 1]
    values = np.unique([sum(1 << int(b) for b in r.choice(free[:14], r.integers(0, 6), replace=False)) for _ in range(300)]).astype(np.uint64)

    def joined(links):
        pairs = [(int(a), int(b)) for x, y in links for a, b in zip(x, y)]
        label = {int(v): int(v) for v in values}
        for _ in range(len(values)):
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert joined(simhash._flipped_links(values, mask, 3)) == joined(simhash._spanning_links(values, 3))


def test_odd_rows(spark):
    prints = [plain_fingerprint(t) for _, t, _ in TEXTS]
    component = plain_components(set(prints))
    smallest = {}
    for (i, _, _), v in zip(TEXTS, prints):
        if i is not None:
            smallest[component[v]] = min(i, smallest.get(component[v], i))
    want = sorted((str(i), v, str(smallest.get(component[v]))) for (i, _, _), v in zip(TEXTS, prints))
    rows = simhash.near_duplicate_groups(documents(spark)).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in rows) == want

    stay = simhash.drop_near_duplicates(documents(spark))
    assert stay.columns == documents(spark).columns
    kept = [r.doc_id for r in stay.collect()]
    assert len(kept) == len(set(component.values()))
    assert {k for k in kept if k is not None} == set(smallest.values())


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(no_documents(spark)).count() == simhash.drop_near_duplicates(no_documents(spark)).count() == 0
