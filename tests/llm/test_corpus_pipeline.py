"""Every stage alone on odd rows and on none, and all of them in order."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.odd_rows import documents, no_documents


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage(spark, name, stage):
    last = name == corpus_pipeline.STAGES[-1][0]
    for docs in (documents(spark), no_documents(spark)):
        made = stage(spark, docs, "")
        kept = Counter(r.doc_id for r in made.select("doc_id").collect())
        given = Counter(r.doc_id for r in docs.select("doc_id").collect())
        assert bool(kept) == bool(given) and set(kept) <= set(given)
        if name in ("exact dedup", "near-duplicate removal") and given:
            # Of the first three documents, alike but for white space, one stays; so does one of the blank ones.
            assert sum(kept[i] for i in (0, 1, 2)) == 1 and kept[3] + kept[4] + kept[5] + kept[None] <= 2
            assert kept[12] == 1 and kept[7] == 2
        if name == "quality rules" and given:
            assert not kept[3] and not kept[6] and not kept[2**62]
        if name == "source mixing" and given:
            assert max(kept.values()) <= 2 * max(given.values()) and not kept[4]
        if last:
            assert set(kept) == set(given)
        if not last:
            assert made.schema.names == docs.schema.names and made.dtypes == docs.dtypes


def test_all_stages(spark, workdir):
    docs = documents(spark)
    docs.write.parquet(os.path.join(workdir, "documents.parquet"))
    packed = corpus_pipeline.run(spark, workdir).collect()
    given = {r.doc_id for r in docs.collect()}
    found = {r.doc_id for r in packed}
    assert found and found <= given
    # The first two documents are copies of each other, and the third but for white space.
    assert len(found & {0, 1, 2}) <= 1
