"""The whole pipeline on the smallest tables: every stage's decisions hold at its end."""

from __future__ import annotations

import corpus_pipeline
from keyloom.llm.decontamination import find_items
from keyloom.llm.near_duplicates import near_duplicate_groups
from keyloom.llm.tables import corpus_table, stored


def test_stages_take_effect(spark, sf001):
    docs = corpus_table(spark, sf001, "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stored(stage(spark, kept, sf001), f"test-{name}")
        assert kept.columns[:5] == docs.columns
        assert 0.5 * before.count() < kept.count() <= before.count()
        assert kept.select("doc_id").distinct().count() == kept.count()
        if name == "near_duplicates":
            assert near_duplicate_groups(kept).where("id != component").isEmpty()
    assert find_items(kept, corpus_table(spark, sf001, "benchmark")).isEmpty()
    assert kept.where("size(pieces) = 0 OR pieces IS NULL").isEmpty()
