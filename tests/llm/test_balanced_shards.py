"""Shards: exact quotas, gapless slots, and equal texts kept together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from keyloom.llm.balanced_shards import document_shards, numbered
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, shard string, slot string, digest string"


def test_quotas_slots_and_groups(spark, scratch_dir):
    rows = [(i, f"text {i}", "", "", "") for i in range(-500, 400)]
    rows += [(1000 + i, f"copy é {i % 40}", "", "", "") for i in range(160)]
    rows += [(2000 + i, "hot", "", "", "") for i in range(500)]
    rows += [(5, "text 5", "", "", ""), (None, "hot", "", "", ""), (None, None, "", "", ""), (3000, "", "", "", "")]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{scratch_dir}/documents.parquet")
    out = document_shards(spark, scratch_dir).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(out) == len(rows)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
        if r.doc_id is not None:
            body = texts[r.doc_id].encode()
            assert (r.size, r.text_crc32) == (len(body) + 8, zlib.crc32(body))
        assert (r.law, r.grown_shard) == ("rows", None)
    assert sorted(slots) == list(range(24))
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    groups = defaultdict(set)
    hot = Counter()
    for r in out:
        if r.doc_id is not None and 1000 <= r.doc_id < 2000:
            groups[texts[r.doc_id]].add(r.shard)
        hot[r.shard] += r.doc_id is not None and 2000 <= r.doc_id < 2500
    assert sum(len(s) == 1 for s in groups.values()) >= 36
    # 500 equal texts need 8 shards of 65; stars of 32 lie in about 16
    assert sum(sorted(hot.values())[-17:]) >= 0.9 * 500


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert document_shards(spark, scratch_dir).count() == 0


def test_numbers_are_gapless(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    out = numbered(df, ["g"], F.pmod(F.xxhash64("id"), F.lit(7)), ["id"]).collect()
    for g in range(3):
        own = sorted(r["index"] for r in out if r.g == g)
        assert own == list(range(len(own)))


def test_pairs_meet_when_every_document_has_a_copy(spark, scratch_dir):
    rows = [(i, f"text {i % 6000}", "", "", "") for i in range(12000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    shards = defaultdict(set)
    for r in document_shards(spark, scratch_dir).collect():
        shards[r.doc_id % 6000].add(r.shard)
    assert sum(len(s) == 1 for s in shards.values()) >= 0.95 * 6000
