"""Importance resampling: exact sample size, target-like rows preferred, odd texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from keyloom.llm.importance_resampling import resample, weakest_passages

SCHEMA = "doc_id long, text string, _good boolean, kept string, index string"


def test_weakest_passages_equal_a_plain_search():
    rnd = np.random.default_rng(0)
    lengths = [0, 1, 99, 100, 101, 350, 0, 200]
    scores = rnd.normal(size=sum(lengths))
    first = np.concatenate([[0], np.cumsum(lengths)])
    for i, found in enumerate(weakest_passages(scores, first)):
        own = scores[first[i]:first[i + 1]]
        n = len(own)
        ends = [min(n, e) for e in range(100, n + 100, 100)]
        expected = (-np.inf if n == 0 else own.sum() * 100 / n if n < 100
                    else min(own[e - 100:e].sum() for e in ends))
        assert np.isclose(found, expected)


def test_sample_resembles_the_target(spark):
    rnd = random.Random(1)
    good, bad = [f"g{i}é" for i in range(50)], [f"b{i}" for i in range(50)]
    rows = [(i, " ".join(rnd.choices(good if i % 2 else bad, k=rnd.choice([5, 150]))),
             True if i % 10 == 1 else None, "", "") for i in range(400)]
    odd = [(900, None, True, "", ""), (901, " \n", None, "", ""), (None, "g1é g2é", None, "", ""), rows[1]]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    out = resample(docs, F.col("_good"), 0.25).collect()
    assert len(out) == len(rows) + 4 and sum(r.kept for r in out) == 101
    assert sum(r.kept and (r.doc_id or 1) % 2 for r in out) >= 95
    assert not any(r.kept for r in out if r.doc_id in (900, 901))
    assert sorted((r.doc_id or -1, r.kept) for r in out) == sorted(
        (r.doc_id or -1, r.kept) for r in resample(docs.repartition(7), F.col("_good"), 0.25).collect())


def test_no_target_and_no_rows(spark):
    docs = spark.createDataFrame([(i, f"word {i}", None, "", "") for i in range(40)], SCHEMA)
    out = resample(docs, F.col("_good"), 0.5).collect()
    assert sum(r.kept for r in out) == 20 and {r.log_weight for r in out} == {0.0}
    assert resample(docs.limit(0), F.col("_good"), 0.5).count() == 0
