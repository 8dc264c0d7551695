"""Scores against plain sums over all paths and words, and held-out likelihood."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from keyloom.llm.markov_scoring import Markov, document_scores, score_texts

SCHEMA = "doc_id long, text string, score string, row string, symbols string"


def made_up_model(states=3, symbols=4):
    rng = np.random.default_rng(2)
    return Markov(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states),
                  rng.dirichlet(np.ones(symbols), states))


def test_forward_and_counts_equal_a_sum_over_paths():
    model = made_up_model()
    sequences = [[0, 1, 3, 2, 2], [3], [1, 1, 0], [2, 0, 1, 3, 3]]
    flat = np.array(sum(sequences, []))
    first = np.concatenate([[0], np.cumsum([len(s) for s in sequences])])
    start, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 4))
    expected = []
    for seq in sequences:
        paths = {}
        for path in itertools.product(range(3), repeat=len(seq)):
            p = model.start[path[0]] * model.emits[path[0], seq[0]]
            for (a, b), x in zip(itertools.pairwise(path), seq[1:]):
                p *= model.moves[a, b] * model.emits[b, x]
            paths[path] = p
        total = sum(paths.values())
        expected.append(math.log(total))
        for path, p in paths.items():
            start[path[0]] += p / total
            for a, b in itertools.pairwise(path):
                moves[a, b] += p / total
            for s, x in zip(path, seq):
                emits[s, x] += p / total
    assert np.allclose(model.forward(flat, first), expected)
    assert np.allclose(model.expected_counts(flat, first),
                       np.concatenate([start, moves.ravel(), emits.ravel()]))


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def test_base_scores_and_probabilities(spark):
    rnd = random.Random(8)
    rows = [(i, " ".join(rnd.choices(["The", "cat", "sät", "on", *map(str, range(200))], k=rnd.randint(0, 90))),
             "", "", "") for i in range(120)] + [(500, None, "", "", ""), (501, "", "", "", ""),
                                                 (None, "the cat", "", "", ""), (502, "x " * 3000, "", "", "")]
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = spark.createDataFrame(rows, SCHEMA)
    out = score_texts(docs, held, n_own=5, n_classes=3, n_frequent=20).collect()
    tokens = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower()) + [None] for r in rows}
    train = Counter(t for i, own in tokens.items() if i is None or not held_out(i) for t in own)
    n, v = sum(train.values()), len(train)
    assert len(out) == len(rows)
    for r in out:
        own = tokens[r.doc_id]
        base = sum(math.log10((train[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(train[t] > 0 for t in own), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    # the probabilities of all one-word texts, an unknown word for each class, add up to at most 1
    words = [w for w in train if w] + [f"unknown{i}" for i in range(40)]
    more = [(10_000_000 + 10 * i, w, "", "", "") for i, w in enumerate(words)]
    ids = F.col("doc_id") >= 10_000_000
    scores = score_texts(docs.unionByName(spark.createDataFrame(more, SCHEMA)), held | ids,
                         n_own=5, n_classes=3, n_frequent=20).where(ids).collect()
    by_id = {r.doc_id: 10 ** r.score for r in scores}
    seen = sum(by_id[m[0]] for m in more if not m[1].startswith("unknown"))
    assert 0 < seen <= 1


def test_beats_word_frequencies_on_held_out_text(spark, sf01):
    row = document_scores(spark, sf01).where("held_out").agg(
        F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert row.model > row.base


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert score_texts(none, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, "a b", "", "", "")], SCHEMA)
    r = score_texts(one, F.lit(True)).first()
    assert (r.n_tokens, r.n_known, r.train_tokens) == (3, 0, 0) and math.isfinite(r.score)
