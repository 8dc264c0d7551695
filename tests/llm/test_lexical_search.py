"""Ranked search against scores computed for every document and item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from keyloom.llm.lexical_search import build_index, search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return _TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    """Every document's score for every item, ranked."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in dict.fromkeys(items):
        scored = []
        for doc_id, own in counts:
            m = 10 + 90 * own.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in set(terms(text)) if own[t])
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def found(spark, docs, items, **options):
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int")
    items = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, bits string")
    rows = search(docs, build_index(docs.repartition(5)), items, **options).collect()
    return sorted((tuple(r) for r in rows), key=repr)


def test_ranks_as_brute_force_does(spark):
    rnd = random.Random(8)
    words = [f"{a}{b}{c}" for a in "aéß" for b in "xY4" for c in ("", "n", "日本")] + [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, rnd.choice([" ", ", ", "\n--"]).join(rnd.choices(words, weights, k=rnd.choice([1, 4, 30, 200, 3000]))))
            for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(60)]  # copies tie
    docs += [(500, None), (501, ""), (502, " ?! "), (None, docs[5][1]), (7, docs[7][1]), (7, docs[7][1])]
    items = [(i, " ".join(rnd.choices(words, weights, k=rnd.choice([1, 3, 40])))) for i in range(25)]
    items += [(90, docs[3][1]), (90, docs[3][1]), (91, None), (92, "unknown"), (None, "w1 W2")]
    for options in ({}, {"k": 3, "block_items": 7}):
        assert found(spark, docs, items, **options) == brute_force(docs, items, options.get("k", 10))


def test_nothing_to_search(spark):
    assert found(spark, [], [(1, "a")]) == []
    assert found(spark, [(1, "a")], []) == []
    assert found(spark, [(1, None), (2, " ")], [(1, "a")]) == []
