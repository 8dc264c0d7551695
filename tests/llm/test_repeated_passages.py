"""Repeated passages: planted ones are found and cut, other texts stay as they were."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from keyloom.llm import repeated_passages as module
from keyloom.llm import words
from keyloom.llm.repeated_passages import (
    _GAP_COST, _SEED, chain_scores, chains, cut_repeated_passages, edits_between, grown, repeated_passages,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string"


def made_up_docs():
    rnd = random.Random(6)
    words = [f"w{i}ö" for i in range(3000)]
    passages = [rnd.choices(words, k=n) for n in (51, 80, 200)]
    docs, planted = [], {}
    for i in range(150):
        body = rnd.choices(words, k=rnd.choice([0, 30, 300]))
        if i % 3 == 0:
            which = i // 3 % 3
            passage = list(passages[which])
            if which == 2:  # made-up changes of about one word in thirty
                for _ in range(6):
                    passage[rnd.randrange(200)] = rnd.choice(words)
            at = rnd.randint(0, len(body))
            body[at:at] = passage
            planted[i] = (which, at, at + len(passage))
        docs.append((i, rnd.choice([" ", "\n "]).join(body), "en", "s", 0, "x"))
    docs += [(900, None, "en", "", 0, ""), (901, "", "", "", 0, ""), (None, docs[0][1], "", "", 0, ""),
             (902, "again " * 5000, "", "", 0, ""), (903, "again " * 300, "", "", 0, "")]
    return docs, planted


def test_planted_passages_are_found(spark):
    docs, planted = made_up_docs()
    found = repeated_passages(spark.createDataFrame(docs, SCHEMA).repartition(4)).collect()
    covered = {}
    for r in found:
        assert r.source < r.id
        if r.id >= 900:
            continue
        which, begin, end = planted[r.id]
        assert planted[r.source][0] == which
        assert begin - 2 <= r.begin and r.end <= end + 2
        covered.setdefault(r.id, set()).update(range(r.begin, r.end))
    for doc_id, (which, begin, end) in planted.items():
        if doc_id > 6:
            assert len(covered[doc_id]) >= (0.85 if which == 2 else 1) * (end - begin), doc_id


def test_passages_are_cut(spark):
    docs, planted = made_up_docs()
    table = spark.createDataFrame(docs, SCHEMA)
    cut = cut_repeated_passages(spark, table, "unused")
    assert cut.columns == table.columns
    got = {r.doc_id: r for r in cut.collect()}
    for doc_id, text, *_ in docs:
        if doc_id is not None and doc_id < 900 and doc_id not in planted or doc_id in (0, 3, 6, 900, 901):
            assert got[doc_id].text == text
    which, begin, end = planted[12]
    words = docs[12][1].split()
    left = got[12].text.split() if 12 in got else []
    assert left == words[:begin] + words[end:] and (12 not in got or got[12].n_chars == len(got[12].text))


def test_exact_passages_of_repeated_or_scattered_lines(spark):
    rnd = random.Random(8)
    lines = [[f"v{rnd.randrange(10**6)}" for _ in range(10)] for _ in range(8)]  # made-up lines
    joined = sum(lines[:6], [])
    texts = [*lines[:6], joined, ["x", *joined, "y"], lines[6] * 30, ["z", *lines[6] * 20],
             ["the"] * 400, ["a", *["the"] * 120, "b"], joined[:50], joined[:49]]
    docs = spark.createDataFrame([(i, " ".join(t), "", "", 0, "") for i, t in enumerate(texts)], SCHEMA)
    covered = {}
    for r in repeated_passages(docs).collect():
        assert r.source < r.id and r.edits == 0
        assert texts[r.id][r.begin:r.end] == texts[r.source][r.source_begin:r.source_end]
        covered.setdefault(r.id, set()).update(range(r.begin, r.end))
    assert covered == {7: set(range(1, 61)), 9: set(range(1, 201)), 11: set(range(1, 121)),
                       12: set(range(50))}


def test_edited_passages_are_found(spark):
    rnd = random.Random(9)
    words = [f"u{i}" for i in range(50_000)]

    def edited(passage, places, kinds):
        out = []
        for i, word in enumerate(passage):
            kind = rnd.choice(kinds) if i in places else "keep"
            out += {"keep": [word], "change": [rnd.choice(words)], "drop": [],
                    "add": [word, rnd.choice(words)]}[kind]
        return out

    docs, kind_of = [], {}
    for i in range(600):  # made-up passages of 60 words with made-up edits
        passage = rnd.choices(words, k=60)
        every = (5, 6, 8, 10)[i % 4]
        regular = i // 4 % 2 == 0
        places = set(range(every - 1, 60, every)) if regular else set(rnd.sample(range(60), 60 // every))
        kinds = ["change"] if i // 8 % 2 == 0 else ["change", "drop", "add"]
        copy = edited(passage, places, kinds)
        # missing words can raise the share of edits above a fifth
        if 5 * edits_between(np.array(copy), np.array(passage)) <= len(copy):
            kind_of[1000 + i] = (every, regular, len(kinds))
        docs += [(i, passage), (1000 + i, rnd.choices(words, k=30) + copy + rnd.choices(words, k=30))]
    table = spark.createDataFrame([(i, " ".join(t), "", "", 0, "") for i, t in docs], SCHEMA)
    found = {r.id for r in repeated_passages(table).collect() if r.source == r.id - 1000}
    recall = {k: np.mean([i in found for i, own in kind_of.items() if own == k])
              for k in set(kind_of.values())}
    low = {k: share for k, share in recall.items() if share < (0.97 if k[0] > 5 else 0.55)}
    assert not low


def test_chain_scores_equal_the_quadratic_search():
    rnd = np.random.default_rng(1)
    for _ in range(30):
        anchors = sorted(zip(rnd.integers(0, 60, 25).tolist(), rnd.integers(0, 60, 25).tolist()),
                         key=lambda a: (a[0], -a[1]))
        best = []
        for i, (x, y) in enumerate(anchors):
            before = [best[j] - _GAP_COST * (x - a + y - b)
                      for j, (a, b) in enumerate(anchors[:i]) if a < x and b < y]
            best.append(_SEED + max([0, *before]))
        score, _ = chain_scores(*map(list, zip(*anchors)))
        assert np.allclose(score, best)
        assert all(a <= b and c <= d for a, b, c, d in chains(*np.array(anchors).T))


def test_edit_distances_equal_the_full_table():
    rnd = np.random.default_rng(2)
    for _ in range(100):
        x, y = (rnd.integers(0, 4, rnd.integers(1, 90)) for _ in range(2))
        row = list(range(len(y) + 1))
        for i, a in enumerate(x, 1):
            above, row = row, [i]
            for j, b in enumerate(y, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + int(a != b)))
        assert edits_between(x, y) == row[-1]


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_passages(none).count() == 0 and cut_repeated_passages(spark, none, "").count() == 0


def test_only_texts_with_common_word_pairs_are_aligned(monkeypatch):
    """Texts that share a seed and all other words, but in another order, hold no passage."""
    aligned, reach = [], module.reach
    monkeypatch.setattr(module, "reach", lambda x, y, cost: aligned.append(len(x)) or reach(x, y, cost))
    rng = np.random.default_rng(4)
    xs = [rng.permutation(2000)[:104] for _ in range(50)]
    ys = [np.concatenate([rng.permutation(x[:48]), x[48:56], rng.permutation(x[56:])]) for x in xs]
    edited = xs[0].copy()
    edited[[2, 9, 20, 33, 41, 60, 70, 80, 90, 101]] = -1
    found = grown([*xs, xs[0]], [*ys, edited], np.tile([48, 56, 48, 56], (51, 1)), 50, 20)
    assert {f[0] for f in found} == {50} and max(aligned) < 5


def test_seeds_of_large_batches_take_little_memory():
    rnd = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rnd.integers(0, 9999, 600)) for _ in range(1200)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1200), pa.int64()), pa.array(texts)], ["id", "text"])
    tracemalloc.start()
    try:
        n = sum(sum(out.column("n").to_pylist()) for turn in range(module._ROUNDS)
                for out in module.packed_seeds(batch, "text", 50, 80, turn))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 1200 * (593 + 592 + 551)
    assert peak < 15 * batch.nbytes


def test_seeds_that_occur_once_are_not_unpacked():
    types, n = [np.uint32, np.uint8, np.int64, np.int32], 400_000
    rnd = np.random.default_rng(5)
    blocks = [[rnd.choice(2**32 - 1000, n).astype(np.uint32), *(np.zeros(n, t) for t in types[1:])]
              for _ in range(4)]
    for k, block in enumerate(blocks):
        block[0][:500] = 2**32 - 1 - np.arange(500)
        block[2][:] = k + 1
    table = pa.table({"n": [n] * 4, "rows": [module.pack(block) for block in blocks]})
    keys, _, ids, _ = module._gathered(table, types, module.repeated_keys(table, types))
    assert len(keys) < n // 10
    # all four copies of each repeated key are there
    repeated = keys >= 2**32 - 500
    assert repeated.sum() == 2000 and np.bincount(ids[repeated]).tolist() == [0, 500, 500, 500, 500]


def test_workers_return_freed_memory_after_each_task(monkeypatch):
    freed = []
    monkeypatch.setattr(words, "_free_unused", lambda: freed.append(1))

    def doubled(rows):
        for row in rows:
            yield 2 * row

    assert list(words.tidy(doubled)([1, 2])) == [2, 4] and len(freed) == 1
    assert words.tidy(sum)([1, 2]) == 3 and len(freed) == 2
