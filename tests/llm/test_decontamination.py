"""Benchmark search against a brute-force edit distance over whole texts."""

from __future__ import annotations

import random

from keyloom.llm.decontamination import drop_leaking, find_items


def brute_force(item, words):
    """Least edits that turn ``item`` into some run of ``words``."""
    row = [0] * (len(words) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_finds_what_brute_force_finds(spark, scratch_dir):
    rnd = random.Random(4)
    words = [f"w{i}ü" for i in range(30)]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randint(8, 70)))) for i in range(12)]
    items += [(90, "w1ü w2ü"), (91, None), (92, ""), (None, items[0][1])]
    docs = []
    for i in range(150):
        body = rnd.choices(words, k=rnd.choice([0, 5, 100, 400]))
        if i % 2:  # made-up leaks with up to a third of the words changed
            leak = rnd.choice(items[:12])[1].split()
            for _ in range(rnd.randint(0, len(leak) // 3)):
                at = rnd.randrange(len(leak))
                leak[at:at + rnd.randint(0, 1)] = rnd.choices(words, k=rnd.randint(0, 1))
            at = rnd.randint(0, len(body))
            body[at:at] = leak
        docs.append((i, rnd.choice([", ", " ", "\n"]).join(body).upper(), "x", "y"))
    docs += [(500, None, "", ""), (None, items[3][1], "", ""), (7, docs[7][1], "", "")]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string, item_id string, distance string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.distance
           for r in find_items(docs_df, items_df, block_items=5).collect()}
    expected = {}
    for doc_id, text, *_ in docs:
        own = (text or "").lower().replace(",", "").split()
        for item_id, item in items[:13] + items[-1:]:
            distance = brute_force(item.split(), own)
            if distance <= len(item.split()) * 20 // 100:
                expected[doc_id, item_id] = distance
    assert got == expected and len(got) > 30
    items_df.write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = drop_leaking(spark, docs_df, scratch_dir)
    leaking = {d for d, i in expected if i != 90}  # too short to tell a leak
    assert sorted(r.doc_id for r in left.where("doc_id IS NOT NULL").collect()) == sorted(
        d[0] for d in docs if d[0] is not None and d[0] not in leaking)
    assert left.columns == docs_df.columns


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, none).count() == 0
    assert find_items(docs.limit(0), none).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    docs = spark.createDataFrame([(1, "So he said: Red, green BLUE!"), (2, "red green"), (3, "今日は東京タワーに行きます。"),
                                  (4, "今日は京都に行きます。")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red green blue"), (2, "東京タワー"), (3, "?!"), (4, "green")],
                                  "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.distance) for r in find_items(docs, items).collect())
    assert got == [(1, 1, 0), (1, 4, 0), (2, 4, 0), (3, 2, 0)]
