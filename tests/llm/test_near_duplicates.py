"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from keyloom.llm import near_duplicates
from keyloom.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups

SCHEMA = "doc_id long, text string, lang string, component string, id string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def brute_force(rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up_rows():
    rnd = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([3, 8, 60, 200]))) for _ in range(60)]
    base = rnd.choices(words, k=150)
    for _ in range(90):  # made-up copies of one text with one to twelve words changed
        copy = list(base)
        for _ in range(rnd.randint(1, 12)):
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
        texts.append(" ".join(copy))
    texts += [texts[3]] * 5 + [texts[2].upper(), texts[2] + "\n", None, None, "", " \t\n", "one",
                               "One", "one two", " ", " ".join(words * 40)]
    ids = rnd.sample(range(-50, 1000), len(texts))
    return [(i, t, "en", "x", "y") for i, t in zip(ids, texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    out = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(out) == len(rows)
    assert {r.id: (r.n_shingles, r.component) for r in out} == brute_force(rows)


def test_one_of_each_group_stays(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows + rows[:4] + [(None, "no id", "en", "", "")], SCHEMA)
    kept = keep_one_of_each_group(spark, docs, "unused")
    assert kept.columns == docs.columns
    expected = {i for i, (_, c) in brute_force(rows).items() if i == c}
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(expected)
    assert kept.where("doc_id IS NULL").count() == 1


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_below_the_limit_are_not_compared_pair_by_pair(spark):
    # made-up sets in one bucket: 60 near copies of 200 shingles and 20 sets that lie just below the
    # limit to them, all of which share 8 others with the 7th near copy; one more set is like that copy
    base, other = set(range(200)), set(range(1000, 1008))
    near = {i: base - {i} | {2000 + i} for i in range(60)}
    near[7] |= other | {2100}
    far = {100 + i: base - set(range(60 + i, 93 + i)) | other | set(range(3000 + 25 * i, 3025 + 25 * i))
           for i in range(20)}
    far[200] = base - set(range(60, 90)) | other | set(range(5000, 5022))
    assert [i for i, s in near.items() if len(s & far[200]) * 100 >= 75 * len(s | far[200])] == [7]
    both = {**near, **far}
    sets = spark.createDataFrame([(i, list(s)) for i, s in both.items()], "id long, shingles array<long>")
    members = spark.createDataFrame(
        [(1, i, 0 if i in near else i, len(s), len(s - base - other), [1]) for i, s in both.items()],
        "key long, id long, component long, n int, own int, keys array<long>")
    pairs = {tuple(r) for r in near_duplicates._open_pairs(members, sets, 75).collect()}
    assert (7, 200) in pairs
    assert {a for a, _ in pairs if a in near} == {7}
