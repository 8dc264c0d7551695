"""Text expressions and term-set similarity, against hand results and brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyloom.functions import text as tx
from keyloom.plans import listing_jobs

SAMPLE = "Café  12_b, Main St."


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("o")).first().o


def test_tokenizers(spark):
    assert one(spark, SAMPLE, lambda c: tx.whitespace_tokens(c)) == \
        ["café", "", "12_b,", "main", "st."]
    assert one(spark, " a b  ", lambda c: tx.whitespace_tokens(c)) == ["", "a", "b"]
    assert one(spark, "Café-Bar of_the Sea", lambda c: tx.normalized_tokens(
        c, listing_jobs.DESCRIPTION_STOP_WORDS)) == ["cafbar", "ofthe", "sea"]


def test_stop_words_ignore_case(spark):
    toks = ["The", "pool", "0", "", "LA", "casa"]
    df = spark.createDataFrame([(toks,)], "t array<string>")
    out = df.select(tx.without_stop_words(F.col("t"), listing_jobs.RECORD_STOP_WORDS)).first()[0]
    assert out == ["pool", "casa"]


def test_ngrams(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "t array<string>")
    rows = df.select(tx.ngrams_of(F.col("t"), 2, " ").alias("bi"),
                     tx.ngram_range(F.col("t"), 3, "_").alias("rng"),
                     tx.shingles(F.col("t"), 3, "_").alias("sh")).collect()
    assert rows[0].bi == ["a b", "b c"] and rows[1].bi == [] and rows[2].bi == []
    assert rows[0].rng == ["a", "b", "c", "a_b", "b_c", "a_b_c"]
    assert rows[1].rng == ["a"] and rows[0].sh == ["a_b_c"] and rows[1].sh == []


def test_char_ngrams(spark):
    assert one(spark, "abcd", lambda c: tx.char_ngrams(c)) == ["abc", "bcd", "abcd"]
    assert one(spark, "ab", lambda c: tx.char_ngrams(c)) == []
    title = "Vïlla w/ pool"
    grams = one(spark, title, lambda c: tx.char_ngrams(c))
    n = len(title)
    assert len(grams) == (n - 1) * (n - 2) // 2 and grams[-1] == title


def test_cleaning(spark):
    assert one(spark, "Sea.View&nbsp;Flat&#13;   OK", tx.clean_description) == \
        "sea. view& ;flat  ok"
    assert one(spark, 'A \\"quoted\\" title', tx.clean_title) == "A quoted title"
    df = spark.createDataFrame([(" a. b ", None, "red,", "\tflat ")],
                               "title string, description string, color string, property_type string")
    assert df.select(tx.record_text(listing_jobs.RECORD_COLUMNS)).first()[0] == "a b 0 red flat"


def test_edit_distance_counts_code_points(spark):
    df = spark.createDataFrame([("é", "e"), ("A", "a"), (None, "a")], "l string, r string")
    got = [r[0] for r in df.select(F.levenshtein("l", "r")).collect()]
    assert got == [1, 1, None]


def test_cosine_of_word_counts(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("", "a"), (None, "a"), ("a a b", "a b")],
                               "l string, r string")
    expr = tx.word_count_cosine(tx.split_runs(F.col("l")), tx.split_runs(F.col("r")))
    got = [r[0] for r in df.select(expr).collect()]
    assert got[:4] == [1.0, 0.0, -1.0, None]
    assert got[4] == pytest.approx(3 / (5 ** 0.5 * 2 ** 0.5))


def random_sets(n, seed):
    rnd = random.Random(seed)
    base = [rnd.sample(range(60), rnd.randint(1, 12)) for _ in range(n // 3)]
    sets = []
    for i in range(n):
        s = set(base[i % len(base)])
        if rnd.random() < 0.5:
            s.symmetric_difference_update(rnd.sample(range(60), rnd.randint(0, 3)))
        sets.append(s or {0})
    return sets


def jaccard_distance(a, b):
    return 1 - len(a & b) / len(a | b)


def test_listing_near_duplicates_exact_on_tables(spark, sf01):
    _, counts = listing_jobs.vocabulary_job(spark, spark.read.parquet(f"{sf01}/listings.parquet"))
    sets = {}
    for r in counts.collect():
        sets.setdefault(r.listing_id, set()).add(r.term)
    got = {(r.listing_a, r.listing_b) for r in listing_jobs.listing_near_duplicates(spark, sf01)
           .collect()}
    ids = sorted(sets)
    want = {(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
            if jaccard_distance(sets[a], sets[b]) <= 0.3 + 1e-12}
    assert got == want and len(want) > 0
