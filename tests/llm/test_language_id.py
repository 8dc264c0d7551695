"""Language identification: held-out accuracy, and texts that have no language."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keyloom.llm.language_id import (
    document_languages, held_out_quarter, identify, keep_identified, labelled_excerpts,
)
from keyloom.llm.tables import corpus_table

SCHEMA = "doc_id long, text string, lang string, score double, _readable string"
SYLLABLES = {"aa": ["lo", "mi", "ta", "re"], "bb": ["zk", "vö", "sch", "ung"]}  # made-up languages


def made_up_text(lang, rnd, n):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_held_out_accuracy(spark, sf01):
    docs = corpus_table(spark, sf01, "documents").select("doc_id", "lang")
    found = document_languages(spark, sf01)
    assert found.count() == docs.count()
    right = (found.where("held_out AND lang_pred != 'und'").join(docs.where("lang IS NOT NULL"), "doc_id")
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0])
    assert right >= 0.97


def test_odd_texts(spark):
    rnd = random.Random(3)
    rows = [(i, made_up_text(lang, rnd, rnd.choice([4, 50, 3000 if i < 6 else 9])), lang, 0.0, "x")
            for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    odd = [(900, None, "aa", 0.0, ""), (901, "", "bb", 0.0, ""), (902, "12 ?! 34", "aa", 0.0, ""),
           (None, "lomita", None, 0.0, ""), (903, "lomita remilo", None, 0.0, "")]
    docs = spark.createDataFrame(rows + odd + rows[:3], SCHEMA)
    out = identify(docs, ~held_out_quarter()).collect()
    assert len(out) == len(rows) + 8
    got = {r.doc_id: r for r in out}
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (900, 901, 902))
    assert got[903].lang_pred == "aa" and all(0 <= r.score <= 1 for r in out)
    assert sum(got[r[0]].lang_pred == r[2] for r in rows) >= 195
    kept = keep_identified(spark, docs, "unused")
    assert kept.columns == docs.columns
    assert not {900, 901, 902} & {r.doc_id for r in kept.collect()} and kept.count() >= 195


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None, 0.0, "")], SCHEMA)
    assert [tuple(r) for r in identify(docs, F.lit(True)).collect()] == [(1, "und", 0.0)]
    assert identify(docs.limit(0), F.lit(True)).count() == 0


def test_sample_holds_every_language(spark):
    rows = [(f"l{i % 30}", f"word {i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = labelled_excerpts(docs, "text", "lang", 400, 90)
    assert len(found) <= 90 and {lang for lang, _ in found} == {lang for lang, _ in rows}
