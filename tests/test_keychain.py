"""Keychain pivot, size and combination operators on small keychains."""

from __future__ import annotations

import pathlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyloom.operators import keychain as kc
from keyloom.plans import keychain_jobs

ROWS = [
    ("k1", "A", "a1"), ("k1", "A", "a2"),
    ("k1", "B", "b1"), ("k1", "B", "b2"), ("k1", "B", "b3"),
    ("k1", "C", "c1"),
    ("k2", "A", "a3"),
]
SCHEMA = "keychain_id string, key_type string, key_value string"


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_product_sizes(small):
    got = {r.keychain_id: (r.n_types, r.n_values, r.combinations, r.overflow)
           for r in kc.product_sizes(small).collect()}
    assert got == {"k1": (3, 6, Decimal(6), False), "k2": (1, 1, Decimal(1), False)}


def test_pivot_expand_keeps_missing_types_as_null(small):
    out, over = kc.pivot_expand(small, ["A", "B", "C"], [], cap=100)
    rows = sorted(tuple(r) for r in out.collect())
    assert len(rows) == 7
    assert ("k2", "a3", None, None) in rows
    assert over.count() == 0


def test_pivot_expand_list_types_stay_arrays(small):
    out, _ = kc.pivot_expand(small, ["A", "B", "C"], ["B"], cap=100)
    rows = {(r.keychain_id, r.a): r.b for r in out.collect()}
    assert rows[("k1", "a1")] == ["b1", "b2", "b3"]
    assert rows[("k2", "a3")] == []


def test_cross_product_one(small):
    assert kc.cross_product_one(small, "k1", ["A", "B", "C"]).count() == 6
    assert kc.cross_product_one(small, "k2", ["A", "B", "C"]).count() == 0


def test_cross_product_one_refuses_above_cap(small):
    with pytest.raises(ValueError, match="6 combinations"):
        kc.cross_product_one(small, "k1", ["A", "B", "C"], cap=5)


def test_overflowing_keychain_is_exact_then_diverted(spark):
    rows = [("big", f"T{t}", f"v{i}") for t in range(10) for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA)
    size = kc.product_sizes(df).first()
    assert size.combinations == Decimal(10) ** 20 and not size.overflow
    counted = kc.count_oversized(kc.product_sizes(df), 10 ** 10).first()
    assert counted.oversized == 1 and counted.largest == Decimal(10) ** 20
    out, over = kc.pivot_expand(df, [f"T{t}" for t in range(10)], [], cap=1_000_000)
    assert out.count() == 0 and over.first().combinations == Decimal(10) ** 20


def test_overflow_beyond_decimal_is_flagged(spark):
    rows = [("huge", f"T{t}", f"v{i}") for t in range(20) for i in range(100)]
    size = kc.product_sizes(spark.createDataFrame(rows, SCHEMA)).first()
    assert size.combinations is None and size.overflow
    assert kc.count_oversized(kc.product_sizes(spark.createDataFrame(rows, SCHEMA))) \
        .first().oversized == 1


def test_combinations_keep_delimiters_and_repeats(spark):
    rows = [("k", "ADDRESS", "1 Main St, #4; A:B"), ("k", "PHONE", "555"), ("k", "PHONE", "555")]
    out, over = kc.key_combinations(spark.createDataFrame(rows, SCHEMA))
    r = out.first()
    assert r.n_combinations == 2
    assert all(dict(m) == {"ADDRESS": "1 Main St, #4; A:B", "PHONE": "555"}
               for m in r.combinations)
    assert over.count() == 0


def test_combinations_divert_above_cap(small):
    out, over = kc.key_combinations(small, cap=5)
    assert [r.keychain_id for r in out.collect()] == ["k2"]
    assert [(r.keychain_id, int(r.size)) for r in over.collect()] == [("k1", 6)]


def test_type_absent_everywhere_gets_empty_lists(small):
    wide = kc.pivot_lists(small, ["A", "Z"])
    assert {r.keychain_id: r.z for r in wide.collect()} == {"k1": [], "k2": []}


def test_repeats_nulls_and_empty_text(spark):
    rows = [("k", "A", "x"), ("k", "A", "x"), ("k", "A", None), ("k", "A", "")]
    wide = kc.pivot_lists(spark.createDataFrame(rows, SCHEMA), ["A"]).first()
    assert wide.a == ["", "x", "x"]


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert kc.product_sizes(df).count() == 0
    out, over = kc.pivot_expand(df, ["A"], [], cap=10)
    assert out.count() == 0 and over.count() == 0


def test_value_tokens_and_bigrams(spark):
    df = spark.createDataFrame([("Café  12_b, Main St.",)], "v string")
    r = df.select(kc.value_tokens(df.v).alias("t")).select(
        "t", kc.word_bigrams(F.col("t")).alias("b")).first()
    assert r.t == ["caf", "12_b", "main", "st"]
    assert r.b == ["caf 12_b", "12_b main", "main st"]


def test_trigram_sets(spark):
    df = spark.createDataFrame([("k", "ADDRESS", "Ab-c d!"), ("k", "ADDRESS", "x1")], SCHEMA)
    got = {r.address: r.trigrams for r in kc.address_trigrams(df).collect()}
    assert got == {"abcd": ["abc", "bcd"], "x1": []}


def test_type_split_keeps_an_empty_type(spark, scratch_dir):
    from keyloom.plans.keychain_jobs import type_split_job
    from keyloom.sources.tables import KEYCHAINS
    rows = [("k", t, "v", None, None) for t in ("", "MLS", "a/b =c", None, "MLS")]
    out = type_split_job(spark, spark.createDataFrame(rows, KEYCHAINS), f"{scratch_dir}/split")
    assert {r.key_type: r.rows for r in out.collect()} == {"": 1, "MLS": 2, "a/b =c": 1}


def test_stored_combinations_are_packed(spark, scratch_dir):
    """Many alike objects take little room, and keep their nulls and odd characters."""
    rows = [("k", t, f'{t} "{i}", é') for t in ("UNIT_UUID", "PARCEL_ID", "MLS_SALES_ID") for i in range(20)]
    keychains = spark.createDataFrame(rows, "keychain_id string, key_type string, key_value string")
    out = keychain_jobs.combination_json_job(spark, keychains, out_path=scratch_dir)
    assert out.distinct().count() == 20 ** 3 and out.where("mls_listing_id IS NOT NULL").isEmpty()
    raw = spark.read.text(f"{scratch_dir}/objects").selectExpr("sum(length(value))").first()[0]
    stored = sum(p.stat().st_size for p in pathlib.Path(scratch_dir, "objects").glob("part-*"))
    assert stored * 5 < raw
