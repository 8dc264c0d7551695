"""Date windows, ranking, sampling and the windowed enrichment job."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from keyloom.operators import relational as rel
from keyloom.plans import stay_jobs
from keyloom.sources.tables import table_path

D = dt.date


def test_windows_clip_the_last():
    assert rel.window_bounds(D(2024, 1, 1), D(2024, 6, 1), 2) == [
        (D(2024, 1, 1), D(2024, 3, 1)), (D(2024, 3, 1), D(2024, 5, 1)),
        (D(2024, 5, 1), D(2024, 6, 1))]


def test_windows_anchor_on_start_at_month_end():
    w = rel.window_bounds(D(2023, 12, 31), D(2024, 12, 31), 2)
    assert w[2][0] == D(2024, 4, 30)
    assert w[1] == (D(2024, 2, 29), D(2024, 4, 30))


def test_rank_labels_numeric_and_ties(spark):
    df = spark.createDataFrame([("t", "x", 0.2), ("t", "x", 0.9), ("t", "y", 0.9),
                                ("t", "z", 1.0), ("u", "a", 9.0), ("u", "b", 10.0),
                                ("u", None, 99.0), ("u", "c", None)],
                               "k string, label string, score double")
    got = {r.k: (r.labels, r.scores) for r in rel.rank_labels(df, "k", "label", "score").collect()}
    assert got["t"] == (["z", "x", "y"], [1.0, 0.9, 0.9])
    assert got["u"] == (["b", "a"], [10.0, 9.0])


def test_sample_with_floor(spark):
    df = spark.range(1000)
    a = sorted(r.id for r in rel.sample_with_floor(df, 0.3, 3, 42).collect())
    b = sorted(r.id for r in rel.sample_with_floor(df, 0.3, 3, 42).collect())
    assert a == b and abs(len(a) - 300) <= 5 * (0.21 * 1000) ** 0.5
    assert rel.sample_with_floor(spark.range(5), 0.01, 3, 1).count() == 3
    assert rel.sample_with_floor(spark.range(2), 0.01, 3, 1).count() == 2


def test_class_counts_keep_null(spark):
    df = spark.createDataFrame([("1",), ("0",), ("0",), (None,)], "label string")
    assert {r.label: r["count"] for r in rel.class_counts(df, "label").collect()} == \
        {"1": 1, "0": 2, None: 1}


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_enrichment_by_window_equals_one_join_and_reruns_replace(spark, sf001, scratch_dir):
    paths = [table_path(sf001, t) for t in ("stay_booking", "stay_supply", "stay_visitors",
                                            "search_terms")]
    out = os.path.join(scratch_dir, "enriched")
    start, end = D(2022, 1, 1), D(2024, 7, 1)
    # a first run of three windows only, as if stopped early
    part = stay_jobs.enrichment_job(spark, *paths, start, D(2022, 7, 1), 2, out_path=out)
    n_part = part.count()
    full = stay_jobs.enrichment_job(spark, *paths, start, end, 2, out_path=out, windows_per_job=4)
    cols = [c for c in full.columns if c != "window_start"]
    full_rows = _rows(full)
    full_no_window = _rows(full.select(*cols))
    n_early = full.where(F.col("window_start") < F.lit("2022-07-01").cast("date")).count()
    again = stay_jobs.enrichment_job(spark, *paths, start, end, 2, out_path=out, rerun=True)
    b, s, v, t = (spark.read.parquet(p) for p in paths)
    one = stay_jobs.measure_join(b, s, v, start, end).join(t, "search_term_uuid")
    assert full_no_window == _rows(one.select(*cols))
    assert _rows(again) == full_rows
    assert n_part == n_early


def test_date_filter_reaches_the_scan(spark, sf001):
    df = stay_jobs.stay_date_filter(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "stay_date" in plan


def test_sample_does_not_depend_on_the_split(spark):
    rows = [(i, f"row {i}") for i in range(1000)]
    a, b = (spark.createDataFrame(r, "id long, t string").repartition(n) for r, n in ((rows, 2), (rows[::-1], 3)))
    for fraction, floor in ((0.3, 3), (0.0001, 5)):
        drawn = [sorted(r.id for r in rel.sample_with_floor(d, fraction, floor).collect()) for d in (a, b)]
        assert drawn[0] == drawn[1] and len(drawn[0]) >= floor


def test_split_by_value(spark):
    df = spark.createDataFrame([("ADDRESS", 1), ("address", 2), ("PHONE", 3), (None, 4)],
                               "key_type string, n int")
    parts = rel.split_by_value(df, "key_type")
    assert sorted(parts) == ["address", "phone"]
    assert sorted(r.n for r in parts["address"].collect()) == [1, 2]


def test_window_start_matches_window_bounds(spark):
    start, end = D(2023, 12, 31), D(2025, 3, 1)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.w for r in df.select("d", rel.window_start_of("d", start, 2).alias("w"))
           .collect()}
    bounds = rel.window_bounds(start, end, 2)
    for d in days:
        assert got[d] == next(ws for ws, we in bounds if ws <= d < we)


def test_enrichment_of_an_empty_range(spark, sf001, scratch_dir):
    import datetime as dt

    from keyloom.plans.stay_jobs import enrichment_job
    paths = [f"{sf001}/{t}.parquet" for t in ("stay_booking", "stay_supply", "stay_visitors", "search_terms")]
    out = enrichment_job(spark, *paths, dt.date(1990, 1, 1), dt.date(1990, 5, 1),
                         out_path=f"{scratch_dir}/enriched")
    assert out.count() == 0 and out.columns[0] == "window_start"
