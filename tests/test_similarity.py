"""Set similarity joins against brute force, and the stored term index."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from keyloom.plans import listing_jobs
from keyloom.sources.tables import read_table


def test_second_search_reuses_the_index(spark, sf01, scratch_dir, monkeypatch):
    listings = spark.read.parquet(f"{sf01}/listings.parquet")
    first = listing_jobs.nearest_terms_job(spark, listings, ["pool", "sauna"]).collect()
    monkeypatch.setattr(listing_jobs, "signature_job", None)  # a second fit would fail
    assert listing_jobs.nearest_terms_job(spark, listings.repartition(3), ["pool", "sauna"]).collect() == first
    assert listing_jobs.nearest_terms_job(spark, listings, ["no such term"]).count() == 0
    assert len(first) == 4


def test_category_searches_equal_single_searches(spark, sf001, scratch_dir):
    listings = read_table(spark, sf001, "listings")
    found = listing_jobs.category_searches_job(spark, listings, index_path=f"{scratch_dir}/index").collect()
    assert found
    searches = {(c.strip(" ").lower(), p.strip(" ").lower())
                for c, p in listings.select("color", "property_type").dropna().collect()}
    sets = {}
    for r in spark.read.parquet(f"{scratch_dir}/index/by_term").collect():
        sets.setdefault(r.listing_id, set()).add(r.term)
    terms = set().union(*sets.values())
    want = []
    for search in searches:
        query = set(search) & terms
        near = sorted((1 - len(query & own) / len(query | own), i) for i, own in sets.items() if query & own)
        want += [(*search, rank, i, distance) for rank, (distance, i) in enumerate(near[:4], 1)]
    assert sorted(tuple(r) for r in found) == sorted(want)
