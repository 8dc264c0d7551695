"""Importance resampling towards a target corpus.

Two hashed n-gram models, of the target and of all text, give every passage the
log ratio of its probabilities. A document weighs as much as its weakest passage,
so length neither helps nor hurts. Gumbel noise on the log weights and a
top-k cut draw documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.balanced_shards import numbered
from keyloom.llm.tables import corpus_table, stored
from keyloom.llm.words import mix, slices, text_buffer, word_hashes, word_spans
from keyloom.session import broadcast_if_small

_PASSAGE = 100


def _buckets(column, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and of it with the word before, and where texts begin."""
    raw, offsets = text_buffer(column)
    starts, ends, first = word_spans(raw, offsets)
    words = word_hashes(raw, starts, ends)
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])
    before[first[:-1][first[:-1] < len(words)]] = 0
    shift = np.uint64(64 - bits)
    return ((words >> shift).astype(np.int64),
            (mix(before * np.uint64(31) + words) >> shift).astype(np.int64), first)


def log_ratios(texts: DataFrame, bits: int) -> np.ndarray:
    """Log of target over overall probability for each bucket.

    ``texts`` has columns ``text`` and ``target`` (boolean). Partitions send one
    count per bucket at most, whatever they hold.
    """
    def run(batches):
        total = np.zeros((2, 1 << bits), np.int64)
        for batch in slices(batches, "text", 4 << 20):
            one, two, first = _buckets(batch.column(0), bits)
            chosen = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
            for grams in (one, two):
                total[0] += np.bincount(grams, minlength=1 << bits)
                total[1] += np.bincount(grams[chosen], minlength=1 << bits)
        at = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), *[pa.array(t[at]) for t in total]],
                                         ["at", "n", "target"])

    rows = texts.mapInArrow(run, "at long, n long, target long").groupBy("at").agg(
        F.sum("n").alias("n"), F.sum("target").alias("target")).toPandas()
    counts = np.zeros((2, 1 << bits))
    counts[:, rows["at"].to_numpy(np.int64)] = rows[["n", "target"]].to_numpy().T
    if not counts[1].any():
        return np.zeros(1 << bits)
    overall = (counts[0] + 1) / (counts[0] + 1).sum()
    # the target's prior is the overall model, with the weight of one count per bucket
    target = (counts[1] + overall * (1 << bits)) / (counts[1].sum() + (1 << bits))
    return np.log(target / overall)


def weakest_passages(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Least sum of ``scores`` over passages of 100 words that cover each text.

    The last passage ends with the text. A shorter text counts as if it went
    on alike; one without words weighs minus infinity.
    """
    total = np.concatenate([[0], np.cumsum(scores)])
    length = np.diff(first)
    out = np.full(len(length), -np.inf)
    short = (length > 0) & (length < _PASSAGE)
    out[short] = (total[first[1:]] - total[first[:-1]])[short] * _PASSAGE / length[short]
    whole = np.flatnonzero(length >= _PASSAGE)
    count = -(-length[whole] // _PASSAGE)
    owner = np.repeat(whole, count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    end = np.minimum(first[owner] + (place + 1) * _PASSAGE, first[owner + 1])
    if len(whole):
        out[whole] = np.minimum.reduceat(total[end] - total[end - _PASSAGE], np.cumsum(count) - count)
    return out


def resample(docs: DataFrame, target: Column, keep_share: float, id_col: str = "doc_id",
             text_col: str = "text", bits: int = 18, seed: int = 11) -> DataFrame:
    """Draw ``keep_share`` of the rows: ``(id_col, log_weight, sample_key, kept)`` for all rows.

    ``target`` marks the rows that the sample should resemble. The noise
    depends on the id and ``seed`` alone, so a rerun draws the same rows. Texts
    that are null or have no word weigh nothing and are never drawn. Without
    target rows all other texts weigh the same.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(target, F.lit(False)).alias("target"))
    ratios = log_ratios(texts, bits).astype(np.float32)

    def run(batches):
        for batch in slices(batches, "_text", 4 << 20):
            one, two, first = _buckets(batch.column(1), bits)
            weights = weakest_passages(ratios[one].astype(float) + ratios[two], first)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights)], [id_col, "log_weight"])

    id_type = docs.schema[id_col].dataType.simpleString()
    draw = (F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = stored(docs.select(id_col, F.col(text_col).alias("_text"))
                    .mapInArrow(run, f"`{id_col}` {id_type}, log_weight double")
                    .withColumn("sample_key", F.col("log_weight") - F.log(-F.log(draw))), "sample-keys")
    drawable = F.col("log_weight") > float("-inf")
    size = round(keep_share * scored.count())
    # the place among all keys, counted in slices between their quantiles
    edges = scored.where(drawable).approxQuantile("sample_key", [i / 200 for i in range(1, 200)], 0.001)
    above = F.size(F.filter(F.array(*[F.lit(e) for e in sorted(set(edges))]).cast("array<double>"),
                            lambda e: e > F.col("sample_key")))
    ranked = numbered(scored.where(drawable).withColumns({"all": F.lit(0), "_down": -F.col("sample_key")}),
                      ["all"], above, ["_down", id_col])
    columns = [id_col, "log_weight", "sample_key"]
    return ranked.select(*columns, (F.col("index") < size).alias("kept")).unionByName(
        scored.where(~drawable).select(*columns, F.lit(False).alias("kept")))


def sampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample documents like those labelled good and not toxic.

    The sample's share of all documents is that of such labels.
    """
    docs, labels = (corpus_table(spark, base_dir, t) for t in ("documents", "labels"))
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0")
    share = good.count() / max(1, labels.count())
    marks = broadcast_if_small(good.select("doc_id", F.lit(True).alias("_good")).distinct(), 500_000)
    return resample(docs.select("doc_id", "text").join(marks, "doc_id", "left"), F.col("_good"), share)
