"""Piece ids against the model's own library, and an exact round trip."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from keyloom.llm.piece_encoding import (
    _new_parts, decode, default_model, encode, encoded_documents, with_new,
)
from keyloom.llm.tables import corpus_table

SCHEMA = "doc_id long, text string, pieces string, ids string, chunk string"


def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_equals_the_library(spark, scratch_dir):
    rnd = random.Random(9)
    letters = "aaeeiinnsstthhr  \n\té€😀ﬁ½-.,0123ABC"
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 200))) for _ in range(300)]
    texts += [None, "", " ", "   ", "\n", "  a  b\n c ", "x" * 20_000, "ab" * 5000, " " * 3000, texts[1],
              "internationalization unbelievable</s><unk>", "\x00\x01"]
    rows = [(i, t, "", "", "") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/docs")
    model = default_model()
    out = decode(encode(spark.read.parquet(f"{scratch_dir}/docs"), model), model).collect()
    assert len(out) == len(rows)
    own = library()
    for r in out:
        assert r.decoded == r.text
        assert r.pieces == (None if r.text is None else own.encode(r.text))


def test_documents_come_back(spark, sf001):
    out = encoded_documents(spark, sf001)
    own = library()
    texts = {r.doc_id: r.text for r in corpus_table(spark, sf001, "documents").collect()}
    rows = out.collect()
    assert len(rows) == len(texts) and all(r.exact for r in rows)
    assert all(r.pieces == own.encode(texts[r.doc_id]) for r in rows if texts[r.doc_id] is not None)


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/docs")
    assert encode(spark.read.parquet(f"{scratch_dir}/docs"), default_model()).where(
        F.lit(True)).count() == 0


def test_each_piece_is_joined_once():
    """Many words that share their substrings add no rows to the join with the piece table."""
    model = default_model()
    names = [model.pieces[i] for i in model.plain if len(model.pieces[i]) > 1]
    rnd = random.Random(3)
    texts = [" ".join("".join(rnd.choices("aehinorst", k=9)) for _ in range(500)) for _ in range(40)]
    rows = pa.StructArray.from_arrays([pa.array(texts)], ["text"])
    batches = [pa.RecordBatch.from_arrays([rows.slice(i, 10)], ["row"]) for i in range(0, 40, 10)]
    out = pa.Table.from_batches(_new_parts(0, names)(batches)).to_pydict()
    parts = [p for p in out["piece"] if p is not None]
    assert len(parts) == len(set(parts)) and set(parts) <= set(names)
    assert [r["text"] for r in out["row"] if r is not None] == texts


def test_known_words_are_merged_faster_than_hashed():
    """Each slice of texts adds a few words to many known ones."""
    values = np.unique(np.random.default_rng(5).integers(0, 2**63, 500_000).astype(np.uint64))
    seen, new = np.delete(values, np.s_[::50]), values[::50]

    def seconds(join):
        runs = []
        for _ in range(5):
            began = time.perf_counter()
            assert np.array_equal(join(seen, new), values)
            runs.append(time.perf_counter() - began)
        return min(runs)

    assert seconds(with_new) < seconds(np.union1d)
