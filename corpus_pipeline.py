"""Prepare a text corpus for training, stage by stage.

Every stage takes the documents that the one before it kept. Its result is
written as Parquet in the shared folder and read back, so a lost executor or a
later failure never repeats finished stages within a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.llm.decontamination import drop_leaking
from keyloom.llm.language_id import keep_identified
from keyloom.llm.near_duplicates import keep_one_of_each_group
from keyloom.llm.piece_encoding import encode_documents
from keyloom.llm.repeated_passages import cut_repeated_passages
from keyloom.llm.tables import corpus_table, stored

#: (name, function of (spark, docs, sf_dir)); all but the last keep the columns of ``documents``
STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_leaking),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
