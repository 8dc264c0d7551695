"""Staged exports: bulk-index request files and newline-delimited JSON
warehouse staging with a schema file.

Both are written by the executors as text parts; sending a bulk file to a
live index runs per partition through an injectable transport.
"""

from __future__ import annotations

import itertools
import json
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_bulk_requests(df: DataFrame, index: str, path: str) -> None:
    """Write bulk-index request files: per row, one action line creating a
    document in ``index`` with no id (the index assigns one), then the
    document line, a JSON object of the row's non-null columns."""
    action = json.dumps({"create": {"_index": index}})
    doc = F.to_json(F.struct(*df.columns))
    df.select(F.concat(F.lit(action + "\n"), doc).alias("value")).write.mode("overwrite").text(path)


def read_bulk_documents(spark: SparkSession, path: str) -> DataFrame:
    """Document lines of bulk request files (action lines dropped)."""
    lines = spark.read.text(path)
    return lines.where(F.get_json_object("value", "$.create").isNull()).select(
        F.col("value").alias("document"))


#: Answers after which the same request may succeed later.
BUSY = (429, 502, 503, 504)


def send_bulk(spark: SparkSession, path: str, url: str,
              transport: Callable[[str, str, str, dict, float, float], tuple[int, str]],
              batch_lines: int = 1000, timeout: float = 30.0, attempts: int = 5, wait: float = 1.0) -> None:
    """POST the files of :func:`write_bulk_requests` to ``url/_bulk`` in batches.

    A busy index is tried again up to ``attempts`` times, after ``wait`` seconds and then
    twice as long each time. Where it took only part of a batch, only the documents that it
    turned away are sent again. Any other rejection raises.
    """
    first = spark.read.text(path).first()
    if first is None:
        return
    action = first[0] + "\n"

    def post(batch: list[str]) -> None:
        for attempt in range(attempts):
            if attempt:
                time.sleep(wait * 2 ** (attempt - 1))
            status, text = transport("POST", url.rstrip("/") + "/_bulk", "".join(action + d + "\n" for d in batch),
                                     {"Content-Type": "application/x-ndjson"}, timeout, timeout)
            if 200 <= status < 300:
                answer = json.loads(text or "{}")
                if not answer.get("errors"):
                    return
                states = [next(iter(item.values()))["status"] for item in answer["items"]]
                batch = [d for d, s in zip(batch, states, strict=True) if s >= 300]
                status = next((s for s in states if s >= 300 and s not in BUSY), 429)
            if status not in BUSY:
                break
        raise RuntimeError(f"{len(batch)} documents rejected with status {status}: {text[:200]}")

    def send(rows: Iterator) -> None:
        documents = (row[0] for row in rows)
        while batch := list(itertools.islice(documents, max(1, batch_lines // 2))):
            post(batch)

    # split at the action lines, every document is one row, whichever task reads it
    spark.read.text(path, lineSep=action).select(F.btrim("value", F.lit("\n")).alias("value")).where(
        "value != ''").foreachPartition(send)


WAREHOUSE_TYPES = {
    T.StringType: "STRING", T.BooleanType: "BOOLEAN", T.LongType: "INTEGER",
    T.IntegerType: "INTEGER", T.DoubleType: "FLOAT", T.DateType: "DATE",
    T.TimestampType: "TIMESTAMP", T.TimestampNTZType: "DATETIME",
}


def warehouse_schema(schema: T.StructType) -> list[dict]:
    """Column names and warehouse types, all nullable."""
    return [{"name": f.name, "type": WAREHOUSE_TYPES.get(type(f.dataType), "STRING"),
             "mode": "NULLABLE"} for f in schema.fields]


def stage_for_warehouse(df: DataFrame, path: str) -> None:
    """Replace the staging folder with newline-delimited JSON (nulls written
    as null) under ``<path>/data`` and the schema under ``<path>/schema``."""
    doc = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    df.select(doc.alias("value")).write.mode("overwrite").text(f"{path}/data")
    spark = df.sparkSession
    schema_text = json.dumps(warehouse_schema(df.schema))
    spark.createDataFrame([(schema_text,)], "value string").coalesce(1) \
         .write.mode("overwrite").text(f"{path}/schema")


def read_staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staged JSON records with a declared schema: missing fields are
    null, extra fields ignored."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
