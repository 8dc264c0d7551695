"""Distributed writer for static directed GEXF 1.2 graph files.

The document is built as text lines tagged with a section and a sort key;
a global sort writes them as ordered part files that concatenate, in name
order, into one well-formed document. No line passes through the driver.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEXF_NS = "http://www.gexf.net/1.2draft"


def xml_attr(text: Column) -> Column:
    """Escape text for use inside a double-quoted XML attribute."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"),
                     ("\t", "&#9;"), ("\n", "&#10;"), ("\r", "&#13;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out


def write_gexf(nodes: DataFrame, edges: DataFrame, path: str) -> None:
    """Write nodes ``(id, label)`` and edges ``(id, source, target, label)`` as
    one GEXF 1.2 document split into ordered parts under ``path``."""
    spark = nodes.sparkSession
    head = spark.createDataFrame(
        [(0, "0", '<?xml version="1.0" encoding="UTF-8"?>'),
         (0, "1", f'<gexf xmlns="{GEXF_NS}" version="1.2">'),
         (0, "2", '<graph mode="static" defaultedgetype="directed">'),
         (0, "3", "<nodes>"),
         (2, "0", "</nodes>"),
         (2, "1", "<edges>"),
         (4, "0", "</edges>"),
         (4, "1", "</graph>"),
         (4, "2", "</gexf>")],
        "section int, k string, line string")
    node_lines = nodes.select(
        F.lit(1).alias("section"), F.col("id").cast("string").alias("k"),
        F.concat(F.lit('<node id="'), xml_attr(F.col("id").cast("string")),
                 F.lit('" label="'), xml_attr(F.coalesce(F.col("label"), F.lit(""))),
                 F.lit('"/>')).alias("line"))
    edge_lines = edges.select(
        F.lit(3).alias("section"), F.lpad(F.col("id").cast("string"), 20, "0").alias("k"),
        F.concat(F.lit('<edge id="'), xml_attr(F.col("id").cast("string")),
                 F.lit('" source="'), xml_attr(F.col("source")),
                 F.lit('" target="'), xml_attr(F.col("target")),
                 F.lit('" label="'), xml_attr(F.coalesce(F.col("label"), F.lit(""))),
                 F.lit('"/>')).alias("line"))
    doc = head.unionByName(node_lines).unionByName(edge_lines).orderBy("section", "k")
    doc.select("line").write.mode("overwrite").text(path)


def read_gexf_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read a GEXF document's nodes and edges back as
    ``(element, source, target, label, xml_id)``."""
    node_schema = T.StructType([T.StructField("_id", T.StringType()),
                                T.StructField("_label", T.StringType())])
    edge_schema = T.StructType([T.StructField(c, T.StringType())
                                for c in ("_id", "_source", "_target", "_label")])
    opts = {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true"}
    nodes = (spark.read.format("xml").options(rowTag="node", **opts).schema(node_schema)
                  .load(path))
    edges = (spark.read.format("xml").options(rowTag="edge", **opts).schema(edge_schema)
                  .load(path))
    return nodes.select(F.lit("node").alias("element"), F.col("_id").alias("source"),
                        F.lit(None).cast("string").alias("target"),
                        F.col("_label").alias("label"), F.col("_id").alias("xml_id")
                        ).unionByName(
        edges.select(F.lit("edge").alias("element"), F.col("_source").alias("source"),
                     F.col("_target").alias("target"), F.col("_label").alias("label"),
                     F.col("_id").alias("xml_id")))


def concatenated_parts(path: str) -> list[str]:
    """Part files of a written document in concatenation order (local paths)."""
    return sorted(p for p in glob.glob(os.path.join(path, "part-*")))
