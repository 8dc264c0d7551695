"""Geometry from text formats: well-known text (POINT, POLYGON) and
map-editor XML (nodes and closed ways)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUM = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_PAIR = rf"\s*{_NUM}\s+{_NUM}\s*"
_RING = rf"\(\s*{_PAIR}(?:,{_PAIR})*\)"
POINT_RE = rf"^\s*POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"
POLYGON_RE = rf"^\s*POLYGON\s*\(\s*({_RING}(?:\s*,\s*{_RING})*)\s*\)\s*$"


def _pair(text: Column) -> Column:
    xy = F.split(F.trim(text), r"\s+")
    return F.struct(xy[0].cast("double").alias("x"), xy[1].cast("double").alias("y"))


def parse_wkt(df: DataFrame, column: str) -> DataFrame:
    """Add ``kind``, ``point``, ``rings`` and ``error`` for WKT text.

    POINT gives a point, POLYGON its rings (outer first). Anything else, or
    text that does not follow the grammar, gives null geometry and an error.
    """
    text = F.upper(F.col(column))
    is_point = text.rlike(POINT_RE)
    is_poly = text.rlike(POLYGON_RE)
    px = F.regexp_extract(text, POINT_RE, 1).cast("double")
    py = F.regexp_extract(text, POINT_RE, 2).cast("double")
    body = F.regexp_extract(text, POLYGON_RE, 1)
    ring_texts = F.split(F.regexp_replace(F.trim(body), r"^\(|\)$", ""), r"\)\s*,\s*\(")
    rings = F.transform(ring_texts, lambda r: F.transform(F.split(r, ","), _pair))
    closed = F.forall(rings, lambda r: (F.size(r) >= 4) & (r[0] == r[F.size(r) - 1]))
    kind = F.when(is_point, F.lit("POINT")).when(is_poly, F.lit("POLYGON"))
    error = (F.when(F.col(column).isNull(), F.lit("missing text"))
              .when(~(is_point | is_poly), F.lit("not a POINT or POLYGON in well-known text"))
              .when(is_poly & ~closed, F.lit("polygon ring not closed or too short")))
    return df.select(
        "*", kind.alias("kind"),
        F.when(is_point, F.struct(px.alias("x"), py.alias("y"))).alias("point"),
        F.when(is_poly & closed, rings).alias("rings"),
        error.alias("error"))


NODE_SCHEMA = T.StructType([T.StructField("_id", T.LongType()),
                            T.StructField("_lat", T.DoubleType()),
                            T.StructField("_lon", T.DoubleType())])
WAY_SCHEMA = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("nd", T.ArrayType(T.StructType([T.StructField("_ref", T.LongType())]))),
    T.StructField("tag", T.ArrayType(T.StructType([T.StructField("_k", T.StringType()),
                                                   T.StructField("_v", T.StringType())]))),
])


def read_osm(spark: SparkSession, path: str) -> DataFrame:
    """Points for nodes and polygons for closed ways of map-editor XML.

    Returns ``(element, id, point, rings, tags)``: every node as a point;
    every way whose first and last node reference agree, with all its nodes
    found, as a one-ring polygon in reference order.
    """
    nodes = spark.read.format("xml").option("rowTag", "node").schema(NODE_SCHEMA).load(path)
    ways = spark.read.format("xml").option("rowTag", "way").schema(WAY_SCHEMA).load(path)
    pts = nodes.select(F.col("_id").alias("node_id"),
                       F.struct(F.col("_lon").alias("x"), F.col("_lat").alias("y")).alias("point"))
    refs = ways.select(F.col("_id").alias("way_id"),
                       F.posexplode("nd").alias("pos", "nd")).select(
        "way_id", "pos", F.col("nd._ref").alias("node_id"))
    located = refs.join(pts, "node_id", "left")
    per_way = located.groupBy("way_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "node_id", "point"))).alias("p"),
        F.count(F.lit(1)).alias("n"), F.count("point").alias("found"))
    closed = per_way.where((F.col("n") >= 4) & (F.col("n") == F.col("found"))
                           & (F.col("p")[0]["node_id"] == F.element_at("p", -1)["node_id"]))
    tags = ways.select(F.col("_id").alias("way_id"),
                       F.map_from_entries(F.transform(F.coalesce("tag", F.array()),
                                                      lambda t: F.struct(t["_k"], t["_v"])))
                       .alias("tags"))
    polys = closed.join(tags, "way_id").select(
        F.lit("way").alias("element"), F.col("way_id").alias("id"),
        F.lit(None).cast("struct<x:double,y:double>").alias("point"),
        F.array(F.transform("p", lambda e: e["point"])).alias("rings"), "tags")
    points = pts.select(F.lit("node").alias("element"), F.col("node_id").alias("id"), "point",
                        F.lit(None).cast("array<array<struct<x:double,y:double>>>").alias("rings"),
                        F.lit(None).cast("map<string,string>").alias("tags"))
    return points.unionByName(polys)
