"""Key-link graph jobs: components, routes, distances, degrees, motifs,
seed subgraphs and graph-file export.

Edges are keylinks rows from ``source_id`` to ``destination_id``; vertex rows
are keynodes rows keyed by ``source_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.numbers import finite_double
from keyloom.operators import graph as g
from keyloom.plans.common import output_dir, table
from keyloom.sources import files
from keyloom.sources.gexf import read_gexf_elements, write_gexf

NODE_ATTRS = ("source_key_type", "source_key_value", "keylink_type", "match_type",
              "match_date", "match_confidence_score")


def id_edges(keylinks: DataFrame) -> DataFrame:
    return keylinks.withColumnRenamed("source_id", "src").withColumnRenamed("destination_id", "dst")


def typed_key_edges(keylinks: DataFrame) -> DataFrame:
    """Edges between ``type:value`` identifiers; rows with a null part are dropped."""
    parts = ["source_key_type", "source_key_value", "destination_key_type", "destination_key_value"]
    ok = keylinks.where(F.greatest(*[F.col(c).isNull() for c in parts]) == F.lit(False))
    return ok.select(
        F.concat("source_key_type", F.lit(":"), "source_key_value").alias("src"),
        F.concat("destination_key_type", F.lit(":"), "destination_key_value").alias("dst"),
        F.col("source_key_type").alias("src_type"), F.col("source_key_value").alias("src_value"),
        F.col("destination_key_type").alias("dst_type"),
        F.col("destination_key_value").alias("dst_value"),
        "keylink_type",
    )


def components_job(spark: SparkSession, keylinks: DataFrame, out_path: str | None = None
                   ) -> DataFrame:
    """Components of ``type:value`` identifiers; stores ``(id, component, component_size)``."""
    out = output_dir(spark, "keylink_components", out_path)
    comps = g.connected_components(typed_key_edges(keylinks))
    files.write_parquet(comps, out)
    return spark.read.parquet(out)


def keylink_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return components_job(spark, table(spark, base_dir, "keylinks"))


def component_sizes_job(spark: SparkSession, keylinks: DataFrame, out_path: str | None = None
                        ) -> DataFrame:
    """Number of components per size, with the identifier of most neighbours in each size.

    A large component with a well-connected hub often merges unrelated properties. The
    ten largest are stored in ``<out>/largest`` as ``(component, component_size)``.
    """
    out = output_dir(spark, "keylink_component_sizes", out_path)
    comps = components_job(spark, keylinks, f"{out}/components")
    files.write_parquet(comps.where("id = component").select("component", "component_size")
                        .orderBy(F.desc("component_size"), "component").limit(10), f"{out}/largest")
    ends = typed_key_edges(keylinks).where("src != dst").select("src", "dst")
    degrees = ends.unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
                               ).distinct().groupBy(F.col("src").alias("id")).agg(F.count("dst").alias("n"))
    ranked = comps.join(degrees, "id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    best = F.min(F.struct((-F.col("n")).alias("less"), "id", "component"))
    return ranked.groupBy("component_size").agg(
        F.count_if(F.col("id") == F.col("component")).alias("components"), best.alias("hub")).select(
        "component_size", "components", F.col("hub.id").alias("hub"),
        (-F.col("hub.less")).alias("hub_neighbors"), F.col("hub.component").alias("hub_component"))


def keylink_component_size_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return component_sizes_job(spark, table(spark, base_dir, "keylinks"))


def component_moves_job(spark: SparkSession, new_links: DataFrame, earlier: DataFrame,
                        out_path: str | None = None) -> DataFrame:
    """Where each earlier component is after ``new_links`` have arrived.

    ``earlier`` holds ``(id, component, component_size)``, as :func:`components_job`
    stores it. Only the new links are searched, as links between whole components, so the
    work follows what is new. The current components go to ``<out>/components``, ready
    to be ``earlier`` next time.
    """
    out = output_dir(spark, "keylink_component_moves", out_path)
    links = typed_key_edges(new_links).select("src", "dst").distinct()
    known = earlier.select("id", "component")
    lifted = links
    for end in ("src", "dst"):
        lifted = (lifted.join(known.withColumnRenamed("id", end), end, "left")
                  .withColumn(end, F.coalesce("component", end)).drop("component"))
    before = earlier.where("id = component").select("component", "component_size")
    merged = g.connected_components(lifted, before.select(F.col("component").alias("id"))).select(
        F.col("id").alias("component"), F.col("component").alias("current"))
    added = g.vertices_from_edges(links).select("id").join(known, "id", "left_anti")
    placed = known.unionByName(added.withColumn("component", F.col("id"))).join(merged, "component")
    sizes = placed.groupBy("current").agg(F.count(F.lit(1)).alias("current_size"))
    files.write_parquet(placed.join(sizes, "current").select(
        "id", F.col("current").alias("component"), F.col("current_size").alias("component_size")),
        f"{out}/components")
    now = spark.read.parquet(f"{out}/components").where("id = component").select(
        F.col("component").alias("current_component"), F.col("component_size").alias("current_size"))
    moves = before.join(merged, "component").select(
        F.col("component").alias("earlier_component"), F.col("component_size").alias("earlier_size"),
        F.col("current").alias("current_component"))
    parts = moves.groupBy("current_component").agg(F.count(F.lit(1)).alias("merged"))
    return moves.join(now.join(parts, "current_component"), "current_component").select(
        "earlier_component", "earlier_size", "current_component", "current_size", "merged")


def keylink_component_moves(spark: SparkSession, base_dir: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Links dated ``cutoff`` or later are new; those without a readable date are old."""
    links = table(spark, base_dir, "keylinks")
    new = F.coalesce(parse_link_date(F.col("match_date")) >= F.lit(cutoff).cast("date"), F.lit(False))
    return component_moves_job(spark, links.where(new), components_job(spark, links.where(~new)))


def keychains_from_keylinks_job(spark: SparkSession, keylinks: DataFrame,
                                out_path: str | None = None) -> DataFrame:
    """One keychain per connected group of identifiers, in long form, stored."""
    out = output_dir(spark, "keychains_from_keylinks", out_path)
    e = typed_key_edges(keylinks)
    comps = g.connected_components(e)
    ends = e.select(F.col("src").alias("id"), F.col("src_type").alias("key_type"),
                    F.col("src_value").alias("key_value")).unionByName(
        e.select(F.col("dst").alias("id"), F.col("dst_type").alias("key_type"),
                 F.col("dst_value").alias("key_value"))).distinct()
    long = (ends.join(comps.select("id", "component"), "id")
                .select(F.col("component").alias("keychain_id"), "key_type", "key_value")
                .distinct())
    files.write_parquet(long, out)
    return spark.read.parquet(out)


def keychains_from_keylinks(spark: SparkSession, base_dir: str) -> DataFrame:
    return keychains_from_keylinks_job(spark, table(spark, base_dir, "keylinks"))


def keylink_id_components(spark: SparkSession, base_dir: str) -> DataFrame:
    links = id_edges(table(spark, base_dir, "keylinks"))
    nodes = table(spark, base_dir, "keynodes").select(F.col("source_id").alias("id"))
    return g.connected_components(links, nodes)


def reachable_routes_job(spark: SparkSession, address_links: DataFrame, image_links: DataFrame,
                         out_path: str | None = None) -> DataFrame:
    """Union the two link sets by name and store every vertex's reachable ids."""
    out = output_dir(spark, "keylink_reachable_routes", out_path)
    links = address_links.unionByName(image_links)
    routes = g.reachable_routes(id_edges(links))
    files.write_parquet(routes, out)
    return spark.read.parquet(out)


def keylink_reachable_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    links = table(spark, base_dir, "keylinks")
    return reachable_routes_job(spark, links.where(F.col("keylink_type") == "ADDRESS"),
                                links.where(F.col("keylink_type") == "IMAGE"))


def landmark_paths(links: DataFrame) -> DataFrame:
    """Hops from every identifier to the manually matched ones that it leads to."""
    landmarks = links.where(F.col("match_type") == "MANUAL").select(
        F.col("destination_id").alias("id"))
    return g.shortest_paths(id_edges(links), landmarks)


def landmark_routes(links: DataFrame, least_distance: int = 1) -> DataFrame:
    """Every linked identifier with its map of landmark distances, and as text the
    landmarks at ``least_distance`` or more."""
    maps = g.distance_map(landmark_paths(links))
    none = F.create_map().cast("map<bigint,int>")
    # merged, not broadcast: the maps of a large graph would all pass through Spark's driver
    every = g.vertices_from_edges(id_edges(links)).select("id").join(maps.hint("merge"), "id", "left").select(
        "id", F.coalesce(F.col("distances").cast("map<bigint,int>"), none).alias("distances"))
    return g.map_keys_where(every, "distances", lambda hops: hops >= least_distance, "routes")


def keylink_landmark_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return landmark_routes(table(spark, base_dir, "keylinks"))


def keylink_shortest_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    d = landmark_paths(table(spark, base_dir, "keylinks"))
    return d.select("id", "landmark", F.col("distance").cast("int"))


def keylink_direct_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.direct_routes(id_edges(table(spark, base_dir, "keylinks")))


def keylink_adjacency_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.adjacency_sets(id_edges(table(spark, base_dir, "keylinks")))


def keylink_in_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.in_degrees(id_edges(table(spark, base_dir, "keylinks")))


def keylink_out_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.out_degrees(id_edges(table(spark, base_dir, "keylinks")))


def keylink_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.degrees(id_edges(table(spark, base_dir, "keylinks")))


def keylink_graph_size(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes = table(spark, base_dir, "keynodes").select(F.col("source_id").alias("id"))
    return g.graph_size(nodes, id_edges(table(spark, base_dir, "keylinks")))


def keylink_two_hop_motifs(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.two_hop_paths(id_edges(table(spark, base_dir, "keylinks")))


def build_graph(keynodes: DataFrame, keylinks: DataFrame) -> DataFrame:
    """Vertex rows of the key-link graph, with 'nowhere' placeholders."""
    return g.with_placeholders(keynodes, id_edges(keylinks), NODE_ATTRS, "nowhere",
                               id_col="source_id")


def keylink_build_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_graph(table(spark, base_dir, "keynodes"), table(spark, base_dir, "keylinks"))


def keylink_triplets(spark: SparkSession, base_dir: str) -> DataFrame:
    links = table(spark, base_dir, "keylinks")
    verts = build_graph(table(spark, base_dir, "keynodes"), links)
    edges = id_edges(links).select("src", "dst", "keylink_type", "match_type")
    t = g.triplets(verts, edges, ["source_key_type", "source_key_value"])
    return t.select("src", "dst", "keylink_type", "match_type",
                    F.col("src_source_key_type").alias("src_key_type"),
                    F.col("src_source_key_value").alias("src_key_value"),
                    F.col("dst_source_key_type").alias("dst_key_type"),
                    F.col("dst_source_key_value").alias("dst_key_value"))


def keylink_vertices_from_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.vertices_from_edges(id_edges(table(spark, base_dir, "keylinks")))


def phone_seeds(keynodes: DataFrame) -> DataFrame:
    """Seed ids: vertices with a PHONE identifier ending in 7."""
    return (keynodes.where((F.col("source_key_type") == "PHONE")
                           & F.col("source_key_value").endswith("7"))
                    .select(F.col("source_id").alias("id")).distinct())


def keylink_seed_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes = table(spark, base_dir, "keynodes")
    return g.seed_vertices(nodes, phone_seeds(nodes), id_col="source_id")


def keylink_incident_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes = table(spark, base_dir, "keynodes")
    links = table(spark, base_dir, "keylinks")
    return g.incident_edges(links, phone_seeds(nodes), "source_id", "destination_id")


def seed_subgraph_job(spark: SparkSession, keynodes: DataFrame, keylinks: DataFrame,
                      seeds: DataFrame, out_path: str | None = None) -> DataFrame:
    """Seeds, their incident links and 'nowhere' neighbours; stores the edge
    table under ``<out>/edges`` and returns the vertex table."""
    out = output_dir(spark, "keylink_seed_subgraph", out_path)
    edges = g.incident_edges(keylinks, seeds, "source_id", "destination_id")
    files.write_parquet(edges, f"{out}/edges")
    kept = spark.read.parquet(f"{out}/edges")
    seed_rows = (g.seed_vertices(keynodes, seeds, id_col="source_id").distinct()
                 .select(F.col("source_id").alias("id"), F.lit(True).alias("is_seed"), *NODE_ATTRS))
    ends = (g.vertices_from_edges(kept, "source_id", "destination_id")
             .join(seeds.select("id"), "id", "left_anti"))
    others = ends.select("id", F.lit(False).alias("is_seed"),
                         *[F.lit("nowhere").alias(a) for a in NODE_ATTRS])
    return seed_rows.unionByName(others)


def keylink_seed_subgraph(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes = table(spark, base_dir, "keynodes")
    return seed_subgraph_job(spark, nodes, table(spark, base_dir, "keylinks"), phone_seeds(nodes))


def gexf_export_job(spark: SparkSession, keylinks: DataFrame, out_path: str | None = None
                    ) -> DataFrame:
    """Write the identifier graph as one GEXF document and read its elements back."""
    out = output_dir(spark, "keylink_gexf_export", out_path)
    e = typed_key_edges(keylinks)
    nodes = g.vertices_from_edges(e).withColumn("label", F.col("id"))
    edges = e.select(F.monotonically_increasing_id().alias("id"), F.col("src").alias("source"),
                     F.col("dst").alias("target"), F.col("keylink_type").alias("label"))
    write_gexf(nodes, edges, out)
    return read_gexf_elements(spark, out)


def keylink_gexf_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return gexf_export_job(spark, table(spark, base_dir, "keylinks"))


def keylink_distinct_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "keylinks").distinct()


def parse_link_date(text):
    """``yyyy-MM-dd`` or ``yyyy/MM/dd`` text to a date; anything else is null."""
    return (F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
             .when(text.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_date(text, "yyyy/MM/dd")))


def keylink_typed_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    links = table(spark, base_dir, "keylinks")
    return links.select(
        F.col("source_id").alias("src"), F.col("destination_id").alias("dst"),
        "keylink_type", "match_type",
        parse_link_date(F.col("match_date")).alias("match_date"),
        finite_double(F.col("match_confidence_score")).alias("confidence"))


# Reference SQL (DuckDB) for result checks; tables are views named as the tables.
KEYLINK_VERTICES_FROM_EDGES_SQL = """
SELECT source_id AS id FROM keylinks UNION SELECT destination_id FROM keylinks
"""

KEYLINK_IN_DEGREES_SQL = """
SELECT destination_id AS id, count(*)::BIGINT AS in_degree FROM keylinks GROUP BY 1
"""

KEYLINK_OUT_DEGREES_SQL = """
SELECT source_id AS id, count(*)::BIGINT AS out_degree FROM keylinks GROUP BY 1
"""

KEYLINK_DEGREES_SQL = """
SELECT id, count(*)::BIGINT AS degree FROM (
  SELECT source_id AS id FROM keylinks UNION ALL SELECT destination_id FROM keylinks) GROUP BY 1
"""

KEYLINK_ADJACENCY_SETS_SQL = """
SELECT source_id AS src, list_sort(list(DISTINCT destination_id)) AS successors
FROM keylinks GROUP BY 1
"""

KEYLINK_DIRECT_ROUTES_SQL = """
WITH v AS (SELECT source_id AS id FROM keylinks UNION SELECT destination_id FROM keylinks),
s AS (SELECT source_id AS id, list_sort(list(DISTINCT destination_id)) AS r
      FROM keylinks WHERE source_id <> destination_id GROUP BY 1)
SELECT v.id, coalesce(array_to_string(list_transform(s.r, lambda x: x::VARCHAR), ','), '') AS routes
FROM v LEFT JOIN s USING (id)
"""

KEYLINK_GRAPH_SIZE_SQL = """
SELECT (SELECT count(*) FROM (SELECT source_id FROM keynodes UNION SELECT source_id FROM keylinks
                              UNION SELECT destination_id FROM keylinks))::BIGINT AS n_vertices,
       (SELECT count(*) FROM keylinks)::BIGINT AS n_edges,
       (SELECT count(*) FROM (SELECT DISTINCT source_id, destination_id FROM keylinks))::BIGINT
         AS n_distinct_edges
"""

KEYLINK_TWO_HOP_MOTIFS_SQL = """
SELECT e1.source_id AS a, e1.destination_id AS b, e2.destination_id AS c
FROM keylinks e1 JOIN keylinks e2 ON e1.destination_id = e2.source_id
"""

KEYLINK_BUILD_GRAPH_SQL = """
SELECT source_id AS id, source_key_type, source_key_value, keylink_type, match_type, match_date,
       match_confidence_score, false AS is_placeholder FROM keynodes
UNION ALL
SELECT id, 'nowhere', 'nowhere', 'nowhere', 'nowhere', 'nowhere', 'nowhere', true FROM (
  SELECT source_id AS id FROM keylinks UNION SELECT destination_id FROM keylinks
  EXCEPT SELECT source_id FROM keynodes)
"""

KEYLINK_TRIPLETS_SQL = f"""
WITH v AS ({KEYLINK_BUILD_GRAPH_SQL})
SELECT e.source_id AS src, e.destination_id AS dst, e.keylink_type, e.match_type,
       s.source_key_type AS src_key_type, s.source_key_value AS src_key_value,
       d.source_key_type AS dst_key_type, d.source_key_value AS dst_key_value
FROM keylinks e JOIN v s ON e.source_id = s.id JOIN v d ON e.destination_id = d.id
"""

_SEEDS_SQL = """
SELECT DISTINCT source_id AS id FROM keynodes
WHERE source_key_type = 'PHONE' AND suffix(source_key_value, '7')
"""

KEYLINK_SEED_VERTICES_SQL = f"""
SELECT * FROM keynodes WHERE source_id IN ({_SEEDS_SQL})
"""

KEYLINK_INCIDENT_EDGES_SQL = f"""
SELECT DISTINCT * FROM keylinks
WHERE source_id IN ({_SEEDS_SQL}) OR destination_id IN ({_SEEDS_SQL})
"""

KEYLINK_SEED_SUBGRAPH_SQL = f"""
WITH e AS ({KEYLINK_INCIDENT_EDGES_SQL}), s AS ({_SEEDS_SQL})
SELECT DISTINCT source_id AS id, true AS is_seed, source_key_type, source_key_value, keylink_type,
       match_type, match_date, match_confidence_score FROM keynodes WHERE source_id IN (SELECT id FROM s)
UNION ALL
SELECT id, false, 'nowhere', 'nowhere', 'nowhere', 'nowhere', 'nowhere', 'nowhere' FROM (
  SELECT source_id AS id FROM e UNION SELECT destination_id FROM e EXCEPT SELECT id FROM s)
"""

KEYLINK_DISTINCT_EDGES_SQL = "SELECT DISTINCT * FROM keylinks"

KEYLINK_TYPED_EDGES_SQL = """
SELECT source_id AS src, destination_id AS dst, keylink_type, match_type,
  CASE WHEN regexp_full_match(match_date, '\\d{4}-\\d{2}-\\d{2}')
         THEN try_strptime(match_date, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(match_date, '\\d{4}/\\d{2}/\\d{2}')
         THEN try_strptime(match_date, '%Y/%m/%d')::DATE END AS match_date,
  CASE WHEN regexp_full_match(trim(match_confidence_score), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
       THEN TRY_CAST(trim(match_confidence_score) AS DOUBLE) END AS confidence
FROM keylinks
"""

KEYLINK_ID_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT source_id AS a, destination_id AS b FROM keylinks
  UNION SELECT destination_id, source_id FROM keylinks),
v AS (SELECT source_id AS id FROM keynodes UNION SELECT a FROM e),
r(id, w) AS (SELECT id, id FROM v UNION SELECT r.id, e.b FROM r JOIN e ON r.w = e.a),
c AS (SELECT id, min(w) AS component FROM r GROUP BY id)
SELECT id, component, (count(*) OVER (PARTITION BY component))::BIGINT AS component_size FROM c
"""


def _components_sql(links: str) -> str:
    return f"""
WITH RECURSIVE l AS (
  SELECT source_key_type || ':' || source_key_value AS s,
         destination_key_type || ':' || destination_key_value AS d FROM {links}
  WHERE source_key_type IS NOT NULL AND source_key_value IS NOT NULL
    AND destination_key_type IS NOT NULL AND destination_key_value IS NOT NULL),
e AS (SELECT s AS a, d AS b FROM l UNION SELECT d, s FROM l),
v AS (SELECT DISTINCT a AS id FROM e),
r(id, w) AS (SELECT id, id FROM v UNION SELECT r.id, e.b FROM r JOIN e ON r.w = e.a),
c AS (SELECT id, min(w COLLATE "C") AS component FROM r GROUP BY id)
SELECT id, component, (count(*) OVER (PARTITION BY component))::BIGINT AS component_size FROM c
"""


KEYLINK_COMPONENTS_SQL = _components_sql("keylinks")

KEYLINK_COMPONENT_SIZE_PROFILE_SQL = f"""
WITH c AS ({KEYLINK_COMPONENTS_SQL}),
l AS (SELECT source_key_type || ':' || source_key_value AS s,
             destination_key_type || ':' || destination_key_value AS d FROM keylinks),
n AS (SELECT a, count(*) AS n FROM (SELECT s AS a, d AS b FROM l UNION SELECT d, s FROM l)
      WHERE a <> b GROUP BY a),
r AS (SELECT c.*, coalesce(n, 0)::BIGINT AS n, row_number() OVER (
        PARTITION BY component_size ORDER BY coalesce(n, 0) DESC, id COLLATE "C") AS place
      FROM c LEFT JOIN n ON a = id)
SELECT component_size, count(DISTINCT component)::BIGINT AS components, max(id) FILTER (place = 1) AS hub,
       max(n) FILTER (place = 1) AS hub_neighbors, max(component) FILTER (place = 1) AS hub_component
FROM r GROUP BY component_size
"""

_OLD_LINKS_SQL = """(SELECT * FROM keylinks WHERE coalesce(CASE
  WHEN regexp_full_match(match_date, '\\d{4}([-/])\\d{2}[-/]\\d{2}') AND match_date[5] = match_date[8]
  THEN try_strptime(replace(match_date, '/', '-'), '%Y-%m-%d') < DATE '2024-01-01' END, true))"""

KEYLINK_COMPONENT_MOVES_SQL = f"""
WITH old AS ({_components_sql(_OLD_LINKS_SQL)}), new AS ({KEYLINK_COMPONENTS_SQL})
SELECT o.component AS earlier_component, o.component_size AS earlier_size, n.component AS current_component,
       n.component_size AS current_size, (count(*) OVER (PARTITION BY n.component))::BIGINT AS merged
FROM old o JOIN new n USING (id) WHERE o.id = o.component
"""

KEYLINK_SHORTEST_PATHS_SQL = """
WITH RECURSIVE lm AS (SELECT DISTINCT destination_id AS id FROM keylinks WHERE match_type = 'MANUAL'),
e AS (SELECT DISTINCT source_id AS s, destination_id AS d FROM keylinks),
r(id, landmark, distance) AS (
  SELECT id, id, 0 FROM lm
  UNION SELECT e.s, r.landmark, r.distance + 1 FROM r JOIN e ON e.d = r.id WHERE r.distance < 64)
SELECT id, landmark, min(distance)::INTEGER AS distance FROM r GROUP BY 1, 2
"""

KEYLINK_REACHABLE_ROUTES_SQL = """
WITH RECURSIVE l AS (SELECT * FROM keylinks WHERE keylink_type IN ('ADDRESS', 'IMAGE')),
e AS (SELECT DISTINCT source_id AS s, destination_id AS d FROM l),
v AS (SELECT s AS id FROM e UNION SELECT d FROM e),
r(s, d) AS (SELECT s, d FROM e UNION SELECT r.s, e.d FROM r JOIN e ON r.d = e.s),
lists AS (SELECT s AS id, list_sort(list(d)) AS x FROM r WHERE s <> d GROUP BY 1)
SELECT v.id, coalesce(array_to_string(list_transform(lists.x, lambda y: y::VARCHAR), ','), '')
  AS routes
FROM v LEFT JOIN lists USING (id)
"""

KEYLINK_LANDMARK_ROUTES_SQL = f"""
WITH p AS ({KEYLINK_SHORTEST_PATHS_SQL}),
v AS (SELECT source_id AS id FROM keylinks UNION SELECT destination_id FROM keylinks),
m AS (SELECT id, map_from_entries(list({{'k': landmark, 'v': distance}})) AS distances,
             array_to_string(list(landmark ORDER BY landmark) FILTER (WHERE distance >= 1), ',') AS routes
      FROM p GROUP BY 1)
SELECT id, coalesce(distances, map([]::BIGINT[], []::INTEGER[])) AS distances, coalesce(routes, '') AS routes
FROM v LEFT JOIN m USING (id)
"""
