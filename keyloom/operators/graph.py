"""Property-graph operators on two DataFrames: vertices ``(id, ...)`` and edges
``(src, dst, ...)``, a directed multigraph.

Iterative algorithms (components, distances, reachability) are loops of
DataFrame joins and aggregations. Each round's result is checkpointed to the
shared folder, so plans stay small and a lost executor only repeats one round.
A loop that hits its round limit raises instead of returning partial output.
"""

from __future__ import annotations

import functools
import itertools

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.session import cut_lineage


def vertices_from_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ids appearing at either end of an edge."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("id")).distinct()


def in_degrees(edges: DataFrame, dst: str = "dst") -> DataFrame:
    """Incoming edge rows per vertex; vertices with none are absent."""
    return edges.groupBy(F.col(dst).alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame, src: str = "src") -> DataFrame:
    """Outgoing edge rows per vertex; vertices with none are absent."""
    return edges.groupBy(F.col(src).alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Incoming plus outgoing edge rows per vertex; a self-loop counts twice."""
    ends = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def adjacency_sets(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Ascending distinct successors per source vertex (self-loops included)."""
    return edges.groupBy(F.col(src).alias("src")).agg(
        F.array_sort(F.collect_set(dst)).alias("successors"))


def join_ids(ids: Column) -> Column:
    """Comma-joined decimal text of an id array (sorted by the caller)."""
    return F.array_join(F.transform(ids, lambda x: x.cast("string")), ",")


def direct_routes(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per vertex, its distinct direct successors other than itself, ascending,
    as comma-joined text; vertices with none (sinks included) get ''."""
    succ = (edges.where(F.col(src) != F.col(dst))
                 .groupBy(F.col(src).alias("id"))
                 .agg(F.array_sort(F.collect_set(dst)).alias("_s")))
    verts = vertices_from_edges(edges, src, dst)
    return (verts.join(succ, "id", "left")
                 .select("id", F.coalesce(join_ids(F.col("_s")), F.lit("")).alias("routes")))


def graph_size(vertex_ids: DataFrame, edges: DataFrame, src: str = "src",
               dst: str = "dst") -> DataFrame:
    """One row: distinct vertices (from ``vertex_ids.id`` and both edge ends),
    edge rows, and distinct (src, dst) pairs."""
    # one aggregation over a tagged union: each edge row contributes its two
    # ends, each vertex row its id; position 0 marks one row per edge
    e = edges.select(F.lit(True).alias("is_edge"), F.col(src).alias("s"), F.col(dst).alias("d"))
    v = vertex_ids.select(F.lit(False).alias("is_edge"), F.col("id").alias("s"),
                          F.col("id").alias("d"))
    both = e.unionByName(v).select("is_edge", "s", "d",
                                   F.posexplode(F.array("s", "d")).alias("pos", "vid"))
    first = F.col("is_edge") & (F.col("pos") == 0)
    return both.agg(
        F.count_distinct("vid").alias("n_vertices"),
        F.count_if(first).alias("n_edges"),
        F.count_distinct(F.when(first, F.struct("s", "d"))).alias("n_distinct_edges"))


def with_placeholders(vertices: DataFrame, edges: DataFrame, attributes: Sequence[str],
                      default: str = "nowhere", src: str = "src", dst: str = "dst",
                      id_col: str = "id") -> DataFrame:
    """Vertex rows plus one placeholder row per edge end with no vertex row.

    Existing rows pass unchanged with ``is_placeholder`` false; placeholders
    carry ``default`` in every attribute.
    """
    known = vertices.select(F.col(id_col).alias("id"), *attributes, F.lit(False).alias("is_placeholder"))
    missing = (vertices_from_edges(edges, src, dst)
               .join(vertices.select(F.col(id_col).alias("id")), "id", "left_anti"))
    fill = missing.select("id", *[F.lit(default).alias(a) for a in attributes],
                          F.lit(True).alias("is_placeholder"))
    return known.unionByName(fill)


def triplets(vertices: DataFrame, edges: DataFrame, src_attrs: Sequence[str],
             src: str = "src", dst: str = "dst") -> DataFrame:
    """Each edge with every vertex row of its source and of its destination."""
    v = vertices.select("id", *src_attrs)
    s = v.select(F.col("id").alias("_sid"), *[F.col(a).alias(f"src_{a}") for a in src_attrs])
    d = v.select(F.col("id").alias("_did"), *[F.col(a).alias(f"dst_{a}") for a in src_attrs])
    return (edges.join(s, F.col(src) == F.col("_sid"))
                 .join(d, F.col(dst) == F.col("_did"))
                 .drop("_sid", "_did"))


def two_hop_paths(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every ordered pair of edge rows e1, e2 with e1.dst = e2.src, as (a, b, c).

    A hub that only receives edges matches nothing, so the join output is the
    motif count itself; adaptive execution splits skewed middle vertices.
    """
    e1 = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    e2 = edges.select(F.col(src).alias("b"), F.col(dst).alias("c"))
    return e1.join(e2, "b").select("a", "b", "c")


def seed_vertices(vertices: DataFrame, seeds: DataFrame, id_col: str = "id") -> DataFrame:
    """Vertex rows whose id is a seed (a semi-join, so each row appears once)."""
    return vertices.join(seeds.select(F.col("id").alias(id_col)).distinct(), id_col, "left_semi")


def incident_edges(edges: DataFrame, seeds: DataFrame, src: str = "src",
                   dst: str = "dst") -> DataFrame:
    """Distinct edge rows starting or ending at a seed.

    Two equi semi-joins and a union replace the OR condition, which Spark
    would otherwise plan as a nested-loop join.
    """
    s = seeds.select("id").distinct()
    by_src = edges.join(s.withColumnRenamed("id", src), src, "left_semi")
    by_dst = edges.join(s.withColumnRenamed("id", dst), dst, "left_semi")
    return by_src.unionByName(by_dst).distinct()


def _canonical(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
                 .select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
                 .distinct())


def _large_star(e: DataFrame) -> DataFrame:
    # for each vertex x: m = min of x and all its neighbours; link every larger
    # neighbour of x to m
    sym = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y")))
    mins = sym.groupBy("x").agg(F.min("y").alias("my"))
    m = F.least(F.col("x"), F.col("my"))
    out = sym.join(mins, "x").where(F.col("y") > F.col("x")).select(
        F.least(F.col("y"), m).alias("u"), F.greatest(F.col("y"), m).alias("v"))
    return out.distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # for each vertex v: m = min of its smaller neighbours; link v and every
    # smaller neighbour to m
    mins = e.groupBy("v").agg(F.min("u").alias("m"))
    joined = e.join(mins, "v")
    others = joined.where(F.col("u") != F.col("m")).select(
        F.col("m").alias("u"), F.col("u").alias("v"))
    centre = mins.select(F.col("m").alias("u"), F.col("v"))
    return others.unionByName(centre).distinct()


def connected_components(edges: DataFrame, vertex_ids: DataFrame | None = None,
                         src: str = "src", dst: str = "dst", max_rounds: int = 64
                         ) -> DataFrame:
    """Undirected connected components: ``(id, component, component_size)``.

    ``component`` is the smallest id in the component (ordering of the id
    type: signed for integers, binary for text). Ids in ``vertex_ids`` with no
    edge form their own component. Alternates large-star and small-star
    rounds (Kiveris et al., 2014) until the edge set stops changing; each
    round is a few shuffles and the number of rounds grows with log(n).
    """
    e = cut_lineage(_canonical(edges, src, dst))
    n = e.count()
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(e)))
        # both are sets: equal sizes and no new edge means no change
        n_next = nxt.count()
        if n_next == n and nxt.join(e, ["u", "v"], "left_anti").isEmpty():
            break
        e, n = nxt, n_next
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # converged: every component is a star centred on its smallest id
    labels = e.select(F.col("v").alias("id"), F.col("u").alias("component"))
    verts = vertices_from_edges(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()), src, dst)
    if vertex_ids is not None:
        verts = verts.unionByName(vertex_ids.select("id")).distinct()
    comp = verts.join(labels, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component"))
    comp = cut_lineage(comp)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("id", "component", "component_size")


def shortest_paths(edges: DataFrame, landmarks: DataFrame, src: str = "src", dst: str = "dst"
                   ) -> DataFrame:
    """Fewest directed hops from each vertex to each landmark it can reach.

    Breadth-first search backwards from all landmarks at once: each round
    joins the newest frontier with the reversed edges and drops pairs already
    reached. Landmarks are at distance 0 from themselves. What was reached is
    kept in a few parts; two parts of equally many rounds become one, so a row
    is rewritten only about log2(rounds) times. Joins are merged, not broadcast: a
    broadcast in every round would send the same rows through the driver again and again.
    """
    e = (edges.where(F.col(src) != F.col(dst))
              .select(F.col(src).alias("prev"), F.col(dst).alias("id")).distinct())
    e = cut_lineage(e)
    lm = landmarks.select("id").distinct()
    frontier = lm.select("id", F.col("id").alias("landmark"), F.lit(0).alias("distance"))
    frontier = cut_lineage(frontier)
    parts = [(1, frontier)]
    for step in itertools.count(1):
        reached = functools.reduce(DataFrame.unionByName, [part for _, part in parts])
        nxt = (frontier.join(e.hint("merge"), "id")
                       .select(F.col("prev").alias("id"), "landmark")
                       .distinct()
                       .join(reached.select("id", "landmark").hint("merge"), ["id", "landmark"], "left_anti")
                       .withColumn("distance", F.lit(step)))
        frontier = cut_lineage(nxt)
        if frontier.isEmpty():
            return reached
        parts.append((1, frontier))
        while len(parts) > 1 and parts[-1][0] == parts[-2][0]:
            (rounds, late), (_, early) = parts.pop(), parts.pop()
            parts.append((2 * rounds, cut_lineage(early.unionByName(late))))


def distance_map(paths: DataFrame) -> DataFrame:
    """Per vertex, a ``map<landmark, distance>`` from :func:`shortest_paths` rows."""
    return paths.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("landmark", "distance"))).alias("distances"))


def map_keys_where(df: DataFrame, column: str, predicate, out: str = "keys") -> DataFrame:
    """Comma-joined, ascending keys of a map column whose value passes
    ``predicate`` (a function from value column to boolean column)."""
    keys = F.array_sort(F.map_keys(F.map_filter(column, lambda k, v: predicate(v))))
    return df.withColumn(out, F.array_join(F.transform(keys, lambda k: k.cast("string")), ","))


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst",
                       max_rounds: int = 64) -> DataFrame:
    """All pairs ``(src, dst)`` joined by a directed path of one or more edges.

    Repeated squaring: each round joins the known pairs with themselves, so
    paths of length up to 2^k are found after k rounds.
    """
    r = cut_lineage(edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).distinct())
    for _ in range(max_rounds):
        a = r.select("s", F.col("d").alias("m"))
        b = r.select(F.col("s").alias("m"), "d")
        new = (a.join(b, "m").select("s", "d").distinct()
                .join(r, ["s", "d"], "left_anti"))
        new = cut_lineage(new)
        if new.isEmpty():
            return r.select(F.col("s").alias(src), F.col("d").alias(dst))
        r = cut_lineage(r.unionByName(new))
    raise RuntimeError(f"transitive closure did not finish in {max_rounds} rounds")


def reachable_routes(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per vertex, all other vertices reachable along edge direction, ascending,
    as comma-joined text; '' when it reaches nothing."""
    closure = transitive_closure(edges, src, dst).where(F.col(src) != F.col(dst))
    lists = closure.groupBy(F.col(src).alias("id")).agg(F.array_sort(F.collect_list(dst)).alias("_r"))
    verts = vertices_from_edges(edges, src, dst)
    return verts.join(lists, "id", "left").select(
        "id", F.coalesce(join_ids(F.col("_r")), F.lit("")).alias("routes"))
