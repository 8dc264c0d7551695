"""Graph operators on small graphs, checked against plain-Python searches."""

from __future__ import annotations

import random
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest

from keyloom.operators import graph as g
from keyloom.plans import graph_jobs
from keyloom.sources.gexf import concatenated_parts, read_gexf_elements, write_gexf

EDGE_SCHEMA = "src bigint, dst bigint"
A, B, C, D_, E, F_, G = range(1, 8)
CYCLE = [(A, B), (B, C), (F_, C), (E, F_), (E, D_), (D_, A), (A, E)]


def edges(spark, pairs):
    return spark.createDataFrame(pairs, EDGE_SCHEMA)


def union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def reach(pairs):
    succ = defaultdict(set)
    for a, b in pairs:
        succ[a].add(b)
    out = {}
    for v in {x for p in pairs for x in p}:
        seen, todo = set(), [v]
        while todo:
            for y in succ[todo.pop()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        out[v] = ",".join(str(x) for x in sorted(seen - {v}))
    return out


def test_two_hop_motifs(spark):
    got = sorted(tuple(r) for r in g.two_hop_paths(edges(spark, CYCLE)).collect())
    want = sorted([(A, B, C), (A, E, D_), (A, E, F_), (D_, A, B), (D_, A, E), (E, D_, A),
                   (E, F_, C)])
    assert got == want


def test_shortest_paths_to_landmark(spark):
    lm = spark.createDataFrame([(C,)], "id bigint")
    got = {r.id: r.distance for r in g.shortest_paths(edges(spark, CYCLE), lm).collect()}
    assert got == {A: 2, B: 1, D_: 3, E: 2, F_: 1, C: 0}


def test_components_with_isolated_vertex(spark):
    verts = spark.createDataFrame([(v,) for v in range(1, 8)], "id bigint")
    got = {r.id: (r.component, r.component_size)
           for r in g.connected_components(edges(spark, CYCLE), verts).collect()}
    assert got[G] == (G, 1)
    assert {got[v] for v in (A, B, C, D_, E, F_)} == {(A, 6)}


def test_three_components_and_direct_routes(spark):
    pairs = [(1, 2), (2, 3), (2, 4), (2, 5), (5, 6), (5, 7), (6, 7), (8, 9), (10, 9), (11, 12),
             (12, 13), (13, 14)]
    comps = g.connected_components(edges(spark, pairs)).collect()
    sizes = {r.component: r.component_size for r in comps}
    assert sizes == {1: 7, 8: 3, 11: 4}
    routes = {r.id: r.routes for r in g.direct_routes(edges(spark, pairs)).collect()}
    assert routes[2] == "3,4,5" and routes[7] == ""


def test_degrees(spark):
    pairs = [(1, 2), (1, 3), (1, 4), (5, 4), (6, 6)]
    ins = {r.id: r.in_degree for r in g.in_degrees(edges(spark, pairs)).collect()}
    outs = {r.id: r.out_degree for r in g.out_degrees(edges(spark, pairs)).collect()}
    deg = {r.id: r.degree for r in g.degrees(edges(spark, pairs)).collect()}
    assert ins == {2: 1, 3: 1, 4: 2, 6: 1} and outs == {1: 3, 5: 1, 6: 1}
    assert deg[6] == 2 and deg[4] == 2


@pytest.mark.parametrize("seed", [1, 2])
def test_components_and_routes_match_python(spark, seed):
    rnd = random.Random(seed)
    chain = [(-i, -(i + 1)) for i in range(200)]
    rand = [(rnd.randint(1000, 1100), rnd.randint(1000, 1100)) for _ in range(150)]
    loops = [(5000, 5000), (5000, 5001), (5000, 5001)]
    pairs = chain + rand + loops
    verts = {x for p in pairs for x in p}
    got = {r.id: r.component for r in g.connected_components(edges(spark, pairs)).collect()}
    assert got == union_find(pairs, verts)
    sub = rand + loops + [(-i, -(i + 1)) for i in range(30)]
    routes = {r.id: r.routes for r in g.reachable_routes(edges(spark, sub)).collect()}
    assert routes == reach(sub)


def test_round_limit_raises(spark):
    chain = [(i, i + 1) for i in range(40)]
    with pytest.raises(RuntimeError, match="did not"):
        g.transitive_closure(edges(spark, chain), max_rounds=3)


def test_shortest_paths_follow_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)]
    got = g.shortest_paths(edges(spark, chain), spark.createDataFrame([(40,)], "id bigint")).collect()
    assert sorted((r.id, r.distance) for r in got) == [(i, 40 - i) for i in range(41)]


def test_incident_edges_avoid_nested_loops(spark):
    e = spark.createDataFrame([(3, 7, "x"), (5, 3, "y"), (2, 5, "z"), (5, 7, "w"), (3, 7, "x")],
                              "src bigint, dst bigint, t string")
    seeds = spark.createDataFrame([(3,)], "id bigint")
    out = g.incident_edges(e, seeds)
    assert sorted(tuple(r) for r in out.collect()) == [(3, 7, "x"), (5, 3, "y")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_placeholders_and_triplets(spark):
    e = edges(spark, [(3, 7), (5, 3), (2, 5), (5, 7)])
    v = spark.createDataFrame([(3, "c"), (5, "e"), (5, "e2")], "id bigint, name string")
    full = g.with_placeholders(v, e, ["name"], "nowhere")
    rows = sorted((r.id, r.name, r.is_placeholder) for r in full.collect())
    assert rows == [(2, "nowhere", True), (3, "c", False), (5, "e", False), (5, "e2", False),
                    (7, "nowhere", True)]
    assert g.triplets(full, e, ["name"]).count() == 7


def test_gexf_document_is_well_formed(spark, scratch_dir):
    nodes = spark.createDataFrame([(str(i), f"n{i}") for i in range(1, 6)], "id string, label string")
    nodes = nodes.replace("n3", 'a <b> & "c"')
    e = spark.createDataFrame([(i, str(a), str(b), "L" if i else 'x<&"') for i, (a, b) in
                               enumerate([(1, 2), (2, 3), (3, 4), (4, 5), (1, 3), (4, 1)])],
                              "id bigint, source string, target string, label string")
    path = scratch_dir + "/graph"
    write_gexf(nodes, e, path)
    text = "".join(open(p, encoding="utf-8").read() for p in concatenated_parts(path))
    root = ET.fromstring(text)
    ns = {"g": "http://www.gexf.net/1.2draft"}
    assert root.find("g:graph", ns).get("defaultedgetype") == "directed"
    assert len(root.findall(".//g:node", ns)) == 5 and len(root.findall(".//g:edge", ns)) == 6
    labels = {n.get("id"): n.get("label") for n in root.findall(".//g:node", ns)}
    assert labels["3"] == 'a <b> & "c"'
    back = read_gexf_elements(spark, path)
    assert {r.label for r in back.collect() if r.element == "edge"} == {"L", 'x<&"'}


def test_distance_map_and_route_keys(spark):
    lm = spark.createDataFrame([(C,), (A,)], "id bigint")
    maps = g.distance_map(g.shortest_paths(edges(spark, CYCLE), lm))
    keys = {r.id: r["keys"] for r in g.map_keys_where(maps, "distances", lambda v: v >= 1).collect()}
    assert keys[D_] == f"{A},{C}" and keys[C] == "" and keys[A] == str(C)


def test_gexf_export_matches_links(spark, sf01):
    from keyloom.plans import graph_jobs
    from oracle import duck
    out = graph_jobs.keylink_gexf_export(spark, sf01)
    rows = out.collect()
    edges = [r for r in rows if r.element == "edge"]
    assert len({r.xml_id for r in edges}) == len(edges)
    got = sorted((r.element, r.source, r.target or "", r.label) for r in rows)
    con = duck(sf01)
    want = sorted(tuple(r) for r in con.execute("""
        WITH l AS (SELECT source_key_type || ':' || source_key_value AS s,
                          destination_key_type || ':' || destination_key_value AS d,
                          coalesce(keylink_type, '') AS t FROM keylinks
                   WHERE source_key_type IS NOT NULL AND source_key_value IS NOT NULL
                     AND destination_key_type IS NOT NULL AND destination_key_value IS NOT NULL)
        SELECT 'node', v, '', v FROM (SELECT s AS v FROM l UNION SELECT d FROM l)
        UNION ALL SELECT 'edge', s, d, t FROM l""").fetchall())
    assert got == want


def test_landmark_search_broadcasts_nothing(spark, scratch_dir, monkeypatch):
    """Broadcasts in every round would add up in Spark's driver."""
    plans, cut = [], g.cut_lineage

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(g, "cut_lineage", watched)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 3)], "src bigint, dst bigint")
    paths = g.shortest_paths(edges, spark.createDataFrame([(3,)], "id bigint"))
    maps = {r.id: r.distances for r in g.distance_map(paths).collect()}
    assert maps == {3: {3: 0}, 2: {3: 1}, 4: {3: 1}, 1: {3: 2}}
    assert len(plans) > 3 and not any("Broadcast" in p for p in plans)


def test_landmark_maps_are_not_broadcast(spark, scratch_dir):
    links = spark.createDataFrame(
        [(1, 2, "AUTO"), (2, 3, "MANUAL"), (3, 4, "AUTO")],
        "source_id bigint, destination_id bigint, match_type string")
    routes = graph_jobs.landmark_routes(links)
    assert {r.id: (r.distances, r.routes) for r in routes.collect()} == {
        1: ({3: 2}, "3"), 2: ({3: 1}, "3"), 3: ({3: 0}, ""), 4: ({}, "")}
    assert "Broadcast" not in routes._jdf.queryExecution().executedPlan().toString()
