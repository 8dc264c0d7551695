"""Spatial operators against exact rational point-in-polygon tests."""

from __future__ import annotations

import json
import random
from collections import Counter
from fractions import Fraction as Q

import pytest
from pyspark.sql import functions as F

from keyloom.operators import spatial as sp
from keyloom.plans import spatial_jobs
from keyloom.sources.geotext import parse_wkt
from keyloom.sources.tables import TRIPS, read_table

# Square with a square hole, an L-shaped (concave) polygon, and the hole's filler.
SQUARE_WITH_HOLE = [[(20.0, 40.0), (20.08, 40.0), (20.08, 40.08), (20.0, 40.08), (20.0, 40.0)],
                    [(20.02, 40.02), (20.04, 40.02), (20.04, 40.04), (20.02, 40.04),
                     (20.02, 40.02)]]
L_SHAPE = [[(20.08, 40.0), (20.16, 40.0), (20.16, 40.03), (20.11, 40.03), (20.11, 40.08),
            (20.08, 40.08), (20.08, 40.0)]]
FILLER = [[(20.02, 40.02), (20.04, 40.02), (20.04, 40.04), (20.02, 40.04), (20.02, 40.02)]]
POLYS = [(1, 0, SQUARE_WITH_HOLE), (2, 0, L_SHAPE), (3, 0, FILLER)]


def polygons(spark, polys=POLYS):
    rows = [(r, p, [[{"x": x, "y": y} for x, y in ring] for ring in rings]) for r, p, rings in polys]
    return spark.createDataFrame(rows, "region_id bigint, part int, "
                                       "rings array<array<struct<x:double,y:double>>>")


def exact_class(px, py, rings):
    """-1 outside, 0 on boundary, 1 strictly inside, in exact rationals."""
    px, py = Q(px), Q(py)
    inside = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            ax, ay, bx, by = Q(ax), Q(ay), Q(bx), Q(by)
            cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return 0
            if (ay > py) != (by > py) and cross * (by - ay) > 0:
                inside = not inside
    return 1 if inside else -1


def lattice_points(spark, step=0.005, extra=()):
    pts = [(i, 20.0 + step * (i % 40) - step, 40.0 + step * (i // 40) - step) for i in range(40 * 20)]
    pts += [(10_000 + j, x, y) for j, (x, y) in enumerate(extra)]
    pts.append((99_999, None, None))
    df = spark.createDataFrame(pts, "trip_id bigint, x double, y double")
    return df.select("trip_id", F.when(F.col("x").isNotNull(), F.struct("x", "y")).alias("point")), pts


def expected_pairs(pts, strict=True):
    out = []
    for tid, x, y in pts:
        if x is None:
            continue
        for r, p, rings in POLYS:
            c = exact_class(x, y, rings)
            if c == 1 or (not strict and c == 0):
                out.append((tid, r, p))
    return sorted(out)


def test_square_corners_are_boundary(spark):
    sq = [(9, 0, [[(-1.0, -1.0), (1.0, -1.0), (1.0, 1.0), (-1.0, 1.0), (-1.0, -1.0)]])]
    pts = spark.createDataFrame([(1, -1.0, -1.0), (2, -1.0, 1.0), (3, 1.0, -1.0), (4, 0.0, 0.0),
                                 (5, 2.0, 0.0)], "trip_id bigint, x double, y double")
    pts = pts.select("trip_id", F.struct("x", "y").alias("point"))
    polys = polygons(spark, sq)
    cover = sp.zorder_cover(polys, 20)
    within = {r.trip_id for r in sp.join_within_indexed(pts, cover, polys, 20).collect()}
    inter = {r.trip_id: r.on_boundary
             for r in sp.join_intersects_indexed(pts, cover, polys, 20).collect()}
    assert within == {4}
    assert inter == {1: True, 2: True, 3: True, 4: False}


@pytest.mark.parametrize("precision", [16, 24, 30, 34])
def test_indexed_and_grid_joins_are_exact(spark, precision):
    corners = [(x, y) for _, _, rings in POLYS for ring in rings for x, y in ring]
    pts_df, pts = lattice_points(spark, extra=corners + [(20.05, 40.0), (20.11, 40.05)])
    polys = polygons(spark)
    cover = sp.zorder_cover(polys, precision)
    got = sorted(tuple(r) for r in sp.join_within_indexed(pts_df, cover, polys, precision)
                 .select("trip_id", "region_id", "part").collect())
    assert got == expected_pairs(pts)
    grid = sorted(tuple(r) for r in sp.join_within_grid(pts_df, polys, 0.03)
                  .select("trip_id", "region_id", "part").collect())
    assert grid == got
    inter = sorted((r.trip_id, r.region_id, r.part) for r in
                   sp.join_intersects_indexed(pts_df, cover, polys, precision).collect())
    assert inter == expected_pairs(pts, strict=False)


def test_cover_cells_are_classified_exactly(spark):
    polys = polygons(spark)
    precision = 30
    cover = sp.zorder_cover(polys, precision).collect()
    assert {r.relation for r in cover} == {"inside", "overlaps"}
    n = sp.zorder_scale(precision)
    rings = {(r, p): rr for r, p, rr in POLYS}
    by_index = {}
    for i in range(int((20.0 + 180) / 360 * n) - 1, int((20.2 + 180) / 360 * n) + 2):
        for j in range(int((40.0 + 90) / 180 * n) - 1, int((40.1 + 90) / 180 * n) + 2):
            code = 0
            for k in range(precision // 2):
                code |= ((i >> k) & 1) << (2 * k + 1) | ((j >> k) & 1) << (2 * k)
            by_index[code] = (i, j)
    for r in cover:
        i, j = by_index[r.cell]
        x0, y0 = Q(i) * 360 / n - 180, Q(j) * 180 / n - 90
        x1, y1 = Q(i + 1) * 360 / n - 180, Q(j + 1) * 180 / n - 90
        centre = exact_class((x0 + x1) / 2, (y0 + y1) / 2, rings[(r.region_id, r.part)])
        if r.relation == "inside":
            assert centre == 1
            for cx, cy in ((x0, y0), (x1, y0), (x0, y1), (x1, y1)):
                assert exact_class(cx, cy, rings[(r.region_id, r.part)]) >= 0


def test_polygon_relations(spark):
    inner = [[(20.09, 40.01), (20.1, 40.01), (20.1, 40.02), (20.09, 40.02), (20.09, 40.01)]]
    overlap = [[(20.07, 40.07), (20.09, 40.07), (20.09, 40.09), (20.07, 40.09), (20.07, 40.07)]]
    polys = POLYS + [(4, 0, inner), (5, 0, overlap), (6, 0, L_SHAPE)]
    got = {(r.region_a, r.region_b): r.relation
           for r in sp.polygon_pairs(polygons(spark, polys)).collect()}
    assert got[(1, 2)] == "touches"
    assert got[(1, 3)] == "touches"
    assert got[(2, 4)] == "contains"
    assert got[(2, 6)] == "contains"
    assert got[(1, 5)] == "overlaps" and got[(2, 5)] == "overlaps"
    assert (3, 4) not in got


def test_polygons_on_both_sides_of_a_slanted_edge_touch():
    rnd = random.Random(5)

    def ring(*points):
        return [[{"x": x / 1000, "y": y / 1000} for x, y in (*points, points[0])]]

    for _ in range(400):
        x, y = rnd.randint(-90_000, 90_000), rnd.randint(-90_000, 90_000)
        dx, dy = rnd.randint(1, 90), rnd.randint(1, 90)
        end, left, right = (x + 4 * dx, y + 4 * dy), (x - dy, y + dx), (x + dy, y - dx)
        part = (x + dx, y + dy), (x + 3 * dx, y + 3 * dy)
        assert sp.polygon_relation(ring((x, y), end, left), ring((x, y), end, right)) == "touches"
        assert sp.polygon_relation(ring((x, y), end, left), ring(*part, right)) == "touches"
        assert sp.polygon_relation(ring((x, y), end, left), ring(*part, left)) == "contains"


def test_nearest_and_within_distance_match_brute_force(spark):
    rnd = random.Random(11)
    cands = [(i, 20 + rnd.random() * 0.2, 40 + rnd.random() * 0.2) for i in range(400)]
    cands += [(i + 400, 20.1, 40.1) for i in range(30)]
    cands += [(1000, 25.0, 45.0)]
    queries = [(q, 20 + rnd.random() * 0.3, 40 + rnd.random() * 0.3) for q in range(25)]
    c = spark.createDataFrame(cands, "trip_id bigint, x double, y double")
    qd = spark.createDataFrame(queries, "listing_id bigint, qx double, qy double")
    got = {(r.listing_id, r.rank): (r.trip_id, r.distance)
           for r in sp.nearest_neighbours(qd, c, 5, "listing_id", "trip_id", 0.001).collect()}
    for q, qx, qy in queries:
        ranked = sorted((((x - qx) ** 2 + (y - qy) ** 2) ** 0.5, t, x, y) for t, x, y in cands)
        for k in range(5):
            assert got[(q, k + 1)][0] == ranked[k][1]
    pairs = {(r.listing_id, r.trip_id) for r in
             sp.within_distance(qd, c, 0.02, "listing_id", "trip_id").collect()}
    want = {(q, t) for q, qx, qy in queries for t, x, y in cands
            if ((x - qx) ** 2 + (y - qy) ** 2) ** 0.5 <= 0.02}
    assert pairs == want


def test_geojson_features_and_rejects(spark):
    feats = [
        (1, json.dumps({"type": "Feature", "properties": {"neighborhood": "A", "n": 3},
                        "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1],
                                                                         [0, 0]]]}})),
        (2, json.dumps({"type": "Feature", "properties": {},
                        "geometry": {"type": "MultiPolygon", "coordinates": [
                            [[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}})),
        (3, json.dumps({"type": "Feature", "properties": {}, "geometry": {"type": "Point",
                                                                          "coordinates": [0, 0]}})),
        (4, "not json"),
    ]
    polys, rejects = sp.polygons_from_geojson(
        spark.createDataFrame(feats, "region_id bigint, geojson string"), "region_id", "geojson")
    rows = {(r.region_id, r.part): r for r in polys.collect()}
    assert set(rows) == {(1, 0), (2, 0), (2, 1)}
    assert rows[(1, 0)].neighborhood == "A" and rows[(1, 0)].metadata["n"] == "3"
    assert rows[(2, 0)].neighborhood is None
    assert {r.region_id for r in rejects.collect()} == {3, 4}
    props = sp.polygon_properties(polys).where("region_id = 2 and part = 1").first()
    assert (props.n_rings, props.n_points, props.xmin, props.ymax) == (1, 4, 5.0, 6.0)


def test_assembly_inverts_vertex_listing(spark):
    polys = polygons(spark)
    shuffled = sp.polygon_vertices(polys).orderBy(F.rand(3))
    back = {(r.region_id, r.part): r.rings for r in sp.assemble_polygons(shuffled).collect()}
    assert back == {(r.region_id, r.part): r.rings for r in polys.collect()}


def test_wkt_parse(spark):
    # made-up geometry text, including malformed rows
    rows = [("POINT (20.5 40.25)",), ("POLYGON ((0 0, 1 0, 1 1, 0 0), (0.2 0.2, 0.4 0.2, 0.3 0.3, 0.2 0.2))",),
            ("POINT (n/a 40)",), ("POLYGON ((0 0, 1 0, 1 1))",), ("LINESTRING (0 0, 1 1)",), (None,)]
    out = parse_wkt(spark.createDataFrame(rows, "wkt string"), "wkt").collect()
    assert out[0].kind == "POINT" and (out[0].point.x, out[0].point.y) == (20.5, 40.25)
    assert out[1].kind == "POLYGON" and len(out[1].rings) == 2 and out[1].error is None
    assert all(r.error for r in out[2:])


def test_points_in_circle(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 3.0, 4.0), (3, 3.0, 4.1)],
                                "trip_id bigint, x double, y double")
    pts = pts.select("trip_id", F.struct("x", "y").alias("point"))
    assert sorted(r.trip_id for r in sp.points_in_circle(pts, 0.0, 0.0, 5.0).collect()) == [1, 2]


def test_pickup_counts_match_numpy(spark, sf01):
    import numpy as np
    from keyloom.plans import spatial_jobs
    got = {r.neighborhood: r.pickups for r in spatial_jobs.trips_by_neighborhood(spark, sf01)
           .collect()}
    polys = [(r.neighborhood, [np.array([(p.x, p.y) for p in ring]) for ring in r.rings])
             for r in spatial_jobs.neighborhood_polygons(spark, sf01).collect()]
    pts = spatial_jobs.trip_points(spark, sf01).where(F.col("point").isNotNull()) \
        .select("x", "y").toPandas()
    px, py = pts["x"].to_numpy()[:, None], pts["y"].to_numpy()[:, None]
    counts = {}
    inside_any = {}
    for name, rings in polys:
        on = np.zeros(len(pts), bool)
        odd = np.zeros(len(pts), bool)
        for ring in rings:
            a, b = ring[:-1], ring[1:]
            ax, ay, bx, by = a[:, 0], a[:, 1], b[:, 0], b[:, 1]
            c = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            on |= ((c == 0) & (px >= np.minimum(ax, bx)) & (px <= np.maximum(ax, bx))
                   & (py >= np.minimum(ay, by)) & (py <= np.maximum(ay, by))).any(axis=1)
            odd ^= (((ay > py) != (by > py)) & (c * (by - ay) > 0)).sum(axis=1) % 2 == 1
        inside_any[name] = inside_any.get(name, np.zeros(len(pts), bool)) | (~on & odd)
    for name, mask in inside_any.items():
        if mask.sum():
            counts[name] = int(mask.sum())
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:100]
    assert got == dict(top)


def test_far_points_match_no_cell(spark):
    square = [[(20.0, 40.0), (21.0, 40.0), (21.0, 41.0), (20.0, 41.0), (20.0, 40.0)]]
    polys = polygons(spark, [(1, 0, square)])
    cells = sp.cell_candidates(sp.zorder_cover(polys, 30), polys)
    points = spark.createDataFrame([(1, (20.5, 40.5)), (2, (380.5, 220.5)), (3, (380.5, 40.5)), (4, None)],
                                   "id long, point struct<x double, y double>")
    found = sp.match_points(points, cells, 30).where("size(matches) > 0").collect()
    assert [r.id for r in found] == [1]


def test_polygons_beyond_the_grid_match_as_any_other(spark):
    wide = [[(170.0, -10.0), (190.0, -10.0), (190.0, 10.0), (170.0, 10.0), (170.0, -10.0)]]
    off = [[(200.0, 95.0), (210.0, 95.0), (210.0, 99.0), (200.0, 95.0)]]
    polys = polygons(spark, [(1, 0, wide), (2, 0, off)])
    points = spark.createDataFrame(
        [(i, (float(x), float(y))) for i, (x, y) in enumerate(
            [(175, 0), (185, 0), (-175, 0), (180, 0), (190, 0), (209, 96), (-160, 5), (179.999, 9.999)])] + [(9, None)],
        "trip_id long, point struct<x double, y double>")
    cover = sp.zorder_cover(polys, 20)
    assert {r.region_id for r in cover.collect()} == {1}
    indexed, plain = (sorted((r.trip_id, r.region_id) for r in df.collect()) for df in (
        sp.join_within_indexed(points, cover, polys, 20), sp.join_within_grid(points, polys, 7.0)))
    assert indexed == plain == [(0, 1), (1, 1), (3, 1), (5, 2), (7, 1)]


def test_no_shapes_give_no_cells_and_no_pairs(spark):
    none = polygons(spark).limit(0)
    points = spark.createDataFrame([], "trip_id long, point struct<x double, y double>")
    assert sp.grid_assignment(points, none).count() == 0
    assert sp.polygon_pairs(none).count() == 0
    assert sp.join_within_indexed(points, sp.zorder_cover(none), none).count() == 0


@pytest.fixture(scope="module")
def names_at(spark, sf001):
    """Names of all neighbourhoods around a point given as text, tried one by one."""
    polys = sp.polygons_from_geojson(read_table(spark, sf001, "neighborhoods"), "region_id", "geojson")[0].collect()
    shapes = [(p.neighborhood, [[(q.x, q.y) for q in ring] for ring in p.rings]) for p in polys]
    boxes = [(name, rings, [f(q[i] for ring in rings for q in ring) for i in (0, 1) for f in (min, max)])
             for name, rings in shapes]

    def find(x, y):
        try:
            x, y = float(x.strip(" ")), float(y.strip(" "))
        except (AttributeError, ValueError):
            return set()
        return {name for name, rings, (x0, x1, y0, y1) in boxes
                if x0 <= x <= x1 and y0 <= y <= y1 and exact_class(x, y, rings) == 1}
    return find


def test_flows_and_daily_pickups_match_brute_force(spark, sf001, names_at):
    trips, shapes = read_table(spark, sf001, "trips"), read_table(spark, sf001, "neighborhoods")
    rows = trips.collect()
    flows, first = Counter(), {}
    for r in rows:
        ends = names_at(r.pickup_longitude, r.pickup_latitude), names_at(r.dropoff_longitude, r.dropoff_latitude)
        flows.update((a, b) for a in ends[0] for b in ends[1])
        texts = [(t is None, (t or "").encode()) for t in (r.pickup_longitude, r.pickup_latitude)]
        first[r.trip_id] = min(first.get(r.trip_id, ((r.ingested_at, r.pickup_datetime, texts), r)),
                               ((r.ingested_at, r.pickup_datetime, texts), r), key=lambda v: v[0])
    got = {(r.pickup_neighborhood, r.dropoff_neighborhood): r.trips
           for r in spatial_jobs.trip_flows(trips, shapes).collect()}
    assert got == dict(flows) and len(got) > 10
    daily = Counter((name, r.pickup_datetime.date()) for _, r in first.values()
                    for name in names_at(r.pickup_longitude, r.pickup_latitude))
    recount = spatial_jobs.daily_pickups(trips, shapes)
    assert {(r.neighborhood, r.pickup_date): r.pickups for r in recount.collect()} == dict(daily)

    off = recount.withColumn("pickups", F.col("pickups") + F.when(F.col("neighborhood").isNull(), 1).otherwise(0))
    assert spatial_jobs.pickup_differences(recount, recount).isEmpty()
    assert spatial_jobs.pickup_differences(recount, off).count() == sum(name is None for name, _ in daily)


def test_no_trips_have_no_hot_spots(spark):
    assert spatial_jobs.hot_spots(spark.createDataFrame([], TRIPS)).isEmpty()
