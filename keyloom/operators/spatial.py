"""Spatial operators: polygons from GeoJSON, point-in-polygon joins (grid
partitioned and z-order indexed), grid assignment, range, nearest-neighbour
and distance joins, and polygon pair relations.

Every join pairs rows through equi-joins on cell ids, never a Cartesian
product; exact tests run only on the candidates that share a cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions import geometry as geo
from keyloom.session import broadcast_if_small, cut_lineage

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))

FEATURE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])


def _to_rings(coords: F.Column) -> F.Column:
    return F.transform(coords, lambda r: F.transform(
        r, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))))


def polygons_from_geojson(df: DataFrame, id_col: str, text_col: str
                          ) -> tuple[DataFrame, DataFrame]:
    """Parse one GeoJSON Feature per row into polygon rows.

    Returns ``(polygons, rejects)``. A Polygon gives one row with part 0; a
    MultiPolygon one row per member, part 0, 1, ... ``metadata`` maps every
    property to its value as text; ``neighborhood`` is that property (null
    when absent). Rows that are not a Feature with one of these geometries go
    to ``rejects`` with a reason.
    """
    f = df.select(id_col, F.from_json(F.col(text_col), FEATURE_SCHEMA).alias("f"))
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    parts = (F.when(gtype == "Polygon", F.array(poly))
              .when(gtype == "MultiPolygon", multi))
    parsed = f.select(id_col, F.col("f.type").alias("ftype"), gtype.alias("gtype"),
                      F.col("f.properties").alias("metadata"), parts.alias("parts"))
    ok = ((F.col("ftype") == "Feature") & F.col("parts").isNotNull()
          & F.forall("parts", lambda p: p.isNotNull() & (F.size(p) > 0)))
    polygons = (parsed.where(ok)
                      .select(id_col, "metadata", F.posexplode("parts").alias("part", "coords"))
                      .select(id_col, F.col("part").cast("int").alias("part"),
                              F.col("metadata")["neighborhood"].alias("neighborhood"),
                              "metadata", _to_rings(F.col("coords")).alias("rings")))
    reason = (F.when(F.col("ftype").isNull(), F.lit("not a GeoJSON object"))
               .when(F.col("ftype") != "Feature", F.lit("not a Feature"))
               .when(~F.col("gtype").isin("Polygon", "MultiPolygon"),
                     F.concat(F.lit("unsupported geometry "), F.coalesce("gtype", F.lit("null"))))
               .otherwise(F.lit("unreadable coordinates")))
    rejects = parsed.where(~F.coalesce(ok, F.lit(False))).select(id_col, reason.alias("reason"))
    return polygons, rejects


def polygon_properties(polygons: DataFrame, keys: tuple[str, ...] = ("region_id", "part")
                       ) -> DataFrame:
    """Ring count, point count, first vertex, shape type and bounding box."""
    xmin, ymin, xmax, ymax = geo.bbox(F.col("rings"))
    return polygons.select(
        *keys, F.size("rings").alias("n_rings"),
        F.aggregate("rings", F.lit(0), lambda acc, r: acc + F.size(r)).alias("n_points"),
        F.col("rings")[0][0]["x"].alias("first_x"), F.col("rings")[0][0]["y"].alias("first_y"),
        F.lit("Polygon").alias("shape_type"),
        xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax"))


def polygon_vertices(polygons: DataFrame, keys: tuple[str, ...] = ("region_id", "part")
                     ) -> DataFrame:
    """One row per stored point: ``(keys..., ring, position, x, y)``."""
    rings = polygons.select(*keys, F.posexplode("rings").alias("ring", "points"))
    pts = rings.select(*keys, "ring", F.posexplode("points").alias("position", "p"))
    return pts.select(*keys, F.col("ring").cast("int"), F.col("position").cast("int"),
                      F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def assemble_polygons(vertices: DataFrame, keys: tuple[str, ...] = ("region_id", "part")
                      ) -> DataFrame:
    """Polygons from ring-vertex rows in any order: rings by ring index, points
    by position."""
    rings = vertices.groupBy(*keys, "ring").agg(
        F.sort_array(F.collect_list(F.struct("position", "x", "y"))).alias("pts"))
    polys = rings.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("ring", "pts"))).alias("rs"))
    return polys.select(*keys, F.transform("rs", lambda r: F.transform(
        r["pts"], lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))).alias("rings"))


# ---------------------------------------------------------------- z-order cells

def zorder_scale(precision: int) -> int:
    return 1 << (precision // 2)


def zorder_index(i: F.Column, j: F.Column, precision: int) -> F.Column:
    """Interleave column bits (odd positions) and row bits (even positions)."""
    bits = precision // 2
    cell = F.lit(0).cast("bigint")
    for k in range(bits):
        cell = (cell
                + F.shiftleft(F.shiftright(i, k).bitwiseAND(1).cast("bigint"), 2 * k + 1)
                + F.shiftleft(F.shiftright(j, k).bitwiseAND(1).cast("bigint"), 2 * k))
    return cell


def cell_column(x: F.Column, precision: int) -> F.Column:
    return F.floor((x + 180.0) / 360.0 * zorder_scale(precision)).cast("bigint")


def cell_row(y: F.Column, precision: int) -> F.Column:
    return F.floor((y + 90.0) / 180.0 * zorder_scale(precision)).cast("bigint")


def zorder_cover(polygons: DataFrame, precision: int = 30,
                 keys: tuple[str, ...] = ("region_id", "part")) -> DataFrame:
    """Cells whose closed square meets each closed polygon, marked 'inside' when
    the square lies within the polygon and 'overlaps' otherwise.

    Candidate cells are those of the polygon's bounding box (including the
    neighbour column or row when the box starts exactly on a cell border);
    each is classified exactly by :func:`geometry.box_relation`. The grid spans
    longitudes from -180 and latitudes from -90, up to but without 180 and 90; what
    lies outside has no cell. ``clear`` cells lie in the polygon with a little room
    around them, so no point in them needs a look at the outline, rounding included.
    """
    n = zorder_scale(precision)
    xmin, ymin, xmax, ymax = geo.bbox(F.col("rings"))

    def sx(v):
        return (v + 180.0) / 360.0 * n

    def sy(v):
        return (v + 90.0) / 180.0 * n

    boxed = polygons.select(
        *keys, "rings", F.greatest(F.ceil(sx(xmin)) - 1, F.lit(0)).alias("i0"),
        F.least(F.floor(sx(xmax)), F.lit(n - 1)).alias("i1"),
        F.greatest(F.ceil(sy(ymin)) - 1, F.lit(0)).alias("j0"),
        F.least(F.floor(sy(ymax)), F.lit(n - 1)).alias("j1")).where("i0 <= i1 AND j0 <= j1")
    cells = (boxed.withColumn("i", F.explode(F.sequence("i0", "i1")))
                  .withColumn("j", F.explode(F.sequence("j0", "j1"))))
    w, h, margin = 360.0 / n, 180.0 / n, 1e-9
    x0, y0 = F.col("i") * w - 180.0, F.col("j") * h - 90.0
    x1, y1 = (F.col("i") + 1) * w - 180.0, (F.col("j") + 1) * h - 90.0
    rel = geo.box_relation(F.col("rings"), x0, y0, x1, y1)
    wider = geo.box_relation(F.col("rings"), x0 - margin, y0 - margin, x1 + margin, y1 + margin)
    return (cells.select(*keys, zorder_index(F.col("i"), F.col("j"), precision).alias("cell"),
                         rel.alias("relation"), (wider.eqNullSafe("inside")).alias("clear"))
                 .where(F.col("relation").isNotNull()))


def join_within_indexed(points: DataFrame, cover: DataFrame, polygons: DataFrame,
                        precision: int = 30, keys: tuple[str, ...] = ("region_id", "part")
                        ) -> DataFrame:
    """Point and polygon pairs with the point strictly inside, through a stored
    cell cover: each point joins its one cell's candidate list, and only points
    near an outline need the exact test."""
    m = match_points(points, cell_candidates(cover, polygons, keys), precision)
    return (m.select(*[c for c in m.columns if c != "matches"], F.explode("matches").alias("_m"))
             .select("*", *[F.col(f"_m.{k}").alias(k) for k in keys]).drop("_m"))


def join_intersects_indexed(points: DataFrame, cover: DataFrame, polygons: DataFrame,
                            precision: int = 30, keys: tuple[str, ...] = ("region_id", "part")
                            ) -> DataFrame:
    """Pairs with the point inside or on the boundary, with ``on_boundary``."""
    m = match_points(points, cell_candidates(cover, polygons, keys), precision, inclusive=True)
    return (m.select(*[c for c in m.columns if c != "matches"], F.explode("matches").alias("_m"))
             .select("*", *[F.col(f"_m.{k}").alias(k) for k in (*keys, "on_boundary")])
             .drop("_m"))


#: Cells of points outside the grid, and of null points.
_OUTSIDE, _NOWHERE = -1, -2


def cell_candidates(cover: DataFrame, polygons: DataFrame,
                    keys: tuple[str, ...] = ("region_id", "part"), attrs: tuple[str, ...] = (),
                    max_broadcast_points: int = 5_000_000) -> DataFrame:
    """One row per covered cell with the array of its candidate polygons
    ``(keys..., clear, rings, attrs...)``.

    Outlines are attached only where a cell needs them. A polygon that
    reaches beyond the grid is also a candidate for all points out there. The table is
    broadcast when its outlines have at most ``max_broadcast_points`` points.
    """
    xmin, ymin, xmax, ymax = geo.bbox(F.col("rings"))
    beyond = polygons.where((xmin < -180) | (ymin < -90) | (xmax >= 180) | (ymax >= 90)).select(
        *keys, F.lit(_OUTSIDE).cast("bigint").alias("cell"), F.lit(False).alias("clear"))
    cells = cover.select(beyond.columns).unionByName(beyond)
    sizes = polygons.select(*keys, F.size(F.flatten("rings")).alias("_n"))
    points = cells.join(sizes, list(keys)).agg(F.sum(F.when(F.col("clear"), 1).otherwise(F.col("_n")))).first()[0]
    table = cells.join(polygons.select(*keys, "rings", *attrs), list(keys)).groupBy("cell").agg(
        F.collect_list(F.struct(
            *keys, "clear", F.when(~F.col("clear"), F.col("rings")).alias("rings"), *attrs)).alias("cands"))
    return F.broadcast(table) if (points or 0) <= max_broadcast_points else table


def match_points(points: DataFrame, cells: DataFrame, precision: int, inclusive: bool = False
                 ) -> DataFrame:
    """Add ``matches``: the candidate polygons of the point's cell that contain
    it (strictly, or also on the boundary when ``inclusive``), each with
    ``on_boundary``.

    Every point joins at most one row of ``cells`` (:func:`cell_candidates`), so no point
    is repeated; in clear cells none takes the exact test.
    """
    n = zorder_scale(precision)
    px, py = F.col("point.x"), F.col("point.y")
    # scaled coordinates once per row; a null point has no cell and joins nothing
    scaled = points.select("*", ((px + 180.0) / 360.0 * n).alias("_sx"),
                           ((py + 90.0) / 180.0 * n).alias("_sy"))
    sx, sy = F.col("_sx"), F.col("_sy")
    # a non-null key keeps the join from pushing an inferred null check,
    # with every expression above inlined, down to the scan
    on_grid = (sx >= 0) & (sx < n) & (sy >= 0) & (sy < n)
    cell = F.coalesce(
        F.when(on_grid, zorder_index(F.floor(sx).cast("bigint"), F.floor(sy).cast("bigint"), precision))
         .when(sx.isNotNull() & sy.isNotNull(), F.lit(_OUTSIDE).cast("bigint")), F.lit(_NOWHERE).cast("bigint"))
    joined = scaled.select("*", cell.alias("cell")).drop("_sx", "_sy").join(cells, "cell")

    def tag(c):
        on = F.when(c["clear"], F.lit(False)).otherwise(geo.on_boundary(c["rings"], px, py))
        odd = geo.crossings(c["rings"], px, py) % 2 == 1
        hit = c["clear"] | ((on | odd) if inclusive else (~on & odd))
        return F.struct(c.alias("c"), on.alias("on_boundary"), hit.alias("hit"))

    tagged = F.filter(F.transform("cands", tag), lambda t: t["hit"])
    return joined.withColumn("matches", F.transform(
        tagged, lambda t: t["c"].dropFields("rings", "clear").withField(
            "on_boundary", t["on_boundary"]))).drop("cands", "cell")


def join_within_grid(points: DataFrame, polygons: DataFrame, cell_size: float,
                     keys: tuple[str, ...] = ("region_id", "part")) -> DataFrame:
    """Point-in-polygon join without a stored index: polygons are repeated in
    every grid cell their bounding box meets, points go to their one cell, and
    the exact strict-interior test runs on pairs sharing a cell and box."""
    xmin, ymin, xmax, ymax = geo.bbox(F.col("rings"))
    boxed = polygons.select(*keys, "rings", xmin.alias("bx0"), ymin.alias("by0"),
                            xmax.alias("bx1"), ymax.alias("by1"))
    s = float(cell_size)
    grid = (boxed.withColumn("gx", F.explode(F.sequence(F.floor(F.col("bx0") / s),
                                                        F.floor(F.col("bx1") / s))))
                 .withColumn("gy", F.explode(F.sequence(F.floor(F.col("by0") / s),
                                                        F.floor(F.col("by1") / s)))))
    no_cell = F.lit(-(2 ** 62))
    pts = points.select("*", F.coalesce(F.floor(F.col("point.x") / s), no_cell).alias("gx"),
                        F.coalesce(F.floor(F.col("point.y") / s), no_cell).alias("gy"))
    px, py = F.col("point.x"), F.col("point.y")
    cand = pts.join(grid, ["gx", "gy"]).where(
        (px >= F.col("bx0")) & (px <= F.col("bx1")) & (py >= F.col("by0")) & (py <= F.col("by1")))
    return (cand.where(geo.strictly_inside(F.col("rings"), px, py))
                .drop("rings", "gx", "gy", "bx0", "by0", "bx1", "by1"))


def mean_box_size(polygons: DataFrame) -> float:
    """Mean of bounding-box width and height over polygons (one number)."""
    xmin, ymin, xmax, ymax = geo.bbox(F.col("rings"))
    r = polygons.agg(F.avg((xmax - xmin + ymax - ymin) / 2).alias("s")).first()
    return float(r["s"] or 1.0) or 1.0


# ---------------------------------------------------------------- grids, ranges, neighbours

def _boxes(polygons: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    xmin, ymin, xmax, ymax = geo.bbox(F.col("rings"))
    return polygons.select(*keys, xmin.alias("x0"), ymin.alias("y0"),
                           xmax.alias("x1"), ymax.alias("y1"))


def _cell_fn(lo: float, extent: float, n: int):
    size = extent or 1.0

    def cell(v: F.Column) -> F.Column:
        return F.least(F.floor((v - lo) / size * n), F.lit(n - 1)).cast("int")
    return cell


def _polygon_cells(boxes: DataFrame, keys: tuple[str, ...], cx, cy) -> DataFrame:
    return (boxes.select(*keys,
                         F.explode(F.sequence(cx(F.col("x0")), cx(F.col("x1")))).alias("cell_x"),
                         cy(F.col("y0")).alias("_y0"), cy(F.col("y1")).alias("_y1"))
                 .select(*keys, "cell_x", F.explode(F.sequence("_y0", "_y1")).alias("cell_y")))


def grid_assignment(points: DataFrame, polygons: DataFrame, nx: int = 16, ny: int = 16,
                    point_id: str = "trip_id", keys: tuple[str, ...] = ("region_id", "part")
                    ) -> DataFrame:
    """Equal cells over the joint extent; a point gets its cell, a polygon every
    cell from its minimum corner's cell to its maximum corner's cell. The
    extent is one global aggregate (four numbers)."""
    boxes = _boxes(polygons, keys)
    ext = (points.select(F.col("point.x").alias("x0"), F.col("point.y").alias("y0"),
                         F.col("point.x").alias("x1"), F.col("point.y").alias("y1"))
                 .unionByName(boxes.select("x0", "y0", "x1", "y1"))
                 .agg(F.min("x0"), F.min("y0"), F.max("x1"), F.max("y1")).first())
    # without any shape there is no extent, and nothing to place in it
    ex0, ey0, ex1, ey1 = (float(v or 0) for v in ext)
    cx, cy = _cell_fn(ex0, ex1 - ex0, nx), _cell_fn(ey0, ey1 - ey0, ny)
    pts = points.select(F.lit("point").alias("kind"), F.col(point_id).alias("id"),
                        F.lit(None).cast("int").alias("part"),
                        cx(F.col("point.x")).alias("cell_x"), cy(F.col("point.y")).alias("cell_y"))
    polys = _polygon_cells(boxes, keys, cx, cy).select(
        F.lit("polygon").alias("kind"), F.col(keys[0]).alias("id"),
        F.col(keys[1]).cast("int").alias("part"), "cell_x", "cell_y")
    return pts.unionByName(polys)


def points_in_box(points: DataFrame, xmin: float, xmax: float, ymin: float, ymax: float
                  ) -> DataFrame:
    """Points inside the closed rectangle; the range filter reaches the scan
    when coordinates are plain columns."""
    px, py = F.col("point.x"), F.col("point.y")
    return points.where(F.col("point").isNotNull() & (px >= xmin) & (px <= xmax)
                        & (py >= ymin) & (py <= ymax))


def points_in_circle(points: DataFrame, cx: float, cy: float, radius: float) -> DataFrame:
    """Points no farther than ``radius`` from the centre; the bounding-box
    filter runs first and can reach the scan."""
    px, py = F.col("point.x"), F.col("point.y")
    box = points_in_box(points, cx - radius, cx + radius, cy - radius, cy + radius)
    return box.where(_distance(F.lit(cx), F.lit(cy), px, py) <= F.lit(radius))


def _distance(qx, qy, x, y) -> F.Column:
    return F.sqrt((x - qx) * (x - qx) + (y - qy) * (y - qy))


def _neighbour_offsets(r: int) -> F.Column:
    return F.sequence(F.lit(-r), F.lit(r))


def _block_pairs(queries: DataFrame, candidates: DataFrame, cell: float, qid: str, cid: str,
                 max_broadcast_queries: int = 2_000_000) -> DataFrame:
    """Query and candidate pairs in the 3x3 grid cells (side ``cell``) around
    each query, with their distance. When the expanded queries are provably
    few they are broadcast and the candidates are not shuffled."""
    s = float(cell)
    c = candidates.select(cid, "x", "y", F.floor(F.col("x") / s).alias("gx"),
                          F.floor(F.col("y") / s).alias("gy"))
    q = queries.select(qid, "qx", "qy", F.floor(F.col("qx") / s).alias("_gx"),
                       F.floor(F.col("qy") / s).alias("_gy"))
    q = q.select(qid, "qx", "qy",
                 F.explode(F.transform(_neighbour_offsets(1), lambda d: F.col("_gx") + d)).alias("gx"),
                 "_gy")
    q = q.select(qid, "qx", "qy", "gx",
                 F.explode(F.transform(_neighbour_offsets(1), lambda d: F.col("_gy") + d)).alias("gy"))
    q = broadcast_if_small(q, max_broadcast_queries)
    d = _distance(F.col("qx"), F.col("qy"), F.col("x"), F.col("y"))
    return q.join(c, ["gx", "gy"]).select(qid, cid, "x", "y", d.alias("distance"))


def start_cell(candidates: DataFrame, k: int) -> float:
    """Cell side that holds about ``k`` candidates at the density of the bulk
    of the data (the box between the 5th and 95th percentiles), so a few far
    outliers cannot inflate it; sparser areas widen their search later."""
    r = candidates.agg(F.count(F.lit(1)).alias("n"),
                       F.percentile_approx("x", [0.05, 0.95]).alias("px"),
                       F.percentile_approx("y", [0.05, 0.95]).alias("py")).first()
    if not r["n"]:
        return 1.0
    w = max(r["px"][1] - r["px"][0], 1e-9)
    h = max(r["py"][1] - r["py"][0], 1e-9)
    density = 0.81 * r["n"] / (w * h)
    return math.sqrt(k / density)


def within_distance(queries: DataFrame, candidates: DataFrame, radius: float,
                    qid: str, cid: str) -> DataFrame:
    """All (query, candidate) pairs no farther apart than ``radius``.

    Grid cells of side ``radius``: a query looks only at the 3x3 cells around
    its own, which hold every candidate within the radius.
    """
    return (_block_pairs(queries, candidates, radius, qid, cid)
            .where(F.col("distance") <= F.lit(radius)))


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int, qid: str, cid: str,
                       first_cell: float | None = None, max_rounds: int = 60,
                       growth: float = 4.0) -> DataFrame:
    """The ``k`` candidates nearest each query (ties by candidate id, x, y), with
    rank 1..k.

    Each round looks in the 3x3 grid cells around every unresolved query; a
    query is resolved once its k-th distance is within the cell side, since
    every closer candidate then lies in those cells. Unresolved queries retry
    with cells ``growth`` times larger; once a cell spans all the data every candidate is in
    the block, so the answer is exact, and dense areas resolve in the first
    rounds without pulling in distant candidates. Both sides are stored
    first, so that no round derives them again.
    """
    spark = queries.sparkSession
    queries = cut_lineage(queries.select(qid, "qx", "qy"))
    candidates = cut_lineage(candidates.select(cid, "x", "y"))
    ext = candidates.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    qext = queries.agg(F.min("qx"), F.max("qx"), F.min("qy"), F.max("qy")).first()
    empty = spark.createDataFrame([], f"{qid} bigint, rank int, {cid} bigint, distance double")
    if ext[0] is None or qext[0] is None:
        return empty
    span = max(max(ext[1], qext[1]) - min(ext[0], qext[0]),
               max(ext[3], qext[3]) - min(ext[2], qext[2]), 1e-12)
    order = Window.partitionBy(qid).orderBy("distance", cid, "x", "y")
    pending = queries
    done = []
    s = min(float(first_cell or start_cell(candidates, k)), span)
    for _ in range(max_rounds):
        final = s >= span
        top = cut_lineage(_block_pairs(pending, candidates, s, qid, cid)
                          .withColumn("rank", F.row_number().over(order))
                          .where(F.col("rank") <= k))
        if final:
            done.append(top)
            break
        stats = top.groupBy(qid).agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("kth"))
        ok = stats.where((F.col("n") >= k) & (F.col("kth") <= s)).select(qid)
        done.append(top.join(ok, qid, "left_semi"))
        pending = cut_lineage(pending.join(ok, qid, "left_anti"))
        if pending.isEmpty():
            break
        s = min(s * growth, span)
    else:
        raise RuntimeError(f"nearest neighbours did not finish in {max_rounds} rounds")
    out = empty
    for d in done:
        out = out.unionByName(d.select(qid, F.col("rank").cast("int"), cid, "distance"))
    return out


# ---------------------------------------------------------------- polygon pairs

PAIR_OUT = T.StructType([
    T.StructField("region_a", T.LongType()), T.StructField("part_a", T.IntegerType()),
    T.StructField("region_b", T.LongType()), T.StructField("part_b", T.IntegerType()),
    T.StructField("relation", T.StringType()),
])


def _edges(rings) -> np.ndarray:
    segs = []
    for r in rings:
        pts = np.array([(p["x"], p["y"]) for p in r], dtype=float)
        if len(pts) >= 2:
            segs.append(np.hstack([pts[:-1], pts[1:]]))
    return np.vstack(segs) if segs else np.zeros((0, 4))


def _cross(ax, ay, bx, by, px, py):
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def _rounding(ax, ay, bx, by, px, py):
    """How far :func:`_cross` can be from 0 for a point on the line, as
    coordinates, and points computed between them, are rounded to doubles."""
    size = np.maximum.reduce([np.abs(v) + 0 * px * ax for v in (ax, ay, bx, by, px, py)])
    return 8 * np.finfo(float).eps * size * (
        np.abs(bx - ax) + np.abs(by - ay) + np.abs(px - ax) + np.abs(py - ay))


def _classify_points(px, py, edges):
    """-1 outside, 0 on boundary, 1 strictly inside (planar).

    A point closer to an edge than coordinates are exact is on the boundary."""
    ax, ay, bx, by = (edges[:, i][None, :] for i in range(4))
    px_, py_ = px[:, None], py[:, None]
    c = _cross(ax, ay, bx, by, px_, py_)
    slack = 8 * np.finfo(float).eps * np.maximum(np.abs(px_), np.abs(py_))
    on = ((np.abs(c) <= _rounding(ax, ay, bx, by, px_, py_))
          & (px_ >= np.minimum(ax, bx) - slack) & (px_ <= np.maximum(ax, bx) + slack)
          & (py_ >= np.minimum(ay, by) - slack) & (py_ <= np.maximum(ay, by) + slack)).any(axis=1)
    straddle = (ay > py_) != (by > py_)
    cross = (straddle & (c * (by - ay) > 0)).sum(axis=1) % 2 == 1
    return np.where(on, 0, np.where(cross, 1, -1))


def _split_params(e, other):
    """Parameters in (0, 1) where segment e meets segments of ``other``."""
    ax, ay, bx, by = e
    dx, dy = bx - ax, by - ay
    ts = [0.0, 1.0]
    cx, cy, ex, ey = other[:, 0], other[:, 1], other[:, 2], other[:, 3]
    fx, fy = ex - cx, ey - cy
    den = dx * fy - dy * fx
    with np.errstate(divide="ignore", invalid="ignore"):
        t = ((cx - ax) * fy - (cy - ay) * fx) / den
        u = ((cx - ax) * dy - (cy - ay) * dx) / den
    # collinear overlaps: endpoints of the other segment lying on e
    col = ((np.abs(_cross(ax, ay, bx, by, cx, cy)) <= _rounding(ax, ay, bx, by, cx, cy))
           & (np.abs(_cross(ax, ay, bx, by, ex, ey)) <= _rounding(ax, ay, bx, by, ex, ey)))
    ok = ~col & (den != 0) & (t > 0) & (t < 1) & (u >= 0) & (u <= 1)
    ts.extend(t[ok].tolist())
    if col.any():
        ll = dx * dx + dy * dy
        if ll > 0:
            for px, py in ((cx[col], cy[col]), (ex[col], ey[col])):
                tt = ((px - ax) * dx + (py - ay) * dy) / ll
                ts.extend(tt[(tt > 0) & (tt < 1)].tolist())
    return np.unique(np.array(ts))


def _probes(edges, other):
    """Vertices and sub-edge midpoints of one polygon's boundary, split where
    the other polygon's boundary meets it, plus each sub-edge's direction."""
    xs, ys, dirs = [], [], []
    for e in edges:
        ts = _split_params(e, other)
        mids = (ts[:-1] + ts[1:]) / 2
        for t in np.concatenate([ts, mids]):
            xs.append(e[0] + t * (e[2] - e[0]))
            ys.append(e[1] + t * (e[3] - e[1]))
            dirs.append((e[2] - e[0], e[3] - e[1]))
    return np.array(xs), np.array(ys), np.array(dirs).reshape(-1, 2)


def _interior_side_inside(edges_self, edges_other, xs, ys, dirs):
    """For a boundary lying wholly on the other's boundary: is this polygon's
    interior inside the other? Decided at one sub-edge midpoint by stepping a
    tiny distance to the side that is inside this polygon."""
    for x, y, (dx, dy) in zip(xs, ys, dirs):
        norm = float(np.hypot(dx, dy))
        if norm == 0:
            continue
        step = 1e-7 * norm
        nx, ny = -dy / norm * step, dx / norm * step
        for sx, sy in ((x + nx, y + ny), (x - nx, y - ny)):
            if _classify_points(np.array([sx]), np.array([sy]), edges_self)[0] == 1:
                return _classify_points(np.array([sx]), np.array([sy]), edges_other)[0] == 1
    return False


def polygon_relation(rings_a, rings_b) -> str | None:
    """'contains', 'within', 'overlaps', 'touches' or None (disjoint)."""
    ea, eb = _edges(rings_a), _edges(rings_b)
    if len(ea) == 0 or len(eb) == 0:
        return None
    ax, ay, adir = _probes(ea, eb)
    bx, by, bdir = _probes(eb, ea)
    a_vs_b = _classify_points(ax, ay, eb)
    b_vs_a = _classify_points(bx, by, ea)
    if (a_vs_b < 0).all() and (b_vs_a < 0).all():
        return None

    def inside_closed(self_vs_other, other_vs_self, e_self, e_other, xs, ys, dirs):
        if (self_vs_other < 0).any() or (other_vs_self > 0).any():
            return False
        if (self_vs_other > 0).any():
            return True
        return _interior_side_inside(e_self, e_other, xs, ys, dirs)

    if inside_closed(b_vs_a, a_vs_b, eb, ea, bx, by, bdir):
        return "contains"
    if inside_closed(a_vs_b, b_vs_a, ea, eb, ax, ay, adir):
        return "within"
    if (a_vs_b > 0).any() or (b_vs_a > 0).any():
        return "overlaps"
    return "touches"


def _classify_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rel = [polygon_relation(a, b) for a, b in zip(pdf["rings_a"], pdf["rings_b"])]
        out = pdf[["region_a", "part_a", "region_b", "part_b"]].copy()
        out["relation"] = rel
        yield out[out["relation"].notna()]


def polygon_pairs(polygons: DataFrame, cells: int = 16) -> DataFrame:
    """Unordered pairs of polygon rows whose closed shapes share a point, with
    their relation. Candidates are pairs whose bounding boxes meet, found by
    an equi-join on grid cells (pairs found in several cells are kept
    once); the exact relation is decided per pair inside the tasks."""
    keys = ("region_id", "part")
    boxes = _boxes(polygons, keys)
    ext = boxes.agg(F.min("x0"), F.min("y0"), F.max("x1"), F.max("y1")).first()
    ex0, ey0, ex1, ey1 = (float(v or 0) for v in ext)
    g = _polygon_cells(boxes, keys, _cell_fn(ex0, ex1 - ex0, cells),
                       _cell_fn(ey0, ey1 - ey0, cells))
    a = g.select(F.col("region_id").alias("region_a"), F.col("part").alias("part_a"),
                 "cell_x", "cell_y")
    b = g.select(F.col("region_id").alias("region_b"), F.col("part").alias("part_b"),
                 "cell_x", "cell_y")
    cand = (a.join(b, ["cell_x", "cell_y"])
             .where(F.struct("region_a", "part_a") < F.struct("region_b", "part_b"))
             .select("region_a", "part_a", "region_b", "part_b").distinct())
    ra = polygons.select(F.col("region_id").alias("region_a"), F.col("part").alias("part_a"),
                         F.col("rings").alias("rings_a"))
    rb = polygons.select(F.col("region_id").alias("region_b"), F.col("part").alias("part_b"),
                         F.col("rings").alias("rings_b"))
    pairs = cand.join(ra, ["region_a", "part_a"]).join(rb, ["region_b", "part_b"])
    xa0, ya0, xa1, ya1 = geo.bbox(F.col("rings_a"))
    xb0, yb0, xb1, yb1 = geo.bbox(F.col("rings_b"))
    pairs = pairs.where((xa0 <= xb1) & (xb0 <= xa1) & (ya0 <= yb1) & (yb0 <= ya1))
    return pairs.select("region_a", "part_a", "region_b", "part_b", "rings_a", "rings_b") \
                .mapInPandas(_classify_pairs, PAIR_OUT)
