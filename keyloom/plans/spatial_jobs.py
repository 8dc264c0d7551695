"""Trip and neighbourhood spatial jobs: points, polygons, cell covers,
point-in-polygon joins, pickup counts, grids, ranges and neighbour searches."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions import geometry as geo
from keyloom.functions.numbers import finite_double
from keyloom.operators import relational as rel
from keyloom.operators import spatial as sp
from keyloom.plans.common import output_dir, table
from keyloom.session import cut_lineage, shared_dir
from keyloom.sources import files
from keyloom.sources.tables import NEIGHBORHOODS, TRIPS, table_path


def trip_points_of(trips: DataFrame) -> DataFrame:
    """Pickup point of every trip row (null when a coordinate is unreadable)."""
    x, y = finite_double(F.col("pickup_longitude")), finite_double(F.col("pickup_latitude"))
    xy = trips.select("trip_id", x.alias("x"), y.alias("y"))
    point = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(),
                   F.struct(F.col("x").alias("x"), F.col("y").alias("y")))
    return xy.select("trip_id", "x", "y", point.alias("point"))


def trip_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_points_of(table(spark, base_dir, "trips"))


def polygons_job(spark: SparkSession, neighborhoods: DataFrame, out_path: str | None = None
                 ) -> DataFrame:
    """Neighbourhood polygons; features that cannot be parsed go to ``<out>/rejects``."""
    out = output_dir(spark, "neighborhood_polygons", out_path)
    polys, rejects = sp.polygons_from_geojson(neighborhoods, "region_id", "geojson")
    files.write_parquet(rejects, f"{out}/rejects")
    return polys


def neighborhood_polygons(spark: SparkSession, base_dir: str) -> DataFrame:
    return polygons_job(spark, table(spark, base_dir, "neighborhoods"))


def _polygons(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.polygons_from_geojson(table(spark, base_dir, "neighborhoods"), "region_id",
                                    "geojson")[0]


def neighborhood_polygon_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.polygon_properties(_polygons(spark, base_dir))


def neighborhood_zorder_cover(spark: SparkSession, base_dir: str, precision: int = 30
                              ) -> DataFrame:
    return sp.zorder_cover(_polygons(spark, base_dir), precision).select(
        "region_id", "part", "cell", "relation")


def stored_cover(spark: SparkSession, polygons: DataFrame, precision: int,
                 out_path: str | None = None) -> DataFrame:
    """The cell cover of ``polygons``, computed once and stored for reuse.

    Without ``out_path`` the cover lives in the shared folder under a key made
    of the precision and a hash of the polygons' content, so every later job
    over the same shapes reads it instead of rebuilding it, and changed shapes
    get a new key. A marker written after the cover shows it is complete.
    """
    if out_path is not None:
        files.write_parquet(sp.zorder_cover(polygons, precision), out_path)
        return spark.read.parquet(out_path)
    h = F.xxhash64("region_id", "part", "rings")
    digest = polygons.agg(F.bit_xor(h).alias("x"), F.sum(F.pmod(h, F.lit(2 ** 31))).alias("s"),
                          F.count(F.lit(1)).alias("n")).first()
    key = (f"p{precision}-{(digest['x'] or 0) & (2 ** 64 - 1):016x}"
           f"-{digest['s'] or 0:x}-{digest['n']}")
    path = f"{shared_dir(spark)}/keyloom/cell-covers/{key}"
    try:
        spark.read.parquet(f"{path}/complete").count()
    except AnalysisException:
        files.write_parquet(sp.zorder_cover(polygons, precision), f"{path}/cover")
        files.write_parquet(spark.createDataFrame([(key,)], "key string"), f"{path}/complete")
    return spark.read.parquet(f"{path}/cover")


def trips_within_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    polys = _polygons(spark, base_dir)
    pts = trip_points(spark, base_dir)
    pairs = sp.join_within_grid(pts, polys, sp.mean_box_size(polys))
    return pairs.select("trip_id", "region_id", "part")


def within_indexed_job(spark: SparkSession, trips: DataFrame, neighborhoods: DataFrame,
                       precision: int = 30, cover_path: str | None = None) -> DataFrame:
    polys = sp.polygons_from_geojson(neighborhoods, "region_id", "geojson")[0]
    cover = stored_cover(spark, polys, precision, cover_path)
    pairs = sp.join_within_indexed(trip_points_of(trips), cover, polys, precision)
    return pairs.select("trip_id", "region_id", "part")


def trips_within_indexed(spark: SparkSession, base_dir: str) -> DataFrame:
    return within_indexed_job(spark, table(spark, base_dir, "trips"),
                              table(spark, base_dir, "neighborhoods"))


def trips_intersect_neighborhoods(spark: SparkSession, base_dir: str, precision: int = 30
                                  ) -> DataFrame:
    polys = _polygons(spark, base_dir)
    cover = stored_cover(spark, polys, precision)
    pairs = sp.join_intersects_indexed(trip_points(spark, base_dir), cover, polys, precision)
    return pairs.select("trip_id", "region_id", "part", "on_boundary")


def names_containing(trips: DataFrame, polygons: DataFrame, cover: DataFrame, precision: int
                     ) -> DataFrame:
    """One row per trip row and distinct neighbourhood name whose polygon
    strictly contains its pickup (``trip_id``, ``pickup_datetime``,
    ``neighborhood``); a point inside two parts of one name counts once."""
    pts = trips.select("trip_id", "pickup_datetime",
                       geo.point_from_text(F.col("pickup_longitude"), F.col("pickup_latitude"))
                       .alias("point"))
    cells = sp.cell_candidates(cover, polygons, attrs=("neighborhood",))
    m = sp.match_points(pts, cells, precision)
    names = F.array_distinct(F.transform("matches", lambda c: c["neighborhood"]))
    return m.select("trip_id", "pickup_datetime", F.explode(names).alias("neighborhood"))


def trips_by_neighborhood_job(spark: SparkSession, trips_path: str, neighborhoods_path: str,
                              precision: int = 30, k: int = 100, out_path: str | None = None
                              ) -> DataFrame:
    """Pickups strictly inside each neighbourhood name, the ``k`` busiest,
    written to ``<out>/ranked`` and returned."""
    out = output_dir(spark, "trips_by_neighborhood", out_path)
    trips = spark.read.schema(TRIPS).parquet(trips_path)
    hoods = spark.read.schema(NEIGHBORHOODS).parquet(neighborhoods_path)
    polys = sp.polygons_from_geojson(hoods, "region_id", "geojson")[0]
    cover = stored_cover(spark, polys, precision)
    hits = names_containing(trips, polys, cover, precision)
    ranked = rel.top_groups(hits, "neighborhood", k, "pickups")
    files.write_parquet(ranked, f"{out}/ranked")
    return spark.read.parquet(f"{out}/ranked")


def trips_by_neighborhood(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips_by_neighborhood_job(spark, table_path(base_dir, "trips"),
                                     table_path(base_dir, "neighborhoods"))


def first_trip_rows(trips: DataFrame) -> DataFrame:
    """The first-arriving row of each ``trip_id``; ties by pickup time, then coordinates as text."""
    x, y = "pickup_longitude", "pickup_latitude"
    order = F.struct("ingested_at", "pickup_datetime", F.isnull(x).alias("no_x"), x, F.isnull(y).alias("no_y"), y)
    return trips.groupBy("trip_id").agg(F.min(order).alias("row")).select("trip_id", "row.*").drop("no_x", "no_y")


def daily_pickups(trips: DataFrame, neighborhoods: DataFrame, precision: int = 30) -> DataFrame:
    """Pickups per neighbourhood name and day over the whole trip table, re-sent trips once."""
    polys = sp.polygons_from_geojson(neighborhoods, "region_id", "geojson")[0]
    cover = stored_cover(trips.sparkSession, polys, precision)
    return names_containing(first_trip_rows(trips), polys, cover, precision).groupBy(
        "neighborhood", F.to_date("pickup_datetime").alias("pickup_date")).agg(F.count(F.lit(1)).alias("pickups"))


def pickup_differences(recount: DataFrame, streamed: DataFrame) -> DataFrame:
    """Groups of a recount whose running count differs; a missing group counts 0."""
    both = recount.select("neighborhood", "pickup_date", "pickups", F.lit(0).cast("bigint").alias("streamed")
                          ).unionByName(streamed.select("neighborhood", "pickup_date",
                                                        F.lit(0).cast("bigint").alias("pickups"),
                                                        F.col("pickups").alias("streamed")))
    return both.groupBy("neighborhood", "pickup_date").agg(
        F.sum("pickups").alias("pickups"), F.sum("streamed").alias("streamed")).where("pickups != streamed")


def trips_by_neighborhood_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_pickups(table(spark, base_dir, "trips"), table(spark, base_dir, "neighborhoods"))


def trip_flows(trips: DataFrame, neighborhoods: DataFrame, precision: int = 30) -> DataFrame:
    """Trip rows per neighbourhood name of the pickup and of the dropoff.

    Both ends are looked up in one table of cells, and no trip row is repeated before both
    are known. A trip between overlapping names counts once for each pair.
    """
    polys = sp.polygons_from_geojson(neighborhoods, "region_id", "geojson")[0]
    cells = sp.cell_candidates(stored_cover(trips.sparkSession, polys, precision), polys, attrs=("neighborhood",))
    found = trips.select(*[geo.point_from_text(F.col(f"{end}_longitude"), F.col(f"{end}_latitude")).alias(end)
                           for end in ("pickup", "dropoff")])
    for end in ("pickup", "dropoff"):
        names = F.array_distinct(F.transform("matches", lambda c: c["neighborhood"]))
        found = (sp.match_points(found.withColumnRenamed(end, "point"), cells, precision)
                 .withColumn(f"{end}_names", names).drop("matches", "point").where(F.size(f"{end}_names") > 0))
    return (found.withColumn("pickup_neighborhood", F.explode("pickup_names"))
            .withColumn("dropoff_neighborhood", F.explode("dropoff_names"))
            .groupBy("pickup_neighborhood", "dropoff_neighborhood").agg(F.count(F.lit(1)).alias("trips")))


def trip_flows_between_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_flows(table(spark, base_dir, "trips"), table(spark, base_dir, "neighborhoods"))


def hot_spots(trips: DataFrame, x_cells: tuple[int, int] = (1280, 1319), y_cells: tuple[int, int] = (2560, 2591),
              days: tuple[str, str] = ("2024-07-01", "2024-07-31"), cells_per_degree: int = 64,
              least_score: float = 1.96) -> DataFrame:
    """Cells of place and day whose surroundings hold far more pickups than chance explains.

    The score is the Getis-Ord statistic of a cell and its neighbours in both directions
    and in time. Bounds are inclusive; empty cells count, and can be hot. Each filled
    cell adds its pickups to those around it, so only sums per cell are shuffled.
    """
    point = geo.point_from_text(F.col("pickup_longitude"), F.col("pickup_latitude"))
    day = F.datediff(F.to_date("pickup_datetime"), F.lit(days[0]).cast("date"))
    last_day = F.datediff(F.lit(days[1]).cast("date"), F.lit(days[0]).cast("date"))
    axes = {"cell_x": (F.lit(x_cells[0]), F.lit(x_cells[1])), "cell_y": (F.lit(y_cells[0]), F.lit(y_cells[1])),
            "day": (F.lit(0), last_day)}
    cells = first_trip_rows(trips).select(point.alias("point"), day.alias("day")).select(
        F.floor(F.col("point.x") * cells_per_degree).alias("cell_x"),
        F.floor(F.col("point.y") * cells_per_degree).alias("cell_y"), F.col("day").cast("bigint").alias("day"))
    for axis, (low, high) in axes.items():
        cells = cells.where(F.col(axis).between(low, high))
    filled = cut_lineage(cells.groupBy(*axes).agg(F.count(F.lit(1)).alias("pickups")))
    total = filled.agg(F.sum("pickups").alias("sum"), F.sum(F.col("pickups") * F.col("pickups")).alias("squares"),
                       F.first(last_day).alias("last")).first()
    if not total["sum"]:
        total = {"sum": 0, "squares": 0, "last": 0}
    n = (x_cells[1] - x_cells[0] + 1) * (y_cells[1] - y_cells[0] + 1) * (total["last"] + 1)
    mean = total["sum"] / n
    spread = math.sqrt(max(n * total["squares"] - total["sum"] ** 2, 0)) / n
    around, near = filled.withColumn("own", F.lit(True)), F.lit(1)
    for axis, (low, high) in axes.items():
        steps = F.explode(F.sequence(F.greatest(F.col(axis) - 1, low), F.least(F.col(axis) + 1, high)))
        around = around.withColumn("_to", steps).withColumn("own", F.col("own") & (F.col("_to") == F.col(axis))).drop(
            axis).withColumnRenamed("_to", axis)
        near = near * (F.least(F.col(axis) + 1, high) - F.greatest(F.col(axis) - 1, low) + 1)
    sums = around.groupBy(*axes).agg(F.sum("pickups").alias("near"), F.coalesce(
        F.sum(F.when(F.col("own"), F.col("pickups"))), F.lit(0)).alias("pickups"))
    score = (F.col("near") - mean * near) / (spread * F.sqrt((n * near - near * near) / F.lit(max(n - 1, 1))))
    return sums.withColumn("z_score", score if spread else F.lit(None).cast("double")).where(
        F.col("z_score") >= least_score).select(
        "cell_x", "cell_y", F.date_add(F.lit(days[0]).cast("date"), F.col("day").cast("int")).alias("pickup_date"),
        "pickups", "z_score")


def pickup_hot_spots(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_spots(table(spark, base_dir, "trips"))


def spatial_grid_assignment(spark: SparkSession, base_dir: str, nx: int = 16, ny: int = 16
                            ) -> DataFrame:
    pts = (trip_points(spark, base_dir).where(F.col("point").isNotNull())
           .select("trip_id", "point").distinct())
    return sp.grid_assignment(pts, _polygons(spark, base_dir), nx, ny)


def trips_in_range(spark: SparkSession, base_dir: str, xmin: float = 20.25, xmax: float = 20.35,
                   ymin: float = 40.15, ymax: float = 40.25) -> DataFrame:
    return sp.points_in_box(trip_points(spark, base_dir), xmin, xmax, ymin, ymax).select(
        "trip_id", "x", "y")


def _listing_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return (table(spark, base_dir, "listings")
            .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
            .select("listing_id", F.col("longitude").alias("qx"), F.col("latitude").alias("qy")))


def _pickup_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return (trip_points(spark, base_dir).where(F.col("point").isNotNull())
            .select("trip_id", "x", "y").distinct())


def listing_nearest_pickups(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return sp.nearest_neighbours(_listing_queries(spark, base_dir),
                                 _pickup_candidates(spark, base_dir), k, "listing_id", "trip_id")


def listing_pickups_within_distance(spark: SparkSession, base_dir: str, radius: float = 0.0002
                                    ) -> DataFrame:
    pairs = sp.within_distance(_listing_queries(spark, base_dir),
                               _pickup_candidates(spark, base_dir), radius, "listing_id",
                               "trip_id")
    return pairs.select("listing_id", "trip_id", "distance")


def neighborhood_polygon_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.polygon_pairs(_polygons(spark, base_dir))


# Reference SQL (DuckDB) for result checks; tables are views named as the tables.
_NUM = "[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?"
_X = (f"CASE WHEN regexp_full_match(trim(pickup_longitude), '{_NUM}') "
      f"THEN TRY_CAST(trim(pickup_longitude) AS DOUBLE) END")
_Y = (f"CASE WHEN regexp_full_match(trim(pickup_latitude), '{_NUM}') "
      f"THEN TRY_CAST(trim(pickup_latitude) AS DOUBLE) END")

TRIP_POINTS_SQL = f"""
SELECT trip_id, x, y, CASE WHEN x IS NOT NULL AND y IS NOT NULL
                      THEN {{'x': x, 'y': y}} END AS point
FROM (SELECT trip_id, {_X} AS x, {_Y} AS y FROM trips)
"""

TRIPS_IN_RANGE_SQL = f"""
SELECT trip_id, x, y FROM ({TRIP_POINTS_SQL})
WHERE point IS NOT NULL AND x BETWEEN 20.25 AND 20.35 AND y BETWEEN 40.15 AND 40.25
"""

LISTING_PICKUPS_WITHIN_DISTANCE_SQL = f"""
WITH c AS (SELECT DISTINCT trip_id, x, y FROM ({TRIP_POINTS_SQL}) WHERE point IS NOT NULL),
q AS (SELECT listing_id, longitude AS qx, latitude AS qy FROM listings
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT listing_id, trip_id, sqrt((x - qx) * (x - qx) + (y - qy) * (y - qy)) AS distance
FROM q JOIN c ON abs(x - qx) <= 0.0002 AND abs(y - qy) <= 0.0002
WHERE sqrt((x - qx) * (x - qx) + (y - qy) * (y - qy)) <= 0.0002
"""

LISTING_NEAREST_PICKUPS_SQL = f"""
WITH c AS (SELECT DISTINCT trip_id, x, y FROM ({TRIP_POINTS_SQL}) WHERE point IS NOT NULL),
q AS (SELECT listing_id, longitude AS qx, latitude AS qy FROM listings
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
d AS (SELECT listing_id, trip_id, x, y,
             sqrt((x - qx) * (x - qx) + (y - qy) * (y - qy)) AS distance FROM q, c),
r AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY distance, trip_id, x, y) AS rank
      FROM d)
SELECT listing_id, rank::INTEGER AS rank, trip_id, distance FROM r WHERE rank <= 5
"""

PICKUP_HOT_SPOTS_SQL = f"""
WITH f AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at, pickup_datetime,
    pickup_longitude COLLATE "C" NULLS LAST, pickup_latitude COLLATE "C" NULLS LAST) = 1),
p AS (SELECT floor(64 * {_X})::BIGINT AS cell_x, floor(64 * {_Y})::BIGINT AS cell_y,
             pickup_datetime::DATE AS pickup_date FROM f),
a AS (SELECT x AS cell_x, y AS cell_y, DATE '2024-07-01' + d::INTEGER AS pickup_date
      FROM range(1280, 1320) t(x), range(2560, 2592) u(y), range(31) v(d)),
c AS (SELECT a.*, count(p.cell_x) AS n FROM a LEFT JOIN p USING (cell_x, cell_y, pickup_date) GROUP BY ALL),
m AS (SELECT avg(n) AS m, stddev_pop(n) AS d FROM c),
s AS (SELECT a.cell_x, a.cell_y, a.pickup_date, any_value(a.n) AS pickups, sum(b.n) AS s, count(*) AS w
      FROM c a JOIN (SELECT cell_x + i AS cell_x, cell_y + j AS cell_y, pickup_date + k::INTEGER AS pickup_date, n
                     FROM c, range(-1, 2) t(i), range(-1, 2) u(j), range(-1, 2) v(k)) b
        USING (cell_x, cell_y, pickup_date) GROUP BY 1, 2, 3)
SELECT * FROM (SELECT cell_x, cell_y, pickup_date, pickups,
                      (s - m * w) / (d * sqrt((39680 * w - w * w) / 39679)) AS z_score FROM s, m WHERE d > 0)
WHERE z_score >= 1.96
"""
