"""Running pickup counts per neighbourhood and day from a stream of trip rows.

The stream reads trip files as they land (oldest first). The first row of
each ``trip_id`` to arrive counts; later copies, however late, change nothing,
so a table keeps every trip that has arrived, by micro-batch. Each micro-batch
matches its new trips to the neighbourhood polygons through the
stored cell cover, counts each name once per trip, and adds the counts to those
of the batch before. The sum (names x days, small) then replaces the stored
result. Progress lives in the checkpoint folder and the tables beside it, and a repeated batch
writes the same rows again, so a restart resumes without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.operators import spatial as sp
from keyloom.plans.spatial_jobs import names_containing
from keyloom.sources.tables import TRIPS


def pickup_hits(trips: DataFrame, polygons: DataFrame, cover: DataFrame, precision: int
                ) -> DataFrame:
    """(trip_id, neighborhood, pickup_date), once per trip row and containing name."""
    hits = names_containing(trips, polygons, cover, precision)
    return hits.select("trip_id", "neighborhood",
                       F.to_date("pickup_datetime").alias("pickup_date"))


def first_arrivals(trips: DataFrame) -> DataFrame:
    """The row of each ``trip_id`` with the earliest ``ingested_at``; a missing time is the latest."""
    row = F.struct("pickup_datetime", "pickup_longitude", "pickup_latitude")
    order = F.struct(F.col("ingested_at").isNull(), "ingested_at")
    return trips.groupBy("trip_id").agg(F.min_by(row, order).alias("row")).select("trip_id", "row.*")


def start_pickup_counts(spark: SparkSession, source_dir: str, polygons: DataFrame,
                        cover: DataFrame, result_path: str, checkpoint_path: str,
                        precision: int = 30, available_now: bool = True,
                        max_files_per_trigger: int = 1, partitions: int | None = None
                        ) -> StreamingQuery:
    """Start the streaming count; ``result_path`` always holds the current
    ``(neighborhood, pickup_date, pickups)`` table.

    A micro-batch shuffles into ``partitions`` parts (default: the cluster's
    default parallelism).
    """
    stream = (spark.readStream.schema(TRIPS)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))
    arrived, sums = f"{checkpoint_path}-arrived", f"{checkpoint_path}-sums"

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = first_arrivals(batch)
        if batch_id:
            seen = batch.sparkSession.read.schema("trip_id bigint, batch bigint").parquet(
                arrived).where(F.col("batch") < batch_id).select(F.col("trip_id").alias("seen"))
            new = new.join(seen, F.col("trip_id").eqNullSafe(F.col("seen")), "left_anti")
        part = f"{arrived}/batch={batch_id}"
        new.write.mode("overwrite").parquet(part)
        new = batch.sparkSession.read.schema(new.schema).parquet(part)
        counts = pickup_hits(new, polygons, cover, precision).groupBy(
            "neighborhood", "pickup_date").agg(F.count(F.lit(1)).alias("pickups"))
        if batch_id:
            before = batch.sparkSession.read.schema(counts.schema).parquet(f"{sums}/{batch_id - 1}")
            counts = counts.unionByName(before).groupBy("neighborhood", "pickup_date").agg(
                F.sum("pickups").alias("pickups"))
        counts.write.mode("overwrite").parquet(f"{sums}/{batch_id}")
        batch.sparkSession.read.schema(counts.schema).parquet(f"{sums}/{batch_id}").write.mode(
            "overwrite").parquet(result_path)

    writer = (stream.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    parts = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_pickup_counts(spark: SparkSession, source_dir: str, neighborhoods: DataFrame,
                      result_path: str, checkpoint_path: str, precision: int = 30) -> DataFrame:
    """Process every trip file present, then return the stored result table."""
    polygons = sp.polygons_from_geojson(neighborhoods, "region_id", "geojson")[0]
    polygons = polygons.select("region_id", "part", "neighborhood", "rings")
    cover = sp.zorder_cover(polygons, precision)
    cover_path = f"{checkpoint_path}-cover"
    cover.write.mode("overwrite").parquet(cover_path)
    q = start_pickup_counts(spark, source_dir, polygons, spark.read.parquet(cover_path),
                            result_path, checkpoint_path, precision)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.parquet(result_path).select(
        "neighborhood", "pickup_date", F.col("pickups").cast("bigint"))
