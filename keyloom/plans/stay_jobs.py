"""Destination measure jobs: line up daily booking, supply and visitor measures
per search term and stay date, add term attributes, and rank term affinities."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.numbers import finite_double
from keyloom.operators import relational as rel
from keyloom.plans.common import output_dir, table
from keyloom.sources import files
from keyloom.sources.tables import (SEARCH_TERMS, STAY_BOOKING, STAY_SUPPLY, STAY_VISITORS,
                                    table_path)

KEYS = ["search_term_uuid", "stay_date"]


def booking_cols(df: DataFrame, dateid_as: str = "dateid") -> DataFrame:
    return df.select(*KEYS, F.col("dateid").alias(dateid_as), "bookings", "booked_nights",
                     "gross_booking_value")


def supply_cols(df: DataFrame, renamed: bool = True) -> DataFrame:
    if not renamed:
        return df.select(*KEYS, "dateid", "monthid", "listed_units", "available_units",
                         "avg_nightly_rate")
    return df.select(*KEYS, F.col("dateid").alias("dateid_staysupply"),
                     F.col("monthid").alias("monthid_staysupply"), "listed_units",
                     "available_units", "avg_nightly_rate")


def visitor_cols(df: DataFrame) -> DataFrame:
    return df.select(*KEYS, F.col("dateid").alias("dateid_stayvisitor"),
                     F.col("event_date").alias("eventdate_stayvisitor"), "unique_visitors",
                     "searches")


def measure_join(booking: DataFrame, supply: DataFrame, visitors: DataFrame, start, end
                 ) -> DataFrame:
    """Inner join of the three measures on term and stay date within ``[start, end)``."""
    frames = [rel.filter_date_range(f, "stay_date", start, end)
              for f in (booking_cols(booking), supply_cols(supply), visitor_cols(visitors))]
    return rel.join_measures(frames, KEYS)


def stay_measure_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return measure_join(table(spark, base_dir, "stay_booking"),
                        table(spark, base_dir, "stay_supply"),
                        table(spark, base_dir, "stay_visitors"), "2023-01-01", "2024-07-01")


def monthly_summary(booking: DataFrame, supply: DataFrame, visitors: DataFrame) -> DataFrame:
    """Bookings, supply and demand per search term and calendar month of stay.

    Rows repeated exactly count once, and of the visitor counts of one term and
    stay date only the latest delivery counts. Each table is summed by itself, so
    repeated keys in one never multiply the others' figures; a month found in any table
    has a row, with nulls where a table has no values.
    """
    latest = Window.partitionBy(*KEYS)
    visitors = visitors.withColumn("_latest", F.max("event_date").over(latest)).where("event_date = _latest")

    def sums(measures: DataFrame, **columns: str) -> DataFrame:
        return measures.where("stay_date IS NOT NULL").distinct().groupBy(
            "search_term_uuid", F.trunc("stay_date", "month").alias("stay_month")).agg(
            *[F.sum(c).alias(name) for name, c in columns.items()])

    keys = ["search_term_uuid", "stay_month"]
    joined = sums(booking, bookings="bookings", booked_nights="booked_nights",
                  gross_booking_value="gross_booking_value").join(
        sums(supply, listed_unit_days="listed_units", available_unit_days="available_units"), keys, "full").join(
        sums(visitors, visitor_days="unique_visitors", searches="searches"), keys, "full")
    return joined.withColumn("bookings_per_search", F.try_divide("bookings", "searches"))


def destination_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_summary(*[table(spark, base_dir, t) for t in ("stay_booking", "stay_supply", "stay_visitors")])


def enrichment_gaps(booking: DataFrame, supply: DataFrame, visitors: DataFrame, terms: DataFrame
                    ) -> DataFrame:
    """Runs of stay dates that the enrichment's inner joins lose, per search term.

    A run is as long as possible: consecutive days of one term that the same inputs
    (``missing``) lack. ``lost_rows`` counts the measure rows that it holds.
    """
    measures = {"booking": booking, "supply": supply, "visitors": visitors}
    counts = None
    for name, df in measures.items():  # summed apart first, so only one row a day is shuffled on
        own = df.where("stay_date IS NOT NULL").select(*KEYS, *[
            F.lit(int(n == name)).cast("bigint").alias(n) for n in measures])
        counts = own if counts is None else counts.unionByName(own)
    days = counts.groupBy(KEYS).agg(*[F.sum(n).alias(n) for n in measures]).join(
        terms.select("search_term_uuid").distinct().withColumn("known", F.lit(True)), "search_term_uuid", "left")
    missing = F.array_compact(F.array(*[F.when(F.col(n) == 0, F.lit(n)) for n in measures],
                                      F.when(F.col("known").isNull(), F.lit("terms"))))
    lost = days.select(*KEYS, missing.alias("missing"), sum(F.col(n) for n in measures).alias("rows")).where(
        F.size("missing") > 0)
    # days of one run are as far from a fixed date as their place among the term's days
    place = F.row_number().over(Window.partitionBy("search_term_uuid", "missing").orderBy("stay_date"))
    return lost.withColumn("run", F.date_sub("stay_date", place)).groupBy(
        "search_term_uuid", "missing", "run").agg(
        F.min("stay_date").alias("gap_start"), F.max("stay_date").alias("gap_end"),
        F.count(F.lit(1)).alias("days"), F.sum("rows").alias("lost_rows")).select(
        "search_term_uuid", "gap_start", "gap_end", "days", "missing", "lost_rows")


def stay_enrichment_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrichment_gaps(*[table(spark, base_dir, t) for t in (
        "stay_booking", "stay_supply", "stay_visitors", "search_terms")])


def stay_dimension_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "stay_booking").join(
        table(spark, base_dir, "search_terms"), "search_term_uuid", "inner")


def stay_spine_join(spark: SparkSession, base_dir: str) -> DataFrame:
    spine = supply_cols(table(spark, base_dir, "stay_supply"), renamed=False)
    return rel.join_spine(spine, [booking_cols(table(spark, base_dir, "stay_booking"),
                                               "dateid_staybooking"),
                                  visitor_cols(table(spark, base_dir, "stay_visitors"))], KEYS)


def stay_date_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return rel.filter_date_range(table(spark, base_dir, "stay_visitors"), "stay_date",
                                 "2024-01-01", "2024-03-01")


def _stored_windows(spark: SparkSession, out: str) -> set[dt.date]:
    try:
        stored = spark.read.parquet(out).select("window_start").distinct().collect()
    except AnalysisException:
        return set()
    return {r[0] for r in stored}


def enrichment_job(spark: SparkSession, booking_path: str, supply_path: str, visitors_path: str,
                   terms_path: str, start: dt.date, end: dt.date, months: int = 2,
                   out_path: str | None = None, windows_per_job: int = 0,
                   rerun: bool = False) -> DataFrame:
    """Join the three measures and the term dimension per date window and store
    the result partitioned by ``window_start``.

    Only windows missing from the store are computed, unless ``rerun``, which
    recomputes every window and replaces its partition (dynamic partition
    overwrite, never an appended copy). ``windows_per_job`` (0 = all) bounds
    how many windows one Spark job writes, so a stop loses at most one batch.
    Each row's window start is computed from its stay date, so tagging needs
    no join; only the list of window bounds, ``ceil(span / months)`` long,
    lives on the driver.
    """
    out = output_dir(spark, "stay_date_enrichment", out_path)
    bounds = rel.window_bounds(start, end, months)
    done = set() if rerun else _stored_windows(spark, out)
    todo = [w for w in bounds if w[0] not in done]
    step = windows_per_job or max(1, len(todo))
    booking = spark.read.schema(STAY_BOOKING).parquet(booking_path)
    supply = spark.read.schema(STAY_SUPPLY).parquet(supply_path)
    visitors = spark.read.schema(STAY_VISITORS).parquet(visitors_path)
    terms = spark.read.schema(SEARCH_TERMS).parquet(terms_path)
    schema = (measure_join(booking, supply, visitors, start, end).join(terms, "search_term_uuid")
              .withColumn("window_start", rel.window_start_of("stay_date", start, months))).schema
    for i in range(0, len(todo), step):
        batch = todo[i:i + step]
        lo, hi = batch[0][0], batch[-1][1]
        joined = measure_join(booking, supply, visitors, lo, hi).join(terms, "search_term_uuid")
        tagged = (joined.withColumn("window_start",
                                    rel.window_start_of("stay_date", start, months))
                        .where(F.col("window_start").isin([w[0] for w in batch])))
        files.write_partitions(tagged, out, ["window_start"])
    # the declared schema also reads a store without any row
    result = spark.read.schema(schema).parquet(out)
    cols = ["window_start", *[c for c in result.columns if c != "window_start"]]
    keep = [w[0] for w in bounds]
    return result.where(F.col("window_start").isin(keep)).select(*cols)


def stay_date_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    r = enrichment_job(spark, table_path(base_dir, "stay_booking"),
                       table_path(base_dir, "stay_supply"), table_path(base_dir, "stay_visitors"),
                       table_path(base_dir, "search_terms"),
                       dt.date(2022, 1, 1), dt.date(2024, 7, 1), 2)
    return r.select(
        "window_start", "search_term_uuid", "stay_date", "dateid", "bookings", "booked_nights",
        "gross_booking_value", "dateid_staysupply", "monthid_staysupply", "listed_units",
        "available_units", "avg_nightly_rate", "dateid_stayvisitor", "eventdate_stayvisitor",
        "unique_visitors", "searches", "search_term_type", "search_term_simple_name",
        "search_term_full_name", "search_term_country", "is_strategic_destination", "geo_id")


def term_affinity_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    df = table(spark, base_dir, "term_affinities").withColumn(
        "score", finite_double(F.col("world_percentile")))
    return rel.rank_labels(df, "search_term_uuid", "affinity", "score", "affinities", "scores")


# Reference SQL (DuckDB) for result checks; tables are views named as the tables.
_MEASURES_SQL = """
SELECT b.search_term_uuid, b.stay_date, b.dateid, b.bookings, b.booked_nights,
       b.gross_booking_value, s.dateid AS dateid_staysupply, s.monthid AS monthid_staysupply,
       s.listed_units, s.available_units, s.avg_nightly_rate,
       v.dateid AS dateid_stayvisitor, v.event_date AS eventdate_stayvisitor,
       v.unique_visitors, v.searches
FROM stay_booking b
JOIN stay_supply s ON b.search_term_uuid = s.search_term_uuid AND b.stay_date = s.stay_date
JOIN stay_visitors v ON b.search_term_uuid = v.search_term_uuid AND b.stay_date = v.stay_date
"""

STAY_MEASURE_JOIN_SQL = f"""
SELECT * FROM ({_MEASURES_SQL})
WHERE stay_date >= DATE '2023-01-01' AND stay_date < DATE '2024-07-01'
"""

STAY_DATE_ENRICHMENT_SQL = f"""
WITH w AS (
  SELECT (DATE '2022-01-01' + INTERVAL (2 * k) MONTH)::DATE AS ws,
         least((DATE '2022-01-01' + INTERVAL (2 * k + 2) MONTH)::DATE, DATE '2024-07-01') AS we
  FROM range(0, 15) t(k))
SELECT w.ws AS window_start, m.*, t.search_term_type, t.search_term_simple_name,
       t.search_term_full_name, t.search_term_country, t.is_strategic_destination, t.geo_id
FROM ({_MEASURES_SQL}) m JOIN search_terms t USING (search_term_uuid)
JOIN w ON m.stay_date >= w.ws AND m.stay_date < w.we
"""

STAY_DIMENSION_JOIN_SQL = """
SELECT b.*, t.search_term_type, t.search_term_simple_name, t.search_term_full_name,
       t.search_term_country, t.is_strategic_destination, t.geo_id
FROM stay_booking b JOIN search_terms t USING (search_term_uuid)
"""

STAY_SPINE_JOIN_SQL = """
SELECT s.search_term_uuid, s.stay_date, s.dateid, s.monthid, s.listed_units, s.available_units,
       s.avg_nightly_rate, b.dateid AS dateid_staybooking, b.bookings, b.booked_nights,
       b.gross_booking_value, v.dateid AS dateid_stayvisitor, v.event_date AS eventdate_stayvisitor,
       v.unique_visitors, v.searches
FROM stay_supply s
LEFT JOIN stay_booking b ON s.search_term_uuid = b.search_term_uuid AND s.stay_date = b.stay_date
LEFT JOIN stay_visitors v ON s.search_term_uuid = v.search_term_uuid AND s.stay_date = v.stay_date
"""

STAY_DATE_FILTER_SQL = """
SELECT * FROM stay_visitors WHERE stay_date >= DATE '2024-01-01' AND stay_date < DATE '2024-03-01'
"""

TERM_AFFINITY_RANKING_SQL = """
WITH s AS (
  SELECT search_term_uuid, affinity,
    CASE WHEN regexp_full_match(trim(world_percentile), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
         THEN TRY_CAST(trim(world_percentile) AS DOUBLE) END AS score
  FROM term_affinities),
b AS (SELECT search_term_uuid, affinity, max(score) AS score FROM s
      WHERE affinity IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2)
SELECT search_term_uuid,
       list(affinity ORDER BY score DESC, affinity COLLATE "C" ASC) AS affinities,
       list(score ORDER BY score DESC, affinity COLLATE "C" ASC) AS scores
FROM b GROUP BY 1
"""

DESTINATION_MONTHLY_SUMMARY_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM stay_visitors WHERE stay_date IS NOT NULL
  QUALIFY event_date = max(event_date) OVER (PARTITION BY search_term_uuid, stay_date)),
b AS (
  SELECT search_term_uuid, date_trunc('month', stay_date)::DATE AS stay_month, sum(bookings)::BIGINT AS bookings,
         sum(booked_nights)::BIGINT AS booked_nights, sum(gross_booking_value) AS gross_booking_value
  FROM (SELECT DISTINCT * FROM stay_booking WHERE stay_date IS NOT NULL) GROUP BY 1, 2),
s AS (
  SELECT search_term_uuid, date_trunc('month', stay_date)::DATE AS stay_month,
         sum(listed_units)::BIGINT AS listed_unit_days, sum(available_units)::BIGINT AS available_unit_days
  FROM (SELECT DISTINCT * FROM stay_supply WHERE stay_date IS NOT NULL) GROUP BY 1, 2),
w AS (
  SELECT search_term_uuid, date_trunc('month', stay_date)::DATE AS stay_month,
         sum(unique_visitors)::BIGINT AS visitor_days, sum(searches)::BIGINT AS searches FROM v GROUP BY 1, 2)
SELECT *, CASE WHEN searches <> 0 THEN bookings / searches END AS bookings_per_search
FROM b FULL JOIN s USING (search_term_uuid, stay_month) FULL JOIN w USING (search_term_uuid, stay_month)
"""

STAY_ENRICHMENT_GAPS_SQL = """
WITH d AS (
  SELECT search_term_uuid, stay_date, count(*) AS n, list_distinct(list(t)) AS has FROM (
    SELECT search_term_uuid, stay_date, 'booking' AS t FROM stay_booking
    UNION ALL SELECT search_term_uuid, stay_date, 'supply' FROM stay_supply
    UNION ALL SELECT search_term_uuid, stay_date, 'visitors' FROM stay_visitors)
  WHERE stay_date IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT search_term_uuid, stay_date, n, list_filter(['booking', 'supply', 'visitors', 'terms'], lambda x:
    CASE WHEN x = 'terms' THEN s.u IS NULL ELSE NOT list_contains(has, x) END) AS missing
  FROM d LEFT JOIN (SELECT DISTINCT search_term_uuid AS u FROM search_terms) s ON s.u = search_term_uuid),
b AS (
  SELECT *, CASE WHEN lag(stay_date) OVER w = stay_date - 1 AND lag(missing) OVER w = missing THEN 0 ELSE 1 END AS new
  FROM m WINDOW w AS (PARTITION BY search_term_uuid ORDER BY stay_date)),
r AS (SELECT *, sum(new) OVER (PARTITION BY search_term_uuid ORDER BY stay_date) AS run FROM b)
SELECT search_term_uuid, min(stay_date) AS gap_start, max(stay_date) AS gap_end, count(*)::BIGINT AS days, missing,
       sum(n)::BIGINT AS lost_rows
FROM r WHERE len(missing) > 0 GROUP BY search_term_uuid, run, missing
"""
