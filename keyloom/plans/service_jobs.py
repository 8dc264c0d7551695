"""Service enrichment, concurrent per-row calls, piping, concurrent jobs and
exports to a search index and a warehouse staging folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.operators import external as ext
from keyloom.operators import keychain as kc
from keyloom.plans.common import output_dir, table
from keyloom.sources import files
from keyloom.sources.staged import read_bulk_documents, read_staged, send_bulk, \
    stage_for_warehouse, write_bulk_requests
from keyloom.sources.tables import SEARCH_TERMS

import keyloom.scripts

SCORE_SCRIPT = os.path.join(os.path.dirname(keyloom.scripts.__file__), "score_pairs.py")


def shortest_decimal(c: Column) -> Column:
    """Shortest decimal text of a double that reads back as the same value, without exponent."""
    text = c.cast("string")
    plain = F.regexp_replace(text.cast("decimal(38,19)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), plain).otherwise(text)


def listing_params(listings: DataFrame) -> list[tuple[str, Column]]:
    """Request parameters of a listing, in order: id and 'lat,lng'."""
    return [("id", F.col("listing_id").cast("string")),
            ("latlng", F.concat(shortest_decimal(F.col("latitude")), F.lit(","),
                                shortest_decimal(F.col("longitude"))))]


def located_listings(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def rest_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = located_listings(table(spark, base_dir, "listings"))
    query, body = ext.request_columns(listing_params(rows))
    return rows.select("listing_id", query.alias("get_query"), body.alias("post_body"))


def enrich_listings(spark: SparkSession, listings: DataFrame, url: str, method: str = "GET",
                    transport=None, store_path: str | None = None, headers: dict | None = None,
                    schema: T.StructType | None = None) -> DataFrame:
    """Call a location service once per located listing and attach its answer."""
    rows = located_listings(listings).select("listing_id", "latitude", "longitude")
    return ext.enrich(rows, listing_params(rows), url, method, headers=headers,
                      transport=transport, store_path=store_path, schema=schema)


def upper_title(title: str | None) -> str:
    """Example slow per-row function: the title in upper case (Unicode rules);
    a null title is an error."""
    if title is None:
        raise ValueError("title is null")
    return title.upper()


def map_concurrent_job(listings: DataFrame, fn: Callable = upper_title, batch_size: int = 10,
                       timeout: float = 5.0) -> DataFrame:
    return ext.map_concurrent(listings, fn, ["title"], ["listing_id"], batch_size, timeout)


def map_concurrent_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return map_concurrent_job(table(spark, base_dir, "listings"))


PIPE_SCHEMA = T.StructType([T.StructField("pair_id", T.LongType()),
                            T.StructField("score", T.DoubleType()),
                            T.StructField("n_features", T.IntegerType())])


def pipe_rows_to_script(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = table(spark, base_dir, "listing_pairs").select(
        "pair_id", "desc_similarity", "title_similarity", "indoor_match_fraction",
        "image_match_fraction")
    return ext.pipe_rows(pairs, SCORE_SCRIPT, PIPE_SCHEMA)


def concurrent_jobs(spark: SparkSession, trips: DataFrame, keychains: DataFrame,
                    out_path: str | None = None) -> DataFrame:
    """Run trip counts per vendor, keychain sizes and their stored copies at
    the same time; report each job's outcome."""
    out = output_dir(spark, "concurrent_table_jobs", out_path)
    vendor_counts = trips.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("trips"))
    sizes = kc.product_sizes(keychains)
    jobs = {
        "trips_per_vendor": lambda: vendor_counts.count(),
        "keychain_sizes": lambda: sizes.count(),
        "write_trips_per_vendor": lambda: files.write_parquet(vendor_counts, f"{out}/vendors"),
        "write_keychain_sizes": lambda: files.write_parquet(sizes, f"{out}/sizes"),
    }
    outcomes = ext.run_concurrently(jobs)
    rows = [(o["name"], o["ok"], None if o["value"] is None else int(o["value"]), o["error"],
             float(o["seconds"])) for o in outcomes]
    return spark.createDataFrame(rows, "job string, ok boolean, rows bigint, error string, "
                                       "seconds double")


def concurrent_table_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return concurrent_jobs(spark, table(spark, base_dir, "trips"),
                           table(spark, base_dir, "keychains"))


def search_index_job(spark: SparkSession, listings: DataFrame, index: str = "rental_listings",
                     out_path: str | None = None, url: str | None = None,
                     transport: ext.Transport = ext.http_transport) -> DataFrame:
    """Write bulk request files for ``index``, send them to the index at ``url`` if one is
    given, and read the document lines back."""
    out = output_dir(spark, "search_index_export", out_path)
    write_bulk_requests(listings, index, out)
    if url is not None:
        send_bulk(spark, out, url, transport)
    docs = read_bulk_documents(spark, out)
    return docs.select(F.get_json_object("document", "$.listing_id").cast("bigint")
                       .alias("listing_id"), "document")


def search_index_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_index_job(spark, table(spark, base_dir, "listings"))


def warehouse_export_job(spark: SparkSession, terms: DataFrame, out_path: str | None = None
                         ) -> DataFrame:
    """Stage the term dimension (replacing earlier staging) and read it back."""
    out = output_dir(spark, "warehouse_staged_export", out_path)
    stage_for_warehouse(terms, out)
    return read_staged(spark, f"{out}/data", SEARCH_TERMS)


def warehouse_staged_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_export_job(spark, table(spark, base_dir, "search_terms"))


def warehouse_read_job(spark: SparkSession, staging_path: str) -> DataFrame:
    """Read a warehouse table exported as JSON records with the declared schema."""
    return read_staged(spark, staging_path, SEARCH_TERMS)


# Reference SQL (DuckDB) for result checks; tables are views named as the tables.
WAREHOUSE_STAGED_EXPORT_SQL = "SELECT * FROM search_terms"
