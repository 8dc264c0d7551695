"""Declared schemas of the linkage tables and a reader that applies them.

Reading with a declared schema skips schema inference and footer merging, and
fails fast when a producer changes a column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


KEYCHAINS = _schema(
    ("keychain_id", S), ("key_type", S), ("key_value", S),
    ("snapshot_date", T.DateType()), ("updated_at", T.TimestampNTZType()),
)

KEYLINKS = _schema(
    ("source_id", L), ("destination_id", L),
    ("source_key_type", S), ("source_key_value", S),
    ("destination_key_type", S), ("destination_key_value", S),
    ("keylink_type", S), ("match_type", S), ("match_date", S), ("match_confidence_score", S),
)

KEYNODES = _schema(
    ("source_id", L), ("source_key_type", S), ("source_key_value", S),
    ("keylink_type", S), ("match_type", S), ("match_date", S), ("match_confidence_score", S),
)

SEARCH_TERMS = _schema(
    ("search_term_uuid", S), ("search_term_type", S), ("search_term_simple_name", S),
    ("search_term_full_name", S), ("search_term_country", S),
    ("is_strategic_destination", T.BooleanType()), ("geo_id", L),
)

STAY_BOOKING = _schema(
    ("search_term_uuid", S), ("stay_date", T.DateType()), ("dateid", I),
    ("bookings", L), ("booked_nights", L), ("gross_booking_value", D),
)

STAY_SUPPLY = _schema(
    ("search_term_uuid", S), ("stay_date", T.DateType()), ("dateid", I), ("monthid", I),
    ("listed_units", L), ("available_units", L), ("avg_nightly_rate", D),
)

STAY_VISITORS = _schema(
    ("search_term_uuid", S), ("stay_date", T.DateType()), ("dateid", I),
    ("event_date", T.DateType()), ("unique_visitors", L), ("searches", L),
)

TERM_AFFINITIES = _schema(("search_term_uuid", S), ("affinity", S), ("world_percentile", S))

LISTINGS = _schema(
    ("listing_id", L), ("channel", S), ("title", S), ("description", S), ("color", S),
    ("property_type", S), ("bedrooms", I), ("bathrooms", D), ("sleeps", I),
    ("latitude", D), ("longitude", D), ("lang", S),
)

PAIR_FEATURES = (
    "bedroom_diff", "bathroom_diff", "sleeps_diff", "source_attribute_area",
    "matched_attribute_area", "latlong_distance", "indoor_match_fraction",
    "image_match_fraction", "desc_similarity", "title_similarity",
)

LISTING_PAIRS = _schema(
    ("pair_id", L), ("split", S), ("source_listing_id", L), ("matched_listing_id", L),
    ("rental_heading", S), ("listing_title", S),
    ("rental_heading_translated", S), ("listing_title_translated", S),
    *[(c, S) for c in PAIR_FEATURES],
    ("label", S),
)

TRIPS = _schema(
    ("trip_id", L), ("vendor_id", S),
    ("pickup_datetime", T.TimestampNTZType()), ("dropoff_datetime", T.TimestampNTZType()),
    ("pickup_longitude", S), ("pickup_latitude", S),
    ("dropoff_longitude", S), ("dropoff_latitude", S),
    ("passenger_count", I), ("trip_distance", D), ("fare_amount", D),
    ("ingested_at", T.TimestampNTZType()),
)

NEIGHBORHOODS = _schema(("region_id", L), ("borough", S), ("geojson", S))

KEYCHAIN_ADDRESSES = _schema(("keychain_id", S), ("channel", S), ("address", S))

SCHEMAS: dict[str, T.StructType] = {
    "keychains": KEYCHAINS,
    "keylinks": KEYLINKS,
    "keynodes": KEYNODES,
    "search_terms": SEARCH_TERMS,
    "stay_booking": STAY_BOOKING,
    "stay_supply": STAY_SUPPLY,
    "stay_visitors": STAY_VISITORS,
    "term_affinities": TERM_AFFINITIES,
    "listings": LISTINGS,
    "listing_pairs": LISTING_PAIRS,
    "trips": TRIPS,
    "neighborhoods": NEIGHBORHOODS,
    "keychain_addresses": KEYCHAIN_ADDRESSES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
