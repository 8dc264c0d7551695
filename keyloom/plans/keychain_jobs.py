"""Keychain jobs: pivot, size audit, combinations, snapshots and value tokens.

Each ``*_job`` function takes explicit paths and parameters; the two-argument
functions ``(spark, base_dir)`` run the job on the tables in ``base_dir`` with
the standard parameters and return its result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.operators import keychain as kc
from keyloom.plans.common import output_dir, table
from keyloom.sources import files
from keyloom.sources.tables import KEYCHAINS, table_path


def pivot_expand_job(spark: SparkSession, keychains_path: str,
                     types: Sequence[str] = kc.PIVOT_TYPES, cap: int = 1_000_000,
                     out_path: str | None = None,
                     list_types: Sequence[str] = kc.PIVOT_LIST_TYPES) -> DataFrame:
    """Expand keychains into identifier combinations and store them.

    Writes ``<out>/expanded`` (replacing earlier output) and the ids and sizes
    of keychains above ``cap`` to ``<out>/oversized``; returns the stored
    expansion.
    """
    out = output_dir(spark, "keychain_pivot_expand", out_path)
    df = spark.read.schema(KEYCHAINS).parquet(keychains_path)
    expanded_types = [t for t in types if t not in list_types]
    sizes = kc.expansion_sizes(df, types, expanded_types)
    files.write_parquet(kc.split_by_cap(sizes, cap)[1], f"{out}/oversized")
    oversized = spark.read.parquet(f"{out}/oversized")
    files.write_parquet(kc.expand_excluding(df, oversized, types, list_types), f"{out}/expanded")
    return spark.read.parquet(f"{out}/expanded")


def keychain_pivot_expand(spark: SparkSession, base_dir: str) -> DataFrame:
    return pivot_expand_job(spark, table_path(base_dir, "keychains"))


def keychain_oversized_keychains(spark: SparkSession, base_dir: str,
                                 cap: int = 1_000_000) -> DataFrame:
    """Keychains whose pivot expansion would exceed ``cap`` rows, with the
    exact size (null when beyond decimal(38,0)): the side table of the
    expansion, for review before raising a cap."""
    df = table(spark, base_dir, "keychains")
    expanded = [t for t in kc.PIVOT_TYPES if t not in kc.PIVOT_LIST_TYPES]
    sizes = kc.expansion_sizes(df, kc.PIVOT_TYPES, expanded)
    return kc.split_by_cap(sizes, cap)[1]


def keychain_type_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return kc.pivot_lists(table(spark, base_dir, "keychains"), kc.PIVOT_TYPES)


def keychain_product_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return kc.product_sizes(table(spark, base_dir, "keychains"))


def oversized_keychain_count(spark: SparkSession, base_dir: str,
                             threshold: int = 10_000_000_000) -> DataFrame:
    return kc.count_oversized(keychain_product_sizes(spark, base_dir), threshold)


def keychain_size_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return kc.size_profile(keychain_product_sizes(spark, base_dir))


def combinations_job(spark: SparkSession, keychains: DataFrame, cap: int = 10_000,
                     out_path: str | None = None) -> DataFrame:
    """Per-keychain combination lists; keychains above ``cap`` go to ``<out>/oversized``."""
    out = output_dir(spark, "keychain_combinations", out_path)
    files.write_parquet(kc.oversized_combinations(keychains, cap), f"{out}/oversized")
    stored = spark.read.parquet(f"{out}/oversized")
    return kc.key_combinations(keychains, cap, oversized=stored)[0]


def keychain_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return combinations_job(spark, table(spark, base_dir, "keychains"))


def combination_json_schema(types: Sequence[str] = kc.PIVOT_TYPES) -> T.StructType:
    return T.StructType([T.StructField("keychain_id", T.StringType())] +
                        [T.StructField(kc.type_column(t), T.StringType()) for t in types])


def combination_json_job(spark: SparkSession, keychains: DataFrame,
                         types: Sequence[str] = kc.PIVOT_TYPES, cap: int = 1_000_000,
                         out_path: str | None = None) -> DataFrame:
    """Write one JSON object per combination (absent types as explicit nulls),
    list keychains above ``cap`` aside, and read the objects back."""
    out = output_dir(spark, "keychain_combination_json", out_path)
    sizes = kc.expansion_sizes(keychains, types, types)
    files.write_parquet(kc.split_by_cap(sizes, cap)[1], f"{out}/oversized")
    expanded = kc.expand_excluding(keychains, spark.read.parquet(f"{out}/oversized"), types, ())
    cols = ["keychain_id", *[kc.type_column(t) for t in types]]
    doc = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    # objects repeat their names and values, so packed files are far smaller; each stays one task's work to read
    expanded.select(doc.alias("value")).write.mode("overwrite").option("compression", "gzip").option(
        "maxRecordsPerFile", 2_000_000).text(f"{out}/objects")
    return spark.read.schema(combination_json_schema(types)).json(f"{out}/objects")


def keychain_combination_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return combination_json_job(spark, table(spark, base_dir, "keychains"))


def largest_complete_keychain(keychains: DataFrame, types: Sequence[str] = kc.PIVOT_TYPES,
                              cap: int = 1_000_000) -> str | None:
    """Among keychains with a value of every listed type and a product within
    ``cap``, the one with the largest product (ties to the smallest id)."""
    counts = (kc.filter_keys(keychains, types).where(F.col("key_value").isNotNull())
                .groupBy("keychain_id", "key_type").count())
    sizes = counts.groupBy("keychain_id").agg(
        F.count(F.lit(1)).alias("n_types"),
        F.aggregate(F.collect_list("count"), F.lit(1).cast(kc.SIZE_TYPE),
                    lambda a, n: F.try_multiply(a, n.cast(kc.SIZE_TYPE))).alias("size"))
    best = (sizes.where((F.col("n_types") == len(types)) & (F.col("size") <= cap))
                 .orderBy(F.desc("size"), "keychain_id").select("keychain_id").first())
    return best[0] if best else None


def single_keychain_product(spark: SparkSession, base_dir: str) -> DataFrame:
    keychains = table(spark, base_dir, "keychains")
    chosen = largest_complete_keychain(keychains)
    return kc.cross_product_one(keychains, chosen if chosen is not None else "", kc.PIVOT_TYPES)


def snapshot_scan_job(spark: SparkSession, store_path: str, snapshot_date: str,
                      include: Sequence[str], exclude: Sequence[str] = (),
                      keychain_id: str | None = None) -> DataFrame:
    """Read one snapshot of the stored keychains, keeping listed key types."""
    df = files.scan_snapshot(spark, store_path, KEYCHAINS, "snapshot_date",
                             F.lit(snapshot_date).cast("date"))
    return kc.filter_keys(df, include, exclude, keychain_id).select(*KEYCHAINS.fieldNames())


def keychain_snapshot_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    store = output_dir(spark, "keychain_snapshots", None)
    files.store_snapshots(table(spark, base_dir, "keychains"), store)
    return snapshot_scan_job(spark, store, "2024-06-30", kc.PIVOT_TYPES, ("MLS",))


def type_split_job(spark: SparkSession, keychains: DataFrame, out_path: str | None = None
                   ) -> DataFrame:
    """Write every key type's rows to its own folder in one pass, then report
    each stored type, its lower-cased dataset name and its row count."""
    out = output_dir(spark, "keychain_type_split", out_path)
    rows = keychains.where(F.col("key_type").isNotNull())
    # the folder name has a prefix, since an empty one would read back as null
    files.write_parquet(rows.withColumn("dataset", F.concat(F.lit("type-"), "key_type")), out,
                        partition_by=["dataset"])
    stored = spark.read.schema(KEYCHAINS).parquet(out)
    return (stored.groupBy("key_type").agg(F.count(F.lit(1)).alias("rows"))
                  .select("key_type", F.lower("key_type").alias("dataset_name"), "rows"))


def keychain_type_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_split_job(spark, table(spark, base_dir, "keychains"))


def keychain_composite_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    df = table(spark, base_dir, "keychains").select("keychain_id", "key_type", "key_value")
    return kc.composite_key(df)


def value_tokens(keychains: DataFrame) -> DataFrame:
    return (keychains.where(F.col("key_value").isNotNull())
                     .select("keychain_id", "key_type", "key_value",
                             kc.value_tokens(F.col("key_value")).alias("tokens")))


def keychain_value_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_tokens(table(spark, base_dir, "keychains"))


KEYCHAIN_FILE_SCHEMA = T.StructType([
    T.StructField("keychain_id", T.StringType()), T.StructField("key_type", T.StringType()),
    T.StructField("key_value", T.StringType()),
])


def value_bigrams_from_file(spark: SparkSession, path: str, sep: str = "\t",
                            null_value: str = "\\N") -> DataFrame:
    """Word bigrams of identifier values read from a delimited keychain file
    whose nulls are written as ``null_value``."""
    df = files.scan_delimited(spark, path, sep=sep, schema=KEYCHAIN_FILE_SCHEMA,
                              null_value=null_value)
    return value_tokens(df).withColumn("bigrams", kc.word_bigrams(F.col("tokens")))


def keychain_value_trigram_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return kc.address_trigrams(table(spark, base_dir, "keychains"))


def keychain_address_matches(spark: SparkSession, base_dir: str, similarity: float = 0.8) -> DataFrame:
    return kc.address_matches(table(spark, base_dir, "keychain_addresses"), similarity)


# Reference SQL (DuckDB) for result checks; tables are views named as the tables.
KEYCHAIN_COMPOSITE_KEYS_SQL = """
SELECT keychain_id, key_type, key_value, key_type || ':' || key_value AS composite_key
FROM keychains
"""

KEYCHAIN_PRODUCT_SIZES_SQL = """
WITH c AS (
  SELECT keychain_id, key_type, count(*) AS n FROM keychains
  WHERE key_type IS NOT NULL AND key_value IS NOT NULL GROUP BY 1, 2)
SELECT keychain_id, count(*)::BIGINT AS n_types, sum(n)::BIGINT AS n_values,
       CAST(list_reduce(list(n::HUGEINT), lambda a, b: a * b) AS DECIMAL(38,0)) AS combinations,
       false AS overflow
FROM c GROUP BY 1
"""

OVERSIZED_KEYCHAIN_COUNT_SQL = f"""
WITH s AS ({KEYCHAIN_PRODUCT_SIZES_SQL})
SELECT count(DISTINCT keychain_id) FILTER (WHERE combinations > 10000000000)::BIGINT AS oversized,
       count(DISTINCT keychain_id)::BIGINT AS keychains,
       max(combinations) AS largest
FROM s
"""

KEYCHAIN_TYPE_SPLIT_SQL = """
SELECT key_type, lower(key_type) AS dataset_name, count(*)::BIGINT AS rows
FROM keychains WHERE key_type IS NOT NULL GROUP BY 1
"""

KEYCHAIN_SNAPSHOT_SCAN_SQL = """
SELECT keychain_id, key_type, key_value, snapshot_date, updated_at FROM keychains
WHERE snapshot_date = DATE '2024-06-30'
  AND key_type IN ('UNIT_UUID', 'PARCEL_ID', 'CHANNEL_A_PROPERTY_ID', 'CHANNEL_B_PROPERTY_ID',
                   'CHANNEL_C_PROPERTY_ID', 'MLS_SALES_ID', 'MLS_LISTING_ID', 'NATIVE_PROPERTY_ID')
  AND key_type <> 'MLS'
"""

_TYPES_SQL = ("'UNIT_UUID', 'PARCEL_ID', 'CHANNEL_A_PROPERTY_ID', 'CHANNEL_B_PROPERTY_ID', "
              "'CHANNEL_C_PROPERTY_ID', 'MLS_SALES_ID', 'MLS_LISTING_ID', 'NATIVE_PROPERTY_ID'")


def _list_sql(t: str) -> str:
    return (f"list_sort(coalesce(list(key_value) FILTER (WHERE key_type = '{t}' "
            f"AND key_value IS NOT NULL), []::VARCHAR[])) AS {t.lower()}")


KEYCHAIN_TYPE_LISTS_SQL = (
    "SELECT keychain_id, "
    + ", ".join(_list_sql(t) for t in kc.PIVOT_TYPES)
    + f" FROM keychains WHERE key_type IN ({_TYPES_SQL}) GROUP BY keychain_id"
)

KEYCHAIN_PIVOT_EXPAND_SQL = f"""
WITH l AS ({KEYCHAIN_TYPE_LISTS_SQL}),
sz AS (
  SELECT *, greatest(len(unit_uuid), 1)::HUGEINT * greatest(len(channel_b_property_id), 1)
          * greatest(len(channel_c_property_id), 1) * greatest(len(mls_sales_id), 1)
          * greatest(len(mls_listing_id), 1) * greatest(len(native_property_id), 1) AS n
  FROM l),
ok AS (SELECT * FROM sz WHERE n <= 1000000)
SELECT keychain_id, u.v AS unit_uuid, parcel_id, channel_a_property_id,
       b.v AS channel_b_property_id, c.v AS channel_c_property_id, s.v AS mls_sales_id,
       ml.v AS mls_listing_id, np.v AS native_property_id
FROM ok
CROSS JOIN unnest(CASE WHEN len(unit_uuid) = 0 THEN [NULL]::VARCHAR[] ELSE unit_uuid END) u(v)
CROSS JOIN unnest(CASE WHEN len(channel_b_property_id) = 0 THEN [NULL]::VARCHAR[]
                  ELSE channel_b_property_id END) b(v)
CROSS JOIN unnest(CASE WHEN len(channel_c_property_id) = 0 THEN [NULL]::VARCHAR[]
                  ELSE channel_c_property_id END) c(v)
CROSS JOIN unnest(CASE WHEN len(mls_sales_id) = 0 THEN [NULL]::VARCHAR[] ELSE mls_sales_id END) s(v)
CROSS JOIN unnest(CASE WHEN len(mls_listing_id) = 0 THEN [NULL]::VARCHAR[]
                  ELSE mls_listing_id END) ml(v)
CROSS JOIN unnest(CASE WHEN len(native_property_id) = 0 THEN [NULL]::VARCHAR[]
                  ELSE native_property_id END) np(v)
"""

KEYCHAIN_ADDRESS_MATCHES_SQL = """
WITH n AS (
  SELECT DISTINCT keychain_id, lower(regexp_replace(address, '[^A-Za-z0-9]', '', 'g')) AS t
  FROM keychain_addresses WHERE address IS NOT NULL),
g AS (SELECT keychain_id, list_distinct([t[i:i + 2] FOR i IN range(1, len(t) - 1)]) AS s FROM n WHERE len(t) > 2),
p AS (
  SELECT a.keychain_id AS ka, b.keychain_id AS kb, len(list_intersect(a.s, b.s)) AS i, len(a.s) + len(b.s) AS n
  FROM g a JOIN g b ON a.keychain_id < b.keychain_id AND 5 * len(a.s) >= 4 * len(b.s)
                       AND 5 * len(b.s) >= 4 * len(a.s))
SELECT ka AS keychain_a, kb AS keychain_b, max(i / (n - i)) AS similarity FROM p WHERE 5 * i >= 4 * (n - i) GROUP BY 1, 2
"""
