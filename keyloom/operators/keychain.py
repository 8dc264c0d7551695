"""Keychain operators.

A keychain is every identifier known for one entity, stored long as
``(keychain_id, key_type, key_value)`` rows. These operators pivot keychains
into per-type lists, measure how many combinations each would expand to, and
expand only the keychains whose size is within a cap. Sizes are counted with
partial aggregation before anything is collected or exploded, so a hot
keychain that would blow up never reaches a single task as a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.operators.similarity import similar_sets
from keyloom.session import broadcast_if_small, cut_lineage

# The eight identifier types expanded by the pivot jobs, in output order.
PIVOT_TYPES = (
    "UNIT_UUID", "PARCEL_ID", "CHANNEL_A_PROPERTY_ID", "CHANNEL_B_PROPERTY_ID",
    "CHANNEL_C_PROPERTY_ID", "MLS_SALES_ID", "MLS_LISTING_ID", "NATIVE_PROPERTY_ID",
)
# Types kept as lists (not expanded) by the pivot-and-expand job.
PIVOT_LIST_TYPES = ("PARCEL_ID", "CHANNEL_A_PROPERTY_ID")

SIZE_TYPE = T.DecimalType(38, 0)


def _one() -> Column:
    return F.lit(1).cast(SIZE_TYPE)


def exact_product(factors: Sequence[Column]) -> Column:
    """Product of whole-number columns as decimal(38,0); null once it overflows."""
    acc = _one()
    for f in factors:
        acc = F.try_multiply(acc, f.cast(SIZE_TYPE))
    return acc


def filter_keys(df: DataFrame, include: Sequence[str], exclude: Sequence[str] = (),
                keychain_id: str | None = None, type_col: str = "key_type",
                id_col: str = "keychain_id") -> DataFrame:
    """Keep rows whose type is exactly in ``include`` and not in ``exclude``.

    A null type never passes. With ``keychain_id`` only that keychain's rows stay.
    """
    cond = F.col(type_col).isin(list(include))
    if exclude:
        cond = cond & ~F.col(type_col).isin(list(exclude))
    if keychain_id is not None:
        cond = cond & (F.col(id_col) == F.lit(keychain_id))
    return df.where(cond)


def composite_key(df: DataFrame, type_col: str = "key_type", value_col: str = "key_value",
                  out: str = "composite_key") -> DataFrame:
    """Add ``type:value``; null when either part is null (``concat``, not ``concat_ws``)."""
    return df.withColumn(out, F.concat(F.col(type_col), F.lit(":"), F.col(value_col)))


def type_column(t: str) -> str:
    return t.lower()


def pivot_lists(df: DataFrame, types: Sequence[str], id_col: str = "keychain_id",
                type_col: str = "key_type", value_col: str = "key_value") -> DataFrame:
    """One row per keychain with one ascending value list per listed type.

    Rows of other types are ignored. Null values drop, empty text stays,
    repeated rows repeat values, and a type with no value gives ``[]``. The
    lists come from one grouped aggregation with a fixed column list, so no
    extra job discovers pivot values and an absent type still gets its column.
    """
    rows = filter_keys(df, types, type_col=type_col)
    aggs = [
        F.array_sort(F.collect_list(F.when(F.col(type_col) == t, F.col(value_col))))
        .alias(type_column(t))
        for t in types
    ]
    return rows.groupBy(id_col).agg(*aggs)


def expansion_sizes(df: DataFrame, types: Sequence[str], expanded: Sequence[str],
                    id_col: str = "keychain_id", type_col: str = "key_type",
                    value_col: str = "key_value") -> DataFrame:
    """Rows each keychain would expand to: product of max(1, values) over ``expanded``.

    Only keychains with a row of one of ``types`` appear. Counting is a partial
    aggregation, so a hot keychain costs one counter per task, not a list.
    """
    rows = filter_keys(df, types, type_col=type_col)
    counts = [
        F.count(F.when(F.col(type_col) == t, F.col(value_col))).alias(type_column(t))
        for t in expanded
    ]
    sized = rows.groupBy(id_col).agg(*counts)
    size = exact_product([F.greatest(F.col(type_column(t)), F.lit(1)) for t in expanded])
    return sized.select(id_col, size.alias("combinations"))


def explode_lists(wide: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every combination of the listed array columns; an empty list gives one null."""
    out = wide
    for c in columns:
        out = out.withColumn(c, F.explode_outer(c))
    return out


def without_keys(df: DataFrame, keys: DataFrame, id_col: str = "keychain_id",
                 max_broadcast: int = 1_000_000) -> DataFrame:
    """Rows whose id is not in ``keys``. Oversized keychains are usually few,
    so the key set is broadcast when a bounded count shows it small and the
    large side is not shuffled for this step."""
    return df.join(broadcast_if_small(keys.select(id_col), max_broadcast), id_col, "left_anti")


def split_by_cap(sizes: DataFrame, cap: int, id_col: str = "keychain_id"
                 ) -> tuple[DataFrame, DataFrame]:
    """Split keychain sizes into those within ``cap`` and those above it.

    An overflowed (null) size is above any cap.
    """
    over = F.col("combinations").isNull() | (F.col("combinations") > F.lit(cap).cast(SIZE_TYPE))
    return sizes.where(~over).select(id_col), sizes.where(over)


def pivot_expand(df: DataFrame, types: Sequence[str] = PIVOT_TYPES,
                 list_types: Sequence[str] = PIVOT_LIST_TYPES, cap: int = 1_000_000,
                 id_col: str = "keychain_id", type_col: str = "key_type",
                 value_col: str = "key_value") -> tuple[DataFrame, DataFrame]:
    """Pivot keychains to per-type lists and expand all but ``list_types``.

    Returns ``(expanded, oversized)``. Keychains whose expansion would exceed
    ``cap`` rows are not expanded at all; they are returned in ``oversized``
    with their exact size (null when it overflows decimal(38,0)).
    """
    expanded_types = [t for t in types if t not in list_types]
    sizes = expansion_sizes(df, types, expanded_types, id_col, type_col, value_col)
    _, oversized = split_by_cap(sizes, cap, id_col)
    return expand_excluding(df, oversized, types, list_types, id_col, type_col,
                            value_col), oversized


def expand_excluding(df: DataFrame, oversized: DataFrame, types: Sequence[str] = PIVOT_TYPES,
                     list_types: Sequence[str] = PIVOT_LIST_TYPES, id_col: str = "keychain_id",
                     type_col: str = "key_type", value_col: str = "key_value") -> DataFrame:
    """The expansion of :func:`pivot_expand` for every keychain not listed in
    ``oversized`` (for example a stored side table from an earlier step)."""
    expanded_types = [t for t in types if t not in list_types]
    kept = without_keys(df, oversized, id_col)
    wide = pivot_lists(kept, types, id_col, type_col, value_col)
    out = explode_lists(wide, [type_column(t) for t in expanded_types])
    return out.select(id_col, *[type_column(t) for t in types])


def type_counts(df: DataFrame, id_col: str = "keychain_id", type_col: str = "key_type",
                value_col: str = "key_value") -> DataFrame:
    """Rows per (keychain, type) among rows with a non-null type and value."""
    return (df.where(F.col(type_col).isNotNull() & F.col(value_col).isNotNull())
              .groupBy(id_col, type_col).agg(F.count(F.lit(1)).alias("n")))


def product_sizes(df: DataFrame, id_col: str = "keychain_id", type_col: str = "key_type",
                  value_col: str = "key_value") -> DataFrame:
    """Exact combination count per keychain, before any expansion.

    Types are taken as stored. ``combinations`` is the product over the
    keychain's types of its row count of that type, as decimal(38,0); it is
    null and ``overflow`` true when the product exceeds 10^38 - 1.
    """
    counts = type_counts(df, id_col, type_col, value_col)
    per_key = counts.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_types"),
        F.sum("n").alias("n_values"),
        F.collect_list("n").alias("_counts"),
    )
    size = F.aggregate("_counts", _one(), lambda acc, n: F.try_multiply(acc, n.cast(SIZE_TYPE)))
    return per_key.select(
        id_col,
        F.col("n_types").cast("bigint").alias("n_types"),
        F.col("n_values").cast("bigint").alias("n_values"),
        size.alias("combinations"),
        size.isNull().alias("overflow"),
    )


def count_oversized(sizes: DataFrame, threshold: int = 10_000_000_000,
                    id_col: str = "keychain_id") -> DataFrame:
    """One row: keychains above ``threshold`` (overflow counts as above), all
    keychains with a size, and the largest size that did not overflow."""
    over = F.col("overflow") | (F.col("combinations") > F.lit(threshold).cast(SIZE_TYPE))
    return sizes.agg(
        F.count_distinct(F.when(over, F.col(id_col))).alias("oversized"),
        F.count_distinct(id_col).alias("keychains"),
        F.max("combinations").alias("largest"),
    )


def size_profile(sizes: DataFrame) -> DataFrame:
    """Count, nulls, mean, sample stddev, min and max of ``n_values`` and
    ``combinations``; overflowed sizes are left out and counted as null."""
    measures = []
    for name in ("n_values", "combinations"):
        v = F.col(name).cast(SIZE_TYPE)
        measures.append(sizes.agg(
            F.lit(name).alias("measure"),
            F.count(v).alias("count"),
            F.count_if(v.isNull()).alias("n_null"),
            F.avg(v.cast("double")).alias("mean"),
            F.stddev_samp(v.cast("double")).alias("stddev"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        ))
    return measures[0].unionByName(measures[1])


def oversized_combinations(df: DataFrame, cap: int = 10_000, id_col: str = "keychain_id",
                           type_col: str = "key_type", value_col: str = "key_value"
                           ) -> DataFrame:
    """``(keychain_id, size)`` of keychains with more than ``cap`` combinations
    over the types they have (overflowed sizes included, as null)."""
    sizes = product_sizes(df, id_col, type_col, value_col)
    return sizes.where(F.col("overflow") | (F.col("combinations") > F.lit(cap))).select(
        id_col, F.col("combinations").alias("size"))


def key_combinations(df: DataFrame, cap: int = 10_000, id_col: str = "keychain_id",
                     type_col: str = "key_type", value_col: str = "key_value",
                     oversized: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per keychain, every combination of one value per type it has, as maps.

    Types are the keychain's own (as stored). Values keep every character,
    since each combination is a ``map<type, value>`` rather than packed text.
    Keychains whose product exceeds ``cap`` are returned in the side output
    ``(keychain_id, size)`` instead; pass ``oversized`` when that table is
    already stored.
    """
    if oversized is None:
        oversized = oversized_combinations(df, cap, id_col, type_col, value_col)
    rows = without_keys(df.where(F.col(type_col).isNotNull() & F.col(value_col).isNotNull()),
                        oversized, id_col)
    per_type = rows.groupBy(id_col, type_col).agg(F.collect_list(value_col).alias("vals"))
    groups = per_type.groupBy(id_col).agg(
        F.collect_list(F.struct(F.col(type_col).alias("t"), F.col("vals").alias("v"))).alias("g"))
    start = F.array(F.create_map().cast("map<string,string>"))
    combos = F.aggregate(
        "g", start,
        lambda acc, g: F.flatten(F.transform(
            acc, lambda m: F.transform(g["v"], lambda v: F.map_concat(m, F.create_map(g["t"], v))))),
    )
    out = groups.select(id_col, combos.alias("combinations"))
    return out.withColumn("n_combinations", F.size("combinations").cast("bigint")), oversized


def values_of_one(df: DataFrame, keychain_id: str, types: Sequence[str],
                  id_col: str = "keychain_id", type_col: str = "key_type",
                  value_col: str = "key_value") -> DataFrame:
    """Rows of one keychain with a listed type and a non-null value."""
    return filter_keys(df, types, keychain_id=keychain_id, type_col=type_col,
                       id_col=id_col).where(F.col(value_col).isNotNull())


def cross_product_one(df: DataFrame, keychain_id: str, types: Sequence[str] = PIVOT_TYPES,
                      cap: int = 1_000_000, id_col: str = "keychain_id",
                      type_col: str = "key_type", value_col: str = "key_value") -> DataFrame:
    """Cartesian product of one keychain's values over ``types``, without an id.

    Empty when the keychain lacks any type. Raises ``ValueError`` naming the
    size when the product exceeds ``cap``, before anything is expanded. The
    size check pulls at most ``len(types)`` counts to the driver.
    """
    rows = values_of_one(df, keychain_id, types, id_col, type_col, value_col)
    counts = dict(rows.groupBy(type_col).count().collect())
    cols = [type_column(t) for t in types]
    if any(counts.get(t, 0) == 0 for t in types):
        empty = df.sparkSession.createDataFrame(
            [], T.StructType([T.StructField(c, T.StringType()) for c in cols]))
        return empty
    size = 1
    for t in types:
        size *= counts[t]
    if size > cap:
        raise ValueError(
            f"keychain {keychain_id} expands to {size} combinations, above the cap of {cap}")
    wide = rows.groupBy(id_col).agg(*[
        F.collect_list(F.when(F.col(type_col) == t, F.col(value_col))).alias(type_column(t))
        for t in types
    ])
    out = wide
    for i, c in enumerate(cols):
        out = out.withColumn(c, F.explode(c))
        if i == 1 and size > 100_000:
            # spread a large product over tasks before the remaining expansions
            out = out.repartition(max(1, min(size // 50_000, 2000)))
    return out.select(*cols)


def value_tokens(value: Column) -> Column:
    """Lower-case, then split at every character that is not an ASCII letter,
    digit or underscore, dropping empty pieces."""
    return F.filter(F.split(F.lower(value), r"[^a-z0-9_]+"), lambda t: t != F.lit(""))


def word_bigrams(tokens: Column) -> Column:
    """Consecutive token pairs joined by one space; ``[]`` for fewer than two."""
    pairs = F.transform(F.sequence(F.lit(0), F.size(tokens) - 2),
                        lambda i: F.concat(tokens[i], F.lit(" "), tokens[i + 1]))
    return F.when(F.size(tokens) >= 2, pairs).otherwise(F.array().cast("array<string>"))


def trigram_set(text: Column) -> Column:
    """Ascending distinct substrings of exactly three characters; ``[]`` if shorter."""
    grams = F.transform(F.sequence(F.lit(1), F.length(text) - 2),
                        lambda i: F.substring(text, i, 3))
    return F.when(F.length(text) >= 3, F.array_sort(F.array_distinct(grams))) \
            .otherwise(F.array().cast("array<string>"))


def plain_address(address: Column) -> Column:
    """Only ASCII letters and digits are kept, then lower-cased."""
    return F.lower(F.regexp_replace(address, r"[^A-Za-z0-9]", ""))


def address_matches(addresses: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(keychain_a, keychain_b, similarity)``: keychains ``a < b`` with nearly the same address.

    Addresses are compared by their trigram sets, each different set once however
    many keychains share it; the best similarity over a pair's addresses counts.
    Addresses without trigrams match nothing.
    """
    owned = addresses.select("keychain_id", trigram_set(plain_address(F.col("address"))).alias("trigrams")).where(
        F.size("trigrams") > 0).select(
        "keychain_id", "trigrams", F.md5(F.array_join("trigrams", "")).alias("set")).distinct()
    owned = cut_lineage(owned)
    sets = owned.groupBy("set").agg(F.first("trigrams").alias("trigrams"))
    near = similar_sets(sets, "set", "trigrams", similarity)
    a, b = (owned.select(F.col("set").alias(s), F.col("keychain_id").alias(f"k{s}")) for s in "ab")
    across = near.join(a, "a").join(b, "b").where("ka != kb")
    same = a.join(b, F.col("a") == F.col("b")).where("ka < kb").withColumn("similarity", F.lit(1.0))
    return across.select("ka", "kb", "similarity").unionByName(same.select("ka", "kb", "similarity")).groupBy(
        F.least("ka", "kb").alias("keychain_a"), F.greatest("ka", "kb").alias("keychain_b")).agg(
        F.max("similarity").alias("similarity"))


def address_trigrams(df: DataFrame, id_col: str = "keychain_id", type_col: str = "key_type",
                     value_col: str = "key_value", address_type: str = "ADDRESS") -> DataFrame:
    """Trigram sets of normalised address values, one row per (keychain, address).

    Normalising deletes every character that is not an ASCII letter or digit,
    then lower-cases.
    """
    norm = plain_address(F.col(value_col))
    addrs = (df.where((F.col(type_col) == address_type) & F.col(value_col).isNotNull())
               .select(id_col, norm.alias("address")).distinct())
    return addrs.withColumn("trigrams", trigram_set(F.col("address")))
