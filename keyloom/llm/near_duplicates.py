"""Near-duplicate groups by min-max hashing of word shingles.

Every permutation of the shingle space yields two signature values, its
smallest and its largest image of a document's set, so 64 permutations give
128 values. Bands of four values bring likely pairs together; every link is
then confirmed on the full shingle sets.

Work stays linear in hot groups: documents with equal sets are one class, each
band bucket compares its members with one hub, and only buckets that still
hold several components go on to a pairwise search. What a pair can share is
bounded there by what each of the two shares with their bucket's centre, which
rules out most pairs of near copies that lie just below the limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.tables import corpus_table, stored
from keyloom.llm.words import mix, shingle_hashes, slices, text_buffer, tidy, word_hashes, word_spans
from keyloom.operators.graph import connected_components
from keyloom.session import broadcast_if_small

_BAND_VALUES = 4
_BROADCAST_IDS = 500_000


def _sets(batch, width: int):
    raw, offsets = text_buffer(batch.column(1))
    starts, ends, first = word_spans(raw, offsets)
    return shingle_hashes(word_hashes(raw, starts, ends), first, width)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def min_max_bands(runs: np.ndarray, at: np.ndarray, n_bands: int) -> np.ndarray:
    """One 64-bit key per band for each non-empty segment of ``runs``.

    A band joins the minimum and the maximum of two permutations.
    """
    segments = at[:-1][np.diff(at) > 0]
    keys = np.empty((len(segments), n_bands), np.uint64)
    draws = mix(np.arange(1, n_bands * _BAND_VALUES + 1, dtype=np.uint64))
    for band in range(n_bands):
        key = np.full(len(segments), band, np.uint64)
        for p in range(_BAND_VALUES // 2):
            a, b = draws[band * _BAND_VALUES + 2 * p], draws[band * _BAND_VALUES + 2 * p + 1]
            image = runs * (a | np.uint64(1)) + b
            key = mix(key * np.uint64(31) + np.minimum.reduceat(image, segments))
            key = mix(key * np.uint64(31) + np.maximum.reduceat(image, segments))
        keys[:, band] = key
    return keys


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               width: int = 5, n_bands: int = 32) -> DataFrame:
    """``(id, n_shingles, set_a, set_b, bands)`` for each row of ``docs``.

    ``set_a`` and ``set_b`` together identify the shingle set. A null text or
    one without words has no shingles and no bands.
    """
    @tidy
    def run(batches):
        for batch in slices(batches, text_col):
            runs, at = _sets(batch, width)
            n_docs = batch.num_rows
            sizes, a, b = (np.zeros(n_docs, np.uint64) for _ in range(3))
            for i in np.flatnonzero(np.diff(at)):
                own = np.unique(runs[at[i]:at[i + 1]])
                sizes[i] = len(own)
                a[i] = own.sum(dtype=np.uint64)
                b[i] = mix(own).sum(dtype=np.uint64)
            bands = (min_max_bands(runs, at, n_bands) if len(runs)
                     else np.zeros((0, n_bands), np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes.view(np.int64)), pa.array(a.view(np.int64)),
                 pa.array(b.view(np.int64)), _lists(bands.ravel(), (sizes > 0) * n_bands)],
                ["id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), text_col).mapInArrow(
        run, "id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _shingle_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str,
                  width: int) -> DataFrame:
    """The full shingle set of each document named in ``ids``."""
    @tidy
    def run(batches):
        for batch in slices(batches, text_col):
            runs, at = _sets(batch, width)
            own = [np.unique(runs[at[i]:at[i + 1]]) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(np.concatenate(own), np.array([len(x) for x in own]))],
                ["id", "shingles"])

    wanted = broadcast_if_small(ids.withColumnRenamed("id", id_col), _BROADCAST_IDS)
    return (docs.select(F.col(id_col).cast("long").alias(id_col), text_col)
            .join(wanted, id_col, "left_semi")
            .mapInArrow(run, "id long, shingles array<long>"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have the similarity asked for."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    total = F.size("set_a") + F.size("set_b") - shared
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .where(100 * shared >= percent * total).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 75, n_bands: int = 32) -> DataFrame:
    """Group documents linked by near-equal shingle sets: ``(id, n_shingles, component)``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths. ``component`` is the
    smallest id reachable over links. A pair at exactly 0.75 is missed by all
    32 bands about five times in a million.

    Null or empty texts have no shingles and stand alone. Rows with equal
    texts get equal components. Rows that repeat an id are one document,
    linked through it. A row without an id takes part only through equal sets;
    alone, its component is null. Other columns of ``docs`` are not read.
    """
    rows = stored(signatures(docs, id_col, text_col, width, n_bands), "near-duplicate-signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = stored(rows.where("n_shingles > 0 AND id IS NOT NULL").groupBy(same_set)
                     .agg(F.min("id").alias("class")), "near-duplicate-classes")
    first = classes.select(F.col("class").alias("id"), *same_set)
    banded = rows.join(first, ["id", *same_set], "left_semi").select(
        "id", F.explode("bands").alias("key")).distinct()

    # each bucket's hub is its member with the smallest scrambled id, so that
    # similar documents meet the same few hubs in many buckets
    hubs = (banded.groupBy("key")
            .agg(F.min(F.struct(F.xxhash64("id").alias("draw"), "id")).alias("hub"),
                 F.count(F.lit(1)).alias("members"))
            .where("members > 1").select("key", F.col("hub.id").alias("hub")))
    buckets = stored(banded.join(hubs, "key"), "near-duplicate-buckets")
    met = stored(buckets.where("id != hub").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct(),
        "near-duplicate-hub-pairs")
    sets = stored(_shingle_sets(docs, buckets.select("id").distinct(), id_col, text_col, width)
                  .dropDuplicates(["id"]), "near-duplicate-sets")
    links = stored(_confirmed(met, sets, percent), "near-duplicate-links")
    groups = stored(connected_components(links, src="a", dst="b").select("id", "component"),
                    "near-duplicate-groups")

    # first a few more hubs for members outside a bucket's main component, then
    # every pair that is still undecided
    for pairs in (_main_hub_pairs, _open_pairs):
        members = _open_members(buckets, groups, sets, percent)
        more = pairs(members, sets, percent).join(met, ["a", "b"], "left_anti")
        more = stored(_confirmed(more, sets, percent), "near-duplicate-late-links")
        groups = _merged(groups, more)

    by_class = classes.join(groups.withColumnRenamed("id", "class"), "class", "left").select(
        *same_set, F.coalesce("component", "class").alias("component"))
    return rows.join(by_class, same_set, "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining the components at both ends of each link."""
    if links.isEmpty():
        return groups
    labels = groups.withColumnRenamed("component", "old")
    for end in ("a", "b"):
        links = (links.join(labels.withColumnRenamed("id", end), end, "left")
                 .withColumn(end, F.coalesce("old", end)).drop("old"))
    merged = connected_components(links, src="a", dst="b").select(
        F.col("id").alias("old"), F.col("component").alias("new"))
    alone = merged.join(groups.select(F.col("id").alias("old")), "old", "left_anti")
    known = labels.unionByName(alone.select(F.col("old").alias("id"), "old"))
    return stored(known.join(merged, "old", "left").select(
        "id", F.coalesce("new", "old").alias("component")), "near-duplicate-groups")


def _may_link(percent: int, n: str, other: str, most: str) -> str:
    """Whether sets of ``n`` and ``other`` shingles that share ``most`` would be linked."""
    return f"100 * {most} >= {percent} * ({n} + {other} - {most})"


def _open_members(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members of buckets that hold several components, if they could still be linked.

    A shingle that only one component has cannot be shared with another, so a
    document with ``own`` such shingles of ``n`` shares at most ``n - own``.
    That bound and the smallest set in its bucket rule most documents out.
    """
    placed = buckets.select("key", "id").join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"),
                                       F.max("component").alias("high"))
             .where("low != high").select("key"))
    unsettled = stored(placed.join(mixed, "key").select("key", "id", "component"),
                       "near-duplicate-open")
    shingles = sets.join(unsettled.select("id", "component").distinct(), "id").select(
        "id", "component", F.explode("shingles").alias("shingle"))
    single = (shingles.groupBy("shingle").agg(F.min("component").alias("low"),
                                              F.max("component").alias("high"))
              .where("low = high").select("shingle"))
    alone = shingles.join(single, "shingle", "left_semi").groupBy("id").agg(
        F.count(F.lit(1)).alias("own"))
    bounds = sets.select("id", F.size("shingles").alias("n")).join(alone, "id", "left").select(
        "id", "n", F.coalesce("own", F.lit(0)).alias("own"))
    members = unsettled.join(bounds, "id")
    least = members.groupBy("key").agg(F.min("n").alias("least"))
    members = members.join(least, "key").where(_may_link(
        percent, "n", "greatest(least, n - own)", "(n - own)")).drop("least")
    keys = members.groupBy("id").agg(F.collect_set("key").alias("keys"))
    return stored(members.join(keys, "id"), "near-duplicate-open-members")


def _centred(members: DataFrame) -> DataFrame:
    """``members`` with their bucket's largest component, ``main``, and its ``centre``.

    The centre is the member with the fewest shingles of its own: of many
    near copies, the one that is most like all others.
    """
    sizes = members.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("size"),
        F.min(F.struct("own", F.xxhash64("id").alias("draw"), "id")).alias("centre"))
    main = sizes.groupBy("key").agg(F.max(F.struct("size", "component", "centre")).alias("main")).select(
        "key", F.col("main.component").alias("main"), F.col("main.centre.id").alias("centre"))
    return members.join(main, "key")


def _main_hub_pairs(members: DataFrame, sets: DataFrame, percent: int, n_hubs: int = 8) -> DataFrame:
    """Members outside their bucket's largest component, with its centre and several others inside it."""
    members = _centred(members)
    hubs = members.where("component = main").groupBy("key").agg(F.array_distinct(F.array(
        F.min("centre"), *[F.min(F.struct(F.xxhash64("id", F.lit(i)).alias("draw"), "id"))["id"]
                           for i in range(n_hubs)])).alias("hubs"))
    pairs = members.where("component != main").join(hubs, "key").select(
        "id", F.explode("hubs").alias("hub"))
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _around_centres(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` with ``near`` and ``off``: shingles that they have in and outside their bucket's centre.

    Only shingles that several components have are counted; no others can be
    shared by a pair that is still undecided.
    """
    members = _centred(members)
    shingles = sets.join(members.select("id", "component").distinct(), "id").select(
        "id", "component", F.explode("shingles").alias("shingle"))
    common = (shingles.groupBy("shingle").agg(F.min("component").alias("low"),
                                              F.max("component").alias("high"))
              .where("low != high").select("shingle"))
    shared = stored(shingles.join(common, "shingle", "left_semi").groupBy("id").agg(
        F.collect_list("shingle").alias("shared")), "near-duplicate-shared-sets")
    near = F.size(F.array_intersect("shared", "centre_shared"))
    places = members.select("id", "centre").distinct().join(shared, "id").join(shared.select(
        F.col("id").alias("centre"), F.col("shared").alias("centre_shared")), "centre", "left").select(
        "id", "centre", F.when(F.col("centre_shared").isNull(), 0).otherwise(near).alias("near"),
        F.size("shared").alias("all"))
    return stored(members.join(places, ["id", "centre"]).withColumn("off", F.expr("all - near")),
                  "near-duplicate-centred")


def _open_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs in different components that share a bucket and could be linked, each once."""
    members = _around_centres(members, sets)
    x, y = members.alias("x"), members.alias("y")
    most = "(least(x.near, y.near) + least(x.off, y.off))"
    return x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id"))
                  & (F.col("x.component") != F.col("y.component"))
                  & F.expr(_may_link(percent, "x.n", "y.n", most))
                  & (F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key"))
                  ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the one of each that stays."""
    groups = near_duplicate_groups(corpus_table(spark, base_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles",
                         F.col("component").alias("component_id"),
                         F.expr("id <=> component").alias("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` without the near copies of a document that stays.

    Rows that repeat a ``doc_id`` are reduced to one; rows without one stay.
    """
    kept = (near_duplicate_groups(docs).where("id = component").select(F.col("id").alias("doc_id"))
            .distinct())
    named = docs.join(broadcast_if_small(kept, _BROADCAST_IDS), "doc_id", "left_semi")
    if not docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        named = named.dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id IS NULL"))
