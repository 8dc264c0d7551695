"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: documents start evenly dealt, then move towards
the shards of their neighbours as long as these have room. A last step fills
every shard to its exact quota with documents that have no links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.tables import corpus_table, stored

_BUCKETS = 1024
_LARGEST_PIECE = 1_000_000


def numbered(df: DataFrame, groups: list[str], bucket: Column, order: list[str],
             name: str = "index") -> DataFrame:
    """Add a gapless number from 0 within each group, without one task per group.

    Rows are numbered inside buckets, and each bucket starts where those before
    it in the group end. ``bucket`` must spread large groups.
    """
    df = df.withColumn("_bucket", bucket)
    keys = [*groups, "_bucket"]
    sizes = df.groupBy(keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(keys).orderBy(order)) - 1
    return (df.withColumn("_place", place).join(starts, keys)
            .withColumn(name, F.col("_start") + F.col("_place"))
            .drop("_bucket", "_start", "_place"))


def _spread(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_BUCKETS)).cast("int")


def propagate(edges: DataFrame, n_shards: int, quota: int, max_sweeps: int = 12) -> DataFrame:
    """Shard preference of every linked id: ``(id, lead, shard)``.

    ``edges`` has columns ``a`` and ``b``. In the first sweep ids follow neighbours
    with smaller ids. Later each link draws which end follows the other, all links to
    larger neighbours alike, so that two neighbours never swap places and moves in both
    directions can be exchanged. An id moves when more of the neighbours it follows are
    in the new shard than in its own. Two shards first exchange equally many ids, which
    full ones can do too; then a shard accepts the moves with the largest gains while
    it holds fewer than ``quota`` linked ids.
    """
    ends = stored(edges.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("a").alias("other"))).where("id != other")
        .distinct(), "shard-links")
    nodes = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"), F.min("other").alias("least"))
    # ids with many neighbours come first, so that shards get equally many of them
    rank = (64 - F.floor(F.log2("degree"))).cast("int") * _BUCKETS + _spread("id")
    labels = stored(
        numbered(nodes.withColumn("all", F.lit(0)), ["all"], rank, ["id"])
        .select("id", F.least("id", "least").alias("lead"),
                F.pmod("index", F.lit(n_shards)).cast("int").alias("shard")), "shard-labels")
    still = 0
    for sweep in range(max_sweeps):
        upwards = F.pmod(F.xxhash64(F.least("id", "other"), F.lit(sweep)), F.lit(2)) == 1 if sweep else F.lit(False)
        followed = ends.where((F.col("other") > F.col("id")) == upwards)
        votes = (followed.join(labels.select(F.col("id").alias("other"), F.col("shard").alias("to")),
                               "other").groupBy("id", "to").agg(F.count(F.lit(1)).alias("n")))
        best = (votes.join(labels, "id").groupBy("id").agg(
            F.max(F.struct("n", F.xxhash64("id", "to").alias("draw"), "to")).alias("best"),
            F.coalesce(F.sum(F.expr("CASE WHEN to = shard THEN n END")), F.lit(0)).alias("here"),
            F.first("shard").alias("shard")))
        moves = stored(best.where("best.n > here").select(
            "id", "shard", F.col("best.to").alias("to"),
            (-F.floor(F.log2(F.col("best.n") - F.col("here")))).cast("int").alias("level"),
            _spread("id").alias("part")), "shard-moves")
        if moves.isEmpty():
            still += 1
            if still == 2:
                break
            continue
        still = 0
        back = moves.groupBy(F.col("shard").alias("to"), F.col("to").alias("shard")).agg(
            F.count(F.lit(1)).alias("back"))
        moves = stored(numbered(moves, ["shard", "to"], (F.col("level") + 64) * _BUCKETS + F.col("part"), ["id"])
                       .join(back, ["shard", "to"], "left").select(
                           "id", "to", "level", "part",
                           F.coalesce(F.col("index") < F.col("back"), F.lit(False)).alias("exchanged")), "shard-moves")
        exchanged, moves = moves.where("exchanged").select("id", "to"), moves.where("NOT exchanged")
        held = labels.groupBy(F.col("shard").alias("to")).agg(F.count(F.lit(1)).alias("held"))
        so_far = Window.partitionBy("to").orderBy("level", "part")
        open_parts = (moves.groupBy("to", "level", "part").agg(F.count(F.lit(1)).alias("n"))
                      .withColumn("total", F.sum("n").over(so_far)).join(held, "to", "left")
                      .where(F.col("total") + F.coalesce("held", F.lit(0)) <= quota)
                      .select("to", "level", "part"))
        accepted = moves.join(open_parts, ["to", "level", "part"]).select("id", "to").unionByName(exchanged)
        labels = stored(labels.join(accepted, "id", "left").select(
            "id", "lead", F.coalesce("to", "shard").alias("shard")), "shard-labels")
    return labels


def balanced_shards(rows: DataFrame, edges: DataFrame, n_shards: int, id_col: str = "doc_id"
                    ) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, a gapless number within the shard.

    Row counts of shards differ by one at most. Ids joined by ``edges``
    (``a``, ``b``) share a shard where the quotas allow it. Rows that repeat an
    id, or have none, are placed like any others. Existing columns named
    ``shard`` and ``slot`` are replaced.
    """
    n = rows.count()
    quotas = [n // n_shards + (s < n % n_shards) for s in range(n_shards)]
    labels = propagate(edges, n_shards, max(1, n // n_shards))
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    own = rows.select(F.struct(*columns).alias("row"), F.col(id_col).alias("id"))
    own = own.join(labels, "id", "left")
    kept = numbered(own.where("shard IS NOT NULL"), ["shard"], _spread("lead"), ["lead", "id"], "slot")
    limit = F.get(F.array(*[F.lit(q) for q in quotas]), F.col("shard"))
    placed = stored(own.where("shard IS NULL").withColumn("slot", F.lit(None).cast("long"))
                    .unionByName(kept.withColumn("slot", F.expr("CAST(slot AS long)")))
                    .withColumn("stays", F.coalesce(F.col("slot") < limit, F.lit(False))),
                    "shard-places")
    full = {r.shard: r.n for r in placed.where("stays").groupBy("shard").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    starts, at = [], 0
    for s in range(n_shards):
        starts.append(at)
        at += quotas[s] - full.get(s, 0)
    rest = numbered(placed.where("NOT stays").drop("slot", "shard").withColumn("all", F.lit(0)),
                    ["all"], _spread("id", "row"), ["id", "row"])
    begins = F.array(*[F.lit(s).cast("long") for s in starts])
    shard = F.size(F.filter(begins, lambda s: s <= F.col("index"))) - 1
    held = F.array(*[F.lit(full.get(s, 0)).cast("long") for s in range(n_shards)])
    rest = rest.withColumn("shard", shard).withColumn(
        "slot", F.col("index") - F.get(begins, F.col("shard")) + F.get(held, F.col("shard")))
    return placed.where("stays").select("row.*", "shard", "slot").unionByName(
        rest.select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))


def equal_text_links(rows: DataFrame, digest: str, largest: int) -> DataFrame:
    """Links ``(a, b)`` that join rows of equal ``digest`` in stars of ``largest`` ids or so.

    Larger groups make several stars, since one shard could not hold them.
    """
    groups = (rows.where(F.col("doc_id").isNotNull()).groupBy(digest)
              .agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    pieces = F.ceil(F.col("copies") / largest)
    members = rows.join(groups, digest).select(
        digest, "doc_id", F.pmod(F.xxhash64("doc_id"), pieces).alias("piece"))
    centres = members.groupBy(digest, "piece").agg(F.min("doc_id").alias("b"))
    return members.join(centres, [digest, "piece"]).where("doc_id != b").select(
        F.col("doc_id").alias("a"), "b")


def document_shards(spark: SparkSession, base_dir: str, n_shards: int = 24) -> DataFrame:
    """Deal all documents into shards of equal counts that keep equal texts together.

    A null text counts as an empty one. ``grown_shard`` is null: the shards
    follow row counts, not ids.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = stored(corpus_table(spark, base_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest")), "shard-rows")
    quota = rows.count() // n_shards
    links = equal_text_links(rows, "digest", min(_LARGEST_PIECE, max(2, quota // 2)))
    return balanced_shards(rows, links, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
