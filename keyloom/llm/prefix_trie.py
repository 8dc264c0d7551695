"""The trie of conversation prefixes: where conversations share their first turns.

A prefix is known by a 128-bit digest that grows turn by turn, so texts are read
once and never shuffled. A count-min sketch over the digests screens them: where
it counts one, the prefix belongs to a single conversation, and so does all that
follows. Such tails become nodes where they are; only the prefixes that may be
shared are grouped by digest.

Sums over subtrees need no walk through the trie. Every node belongs to the
smallest conversation that passes it, and a conversation that owns a node owns
all deeper ones on its path. So each conversation adds what it owns from some
depth on to the nodes above, and one aggregation by digest finishes the sums.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.tables import stored

#: Cells of one row of the sketch, at most: two rows of so many bits are sent to every task.
MAX_CELLS = 1 << 26


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and depth, the textless depth 0 included."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    read = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("level"), "turn",
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"),
        F.length(text).cast("long").alias("chars"))
    ids = read.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long")))
    tops = ids.distinct().select("conv_id", F.lit(0).alias("level"), F.lit(0).alias("x"),
                                 F.lit(0).alias("y"), F.lit(0).alias("chars"))
    own = Window.partitionBy("conv_id")
    ordered = own.orderBy("level", F.col("turn").asc_nulls_first(), "x", "y")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = read.unionByName(tops, allowMissingColumns=True).withColumn(
        "depth", F.row_number().over(ordered).cast("long") - 1)
    placed = placed.withColumn("x", F.xxhash64("depth", "x", "y")).withColumn(
        "y", F.xxhash64("y", "depth", "x"))
    half = {"x1": F.col("x").bitwiseAND(0xFFFFFFFF), "x2": F.shiftrightunsigned("x", 32),
            "y1": F.col("y").bitwiseAND(0xFFFFFFFF), "y2": F.shiftrightunsigned("y", 32)}
    summed = placed.select(
        "conv_id", "depth", "chars", F.max("depth").over(own).alias("turns"),
        F.sum("chars").over(own).alias("all_chars"),
        (F.sum("chars").over(so_far) - F.col("chars")).alias("chars_before"),
        *[v.alias(k) for k, v in half.items()],
        *[F.sum(v).over(so_far).alias(f"{k}_sum") for k, v in half.items()])

    def digest(depth: Column, *sums: Column) -> Column:
        return F.struct(F.xxhash64(depth, sums[0], sums[1]).alias("a"),
                        F.xxhash64(sums[2], depth, sums[3]).alias("b"))

    return summed.select(
        "conv_id", "depth", "turns", "all_chars", "chars_before",
        digest(F.col("depth"), *[F.col(f"{k}_sum") for k in half]).alias("node"),
        digest(F.col("depth") - 1, *[F.col(f"{k}_sum") - F.col(k) for k in half]).alias("parent"))


def _crowded_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """The sketch as bits: which cells of its two rows count more than one prefix."""
    cell = F.explode(F.array(F.col("node.a").bitwiseAND(cells - 1),
                             F.col("node.b").bitwiseAND(cells - 1) + cells))
    words = prefixes.where("depth > 0").select(cell.alias("cell")).groupBy("cell").count().where(
        "count > 1").groupBy(F.shiftright("cell", 3).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1, CAST(cell & 7 AS INT))")).alias("bits")).toArrow()
    out = np.zeros(cells // 4, np.uint8)
    out[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return out


def _ends(batches):
    """SHA-256 of the conversations that end at each node; rows come sorted by node and id."""
    last, text = None, None
    for batch in batches:
        a, b, conv = (batch.column(i).to_numpy() for i in range(3))
        begins = np.flatnonzero(np.concatenate(
            [[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else []
        done = []
        for i, j in zip(begins, [*begins, len(a)][1:], strict=True):
            ids = ",".join(map(str, conv[i:j].tolist())).encode()
            if (a[i], b[i]) == last:
                text.update(b"," + ids)
            else:
                if last:
                    done.append((*last, text.hexdigest()))
                last, text = (a[i], b[i]), hashlib.sha256(ids)
        yield _end_rows(done)
    if last:
        yield _end_rows([(*last, text.hexdigest())])


def _end_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, text = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())],
        ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                max_cells: int = MAX_CELLS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` holds ``conv_id, turn, role, text``. Turns follow one another by
    ``turn``, a null first and ties in a fixed order of their contents; a null
    role or text is read as empty, every row is a turn of its own, and rows without a
    ``conv_id`` belong to no conversation. ``conversations`` can name, by ``conv_id``,
    conversations that have no turn. Other columns are ignored. Without any
    conversation the result is empty.

    Columns: ``conv_id`` (smallest conversation that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs`` (conversations that begin so), ``n_children``,
    ``n_leaves`` (childless nodes at or below), ``saved_tokens`` (characters that need not be
    stored or computed again if each node at or below is kept once), ``ends_sha256`` (digest of
    the ids of conversations that end here, ascending and comma-joined).

    ``max_cells`` (a power of two) bounds the sketch; a smaller one lets more
    prefixes through to the grouping and changes no result.
    """
    prefixes = stored(_prefixes(turns, conversations), "conversation-prefixes")
    known = prefixes.agg(F.count("*").alias("n"), F.min("conv_id").alias("first")).first()
    cells = min(max_cells, 1 << max(10, int(4 * known.n - 1).bit_length()))
    sketch = prefixes.sparkSession.sparkContext.broadcast(_crowded_cells(prefixes, cells))

    @F.arrow_udf("boolean")
    def maybe_shared(a: pa.Array, b: pa.Array) -> pa.Array:
        x = a.to_numpy() & (cells - 1)
        y = (b.to_numpy() & (cells - 1)) + cells
        bits = sketch.value
        return pa.array(((bits[x >> 3] >> (x & 7)) & (bits[y >> 3] >> (y & 7)) & 1).astype(bool))

    screened = prefixes.withColumns({
        "open": (F.col("depth") == 0) | maybe_shared("node.a", "node.b"),
        "parent_open": (F.col("depth") <= 1) | maybe_shared("parent.a", "parent.b")})
    # tails: the prefix before was already this conversation's alone
    tails = screened.where("NOT open AND NOT parent_open").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *_lone_node())
    rest = stored(screened.where("open OR parent_open"), "open-prefixes")

    # the depth from which a conversation is the smallest one on its path
    owned = rest.where("open").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.min("chars_before").alias("chars_before"),
        (F.max("turns") == F.min("depth")).alias("leaf")).drop("node").unionByName(
        rest.where("NOT open").select("conv_id", "depth", "chars_before", F.lit(True).alias("leaf")))
    owners = owned.groupBy("conv_id").agg(
        F.min(F.struct("depth", "chars_before")).alias("own"), F.max("leaf").alias("leaf"))
    paths = rest.join(owners, "conv_id", "left")

    below = F.col("all_chars") - F.col("chars_before")
    own_below = F.when(F.col("own").isNull(), 0).otherwise(
        F.col("all_chars") - F.greatest("own.chars_before", "chars_before"))
    shared = paths.where("open").groupBy("node").agg(
        F.min(F.struct("conv_id", "own.depth")).alias("owner"), F.min("depth").alias("depth"),
        F.min("parent").alias("parent"), F.count("*").alias("n_convs"),
        F.count_if((F.col("own.depth") <= F.col("depth") + 1) & (F.col("depth") < F.col("turns"))
                   ).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum(below - own_below).alias("saved_tokens"))
    ends = rest.where("open AND depth = turns").select("node.a", "node.b", "conv_id").repartition(
        "a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _ends, "a long, b long, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256")
    nodes = stored(
        shared.join(ends, "node", "left").select(
            "node", "parent", F.col("owner.conv_id").alias("conv_id"), "depth",
            F.col("owner.depth").alias("own_from"), "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
        .unionByName(paths.where("NOT open").select(
            "node", "parent", "conv_id", "depth", F.col("own.depth").alias("own_from"),
            *_lone_node())), "prefix-nodes")

    # a node's parent has the same owner, unless this is the first node that its owner owns
    same = nodes.where("own_from < depth OR depth <= 1").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.lit(known.first)).when(
            F.col("depth") > 1, F.col("conv_id")))
    other = nodes.where("own_from = depth AND depth > 1").join(
        nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")),
        "parent", "left")
    return tails.unionByName(same.select(tails.columns)).unionByName(other.select(tails.columns))


def _lone_node() -> list[Column]:
    """The figures of a node that one conversation passes."""
    ends = F.when(F.col("depth") == F.col("turns"), F.col("conv_id").cast("string"))
    return [F.lit(1).cast("long").alias("n_convs"),
            F.when(F.col("depth") < F.col("turns"), 1).otherwise(0).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
            F.sha2(F.coalesce(ends, F.lit("")), 256).alias("ends_sha256")]
