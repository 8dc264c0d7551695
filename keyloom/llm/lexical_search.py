"""Ranked search over bit-sliced Bloom signatures.

Each document is a column of bits and each hash position a row, so the rows of a
term, ANDed, show every document that holds it, and a few that don't. Terms
are also entered once for each frequency level they reach, which bounds how often
they occur. Summed with the terms' weights, the rows give an upper bound of each
document's score. Only documents whose bound reaches the k-th best exact score
found so far are read and scored exactly, so nothing that could rank is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.tables import corpus_table, stored
from keyloom.llm.words import mix, slices, text_buffer, word_hashes, word_spans
from keyloom.session import broadcast_if_small

#: A term occurring so often or more is entered once for each level reached.
LEVELS = np.array([1, 2, 3, 4, 5, 6, 8, 12, 16, 32, 64, 256])
_BITS_PER_ENTRY = 12
_ROWS_PER_ENTRY = 4

#: What each byte is read as: ASCII letters in lower case, digits and bytes of other
#: characters as they are, and a space for all else.
_READ_AS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                     for b in range(256)], np.uint8)


def document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a batch of texts, and where each text's terms begin."""
    raw, offsets = text_buffer(texts)
    raw = _READ_AS[raw]
    starts, ends, first = word_spans(raw, offsets)
    return word_hashes(raw, starts, ends, fold_case=False), first


def term_frequencies(terms: np.ndarray, first: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, term, occurrences)`` of every distinct term of every text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((terms, text))
    terms, text = terms[order], text[order]
    new = np.flatnonzero(np.concatenate(
        [[True], (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])])) if len(terms) else order
    return text[new], terms[new], np.diff(np.append(new, len(terms)))


def _rows(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """Signature rows of terms at a frequency level, one column for each hash function."""
    x = mix(terms + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = (x >> np.uint64(32)) | np.uint64(1)
    return np.stack([(x + step * np.uint64(k)) & np.uint64(width - 1)
                     for k in range(_ROWS_PER_ENTRY)], -1).astype(np.int64)


def _signatures(batches):
    """Blocks of documents of about one size, each a matrix of bits."""
    for batch in slices(batches, "text", 4 << 20):
        terms, first = document_terms(batch.column(1))
        text, term, count = term_frequencies(terms, first)
        levels = np.searchsorted(LEVELS, count, side="right")
        entries = np.bincount(text, levels, minlength=batch.num_rows).astype(np.int64)
        content = np.zeros(batch.num_rows, np.uint64)
        np.add.at(content, text, mix(term + count.astype(np.uint64)))
        known = np.sort(term)
        new = np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]])) if len(known) else []
        vocabulary = known[new], np.diff(np.append(new, len(known)))
        sizes = np.ceil(np.log2(np.maximum(entries * _BITS_PER_ENTRY, 64))).astype(int)
        sizes[(entries == 0) | ~batch.column(0).is_valid().to_numpy(zero_copy_only=False)] = 0
        rows, waiting = [], np.zeros(0, np.int64)
        for size in np.unique(sizes[sizes > 0]):
            waiting = np.concatenate([waiting, np.flatnonzero(sizes == size)])
            if len(waiting) < 8 and size < sizes.max():
                continue  # a byte holds eight documents: few small ones join the next size
            place = np.full(batch.num_rows, -1)
            place[waiting] = np.arange(len(waiting))
            bits = np.zeros((1 << size, len(waiting)), bool)
            own = place[text] >= 0
            for level in range(levels[own].max()):
                reached = own & (levels > level)
                bits[_rows(term[reached], level, 1 << size), place[text[reached]][:, None]] = True
            rows.append((batch.column(0).take(pa.array(waiting)).to_numpy(), np.diff(first)[waiting],
                         content[waiting].view(np.int64), np.packbits(bits, axis=1).tobytes()))
            waiting = waiting[:0]
        if not rows:
            rows = [(np.zeros(0, np.int64),) * 3 + (b"",)]
        rest = len(rows) - 1
        yield pa.RecordBatch.from_arrays(
            [*[pa.array([r[i] for r in rows], pa.list_(pa.int64())) for i in range(3)],
             pa.array([r[3] for r in rows], pa.binary()),
             pa.array([vocabulary[0].view(np.int64)] + [[]] * rest, pa.list_(pa.int64())),
             pa.array([vocabulary[1]] + [[]] * rest, pa.list_(pa.int64())),
             pa.array([int((np.diff(first) > 0).sum())] + [0] * rest, pa.int64()),
             pa.array([len(terms)] + [0] * rest, pa.int64())],
            ["ids", "lengths", "contents", "bits", "terms", "holders", "n_docs", "n_terms"])


def build_index(docs: DataFrame) -> DataFrame:
    """Signatures, document counts of all terms, and totals, for ``search``; worth storing.

    ``docs`` holds ``doc_id`` and ``text``. Documents without an id or a term can't be
    found; those without an id still count in the totals.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _signatures, "ids array<long>, lengths array<long>, contents array<long>, bits binary, "
                     "terms array<long>, holders array<long>, n_docs long, n_terms long")


class Queries:
    """The terms and weights of a block of items, and what a document scores for them."""

    def __init__(self, texts: list[str | None], n_docs: int, n_terms: int):
        terms, first = document_terms(pa.array(texts, pa.string()))
        item, own, _ = term_frequencies(terms, first)
        self.terms, self.places = np.unique(own, return_inverse=True)
        self.begins = np.searchsorted(item, np.arange(len(texts) + 1))
        self.n_docs, self.n_terms = n_docs, n_terms
        self.weights = np.zeros(len(self.terms), np.int64)
        #: documents whose parts are summed at once
        self.run = max(8, (1 << 21) // max(1, len(self.places)) // 8 * 8)

    def weigh(self, holders: dict[int, int]) -> None:
        """Set the weights from the number of documents that hold each term, by place."""
        for i, n in holders.items():
            self.weights[i] = math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * n + 1)))

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` are asked for, and their places among the query terms."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == terms)
        return hit, at[hit]

    def part(self, place: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term that occurs ``count`` times adds to the score of a document."""
        m = 10 + 90 * length * self.n_docs // self.n_terms
        return self.weights[place] * (1_000_000_000 * count // (1000 * count + 8 * m))

    def totals(self, parts: np.ndarray) -> np.ndarray:
        """Sums per item and document of ``parts``, which has a row for each query term."""
        out = np.zeros((len(self.begins) - 1, parts.shape[1]), np.int64)
        held = np.flatnonzero(np.diff(self.begins))
        if len(held):
            out[held] = np.add.reduceat(parts[self.places], self.begins[held], axis=0)
        return out

    def bounds(self, ids, lengths, bits):
        """``(columns, bounds)`` for runs of a block's documents: most that each can score."""
        n = len(ids)
        if n == 0 or not len(self.terms):
            return
        rows = np.frombuffer(bits, np.uint8).reshape(-1, (n + 7) // 8)
        width = len(rows)
        likely, place, top = None, np.arange(len(self.terms)), np.append(LEVELS[1:] - 1, lengths.max())
        reached = []
        for level in range(len(LEVELS)):
            found = np.bitwise_and.reduce(rows[_rows(self.terms[place], level, width)], axis=1)
            found = found if likely is None else found & likely
            alive = found.any(axis=1)
            place, likely = place[alive], found[alive]
            if not len(place):
                break
            reached.append((place, likely))
        for begin in range(0, n, self.run):
            columns = np.arange(begin, min(n, begin + self.run))
            parts = np.zeros((len(self.terms), len(columns)), np.int64)
            for (at, found), most in zip(reached, top):
                own = np.unpackbits(found[:, begin // 8:(begin + self.run) // 8], axis=1,
                                    count=len(columns))
                i, j = np.nonzero(own)
                length = lengths[columns[j]]
                parts[at[i], j] = self.part(at[i], np.minimum(most, length), length)
            yield columns, self.totals(parts)


def _holders(queries: Queries):
    """Documents that hold each query term, by block."""
    def run(batches):
        for batch in batches:
            hit, place = queries.find(batch.column(0).flatten().to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), pa.array(batch.column(1).flatten().to_numpy()[hit])], ["place", "n"])
    return run


def _best_bounds(queries: Queries, k: int):
    """The ``k`` documents with the highest bounds of each item, over all blocks of a task."""
    def run(batches):
        n = len(queries.begins) - 1
        best, best_ids = np.zeros((n, k), np.int64), np.zeros((n, k), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, lengths = (batch.column(c)[i].values.to_numpy() for c in (0, 1))
                for columns, bounds in queries.bounds(ids, lengths, batch.column(3)[i].as_py()):
                    if not (bounds.max(axis=1) > best.min(axis=1)).any():
                        continue
                    every = np.concatenate([best, bounds], axis=1)
                    names = np.concatenate([best_ids, np.broadcast_to(ids[columns], bounds.shape)], axis=1)
                    order = np.argpartition(-every, k - 1, axis=1)[:, :k]
                    best, best_ids = (np.take_along_axis(x, order, 1) for x in (every, names))
        item, at = np.nonzero(best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(best_ids[item, at]), pa.array(best[item, at])],
            ["item", "doc_id", "bound"])
    return run


def _not_excluded(queries: Queries, least: np.ndarray, least_id: np.ndarray):
    """Documents that may score ``least`` of an item, ties up to ``least_id``."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ids, lengths, contents = (batch.column(c)[i].values.to_numpy() for c in (0, 1, 2))
                for columns, bounds in queries.bounds(ids, lengths, batch.column(3)[i].as_py()):
                    own = ids[columns]
                    item, j = np.nonzero((bounds > least[:, None]) | (
                        (bounds == least[:, None]) & (bounds > 0) & (own <= least_id[:, None])))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(item), pa.array(own[j]), pa.array(contents[columns[j]])],
                        ["item", "doc_id", "content"])
    return run


def _exact(queries: Queries):
    """Scores of whole texts for the items that each is a candidate of."""
    def run(batches):
        for batch in (part.slice(i, queries.run) for part in slices(batches, "text")
                      for i in range(0, part.num_rows, queries.run)):
            terms, first = document_terms(batch.column(1))
            text, term, count = term_frequencies(terms, first)
            hit, place = queries.find(term)
            parts = np.zeros((len(queries.terms), batch.num_rows), np.int64)
            parts[place, text[hit]] = queries.part(place, count[hit], np.diff(first)[text[hit]])
            asked = batch.column(2)
            item = asked.flatten().to_numpy()
            doc = np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(item), batch.column(0).take(pa.array(doc)),
                 pa.array(queries.totals(parts)[item, doc])], ["item", "doc_id", "score"])
    return run


def _best_scores(docs: DataFrame, pairs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` best of the candidate ``pairs`` of each item, scored on their texts."""
    asked = pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    scored = docs.join(broadcast_if_small(asked, 200_000), "doc_id").select(
        "doc_id", "text", "items").mapInArrow(_exact(queries), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return scored.where("score > 0").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k)


def search(docs: DataFrame, index: DataFrame, items: DataFrame, k: int = 10,
           block_items: int = 1000) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item.

    ``docs`` (``doc_id, text``) is what ``index`` was built from, and ``items`` holds ``item_id`` and
    ``text``; other columns are ignored. Scores are above 0; equal ones rank by
    ascending ``doc_id``. Repeated documents rank one by one, repeated items are searched
    once, and an item without text or known terms finds nothing. Items are searched in
    blocks of about ``block_items``, each against all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = -(-items.count() // block_items)
    totals = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks if totals.terms else 0):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = Queries([r.text for r in rows], totals.docs, totals.terms)
        queries.weigh(dict(map(tuple, index.select("terms", "holders").mapInArrow(
            _holders(queries), "place long, n long").groupBy("place").sum("n").collect())))
        blocks_read = index.select("ids", "lengths", "contents", "bits")
        highest = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
        first = stored(blocks_read.mapInArrow(
            _best_bounds(queries, k), "item long, doc_id long, bound long").withColumn(
            "n", F.row_number().over(highest)).where(F.col("n") <= k), "search-first-documents")
        least, least_id = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for r in _best_scores(docs, first, queries, k).where(F.col("rank") == k).collect():
            least[r.item], least_id[r.item] = r.score, r.doc_id
        # documents with equal contents score the same, so only k of them can rank
        alike = Window.partitionBy("item", "content").orderBy("doc_id")
        open_pairs = stored(blocks_read.mapInArrow(
            _not_excluded(queries, least, least_id), "item long, doc_id long, content long").withColumn(
            "n", F.row_number().over(alike)).where(F.col("n") <= k).select("item", "doc_id"),
            "search-candidates")
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "item long, item_id long")
        out = out.unionByName(_best_scores(docs, open_pairs, queries, k).join(
            F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return out


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    docs = corpus_table(spark, base_dir, "documents")
    return search(docs, stored(build_index(docs), "search-index"),
                  corpus_table(spark, base_dir, "benchmark"))
