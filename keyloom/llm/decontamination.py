"""Benchmark decontamination by pigeonhole matching.

An item that occurs in a text with at most ``e`` word edits has, cut into
``e + 1`` pieces, at least one piece unchanged. Exact hits of pieces lead to
the places where Myers' bit-parallel edit distance decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.tables import corpus_table, stored
from keyloom.llm.words import shingle_hashes, slices, text_buffer, tidy, word_hashes, word_spans
from keyloom.session import broadcast_if_small

_FILTER_BITS = 22


#: Scripts written without spaces, by code points: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = (r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}"
             r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]")


def plain_words(text: str) -> Column:
    """Lower-cased letters, marks and digits, with one space for anything between.

    In scripts without spaces every character is a word.
    """
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.when(F.col(text).rlike(_UNSPACED), F.regexp_replace(words, f"({_UNSPACED})", " $1 ")).otherwise(words)


def best_match(pattern: dict[int, int], length: int, words) -> tuple[int, int]:
    """Least edit distance of a pattern to any run of ``words``, and where that run ends.

    ``pattern`` maps each word to the bits of its places (Myers, 1999).
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = full, 0, length
    best, at = length, 0
    for i, word in enumerate(words):
        same = pattern.get(word, 0)
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        rise = down | (full & ~(across | up))
        fall = up & across
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
        if distance < best:
            best, at = distance, i + 1
    return best, at


class PieceIndex:
    """Pieces of a block of benchmark items, by length and hash."""

    def __init__(self, items: list[np.ndarray], edit_percent: int):
        self.items = items
        self.budgets = [len(x) * edit_percent // 100 for x in items]
        self.patterns = []
        found: dict[int, list[tuple[int, int, int]]] = {}
        for k, (words, budget) in enumerate(zip(items, self.budgets, strict=True)):
            places: dict[int, int] = {}
            for i, w in enumerate(words.tolist()):
                places[w] = places.get(w, 0) | 1 << i
            self.patterns.append(places)
            cuts = [len(words) * j // (budget + 1) for j in range(budget + 2)]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                piece = words[begin:end]
                value, _ = shingle_hashes(piece, np.array([0, len(piece)]), len(piece))
                found.setdefault(len(piece), []).append((int(value[0]), k, begin))
        self.tables = {}
        for size, rows in found.items():
            rows.sort()
            hashes = np.array([r[0] for r in rows], np.uint64)
            likely = np.zeros(1 << _FILTER_BITS, bool)
            likely[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables[size] = (hashes, likely, np.array([r[1:] for r in rows], np.int64))

    def hits(self, words: np.ndarray, first: np.ndarray):
        """``(text, item, place)`` of every exact piece hit; place: where the item would begin."""
        out = []
        for size, (hashes, likely, rows) in self.tables.items():
            runs, at = shingle_hashes(words, first, size)
            near = np.flatnonzero(likely[runs >> np.uint64(64 - _FILTER_BITS)])
            low = np.searchsorted(hashes, runs[near])
            count = np.searchsorted(hashes, runs[near], side="right") - low
            near, low, count = near[count > 0], low[count > 0], count[count > 0]
            which = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(
                np.cumsum(count) - count, count)
            text = np.searchsorted(at, near, side="right") - 1
            place = np.repeat(near - at[text], count) - rows[which, 1]
            out.append(np.stack([np.repeat(text, count), rows[which, 0], place], 1))
        return np.unique(np.concatenate(out), axis=0) if out else np.zeros((0, 3), np.int64)


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", edit_percent: int = 20,
               min_words: int = 1, block_items: int = 20_000) -> DataFrame:
    """Occurrences of ``items`` in ``docs``: ``(id_col, item_col, distance, item_words, end_word)``.

    One row for each document and item whose words occur in the document with
    edits of at most ``edit_percent`` hundredths of the item's words; the
    closest occurrence counts. Case and punctuation are ignored. Short items thus
    match exactly. Those of under ``min_words`` words match nothing, as do null texts and
    those without a word. Items are searched in blocks of about ``block_items``, each with one
    pass over the documents.
    """
    known = items.select(F.col(item_col).cast("long").alias("item"),
                         plain_words(item_text_col).alias("words")).where(
        (F.trim("words") != "") & (F.size(F.split(F.trim("words"), " +")) >= min_words)).distinct()
    blocks = -(-known.count() // block_items)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, `{item_col}` long, distance int, item_words int, "
              "end_word long")
    texts = docs.select(id_col, plain_words(text_col).alias("_words"))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        raw, offsets = text_buffer(pa.array([r.words for r in rows], pa.string()))
        starts, ends, first = word_spans(raw, offsets)
        words = word_hashes(raw, starts, ends)
        index = PieceIndex([words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)], edit_percent)
        found = found.unionByName(texts.mapInArrow(
            _searcher(index, [r.item for r in rows], [id_col, item_col]), schema))
    return found


def _searcher(index: PieceIndex, names: list[int | None], columns: list[str]):
    @tidy
    def run(batches):
        for batch in slices(batches, "_words"):
            raw, offsets = text_buffer(batch.column(1))
            starts, ends, first = word_spans(raw, offsets)
            words = word_hashes(raw, starts, ends)
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for text, item, place in index.hits(words, first).tolist():
                length, budget = len(index.items[item]), index.budgets[item]
                begin = max(0, place - budget)
                own = words[first[text] + begin:min(first[text + 1], first[text] + place + length + budget)]
                distance, at = best_match(index.patterns[item], length, own.tolist())
                if distance <= budget:
                    key = (text, item)
                    best[key] = min(best.get(key, (length, 0)), (distance, begin + at))
            texts, items = [k[0] for k in best], [k[1] for k in best]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(texts, pa.int64())),
                 pa.array([names[i] for i in items], pa.int64()),
                 pa.array([d for d, _ in best.values()], pa.int32()),
                 pa.array([len(index.items[i]) for i in items], pa.int32()),
                 pa.array([at for _, at in best.values()], pa.int64())],
                [*columns, "distance", "item_words", "end_word"])
    return run


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance in words."""
    return find_items(corpus_table(spark, base_dir, "documents"),
                      corpus_table(spark, base_dir, "benchmark"))


def drop_leaking(spark: SparkSession, docs: DataFrame, base_dir: str, min_words: int = 8) -> DataFrame:
    """``docs`` without those that contain a benchmark item of at least ``min_words`` words.

    Shorter items, such as one-word answers, also occur in texts that never saw the
    benchmark. Decisions go back to the rows by ``doc_id``; rows without one stay.
    """
    leaks = stored(find_items(docs, corpus_table(spark, base_dir, "benchmark"), min_words=min_words)
                   .where("doc_id IS NOT NULL").select("doc_id").distinct(), "leaking-documents")
    return docs.join(broadcast_if_small(leaks, 500_000), "doc_id", "left_anti")
