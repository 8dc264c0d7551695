"""Passages that repeat across documents, exactly or with small changes.

Documents share seeds: at every word one of eight words, one that skips a word, and
one as long as the shortest passage. Every seed is joined to its first occurrence only, so a passage in
many documents costs one row for each. A long seed is a passage by itself, also
where a text repeats one line or joins lines of several earlier ones. Short seeds
in the same order in two documents are chained, with gap costs, through a
Fenwick tree, and aligned chains of enough words are repeated passages.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.tables import corpus_table, stored
from keyloom.llm.words import (
    mix, shingle_hashes, slices, text_buffer, tidy, word_hashes, word_spans,
)
from keyloom.session import broadcast_if_small

_SEED = 8
_GAP_COST = 0.05
_MAX_GAP = 40
_MARGIN = 48
_BROADCAST_ROWS = 500_000
_PART_BYTES = 8 << 20
_ROUNDS = 2
# an odd number that spreads the hashes of neighbouring words, and the bits by which they are looked up
_PAIR_FACTOR = 0x9E3779B97F4A7C15
_PAIR_BITS = 22
# the last bits of a seed's key, by which repeated ones are flagged
_FLAG_BITS = 22
_PACKED = "part int, n int, rows binary"


def pack(columns: list[np.ndarray]) -> bytes:
    """Compress integer columns of equal length; sorted ones take little room."""
    planes = [np.diff(c, prepend=c.dtype.type(0)).view(np.uint8).reshape(-1, c.itemsize).T.tobytes()
              for c in columns]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int, types: list[type], most: int | None = None) -> list[np.ndarray]:
    """The columns that ``pack`` got, of ``n`` rows each, or only the first ``most`` of them."""
    sizes = [np.dtype(t).itemsize for t in types]
    raw = np.frombuffer(pa.decompress(data, n * sum(sizes), codec="zstd"), np.uint8)
    ends = np.cumsum(sizes) * n
    return [np.cumsum(np.ascontiguousarray(raw[end - size * n:end].reshape(size, n).T).view(t).ravel(),
                      dtype=t)
            for end, size, t in zip(ends[:most], sizes[:most], types[:most], strict=True)]


def _dealt(part: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One packed row ``(part, n, rows)`` for each part that has rows."""
    order = np.argsort(part, kind="stable")
    names, begins = np.unique(part[order], return_index=True)
    ends = np.append(begins, len(part))[1:]
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int32)), pa.array((ends - begins).astype(np.int32)),
         pa.array([pack([c[order[i:j]] for c in columns]) for i, j in zip(begins, ends, strict=True)],
                  pa.binary())], ["part", "n", "rows"])


def _gathered(table: pa.Table, types: list[type], flags: np.ndarray | None = None) -> list[np.ndarray]:
    """All rows of one part, unpacked one block after the other, or those whose key is flagged."""
    sizes = table.column("n").to_pylist()
    columns, at = [np.empty(sum(sizes), t) for t in types], 0
    for n, data in zip(sizes, table.column("rows"), strict=True):
        blocks = unpack(data.as_buffer(), n, types)
        if flags is not None:
            kept = np.flatnonzero(flags[blocks[0] & np.uint32(len(flags) - 1)])
            blocks, n = [block[kept] for block in blocks], len(kept)
        for column, block in zip(columns, blocks, strict=True):
            column[at:at + n] = block
        at += n
    return [column[:at] for column in columns]


def repeated_keys(table: pa.Table, types: list[type]) -> np.ndarray:
    """Flags, by their last bits, for all keys that one part has more than once.

    Keys come first in the packed rows. Most seeds occur once and need no more room
    than their key here; a few of them are flagged too.
    """
    sizes = table.column("n").to_pylist()
    keys = np.concatenate([np.zeros(0, np.uint32), *[
        unpack(data.as_buffer(), n, types, 1)[0] for n, data in zip(sizes, table.column("rows"), strict=True)]])
    keys.sort()
    flags = np.zeros(1 << _FLAG_BITS, bool)
    flags[keys[1:][keys[1:] == keys[:-1]] & np.uint32(len(flags) - 1)] = True
    return flags


def exact_places(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every run of ``width`` words inside one text."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    places = np.flatnonzero(left >= width)
    if len(places) == 0:
        return np.zeros(0, np.uint64), places
    return shingle_hashes(words, np.array([0, len(words)]), width)[0][places], places


def seed_places(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of two seeds at every word: eight words in a row, and nine without the fifth.

    Both kinds share one hash, so texts that differ by a changed, an added or a
    missing word between two runs of four equal words still share a seed.
    """
    fours, at = exact_places(words, first, _SEED // 2)
    nth = np.full(len(words), -1)
    nth[at] = np.arange(len(at))
    text_end = np.repeat(first[1:], np.diff(first))
    keys, places = [], []
    for skipped in (0, 1):
        own = np.flatnonzero(np.arange(len(words)) + _SEED + skipped <= text_end)
        keys.append(mix(fours[nth[own]] * np.uint64(3) + fours[nth[own + _SEED // 2 + skipped]]))
        places.append(own)
    return np.concatenate(keys), np.concatenate(places)


def packed_seeds(batch, text_col: str, min_words: int, parts: int, turn: int):
    """Packed seeds of a batch ``(id, text)``, first the short ones, then those of ``min_words`` words.

    Large batches pack well; taking their seeds piece by piece keeps a task's memory small.
    """
    def hashed(piece):
        raw, offsets = text_buffer(piece.column(1))
        starts, ends, first = word_spans(raw, offsets)
        return word_hashes(raw, starts, ends), first, piece.column(0).to_numpy()

    def kept(words, first, ids, exact):
        keys, places = exact_places(words, first, min_words) if exact else seed_places(words, first)
        part = (keys >> np.uint64(40)) % np.uint64(parts) + np.uint64(exact * parts)
        now = np.flatnonzero(part % np.uint64(_ROUNDS) == np.uint64(turn))
        keys, places = keys[now], places[now]
        own = np.searchsorted(first, places, side="right") - 1
        # 40 or 32 bits are kept: false matches are rare, and their words are compared later
        high = (keys >> np.uint64(32)).astype(np.uint8) * np.uint8(exact)
        return (part[now].astype(np.int32), (keys & np.uint64(2**32 - 1)).astype(np.uint32),
                high, ids[own], (places - first[own]).astype(np.int32))

    pieces = [hashed(piece) for piece in slices([batch], text_col, 1 << 19)]
    for exact in (0, 1):
        part, *columns = (np.concatenate(c) for c in zip(*[kept(*p, exact) for p in pieces], strict=True))
        yield from slices([_dealt(part, columns)], "rows")


def _seeds(docs: DataFrame, id_col: str, text_col: str, min_words: int, parts: int, turn: int) -> DataFrame:
    """Packed seeds ``(key, id, place)``; parts from ``parts`` on hold those of ``min_words`` words.

    Every ``_ROUNDS``-th part is filled, from ``turn`` on.
    """
    @tidy
    def run(batches):
        for batch in slices(batches, text_col, 1 << 22):
            yield from packed_seeds(batch, text_col, min_words, parts, turn)

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).where(
        "id IS NOT NULL").mapInArrow(run, _PACKED)


def _matches(seeds: DataFrame, parts: int) -> DataFrame:
    """Packed ``(id, source, place, source_place, exact)``: each seed with its first occurrence.

    The first occurrence is that in the smallest id; its own document has no row.
    """
    @tidy
    def run(table: pa.Table) -> pa.Table:
        exact = table.column("part")[0].as_py() >= parts
        types = [np.uint32, np.uint8, np.int64, np.int32]
        low, high, ids, places = _gathered(table, types, repeated_keys(table, types))
        keys = high.astype(np.uint64)
        keys <<= np.uint64(32)
        keys |= low
        del low, high
        order = np.argsort(keys)
        ordered = keys[order]
        same = ordered[1:] == ordered[:-1]
        del ordered
        order = order[(np.append(same, False) | np.insert(same, 0, False))[:len(order)]]
        order = order[np.lexsort((places[order], ids[order], keys[order]))]
        keys, ids, places = keys[order], ids[order], places[order]
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        source = np.repeat(begins, np.diff(np.append(begins, len(keys))))
        own = np.flatnonzero(ids != ids[source])
        own = own[np.lexsort((places[own], ids[source[own]], ids[own]))]
        source = source[own]
        part = mix(ids[own].view(np.uint64)) % np.uint64(parts)
        found = _dealt(part, [
            ids[own], ids[source], places[own], places[source], np.full(len(own), exact, np.uint8)])
        return pa.Table.from_batches(slices([found], "rows"), found.schema)

    return seeds.groupBy("part").applyInArrow(run, _PACKED)


def chain_scores(xs: list[int], ys: list[int]) -> tuple[list[float], list[int]]:
    """Best score of a chain that ends in each anchor, and the anchor before it or -1.

    Anchors come by rising ``xs``, ties by falling ``ys``. A chain's score is
    its anchors' words less a cost for every word from anchor to anchor in
    either text. The best predecessor comes from a Fenwick tree over ``ys``
    that holds prefix maxima.
    """
    rank = {v: i + 1 for i, v in enumerate(sorted(set(ys)))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(rank) + 1)
    score, previous = [0.0] * len(xs), [-1] * len(xs)
    for i, (a, b) in enumerate(zip(xs, ys, strict=True)):
        best, k = (-1e18, -1), rank[b] - 1
        while k > 0:
            best, k = max(best, tree[k]), k & (k - 1)
        gained = best[0] - _GAP_COST * (a + b)
        score[i] = _SEED + max(gained, 0.0)
        previous[i] = best[1] if gained > 0 else -1
        value, k = (score[i] + _GAP_COST * (a + b), i), rank[b]
        while k < len(tree):
            tree[k] = max(tree[k], value)
            k += k & -k
    return score, previous


def chains(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Chain anchors that rise in both texts: ``(x first, x last, y first, y last)``.

    Best chains come first and share no anchor. They break at gaps of over 40
    words.
    """
    order = np.lexsort((-y, x))
    xs, ys = x[order].tolist(), y[order].tolist()
    score, previous = chain_scores(xs, ys)
    used, out = [False] * len(xs), []
    for i in sorted(range(len(xs)), key=score.__getitem__, reverse=True):
        last = i
        while i >= 0 and not used[i]:
            used[i] = True
            j = previous[i]
            apart = j < 0 or used[j] or max(xs[i] - xs[j], ys[i] - ys[j]) > _MAX_GAP
            if apart:
                out.append((xs[i], xs[last], ys[i], ys[last]))
                last = j
            i = j
    return out


def exact_stretches(x: np.ndarray, y: np.ndarray, width: int) -> list[tuple[int, int, int, int]]:
    """Stretches ``(x begin, x end, y begin, y end)`` that cover all equal runs of ``width`` words.

    ``x`` rises. Where a text repeats itself, its runs all lie at one place
    of the other text; then only as many are kept as cover the words.
    """
    breaks = np.flatnonzero((np.diff(x) != 1) | (np.diff(y) != 1))
    begins, lasts = np.append(0, breaks + 1), np.append(breaks, len(x) - 1)
    out: list[tuple[int, int, int, int]] = []
    for a, b, c, d in zip(x[begins].tolist(), x[lasts].tolist(), y[begins].tolist(), y[lasts].tolist(),
                          strict=True):
        if len(out) > 1 and a <= out[-2][1]:
            out.pop()
        out.append((a, b + width, c, d + width))
    return out


def _thinned(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors without most of those inside an unbroken run, whose ends say the same."""
    order = np.lexsort((x, x - y))
    x, y = x[order], y[order]
    new = np.append(True, (np.diff(x) != 0) | (np.diff(y) != 0))
    x, y = x[new], y[new]
    breaks = (np.diff(x) != 1) | (np.diff(y) != 1)
    keep = np.append(True, breaks) | np.append(breaks, True) | (x % _SEED == 0)
    return x[keep], y[keep]


def _chained(matches: DataFrame, min_words: int) -> DataFrame:
    """Candidate passages from the seeds that each pair of documents shares."""
    @tidy
    def run(table: pa.Table) -> pa.Table:
        ids, sources, x, y, exact = _gathered(table, [np.int64, np.int64, np.int32, np.int32, np.uint8])
        order = np.lexsort((y, x, exact, sources, ids))
        ids, sources, x, y, exact = (c[order] for c in (ids, sources, x, y, exact))
        turns = np.flatnonzero((np.diff(ids) != 0) | (np.diff(sources) != 0)) + 1
        rows = []
        for i, j in zip(np.append(0, turns).tolist(), np.append(turns, len(ids)).tolist(), strict=True):
            k = i + int(np.searchsorted(exact[i:j], 1))
            found = exact_stretches(x[k:j], y[k:j], min_words) if k < j else []
            rows += [(i, *stretch) for stretch in found]
            begins = np.array([f[0] for f in found])
            for x0, x1, y0, y1 in chains(*_thinned(x[i:k], y[i:k])) if k > i else []:
                at = int(np.searchsorted(begins, x0, side="right")) - 1
                inside = at >= 0 and x1 + _SEED <= found[at][1]
                if not inside and min(x1 - x0, y1 - y0) + _SEED + 2 * _MARGIN >= min_words:
                    rows.append((i, x0, x1 + _SEED, y0, y1 + _SEED))
        own = np.array(rows, np.int64).reshape(-1, 5)
        return pa.table([pa.array(ids[own[:, 0]]), pa.array(sources[own[:, 0]]),
                         *[pa.array(own[:, k].astype(np.int32)) for k in range(1, 5)]],
                        ["id", "source", "begin", "end", "source_begin", "source_end"])

    return matches.groupBy("part").applyInArrow(
        run, "id long, source long, begin int, end int, source_begin int, source_end int")


def _word_slices(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Word hashes of each span ``(id, begin, end)``, with a margin on both sides."""
    @tidy
    def run(batches):
        for batch in slices(batches, "_text"):
            raw, offsets = text_buffer(batch.column(2))
            starts, ends, first = word_spans(raw, offsets)
            words = word_hashes(raw, starts, ends).view(np.int64)
            text = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
            spans = batch.column(1).flatten()
            begin, end = (spans.field(k).to_numpy() for k in (0, 1))
            lows = np.maximum(first[text], first[text] + begin - _MARGIN).tolist()
            highs = np.minimum(first[text + 1], first[text] + end + _MARGIN).tolist()
            own = [words[i:j] for i, j in zip(lows, highs, strict=True)]
            at = np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), spans.field(0), spans.field(1),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(own)))],
                ["id", "begin", "end", "words"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("_text"))
    spans = spans.groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    return (texts.join(broadcast_if_small(spans, _BROADCAST_ROWS), "id")
            .select("id", "spans", "_text")
            .mapInArrow(run, "id long, begin int, end int, words array<long>")
            .dropDuplicates(["id", "begin", "end"]))


def reach(x: np.ndarray, y: np.ndarray, cost: int) -> tuple[np.ndarray, np.ndarray]:
    """How far the words of each row of ``x`` and ``y`` stay alike from the start on.

    Takes the two prefixes whose alignment scores best: 1 for an equal word,
    ``-cost`` for one that is changed, added or missing. All rows are aligned at
    once, one antidiagonal after the other. Places too far off the main diagonal for a
    score above 0 are left out, and so is a row once it cannot beat its best score.
    """
    n, width = x.shape
    x, y = np.ascontiguousarray(x.T), np.ascontiguousarray(y.T[::-1])
    most = width // (1 + cost)
    # row ``k + most + 1`` has the places with ``k`` more words of ``x`` than of ``y``; every other
    # row is of the last antidiagonal, those between of the one before
    scores = np.full((2 * most + 3, n), -10_000, np.int16)
    scores[most + 1] = 0
    rows, best, best_x, best_y = np.arange(n), *(np.zeros(n, np.int16) for _ in range(3))
    for total in range(1, 2 * width + 1):
        far = min(most, total, 2 * width - total)
        far -= (far + total) % 2
        if far < 0:
            continue
        at, i, j = most + 1 - far, (total - far) // 2, width - (total + far) // 2
        now = np.maximum(scores[at - 1:at + 2 * far:2], scores[at + 1:at + 2 * far + 2:2]) - np.int16(cost)
        # the outermost places may have no word of one side
        edge = int(far == total)
        equal = x[i - 1 + edge:i + far - edge] == y[j + edge:j + far + 1 - edge]
        inner = slice(edge, far + 1 - edge)
        now[inner] = np.maximum(now[inner], scores[at:at + 2 * far + 1:2][inner]
                                + np.where(equal, np.int16(1), np.int16(-cost)))
        scores[at:at + 2 * far + 1:2] = now
        better = np.flatnonzero(now.max(axis=0) > best[rows])
        if len(better):
            top = now[:, better].argmax(axis=0)
            own = rows[better]
            best[own], best_x[own], best_y[own] = now[top, better], i + top, total - i - top
        if total % 8 == 0:
            alive = scores.max(axis=0) + (2 * width - total + 1) // 2 > best[rows]
            if 4 * alive.sum() < 3 * len(rows):
                rows, scores, x, y = rows[alive], scores[:, alive], x[:, alive], y[:, alive]
    return best_x.astype(np.int64), best_y.astype(np.int64)


def _edges(words: list[np.ndarray], fill: int) -> np.ndarray:
    """Runs of at most a margin's words as rows of one array."""
    out = np.full((len(words), _MARGIN), fill, np.int64)
    for row, own in zip(out, words, strict=True):
        row[:len(own)] = own
    return out


def edits_between(x: np.ndarray, y: np.ndarray) -> int:
    """Edit distance in words, by Myers' bit vectors."""
    # equal words at both ends change nothing
    for _ in range(2):
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        same = int(differ[0]) if len(differ) else n
        x, y = x[same:][::-1], y[same:][::-1]
    if min(len(x), len(y)) == 0:
        return max(len(x), len(y))
    places: dict[int, int] = {}
    for i, word in enumerate(y.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(y)) - 1, 1 << len(y) - 1
    up, down, distance = full, 0, len(y)
    for word in x.tolist():
        equal = places.get(word, 0)
        level = (((equal & up) + up) ^ up) | equal | down
        more, less = down | ~(level | up) & full, up & level
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(level | more)) & full, more & level & full
    return distance


def may_share_passage(xs: list[np.ndarray], ys: list[np.ndarray], min_words: int,
                      edit_percent: int) -> np.ndarray:
    """Which rows of ``xs`` and ``ys`` have enough neighbouring words in common for a passage.

    An edit parts at most two pairs of neighbours, so a passage keeps all others. Pairs are looked up by
    a few bits of their hash: some rows pass that should not, but none with a passage is left out.
    """
    least = min(n - 1 - 2 * (edit_percent * n // 100) for n in range(min_words, min_words + 100))
    row_hash = mix(np.arange(1, len(xs) + 1, dtype=np.uint64))

    def pairs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(x) for x in texts], np.int64)
        row = np.repeat(np.arange(len(texts)), sizes)
        words = np.concatenate([*texts, np.zeros(0, np.int64)]).view(np.uint64)
        inner = np.flatnonzero(row[1:] == row[:-1])
        keys = (words[inner] * np.uint64(_PAIR_FACTOR) + words[inner + 1]) ^ row_hash[row[inner]]
        return row[inner], (keys * np.uint64(_PAIR_FACTOR) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)

    known = np.zeros(1 << _PAIR_BITS, bool)
    known[pairs(ys)[1]] = True
    row, keys = pairs(xs)
    return np.bincount(row[known[keys]], minlength=len(xs)) >= least


def grown(xs: list[np.ndarray], ys: list[np.ndarray], spans: np.ndarray, min_words: int,
          edit_percent: int) -> list[tuple[int, int, int, int, int, int]]:
    """Chains grown at both ends: ``(row, x begin, x end, y begin, y end, edits)`` of the passages.

    Where growth ends too early or takes in too many edits, it is tried again with
    cheaper and then with dearer edits.
    """
    out, left = [], np.flatnonzero(may_share_passage(xs, ys, min_words, edit_percent))
    for cost in (2, 1, max(2, -(-100 // max(1, edit_percent)) - 1)):
        if len(left) == 0:
            break
        x0, x1, y0, y1 = spans[left].T
        before = reach(_edges([xs[r][:a][::-1][:_MARGIN] for r, a in zip(left, x0, strict=True)], 1),
                       _edges([ys[r][:a][::-1][:_MARGIN] for r, a in zip(left, y0, strict=True)], 2), cost)
        after = reach(_edges([xs[r][a:a + _MARGIN] for r, a in zip(left, x1, strict=True)], 1),
                      _edges([ys[r][a:a + _MARGIN] for r, a in zip(left, y1, strict=True)], 2), cost)
        ends = np.stack([x0 - before[0], x1 + after[0], y0 - before[1], y1 + after[1]], 1)
        again = []
        for r, (a, b, c, d) in zip(left.tolist(), ends.tolist(), strict=True):
            # the lengths' difference is a lower bound
            most = edit_percent * (b - a) // 100
            edits = most + 1
            if b - a >= min_words and abs(b - a - d + c) <= most:
                edits = edits_between(xs[r][a:b], ys[r][c:d])
            if edits <= most and b - a >= min_words:
                out.append((r, a, b, c, d, edits))
            else:
                again.append(r)
        left = np.array(again, np.int64)
    return out


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50, edit_percent: int = 20) -> DataFrame:
    """Passages of ``docs`` that occur in a document with a smaller id.

    One row per passage and source: ``id, begin, end`` (word numbers, end
    excluded), ``source, source_begin, source_end, edits``. A passage has at least
    ``min_words`` words, of which at most ``edit_percent`` hundredths differ.
    Exact passages are all found; of those with about every fifth word edited,
    some are missed. Case is ignored. Repeats inside one document are not reported. Null and
    empty texts have no passages; rows without an id are left out, and rows
    that repeat an id are one document.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = 16 + size // _PART_BYTES
    # seeds take several times the room of the texts, so they are shuffled and deleted by turns
    matches = functools.reduce(DataFrame.unionByName, [
        stored(_matches(_seeds(docs, id_col, text_col, min_words, parts, turn), parts), "passage-seeds")
        for turn in range(_ROUNDS)])
    candidates = stored(_chained(matches, min_words), "passage-chains")
    own = _word_slices(docs, candidates.select("id", "begin", "end"), id_col, text_col)
    source = _word_slices(docs, candidates.select(
        F.col("source").alias("id"), F.col("source_begin").alias("begin"),
        F.col("source_end").alias("end")), id_col, text_col)
    both = candidates.join(own, ["id", "begin", "end"]).join(source.select(
        F.col("id").alias("source"), F.col("begin").alias("source_begin"),
        F.col("end").alias("source_end"), F.col("words").alias("source_words")),
        ["source", "source_begin", "source_end"])

    @tidy
    def run(batches):
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                place = np.stack([batch.column(k).to_numpy() for k in range(2, 6)], 1).astype(np.int64)
                # where the words of each side begin in their text
                shift = np.maximum(0, place[:, [0, 0, 2, 2]] - _MARGIN)
                xs, ys = ([w.values.to_numpy() for w in batch.column(k)] for k in (6, 7))
                out = np.array(grown(xs, ys, place - shift, min_words, edit_percent),
                               np.int64).reshape(-1, 6)
                out[:, 1:5] += shift[out[:, 0]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(out[:, 0])), batch.column(1).take(pa.array(out[:, 0])),
                     *[pa.array(out[:, k].astype(np.int32)) for k in range(1, 6)]],
                    ["id", "source", "begin", "end", "source_begin", "source_end", "edits"])

    passages = both.select("id", "source", "begin", "end", "source_begin", "source_end", "words",
                           "source_words").mapInArrow(
        run, "id long, source long, begin int, end int, source_begin int, source_end int, edits int")
    before = Window.partitionBy("id", "source").orderBy(
        "begin", F.desc("end"), "edits", "source_begin").rowsBetween(Window.unboundedPreceding, -1)
    return (passages.withColumn("_reached", F.coalesce(F.max("end").over(before), F.lit(0)))
            .where("end > _reached").drop("_reached"))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of all documents, each with the earlier document that has it."""
    return repeated_passages(corpus_table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.col("source").alias("source_doc_id"), "begin", "end",
        "source_begin", "source_end", "edits")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` with repeated passages cut out wherever an earlier document has them.

    The text between passages stays as it was, and ``n_chars`` follows the
    text. Documents with no word left are dropped.
    """
    spans = stored(repeated_passages(docs).groupBy(F.col("id").alias("doc_id")).agg(
        F.collect_set(F.struct("begin", "end")).alias("_spans")), "passage-cuts")
    marked = docs.join(broadcast_if_small(spans, 200_000), "doc_id", "left")

    @tidy
    def run(batches):
        for batch in slices(batches, "text"):
            raw, offsets = text_buffer(batch.column(0))
            starts, ends, first = word_spans(raw, offsets)
            texts = []
            for i in range(batch.num_rows):
                keep = np.ones(offsets[i + 1] - offsets[i], bool)
                for span in batch.column(1)[i].as_py():
                    begin = starts[first[i] + span["begin"]]
                    keep[begin - offsets[i]:ends[first[i] + span["end"] - 1] - offsets[i]] = False
                texts.append(raw[offsets[i]:offsets[i + 1]][keep].tobytes().decode())
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column(2)],
                                             ["text", "row"])

    others = [c for c in docs.columns if c not in ("text", "_spans")]
    row_type = docs.select(F.struct(*others).alias("row")).schema["row"].dataType.simpleString()
    cut = (marked.where("_spans IS NOT NULL").select("text", "_spans", F.struct(*others).alias("row"))
           .mapInArrow(run, f"text string, row {row_type}").select("text", "row.*")
           .where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    if "n_chars" in others:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return marked.where("_spans IS NULL").select(docs.columns).unionByName(cut.select(docs.columns))
