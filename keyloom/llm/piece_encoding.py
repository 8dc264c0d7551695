"""SentencePiece encoding and decoding of whole tables with a BPE piece model.

Every task joins the substrings of its words, of at most the longest piece's
length, to the piece table. A substring is sent to the join once, ahead of the
texts that hold it. The pieces found form each word's lattice, and folding it by
piece priority gives the word's pieces; many words are folded side by side, and
each once. The texts look their words up. No row leaves its task, so nothing is
shuffled and no word or source can be too common.
"""

from __future__ import annotations

import heapq
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.llm.tables import corpus_table
from keyloom.llm.words import mix, powers, slices, text_buffer, tidy, word_hashes

_SPACE = "▁"
# no piece crosses from another character into a space mark, or holds a line end or tab
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}\\n\\t]*|[^{_SPACE}\\n\\t]+|[\\n\\t]")
# words that a task remembers before it starts anew
_KNOWN_WORDS = 1 << 19
_SLICE_BYTES = 1 << 20
# cells of the lattices that are folded side by side; longer words are folded one by one
_CELLS = 1 << 20
_LONG = 1024
# pieces that are spelled out at once
_SPELLED = 1 << 18
_NONE = np.iinfo(np.int32).max


@dataclass
class PieceModel:
    """The pieces of a model file, by id, with their scores."""

    pieces: list[str]
    scores: list[float]
    byte_ids: dict[int, int]
    plain: list[int]

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a BPE model with byte fallback; other kinds raise ValueError."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i)
                                        or model.is_unused(i) or model.is_byte(i))]
        bytes_ = {int(pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        if len(bytes_) != 256 or any(len(_WORD.findall(pieces[i])) != 1 for i in plain):
            raise ValueError(f"{path}: expected byte pieces, and no piece that crosses words")
        return cls(pieces, [model.get_score(i) for i in ids], bytes_, plain)

    def table(self, spark: SparkSession) -> DataFrame:
        """``(piece, piece_id, priority)`` of pieces of several characters; low priority joins first."""
        rank = {s: k for k, s in enumerate(sorted({self.scores[i] for i in self.plain}, reverse=True))}
        return spark.createDataFrame(
            [(self.pieces[i], i, rank[self.scores[i]]) for i in self.plain if len(self.pieces[i]) > 1],
            "piece string, piece_id int, priority int")


def fold_lattice(word: str, at: dict[tuple[int, int], tuple[int, int]], letters: dict[str, int],
                 byte_ids: dict[int, int]) -> list[int]:
    """Join neighbouring pieces by priority, leftmost first, along a word's lattice.

    ``at`` has the priority and id of the piece on each edge ``(begin, end)``.
    Characters that are no piece become their UTF-8 bytes.
    """
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    chosen: list[int | None] = [None] * n
    queue = [(at[i, i + 2][0], i, i + 1, i + 2) for i in range(n - 1) if (i, i + 2) in at]
    heapq.heapify(queue)
    while queue:
        _, i, middle, stop = heapq.heappop(queue)
        if end[i] != middle or middle >= n or end[middle] != stop:
            continue
        end[i], chosen[i], end[middle] = stop, at[i, stop][1], -1
        if stop < n:
            before[stop] = i
            if (i, end[stop]) in at:
                heapq.heappush(queue, (at[i, end[stop]][0], i, stop, end[stop]))
        left = before[i]
        if left >= 0 and (left, stop) in at:
            heapq.heappush(queue, (at[left, stop][0], left, i, stop))
    out, i = [], 0
    while i < n:
        if chosen[i] is not None:
            out.append(chosen[i])
        elif word[i] in letters:
            out.append(letters[word[i]])
        else:
            out += [byte_ids[b] for b in word[i].encode()]
        i = end[i]
    return out


def _runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``begin, begin + 1, ...`` of every run, one run after another."""
    end = np.cumsum(size)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(begin - end + size, size)


def _cut_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts as the model reads them, but with spaces as space marks; begin,
    end and hash of every word; and the number of each text's first word, with the total at the end."""
    blank = pa.scalar("", texts.type)
    spaced = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, blank)
    spaced = pc.if_else(pc.equal(texts, blank), blank, pc.replace_substring(spaced, _SPACE, " "))
    raw, at = text_buffer(spaced)
    space, line = raw == 0x20, (raw == 0x0A) | (raw == 0x09)
    head = line | space
    head[1:] = line[1:] | line[:-1] | (space[1:] & ~space[:-1])
    head[at[:-1][np.diff(at) > 0]] = True
    begin = np.flatnonzero(head)
    end = np.append(begin[1:], len(raw))[:len(begin)]
    return raw, begin, end, word_hashes(raw, begin, end, fold_case=False), np.searchsorted(begin, at)


def _part_values(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))


class _Pieces:
    """Pieces of several characters, found by the hash of their characters."""

    def __init__(self, names: list[str]):
        self.longest = max(map(len, names), default=1)
        codes = np.array(names, f"U{self.longest}").view(np.uint32).reshape(len(names), self.longest)
        values = np.where(codes > 0, _part_values(codes), np.uint64(0))
        keys = (values * powers(self.longest)[0][:self.longest]).sum(axis=1, dtype=np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.near = np.zeros(1 << 20, bool)
        self.near[self.keys >> np.uint64(44)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number in ``names`` of the piece with each key, or -1."""
        found = np.full(keys.size, -1, np.int32)
        at = np.flatnonzero(self.near[keys >> np.uint64(44)])
        if len(at):
            asked = keys.ravel()[at]
            place = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
            same = self.keys[place] == asked
            found[at[same]] = self.order[place[same]]
        return found.reshape(keys.shape)


def _lattices(raw: np.ndarray, begin: np.ndarray, end: np.ndarray, pieces: _Pieces):
    """The lattices of words, those of like length together.

    Yields the words' numbers, their lengths, their characters, one row per word, and ``edges``:
    ``edges[n, word, i]`` is the number of the piece of ``n`` characters that begins at ``i``, or -1.
    """
    own = raw[_runs(begin, end - begin)]
    codes = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), np.uint32)
    codes = np.append(np.where(codes == 0x20, np.uint32(ord(_SPACE)), codes), np.uint32(0))
    at = np.append(0, np.cumsum((own & 0xC0) != 0x80))[np.append(0, np.cumsum(end - begin))]
    sizes = np.diff(at)
    order = np.argsort(sizes, kind="stable")
    ascending, i = sizes[order], 0
    while i < len(order):
        most = ascending[i] + ascending[i] // 4
        most = most if most <= _LONG else ascending[i]
        j = min(int(np.searchsorted(ascending, most, side="right")),
                i + max(1, int(_CELLS // (most * (pieces.longest + 1)))))
        j = j if most <= _LONG else i + 1
        words, size = order[i:j], ascending[i:j]
        n, i = int(size[-1]), j
        place = np.arange(n)
        # no character has the number that fills up shorter words
        rows = np.where(place < size[:, None], codes[np.minimum(at[words][:, None] + place, len(codes) - 1)],
                        np.uint32(0x110000))
        up, down = powers(n + 1)
        total = np.zeros((len(words), n + 1), np.uint64)
        np.cumsum(_part_values(rows) * up[:n], axis=1, out=total[:, 1:])
        edges = np.full((pieces.longest + 1, len(words), n), -1, np.int32)
        for k in range(2, min(pieces.longest, n) + 1):
            edges[k, :, :n - k + 1] = pieces.find((total[:, k:] - total[:, :-k]) * down[:n - k + 1])
        yield words, size, rows, edges


def _fold_side_by_side(edges: np.ndarray, size: np.ndarray, priority: np.ndarray
                       ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`fold_lattice` does, one join in every word at a time.

    Returns word, begin and length of the parts that remain, in order.
    """
    longest, (n_words, n) = len(edges) - 1, edges.shape[1:]
    rank = np.append(priority, _NONE).astype(np.int32)  # edge -1 comes last
    end = np.tile(np.arange(1, n + 1), (n_words, 1))
    before = np.tile(np.arange(-1, n - 1), (n_words, 1))
    stays = np.arange(n) < size[:, None]

    def joined(word, begin, stop):
        length = stop - begin
        return np.where(length <= longest, rank[edges[np.minimum(length, longest), word, begin]], _NONE)

    first = rank[edges[2]] if longest >= 2 else np.full((n_words, n), _NONE, np.int32)
    word = np.arange(n_words)
    while len(word):
        i = first[word].argmin(axis=1)
        more = first[word, i] < _NONE
        word, i = word[more], i[more]
        middle = end[word, i]
        stop = end[word, middle]
        end[word, i], stays[word, middle], first[word, middle] = stop, False, _NONE
        inner = stop < size[word]
        w, b, s = word[inner], i[inner], stop[inner]
        before[w, s] = b
        first[word, i] = _NONE
        first[w, b] = joined(w, b, end[w, s])
        left = before[word, i]
        inner = left >= 0
        first[word[inner], left[inner]] = joined(word[inner], left[inner], stop[inner])
    word, begin = np.nonzero(stays)
    return word, begin, end[word, begin] - begin


def with_new(seen: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Both, which have no value in common, in order; a set union would hash them all again."""
    return np.sort(np.concatenate([seen, new]))


def _new_parts(text_at: int, names: list[str]):
    """A task that puts the substrings that may be pieces, each once, ahead of the rows that hold them."""
    @tidy
    def run(batches):
        pieces, sent, seen = _Pieces(names), np.zeros(len(names) + 1, bool), np.zeros(0, np.uint64)
        sent[-1] = True
        for batch in batches:
            rows = batch.column(0)
            texts = pa.RecordBatch.from_arrays([rows, rows.field(text_at)], ["row", "text"])
            for part in slices([texts], "text", _SLICE_BYTES):
                raw, begin, end, keys, _ = _cut_words(part.column(1))
                keys, at = np.unique(keys, return_index=True)
                new = ~np.isin(keys, seen, assume_unique=True)
                seen = with_new(seen if len(seen) < _KNOWN_WORDS else seen[:0], keys[new])
                found = []
                for _, _, codes, edges in _lattices(raw, begin[at[new]], end[at[new]], pieces):
                    size, word, i = np.nonzero(~sent[edges])
                    _, once = np.unique(edges[size, word, i], return_index=True)
                    sent[edges[size, word, i]] = True
                    found += ["".join(map(chr, codes[word[k], i[k]:i[k] + size[k]])) for k in once]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.string()), pa.nulls(len(found), rows.type),
                     pa.nulls(len(found), pa.int32())], ["piece", "row", "n_before"])
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(part.num_rows, pa.string()), part.column(0),
                     pa.array(np.full(part.num_rows, sent[:-1].sum(), np.int32))], ["piece", "row", "n_before"])
    return run


class _KnownWords:
    """The pieces of words that a task has folded, by word hash."""

    def __init__(self):
        self.keys, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def add(self, keys: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        begin = len(self.ids) + np.cumsum(size) - size
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.begin = np.concatenate([self.begin, begin])[order]
        self.size = np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, ids])


def _piece_ids(raw: np.ndarray, begin: np.ndarray, end: np.ndarray, pieces: _Pieces, ids: np.ndarray,
               priority: np.ndarray, letters: dict[str, int], byte_ids: dict[int, int]
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fold words. Returns their numbers, in some order, how many pieces each has, and all these pieces."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
    for words, size, codes, edges in _lattices(raw, begin, end, pieces):
        if size[-1] > _LONG:
            length, _, i = np.nonzero(edges >= 0)
            piece = edges[length, 0, i]
            at = dict(zip(zip(i.tolist(), (i + length).tolist()),
                          zip(priority[piece].tolist(), ids[piece].tolist())))
            own = fold_lattice("".join(map(chr, codes[0])), at, letters, byte_ids)
            out.append((words, np.array([len(own)]), np.array(own, np.int32)))
            continue
        word, i, length = _fold_side_by_side(edges, size, priority)
        # single characters are pieces themselves or become their UTF-8 bytes
        single = length == 1
        chars, which = np.unique(codes[word[single], i[single]], return_inverse=True)
        spelled = [[letters[c]] if c in letters else [byte_ids[b] for b in c.encode()] for c in map(chr, chars)]
        n_spelled = np.array([len(x) for x in spelled], np.int64)
        source = np.concatenate([ids, np.array([x for own in spelled for x in own], np.int32)])
        first, count = edges[length, word, i].astype(np.int64), np.ones(len(word), np.int64)
        first[single] = (len(ids) + np.cumsum(n_spelled) - n_spelled)[which]
        count[single] = n_spelled[which]
        out.append((words, np.bincount(word, count, len(words)).astype(np.int64), source[_runs(first, count)]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _folded(text_at: int, letters: dict[str, int], byte_ids: dict[int, int]):
    """A task that folds the words of each row with the pieces that came before it."""
    @tidy
    def run(batches):
        names: list[str] = []
        ids, priority, pieces, known = np.zeros(0, np.int32), np.zeros(0, np.int32), _Pieces([]), _KnownWords()
        for batch in batches:
            is_piece = batch.column(0).is_valid()
            found = batch.filter(is_piece)
            if found.num_rows:
                names += found.column(0).to_pylist()
                ids = np.concatenate([ids, found.column(2).to_numpy()])
                priority = np.concatenate([priority, found.column(3).to_numpy()])
                pieces = _Pieces(names)
            if (pc.max(batch.column(4)).as_py() or 0) > len(names):
                raise RuntimeError("a text came ahead of its pieces")
            rows = batch.filter(pc.invert(is_piece)).column(1)
            texts = pa.RecordBatch.from_arrays([rows, rows.field(text_at)], ["row", "text"])
            for part in slices([texts], "text", _SLICE_BYTES):
                raw, begin, end, keys, first = _cut_words(part.column(1))
                own, at, which = np.unique(keys, return_index=True, return_inverse=True)
                if len(known.keys) >= _KNOWN_WORDS:
                    known = _KnownWords()
                new = np.flatnonzero(~np.isin(own, known.keys, assume_unique=True))
                words, size, found_ids = _piece_ids(
                    raw, begin[at[new]], end[at[new]], pieces, ids, priority, letters, byte_ids)
                known.add(own[new][words], size, found_ids)
                place = np.searchsorted(known.keys, own)[which]
                size = known.size[place]
                total = np.append(0, np.cumsum(size))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(
                    pa.array(total[first].astype(np.int32)), pa.array(known.ids[_runs(known.begin[place], size)]),
                    mask=part.column(1).is_null())], ["row", "ids"])
    return run


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text", out_col: str = "pieces"
           ) -> DataFrame:
    """``docs`` with the piece ids of each text, as the model's own library gives them.

    A null text has null pieces and an empty one none. A column named
    ``out_col`` is replaced.
    """
    columns = [c for c in docs.columns if c != out_col]
    text_at = columns.index(text_col)
    rows = docs.select(F.struct(*columns).alias("row"))
    row = rows.schema["row"]
    parts = rows.mapInArrow(
        _new_parts(text_at, [model.pieces[i] for i in model.plain if len(model.pieces[i]) > 1]),
        T.StructType().add("piece", "string").add("row", row.dataType).add("n_before", "integer"))
    # the piece table has the model's fixed size, so it can go to every task; rows keep their order
    found = parts.join(F.broadcast(model.table(docs.sparkSession)), "piece", "left").select(
        "piece", "row", "piece_id", "priority", "n_before")
    letters = {model.pieces[i]: i for i in model.plain if len(model.pieces[i]) == 1}
    return found.mapInArrow(
        _folded(text_at, letters, model.byte_ids),
        T.StructType().add("row", row.dataType).add("ids", T.ArrayType(T.IntegerType()))).select(
        "row.*", F.col("ids").alias(out_col))


def decode(encoded: DataFrame, model: PieceModel, pieces_col: str = "pieces",
           out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each row's pieces; null pieces give null.

    Bytes that form no character become U+FFFD.
    """
    spelled = [p.replace(_SPACE, " ").encode() for p in model.pieces]
    for value, i in model.byte_ids.items():
        spelled[i] = bytes([value])

    letters = np.frombuffer(b"".join(spelled), np.uint8)
    n_letters = np.array([len(x) for x in spelled], np.int64)
    begins = np.cumsum(n_letters) - n_letters

    def some_texts(lists: pa.Array) -> pa.Array:
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        n_ids = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        begin, size = begins[ids], n_letters[ids]
        # the space mark ahead of each text is not part of it
        first = (np.cumsum(n_ids) - n_ids)[n_ids > 0]
        begin[first] += 1
        size[first] -= 1
        at = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(n_ids))]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [
            None, pa.py_buffer(at), pa.py_buffer(letters[_runs(begin, size)])])
        texts = pc.if_else(lists.is_valid(), texts, pa.scalar(None, texts.type))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([None if x is None else x.decode("utf-8", "replace") for x in texts.to_pylist()],
                            pa.string())

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, _SPELLED)))
        cuts = [0, *cuts[cuts > 0], len(lists)]
        return pa.concat_arrays([some_texts(lists.slice(i, j - i)) for i, j in zip(cuts, cuts[1:])])

    return encoded.withColumn(out_col, text_of(pieces_col))


def default_model() -> PieceModel:
    """The model file in the folder that TOKENIZER_DIR names."""
    return PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text exactly."""
    model = default_model()
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, model), model).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` with the piece ids of their texts in a column ``pieces``."""
    return encode(docs, default_model())
