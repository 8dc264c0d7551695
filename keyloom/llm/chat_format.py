"""Conversations as token ids for training, with a mask of what the model learns.

Roles and texts are encoded one by one and reserved ids are spliced between
them, so no text can produce a marker's id. Where a text spells a marker, it is
escaped as well: the formatted text stays readable without the ids, and reading
it back gives every text exactly.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are encoded in runs of so many characters, which bounds the pattern's backtracking.
_RUN = 1 << 16


@dataclass(frozen=True)
class Template:
    """Marks of a conversation: ``begin``, then ``role`` name ``text`` words ``end`` for each turn.

    A text that spells a marker gets a backslash after the marker's first
    character, and one more if it already has some; reading removes it.
    """

    begin: str = "<s>"
    role: str = "[INST]"
    text: str = "[/INST]"
    end: str = "</s>"
    _marked: re.Pattern = field(init=False, repr=False, compare=False)
    _escaped: re.Pattern = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        markers = self.markers
        heads = {m[:1] for m in markers}
        if len(set(markers)) < 4 or any(len(m) < 2 or "\\" in m or heads & set(m[1:]) for m in markers):
            raise ValueError("markers must differ, have two characters or more, no backslash, and "
                             "no marker's first character after their own first")
        places = [rf"(?<={re.escape(m[0])})%s(?=\\*{re.escape(m[1:])})" for m in markers]
        object.__setattr__(self, "_marked", re.compile("|".join(p % "" for p in places)))
        object.__setattr__(self, "_escaped", re.compile("|".join(p % r"\\" for p in places)))

    @property
    def markers(self) -> tuple[str, str, str, str]:
        return self.begin, self.role, self.text, self.end

    def escape(self, text: str) -> str:
        return self._marked.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text)


class TextCoder:
    """Byte-level encoding of plain text from a rank file; the ids after its last one are reserved."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.reserved = sum(1 for line in ranks.splitlines() if line)
        self._coding = None

    @classmethod
    def read(cls, path: str) -> TextCoder:
        with open(path, "rb") as file:
            return cls(file.read())

    def __getstate__(self):
        return {"ranks": self.ranks, "reserved": self.reserved, "_coding": None}

    @property
    def coding(self):
        if self._coding is None:
            import tiktoken
            pairs = (line.split() for line in self.ranks.splitlines() if line)
            self._coding = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                mergeable_ranks={base64.b64decode(word): int(rank) for word, rank in pairs})
        return self._coding

    def encode(self, text: str) -> list[int]:
        if len(text) <= _RUN:
            return self.coding.encode_ordinary(text)
        return [i for at in range(0, len(text), _RUN)
                for i in self.coding.encode_ordinary(text[at:at + _RUN])]

    def decode(self, ids: list[int]) -> str:
        return self.coding.decode_bytes(ids).decode("utf-8")


def default_coder() -> TextCoder:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return TextCoder.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _parts(rows: list[tuple]) -> pa.RecordBatch:
    """Finished parts ``(conversation, number, ids, spans to learn)`` as rows.

    Learning starts and stops at known places; the running sum of both gives
    the mask of all parts at once.
    """
    lengths = np.array([len(ids) for _, _, ids, _ in rows], np.int64)
    at = np.concatenate([[0], np.cumsum(lengths)])
    change = np.zeros(at[-1] + 1, np.int8)
    for begin, (_, _, _, spans) in zip(at, rows):
        for start, stop in spans:
            change[begin + start] += 1
            change[begin + stop] -= 1
    ids = np.concatenate([np.array(r[2], np.int32) for r in rows]) if rows else np.zeros(0, np.int32)
    offsets = pa.array(at.astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
         pa.ListArray.from_arrays(offsets, pa.array(ids)),
         pa.ListArray.from_arrays(offsets, pa.array(np.cumsum(change[:-1]).astype(bool)))],
        ["conv_id", "part", "ids", "learn"])


def format_conversations(turns: DataFrame, coder: TextCoder, template: Template = Template(),
                         learned_role: str = "assistant", part_tokens: int = 1 << 20) -> DataFrame:
    """``conv_id, part, ids, learn``: every conversation as token ids and their loss mask.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored. Turns
    follow one another by ``turn`` (null first), then role and text. A null role or text
    is empty; a null ``conv_id`` is a conversation like any other. ``learn`` marks the
    texts of ``learned_role`` and the end marker after each.

    A conversation is one row, ``part`` 0, unless it has ``part_tokens`` ids or more:
    then a new part begins after the turn that reached them. Parts of a conversation
    follow one another within one partition.
    """
    begin, role_at, text_at, end = range(coder.reserved, coder.reserved + 4)

    def run(batches):
        last, number, ids, spans = None, -1, [], []
        for batch in batches:
            done = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                new = number < 0 or conv != last
                if ids and (new or len(ids) >= part_tokens):
                    done.append((last, number, ids, spans))
                    ids, spans, number = [], [], number + 1
                if new:
                    last, number, ids = conv, 0, [begin]
                ids += [role_at, *coder.encode(template.escape(role)), text_at]
                start = len(ids)
                ids += [*coder.encode(template.escape(text)), end]
                if role == learned_role:
                    spans.append((start, len(ids)))
            yield _parts(done)
        if ids:
            yield _parts([(last, number, ids, spans)])

    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text).repartition(
        "conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text").select(
        "conv_id", "role", "text").mapInArrow(
        run, "conv_id long, part int, ids array<int>, learn array<boolean>")


def read_conversations(formatted: DataFrame, coder: TextCoder, template: Template = Template()
                       ) -> DataFrame:
    """The turns of formatted conversations, in their order.

    ``conv_id, part, place`` (of the turn in its part), ``role``, ``text``, ``learned``
    (the text under the mask, null where none is) and ``formatted_chars`` (characters of
    the turn as formatted, markers and escapes included).
    """
    first = coder.reserved
    fixed = sum(map(len, template.markers[1:]))

    def run(batches):
        for batch in batches:
            rows = []
            for conv, part, ids, learn in zip(*(batch.column(i) for i in range(4)), strict=True):
                ids, learn = ids.values.to_numpy(), learn.values.to_numpy(zero_copy_only=False)
                marks = np.flatnonzero(ids > first)
                opening = len(template.begin) if part.as_py() == 0 else 0
                for place, (a, b, c) in enumerate(marks.reshape(-1, 3).tolist()):
                    role, text = (coder.decode(ids[i + 1:j].tolist()) for i, j in ((a, b), (b, c)))
                    masked = ids[b + 1:c][learn[b + 1:c]]
                    rows.append((
                        conv.as_py(), part.as_py(), place, template.unescape(role),
                        template.unescape(text),
                        template.unescape(coder.decode(masked.tolist())) if learn[c] else None,
                        len(role) + len(text) + fixed + (opening if place == 0 else 0)))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("place", pa.int32()),
                        ("role", pa.string()), ("text", pa.string()), ("learned", pa.string()),
                        ("formatted_chars", pa.int64())])
    return formatted.select("conv_id", "part", "ids", "learn").mapInArrow(
        run, "conv_id long, part int, place int, role string, text string, learned string, "
             "formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Size and SHA-256 of every conversation and of what is learned from it.

    ``turns`` comes from ``read_conversations``, where the turns of a conversation
    follow one another in one partition. Only hash states are kept, however long a
    conversation is.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [()] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def run(batches):
        last, n, chars, size, whole, loss = None, 0, 0, 0, None, None
        for batch in batches:
            done = []
            for conv, role, text, learned, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if n == 0 or conv != last:
                    if n:
                        done.append((last, n, whole.hexdigest(), chars, loss.hexdigest(), size))
                    last, n, chars, size = conv, 0, 0, 0
                    whole, loss = hashlib.sha256(), hashlib.sha256()
                n, size, chars = n + 1, size + own, chars + len(learned or "")
                whole.update(f"{role}\n{text}\n".encode())
                loss.update((learned or "").encode())
            yield rows(done)
        if n:
            yield rows([(last, n, whole.hexdigest(), chars, loss.hexdigest(), size)])

    return turns.select("conv_id", "role", "text", "learned", "formatted_chars").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
