"""Word hashing on Arrow string buffers, for use inside tasks.

A word is a run of bytes other than space and 0x09-0x0D. Words, shingles and
their hashes come straight from the UTF-8 buffer of a whole batch, so no text
becomes a Python string.
"""

from __future__ import annotations

import ctypes
import functools
import inspect

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 15
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, ``n`` or more.

    Only a small table is kept: every function sent to a task carries a copy.
    """
    if "up" in _POWERS and n <= _CHUNK * 2:
        return _POWERS["up"], _POWERS["down"]
    found = {}
    for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
        p = np.full(max(n, _CHUNK * 2), base, np.uint64)
        p[0] = 1
        found[name] = np.cumprod(p, dtype=np.uint64)
    if n <= _CHUNK * 2:
        _POWERS.update(found)
    return found["up"], found["down"]


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string column and the offset of each text in them.

    A null text has length 0.
    """
    wide = "large" in str(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the index of each text's first word.

    The third array has one more entry than there are texts.
    """
    if len(raw) == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = (raw != 0x20) & ((raw - np.uint8(9)) > 4)
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    turns = np.concatenate([[0] if inside[0] else [], turns, [len(raw)] if inside[-1] else []])
    turns = turns.astype(np.int64)
    # a text that ends in a word right before one that begins with a word
    inner = np.unique(offsets[(offsets > 0) & (offsets < len(raw))])
    touching = inner[inside[inner] & inside[inner - 1]]
    starts, ends = turns[0::2], turns[1::2]
    starts = np.insert(starts, np.searchsorted(starts, touching), touching)
    ends = np.insert(ends, np.searchsorted(ends, touching), touching)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = True) -> np.ndarray:
    """64-bit hash of every word; ``fold_case`` reads A-Z as a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    value = mix(codes + np.uint64(0x5851F42D4C957F2D))
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, lo + _CHUNK)))
        hi = ends[j - 1]
        up, down = powers(int(hi - lo) + 1)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(value[raw[lo:hi]] * up[:hi - lo], out=total[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and each text's first run.

    A text with fewer words, but at least one, has its whole word sequence as
    its only run.
    """
    n_words = np.diff(first)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    full = max(0, len(words) - width + 1)
    rolled = np.zeros(full, np.uint64)
    for k in range(width):
        rolled += words[k:k + full] * weights[k]
    n_runs = np.where(n_words >= width, n_words - width + 1, (n_words > 0).astype(np.int64))
    at = np.concatenate([[0], np.cumsum(n_runs)])
    runs = np.empty(at[-1], np.uint64)
    long_enough = n_words >= width
    source = np.repeat(first[:-1][long_enough], n_runs[long_enough])
    place = np.repeat(at[:-1][long_enough], n_runs[long_enough])
    step = np.arange(len(source)) - np.repeat(
        np.cumsum(n_runs[long_enough]) - n_runs[long_enough], n_runs[long_enough])
    runs[place + step] = rolled[source + step]
    for i in np.flatnonzero((n_words > 0) & ~long_enough):
        own = words[first[i]:first[i + 1]]
        runs[at[i]] = (own * weights[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(runs), at


def slices(batches, column: str, limit: int = 1 << 20):
    """Cut Arrow batches into runs of rows whose texts hold about ``limit`` bytes.

    Bounds the memory of what is computed per slice; one longer text is a
    slice of its own.
    """
    for batch in batches:
        _, at = text_buffer(batch.column(batch.schema.get_field_index(column)))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(at, at[i] + limit, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def _free_unused() -> None:
    pa.default_memory_pool().release_unused()
    # only the GNU C library keeps much freed memory, and only it has this function
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy(run):
    """``run``, the Python function of a task, but with freed memory returned to the system at its end.

    Spark keeps idle Python workers for later stages, and each would hold on to it.
    """
    if inspect.isgeneratorfunction(run):
        @functools.wraps(run)
        def tidied(rows):
            yield from run(rows)
            _free_unused()
    else:
        @functools.wraps(run)
        def tidied(rows):
            out = run(rows)
            _free_unused()
            return out
    return tidied
