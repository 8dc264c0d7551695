"""Language identification with a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows of the
UTF-8 text; max pooling and a softmax layer give each window's languages, and
a text's prediction is the mean over all of its windows. The network is
trained in NumPy from a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.tables import corpus_table, stored
from keyloom.llm.words import slices, text_buffer, tidy
from keyloom.session import broadcast_if_small

UNDETERMINED = "und"
_WINDOW = 256
_WIDTHS = np.repeat([2, 3, 4], 8)
_EXCERPTS = 4


@dataclass
class ByteNetwork:
    """Filter weights by offset, byte and filter; pooled features feed ``dense``."""

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest filter response in each window, and where it is."""
        n = windows.shape[1] - 3
        response = self.filters[0][windows[:, :n]]
        for k in (1, 2, 3):
            response += self.filters[k][windows[:, k:k + n]]
        at = response.argmax(axis=1)
        return np.take_along_axis(response, at[:, None], axis=1)[:, 0] + self.bias, at

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = np.maximum(features, 0) @ self.dense + self.dense_bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def cut_windows(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows of ``raw`` that begin at ``starts``, zero where they pass ``ends``."""
    at = starts[:, None] + np.arange(_WINDOW)
    inside = at < ends[:, None]
    return np.where(inside, raw[np.where(inside, at, 0)], 0)


def train(samples: list[tuple[str, str]], epochs: int = 8, seed: int = 7) -> ByteNetwork | None:
    """Fit the network to ``(language, excerpt)`` pairs; None without samples."""
    samples = sorted((lang, text.encode()) for lang, text in samples if lang and text)
    if not samples:
        return None
    languages = sorted({lang for lang, _ in samples})
    raw = np.frombuffer(b"".join(t for _, t in samples), np.uint8)
    ends = np.cumsum([len(t) for _, t in samples])
    x = cut_windows(raw, np.concatenate([[0], ends[:-1]]), ends)
    y = np.array([languages.index(lang) for lang, _ in samples])
    rng = np.random.default_rng(seed)
    n_filters = len(_WIDTHS)
    used = (np.arange(4)[:, None] < _WIDTHS)[:, None, :]
    net = ByteNetwork(
        languages, (rng.normal(0, 0.3, (4, 256, n_filters)) * used).astype(np.float32),
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.3, (n_filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    weights = [net.filters, net.bias, net.dense, net.dense_bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    # languages count equally however many samples each has
    balance = len(y) / (len(languages) * np.bincount(y))[y]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for begin in range(0, len(x), 64):
            own = order[begin:begin + 64]
            features, at = net.pooled(x[own])
            error = net.probabilities(features)
            error[np.arange(len(own)), y[own]] -= 1
            error *= balance[own, None] / len(own)
            hidden = np.maximum(features, 0)
            back = (error @ net.dense.T) * (features > 0)
            filters = np.zeros_like(net.filters)
            for k in range(4):
                np.add.at(filters[k], (np.take_along_axis(x[own], at + k, 1),
                                       np.arange(n_filters)[None]), back)
            slopes = [filters * used, back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for w, g, m, s in zip(weights, slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-7)
    return net


def labelled_excerpts(docs: DataFrame, text_col: str, lang_col: str, per_language: int,
                      max_samples: int) -> list[tuple[str, str]]:
    """A bounded sample of excerpts, about as many texts for each language.

    Texts are drawn by a hash of their content over the whole table; each gives
    up to four excerpts spread over its length. ``max_samples`` is shared out evenly, so
    that no language is left out however many there are.
    """
    counts = docs.groupBy(lang_col).agg(F.count(F.lit(1)).alias("_texts"))
    languages = max(1, counts.count())
    draw = F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) * F.col("_texts")
    drawn = docs.join(broadcast_if_small(counts, 100_000), lang_col).where(draw < per_language * 1_000_000)
    begin = [F.floor(F.length(text_col) * i / _EXCERPTS) + 1 for i in range(_EXCERPTS)]
    rows = drawn.select(lang_col, F.explode(F.array_distinct(F.array(
        *[F.substring(F.col(text_col), b.cast("int"), F.lit(_WINDOW)) for b in begin]))).alias("_excerpt"))
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64("_excerpt"), "_excerpt")
    own = rows.distinct().withColumn("_place", F.row_number().over(order)).where(
        F.col("_place") <= max(1, max_samples // languages))
    return [tuple(r) for r in own.select(lang_col, "_excerpt").collect()]


def identify(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang", per_language: int = 400, max_samples: int = 20_000
             ) -> DataFrame:
    """Language of each text: ``(id_col, lang_pred, score)``, one row per row of ``docs``.

    The network learns from rows where ``learn_from`` holds and the language
    is known: about ``per_language`` texts each and ``max_samples`` excerpts in
    all. A prediction reads the whole text and nothing else. ``score`` is the
    mean probability of the predicted language over the text's windows. Texts
    that are null or have no letter, and all texts if nothing can be learnt
    from, are ``und`` with score 0.
    """
    known = docs.where(learn_from & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    net = train(labelled_excerpts(known.select(text_col, lang_col), text_col, lang_col,
                                  per_language, max_samples))

    @tidy
    def run(batches):
        for batch in slices(batches, text_col):
            readable = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            if net is None:
                readable[:] = False
            names = np.full(batch.num_rows, UNDETERMINED, object)
            scores = np.zeros(batch.num_rows)
            raw, offsets = text_buffer(batch.column(1))
            rows = np.flatnonzero(readable)
            if len(rows):
                counts = -(-np.diff(offsets)[rows] // _WINDOW)
                owner = np.repeat(np.arange(len(rows)), counts)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                starts, ends = offsets[rows][owner] + place * _WINDOW, offsets[rows + 1][owner]
                total = np.zeros((len(rows), len(net.languages)))
                for i in range(0, len(owner), 256):
                    part = slice(i, i + 256)
                    found = net.probabilities(
                        net.pooled(cut_windows(raw, starts[part], ends[part]))[0])
                    size = np.minimum(ends[part] - starts[part], _WINDOW)
                    np.add.at(total, owner[part], found * size[:, None])
                total /= np.diff(offsets)[rows][:, None]
                names[rows] = np.array(net.languages, object)[total.argmax(axis=1)]
                scores[rows] = np.clip(total.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                [id_col, "lang_pred", "score"])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_readable")
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, letters).mapInArrow(
        run, f"`{id_col}` {id_type}, lang_pred string, score double")


def held_out_quarter() -> Column:
    """Whether a document is kept from training, decided by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of training."""
    docs = corpus_table(spark, base_dir, "documents")
    return identify(docs, ~held_out_quarter()).select(
        "doc_id", held_out_quarter().alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str,
                    min_score: float = 0.4) -> DataFrame:
    """``docs`` whose text is in a known language with at least ``min_score``.

    Decisions go back to the rows by ``doc_id``. Rows without an id stay if
    their text has a letter.
    """
    found = identify(docs, ~held_out_quarter())
    rejected = found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score))
    rejected = stored(rejected.where("doc_id IS NOT NULL").select("doc_id").distinct(),
                      "rejected-languages")
    return docs.where(F.col("text").rlike(r"\p{L}")).join(rejected, "doc_id", "left_anti")
