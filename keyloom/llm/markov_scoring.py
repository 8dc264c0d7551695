"""Log probability of texts under a hidden Markov language model.

Every word has a symbol: the most frequent words their own, the others one of
a few classes. Latent states emit symbols; inside a class, a word has its share
of the class's smoothed count. Baum-Welch statistics are summed across
partitions, and the scaled forward recursion gives each text's exact
likelihood. Word counts cover the whole training text and stay distributed:
only a fixed number of frequent words reaches every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.tables import corpus_table, stored
from keyloom.llm.words import slices, text_buffer, word_hashes, word_spans

END = np.uint64(0x00E2D00000000001)
SMOOTHING = 0.1
_SLICE = 32 << 20
_RUN = 256


def _tokens(column) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text followed by ``END``, and where each text begins."""
    raw, offsets = text_buffer(column)
    starts, ends, first = word_spans(raw, offsets)
    words = word_hashes(raw, starts, ends)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def token_counts(texts: DataFrame) -> DataFrame:
    """``(token, n)`` over a one-column table of texts; each text also counts one end."""
    column = texts.columns[0]

    def run(batches):
        for batch in slices(batches, column, _SLICE):
            token, n = np.unique(_tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)],
                                             ["token", "n"])

    return texts.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Totals of the training text, and the symbols and counts of frequent words."""

    total: int
    distinct: int
    frequent: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    class_mass: np.ndarray
    n_own: int

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of each token, and its count or -1 if it is not a frequent one."""
        classes = len(self.class_mass)
        symbols = self.n_own + tokens.view(np.int64) % classes
        counts = np.full(len(tokens), -1, np.int64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
            same = self.frequent[at] == tokens
            symbols[same], counts[same] = self.symbols[at[same]], self.counts[at[same]]
        return symbols, counts

    def symbol_mass(self) -> np.ndarray:
        own = self.symbols < self.n_own
        mass = np.zeros(self.n_own)
        mass[self.symbols[own]] = self.counts[own]
        return np.concatenate([mass, self.class_mass]) + SMOOTHING


def learn_vocabulary(counts: DataFrame, n_own: int, n_classes: int, n_frequent: int) -> Vocabulary:
    """Collect what every task needs: totals, class masses and the most frequent words.

    These are all words found equally often or more, as far as they are no more than ``n_frequent``.
    """
    group = F.pmod("token", F.lit(n_classes))
    classes = {r.c: r for r in counts.groupBy(group.alias("c")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()}
    so_far = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = (counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).select("n", so_far.alias("total"))
             .where(F.col("total") <= n_frequent).agg(F.min("n")).first()[0])
    top = counts.where(F.col("n") >= F.lit(least)).select("token", "n").toPandas().sort_values(
        ["n", "token"], ascending=[False, True])
    token = top["token"].to_numpy(np.int64)
    n = top["n"].to_numpy(np.int64)
    rank = np.arange(len(token))
    symbols = np.where(rank < n_own, rank, n_own + token % n_classes)
    mass = np.full(n_classes, SMOOTHING)
    for c, r in classes.items():
        mass[c] += r.n + SMOOTHING * r.words
    np.subtract.at(mass, token[:n_own] % n_classes, n[:n_own] + SMOOTHING)
    order = np.argsort(token.view(np.uint64))
    return Vocabulary(sum(r.n for r in classes.values()), sum(r.words for r in classes.values()),
                      token.view(np.uint64)[order], n[order], symbols[order],
                      np.maximum(mass, SMOOTHING), n_own)


@dataclass
class Markov:
    """Start, transition and emission probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def forward(self, symbols: np.ndarray, first: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Natural log likelihood of each sequence ``symbols[first[i]:first[i + 1]]``.

        All sequences advance together, longest first, so that those still
        running are a prefix. ``keep`` collects what the backward pass needs.
        """
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        begin, size = first[:-1][order], length[order]
        running = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        likelihood = np.zeros(len(size))
        seen = self.emits.T.copy()
        state = np.repeat(self.start[None], len(size), 0)
        for t, n in enumerate(running):
            now = symbols[begin[:n] + t]
            state = (state[:n] @ self.moves if t else state[:n]) * seen[now]
            scale = state.sum(1)
            state /= scale[:, None]
            likelihood[:n] += np.log(scale)
            if keep is not None:
                keep.append((now, state, scale))
        out = np.empty(len(size))
        out[order] = likelihood
        return out

    def expected_counts(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Expected starts, transitions and emissions, one after another in one array."""
        steps: list = []
        self.forward(symbols, first, steps)
        n_states, n_symbols = self.emits.shape
        moves, seen = np.zeros((n_states, n_states)), self.emits.T.copy()
        shares = []
        later = None
        for t in range(len(steps) - 1, -1, -1):
            now, state, _ = steps[t]
            back = np.ones_like(state)
            if later is not None:
                m = len(later)
                moves += state[:m].T @ later
                back[:m] = later @ self.moves.T
            shares.append(state * back)
            later = seen[now] * back / steps[t][2][:, None]
        flat = np.concatenate(shares)
        emitted = np.concatenate([s[0] for s in reversed(steps)])
        emits = [np.bincount(emitted, flat[:, s], n_symbols) for s in range(n_states)]
        return np.concatenate([shares[-1].sum(0), (moves * self.moves).ravel(), *emits])


def train(sequences: DataFrame, mass: np.ndarray, n_states: int, rounds: int, seed: int = 3) -> Markov:
    """Baum-Welch over a column ``symbols`` of packed 16-bit symbols.

    Training cuts sequences into runs of 256 symbols. Each partition gives its
    expected counts; Spark sums them by parameter, so the driver receives one
    number per parameter.
    """
    n_symbols = len(mass)
    rng = np.random.default_rng(seed)
    emits = mass * rng.uniform(0.5, 1.5, (n_states, n_symbols))
    moves = np.full((n_states, n_states), 0.2 / n_states) + 0.8 * np.eye(n_states)
    model = Markov(np.full(n_states, 1 / n_states), moves, emits / emits.sum(1, keepdims=True))
    for _ in range(rounds):
        def run(batches, model=model):
            total = 0
            for batch in slices(batches, "symbols", 4 << 20):
                raw, offsets = text_buffer(batch.column(0))
                cuts = np.unique(np.concatenate([offsets, *[
                    np.arange(a, b, 2 * _RUN) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]]))
                if len(raw):
                    total = total + model.expected_counts(raw.view(np.uint16), cuts // 2)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(total))), pa.array(total)], ["at", "n"])

        rows = sequences.select("symbols").mapInArrow(run, "at long, n double").groupBy("at").agg(
            F.sum("n").alias("n")).toPandas()
        if rows.empty:
            break
        sums = np.zeros(n_states * (1 + n_states + n_symbols))
        sums[rows["at"].to_numpy()] = rows["n"].to_numpy()
        start, moves, emits = np.split(sums, [n_states, n_states * (1 + n_states)])
        moves = moves.reshape(n_states, -1) + SMOOTHING
        emits = emits.reshape(n_states, -1) + SMOOTHING * mass / mass.sum()
        start = start + SMOOTHING
        model = Markov(start / start.sum(), moves / moves.sum(1, keepdims=True),
                       emits / emits.sum(1, keepdims=True))
    return model


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                n_states: int = 6, rounds: int = 4, n_own: int = 384, n_classes: int = 128,
                n_frequent: int = 200_000) -> DataFrame:
    """Score every text: one row per row of ``docs``.

    Returns ``id_col, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Both scores are log10 probabilities; ``base_score`` is that of a
    smoothed word-frequency model. Texts with ``held_out`` are not learnt
    from. A null text is empty: its only token is its end. Without training
    text all words are equally likely.
    """
    texts = docs.select(F.col(id_col).alias("_id"), held_out.alias("_held"), F.col(text_col).alias("_text"))
    counts = stored(token_counts(texts.where("NOT _held").select("_text")), "token-counts")
    known = learn_vocabulary(counts, n_own, n_classes, n_frequent)

    def pack(batches):
        for batch in slices(batches, "_text", 4 << 20):
            tokens, first = _tokens(batch.column(2))
            symbols, n = known.look_up(tokens)
            log_n = np.where(n >= 0, np.log10(np.maximum(n, 0) + SMOOTHING), 0)
            inside = np.where(symbols >= n_own, log_n - np.log10(
                known.class_mass[np.maximum(symbols - n_own, 0)]), 0)
            rare = np.flatnonzero(n < 0)
            packed = symbols.astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.diff(first)),
                 pa.array(np.add.reduceat((n > 0).astype(np.int64), first[:-1])),
                 pa.array(np.add.reduceat(log_n, first[:-1])),
                 pa.array(np.add.reduceat(inside, first[:-1])),
                 pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                     None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(packed)]),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)),
                                          pa.array(tokens[rare].view(np.int64)))],
                ["_id", "_held", "n_tokens", "known", "log_n", "inside", "symbols", "rare"])

    id_type = docs.schema[id_col].dataType.simpleString()
    packed = stored(texts.mapInArrow(
        pack, f"_id {id_type}, _held boolean, n_tokens long, known long, log_n double, inside double, "
              "symbols binary, rare array<long>").withColumn("row", F.monotonically_increasing_id()),
        "token-sequences")
    model = train(packed.where("NOT _held"), known.symbol_mass(), n_states, rounds)

    def forward(batches):
        for batch in slices(batches, "symbols", 4 << 20):
            raw, offsets = text_buffer(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.forward(raw.view(np.uint16), offsets // 2) / np.log(10)),
                 *batch.columns[2:]], ["row", "forward", *batch.schema.names[2:]])

    scored = packed.select("row", "symbols", "_id", "_held", "n_tokens", "known", "log_n", "inside").mapInArrow(
        forward, f"row long, forward double, _id {id_type}, _held boolean, n_tokens long, known long, "
                 "log_n double, inside double")
    rare = (packed.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"),
                                F.count("n").alias("rare_known")))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    each = float(np.log10(known.total + SMOOTHING * (known.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        F.col("_id").alias(id_col), F.col("_held").alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("log_n") + rare_log - F.col("n_tokens") * each).alias("base_score"),
        (F.col("forward") + F.col("inside") + rare_log).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents; a tenth, chosen by id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(corpus_table(spark, base_dir, "documents"), F.coalesce(held_out, F.lit(False)))
