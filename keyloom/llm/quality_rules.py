"""Quality rules with thresholds that follow each language and source.

Text measures are plain column expressions. Their quantiles come from
mergeable sketches per language and source, and a document is kept when its
measures lie within the fences of its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.tables import corpus_table, stored

#: per measure: the least spread a fence allows for, so that a group whose
#: documents are nearly all alike does not reject small differences
MEASURES = {"symbols_per_word": 0.05, "duplicate_line_share": 0.1,
            "repeated_word_share": 0.05, "word_length": 0.75}
_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    Columns of these names are replaced. ``n_repeat_words`` counts the words
    that lie in a five-word window found at least twice in the text. A null
    text counts as an empty one. Every measure takes time in proportion to
    the text, but for sorting the windows of texts that repeat one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({
        "word_chars": _without(text, _SPACE).cast("long"),
        "n_symbols": (F.length(text) - _without(text, _SYMBOLS)).cast("long"),
        "n_dup_lines": F.aggregate(F.array(lines), F.lit(0).cast("long"), lambda n, x:
                                   n + F.size(x) - F.size(F.array_distinct(x))),
        "_word": F.transform(words, lambda w: F.xxhash64(w))})
    # columns used several times are computed once, in a step of their own
    out = out.withColumns({
        "n_words": F.size("_word").cast("long"),
        "_window": F.when(F.size("_word") < 5, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size("_word") - 5), lambda i: F.xxhash64(
                *[F.get("_word", i + k) for k in range(5)])))})
    repeats = F.size(F.array_distinct("_window")) < F.size("_window")
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_window", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda x, k: (x["w"] == F.get("_sorted", k - 1)["w"])
                     | (x["w"] == F.get("_sorted", k + 1)["w"]))
    places = F.sort_array(F.transform(twice, lambda x: x["i"]))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + i + 5 - F.greatest(i, s["end"])).alias("n"),
                              (i + 5).alias("end")))["n"]
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_word", "_window", "_sorted")


def _ratios(measured: DataFrame) -> DataFrame:
    per_word = {"symbols_per_word": "n_symbols", "duplicate_line_share": "n_dup_lines",
                "repeated_word_share": "n_repeat_words", "word_length": "word_chars"}
    return measured.withColumns({
        name: F.try_divide(F.col(count).cast("double"), F.col("n_words")) for name, count in per_word.items()})


def quantile_sketches(measured: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group with a mergeable quantile sketch of each measure.

    Rows are sketched before the shuffle, so a group of any size arrives as a
    few sketches. Sketches of later batches can be merged in.
    """
    return measured.groupBy(keys).agg(F.count(F.lit(1)).alias("rows"), *[
        F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])


def fences(sketches: DataFrame, keys: list[str], min_rows: int = 200, reach: float = 3.0
           ) -> DataFrame:
    """Upper and lower fence of each measure per group.

    A fence lies ``reach`` interquartile ranges outside the quartiles. Groups
    of under ``min_rows`` rows take those of all groups with the same first
    key, merged from the sketches.
    """
    broad = sketches.groupBy(keys[0]).agg(*[
        F.kll_merge_agg_double(m).alias(f"broad_{m}") for m in MEASURES])
    both = sketches.alias("s").join(broad.withColumnRenamed(keys[0], "_broad"),
                                    F.col(f"s.{keys[0]}").eqNullSafe(F.col("_broad")))
    out = [F.col(f"s.{k}") for k in keys]
    for name, least in MEASURES.items():
        sketch = F.when(F.col("rows") >= min_rows, F.col(f"s.{name}")).otherwise(
            F.col(f"broad_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = reach * F.greatest(high - low, F.lit(least))
        out += [(low - spread).alias(f"{name}_low"), (high + spread).alias(f"{name}_high")]
    return both.select(*out)


def apply_quality_rules(docs: DataFrame, keys: tuple[str, str] = ("lang", "source"),
                        id_col: str = "doc_id", text_col: str = "text", min_words: int = 10,
                        min_rows: int = 200) -> DataFrame:
    """Measures of each document with ``base_failed`` and ``kept``.

    ``base_failed``: under ``min_words`` words, or over a fifth of the words
    repeated. Other documents set the fences and are kept within them. Null
    keys form a group of their own. Returns ``id_col``, the measures and both
    flags, one row per row of ``docs``.
    """
    keys = list(keys)
    base = F.expr(f"n_words < {int(min_words)} OR 100 * n_repeat_words > 20 * n_words")
    measured = stored(text_measures(docs.select(id_col, *keys, text_col), text_col).drop(text_col)
                      .withColumn("base_failed", base), "quality-measures")
    rated = _ratios(measured)
    limits = fences(stored(quantile_sketches(rated.where("NOT base_failed"), keys),
                           "quality-sketches"), keys, min_rows)
    limits = limits.select(*[F.col(k).alias(f"_{k}") for k in keys],
                           *[c for c in limits.columns if c not in keys])
    within = F.lit(True)
    for name in MEASURES:
        within = within & F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rated.join(limits, same, "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return apply_quality_rules(corpus_table(spark, base_dir, "documents"))
