"""Text column expressions: cleaning, tokenising, n-grams and edit distance.

All are built-in Spark expressions (no Python per row), so they run inside
the JVM next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F



def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"


def clean_title(text: Column) -> Column:
    """Remove every backslash and double quote."""
    return F.translate(text, '\\"', "")


def clean_description(text: Column) -> Column:
    """Lower-case; '&#13;' to a space; '.' to '. '; 'nbsp' to a space; then one
    left-to-right pass turning each pair of spaces into one."""
    out = F.lower(text)
    out = F.replace(out, F.lit("&#13;"), F.lit(" "))
    out = F.replace(out, F.lit("."), F.lit(". "))
    out = F.replace(out, F.lit("nbsp"), F.lit(" "))
    return F.replace(out, F.lit("  "), F.lit(" "))


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.btrim(text, F.lit(" "))


def record_text(columns: Sequence[str]) -> Column:
    """Null fields become '0'; fields are stripped of outer spaces, joined with
    one space, stripped again; full stops, commas and tabs are deleted."""
    parts = [strip_spaces(F.coalesce(F.col(c), F.lit("0"))) for c in columns]
    joined = strip_spaces(F.concat_ws(" ", *parts))
    return F.regexp_replace(joined, r"[.,\t]", "")


def whitespace_tokens(text: Column) -> Column:
    """Lower-case and split at every single white-space character; adjacent
    separators leave empty tokens, trailing empty tokens are dropped."""
    body = F.regexp_replace(F.lower(text), WHITESPACE + "+$", "")
    return F.when(body == F.lit(""), empty_strings()).otherwise(F.split(body, WHITESPACE))


def without_stop_words(tokens: Column, stop_words: Sequence[str],
                       extra: Sequence[str] = ("0", "")) -> Column:
    """Drop tokens that are stop words ignoring case, and the ``extra`` tokens;
    order and repeats stay."""
    stops = F.array(*[F.lit(w.lower()) for w in stop_words])
    drop = F.array(*[F.lit(w) for w in extra])
    return F.filter(tokens, lambda t: ~F.array_contains(stops, F.lower(t))
                    & ~F.array_contains(drop, t))


def normalized_tokens(text: Column, stop_words: Sequence[str] = (), sep: str = "_") -> Column:
    """Lower-case, delete ``sep``, split on runs of white space, keep only ASCII
    letters and digits in each piece, drop empty pieces and stop words."""
    body = F.replace(F.lower(text), F.lit(sep), F.lit(""))
    pieces = F.transform(F.split(body, WHITESPACE + "+"),
                         lambda p: F.regexp_replace(p, "[^a-z0-9]", ""))
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else empty_strings()
    return F.filter(pieces, lambda p: (p != F.lit("")) & ~F.array_contains(stops, p))


def ngrams_of(tokens: Column, n: int, sep: str) -> Column:
    """Runs of exactly ``n`` consecutive tokens joined by ``sep``, by position;
    ``[]`` when there are fewer than ``n`` tokens."""
    grams = F.transform(F.sequence(F.lit(0), F.size(tokens) - n),
                        lambda i: F.array_join(F.slice(tokens, i + 1, n), sep))
    return F.when(F.size(tokens) >= n, grams).otherwise(empty_strings())


def ngram_range(tokens: Column, max_n: int, sep: str = "_") -> Column:
    """All n-grams for n = 1..max_n, grouped by n then position, repeats kept."""
    return F.flatten(F.array(*[ngrams_of(tokens, n, sep) for n in range(1, max_n + 1)]))


def shingles(tokens: Column, n: int, sep: str = "_") -> Column:
    """Ascending distinct set of n-token shingles."""
    return F.array_sort(F.array_distinct(ngrams_of(tokens, n, sep)))


def char_ngrams(text: Column, min_n: int = 3) -> Column:
    """Every substring of length ``min_n`` up to the full length, by length then
    start position (code points); ``[]`` when shorter than ``min_n``."""
    n_chars = F.length(text)
    grams = F.flatten(F.transform(
        F.sequence(F.lit(min_n), n_chars),
        lambda n: F.transform(F.sequence(F.lit(1), n_chars - n + 1),
                              lambda i: F.substring(text, i, n))))
    return F.when(n_chars >= min_n, grams).otherwise(empty_strings())


def word_count_cosine(left: Column, right: Column) -> Column:
    """Cosine of the word-count vectors of two token arrays; -1.0 when either
    has no token; null when either is null."""
    def counts_dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.array_distinct(a), F.lit(0).cast("bigint"),
                           lambda acc, t: acc + F.size(F.filter(a, lambda x: x == t)).cast("bigint")
                           * F.size(F.filter(b, lambda x: x == t)))
    dot = counts_dot(left, right)
    norm = F.sqrt(counts_dot(left, left).cast("double")) * F.sqrt(counts_dot(right, right).cast("double"))
    empty = (F.size(left) == 0) | (F.size(right) == 0)
    return (F.when(left.isNull() | right.isNull(), F.lit(None).cast("double"))
             .when(empty, F.lit(-1.0))
             .otherwise(dot.cast("double") / norm))


def split_runs(text: Column) -> Column:
    """Split on runs of white space, dropping empty tokens."""
    return F.filter(F.split(text, WHITESPACE + "+"), lambda t: t != F.lit(""))


def first_non_empty(preferred: Column, fallback: Column) -> Column:
    """``preferred`` unless it is null or empty text; white space counts as text."""
    return F.coalesce(F.nullif(preferred, F.lit("")), fallback)
