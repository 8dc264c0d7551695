"""Relational operators: date windows, range filters, measure joins, ranking,
sampling, splitting and counting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic anchored on ``d``'s day, clamped to month end."""
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(year, month, day)
        except ValueError:
            continue
    raise ValueError(d)


def window_bounds(start: dt.date, end: dt.date, months: int = 2) -> list[tuple[dt.date, dt.date]]:
    """Adjacent half-open windows ``[start + k*months, start + (k+1)*months)``
    while the window start is before ``end``; the last window ends at ``end``.

    Every bound is computed from ``start`` (not from the previous window), so
    windows do not drift at month ends. The list has ``ceil(span / months)``
    entries and is the only thing the driver holds.
    """
    out = []
    k = 0
    while True:
        ws = add_months(start, k * months)
        if ws >= end:
            return out
        out.append((ws, min(add_months(start, (k + 1) * months), end)))
        k += 1


def date_windows(spark: SparkSession, start: dt.date, end: dt.date, months: int = 2) -> DataFrame:
    """The windows of :func:`window_bounds` as a DataFrame ``(window_start, window_end)``."""
    return spark.createDataFrame(window_bounds(start, end, months),
                                 "window_start date, window_end date")


def window_start_of(date_col: str, start: dt.date, months: int) -> F.Column:
    """Start of the ``months``-long window, anchored on ``start``, that holds
    the date: the greatest ``add_months(start, k * months)`` not after it.

    Computed per row from month arithmetic, so tagging rows with their window
    needs no join; month ends clamp as in :func:`add_months`.
    """
    d = F.col(date_col)
    diff = (F.year(d) - start.year) * 12 + (F.month(d) - start.month)
    k = F.floor(diff / months).cast("int")
    first = F.add_months(F.lit(start), k * months)
    return F.when(first > d, F.add_months(F.lit(start), (k - 1) * months)).otherwise(first)


def filter_date_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Keep ``start <= column < end``; null dates drop. Typed date literals let
    the filter reach the Parquet scan."""
    c = F.col(column)
    return df.where((c >= F.lit(start).cast("date")) & (c < F.lit(end).cast("date")))


def join_measures(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner equi-join of several measure tables on ``keys``; null keys never
    match and repeated keys multiply."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(keys), "inner")
    return out


def join_spine(spine: DataFrame, frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join each frame to the spine, keeping every spine row."""
    out = spine
    for f in frames:
        out = out.join(f, list(keys), "left")
    return out


def rank_labels(df: DataFrame, key: str, label: str, score: str,
                labels_out: str = "labels", scores_out: str = "scores") -> DataFrame:
    """Per key, each label's best score, labels ordered by score descending then
    label ascending. Rows with a null label or score are ignored."""
    best = (df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
              .groupBy(key, label).agg(F.max(score).alias("_s")))
    ranked = best.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_s")).alias("n"), F.col(label).alias("l"),
                                             F.col("_s").alias("s")))).alias("_r"))
    return ranked.select(key, F.col("_r.l").alias(labels_out), F.col("_r.s").alias(scores_out))


def sample_with_floor(df: DataFrame, fraction: float = 0.3, floor: int = 3,
                      seed: int = 42) -> DataFrame:
    """Sample without replacement; if it holds fewer than ``floor`` rows,
    ``floor`` input rows instead (all rows if there are fewer).

    A hash of the row and ``seed`` decides, so the same rows are drawn however the input
    is split and ordered; equal rows are drawn together. The size check reads at
    most ``floor`` sampled rows.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 11) / 2 ** 53
    sample = df.where(draw < fraction)
    if sample.limit(floor).count() >= floor:
        return sample
    return df.orderBy(draw).limit(floor)


def split_by_value(df: DataFrame, column: str, max_values: int = 10_000
                   ) -> dict[str, DataFrame]:
    """One lazily filtered DataFrame per distinct value of ``column`` (nulls
    left out), keyed by the lower-cased value. Values that differ only in
    case share a key, so their frames are united; matching is on the stored
    value. Raises when there are more than ``max_values`` distinct values;
    to store every subset at once, write with ``partitionBy(column)``."""
    values = [r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct()
              .limit(max_values + 1).collect()]
    if len(values) > max_values:
        raise ValueError(f"{column} has more than {max_values} distinct values")
    out: dict[str, DataFrame] = {}
    for v in values:
        part = df.where(F.col(column) == F.lit(v))
        key = v.lower()
        out[key] = out[key].unionByName(part) if key in out else part
    return out


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per stored label value, null included as its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def top_groups(df: DataFrame, key: str, k: int = 100, count_col: str = "count") -> DataFrame:
    """Rows per group, the ``k`` largest, ties by key ascending with null last."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.desc(count_col), F.asc_nulls_last(key)).limit(k)
