"""File sources and sinks: Parquet, dated snapshots and delimited text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset; selecting ``columns`` prunes the scan."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None,
               where: str | None = None) -> DataFrame:
    """Select from a catalog table or temporary view; the projection and the
    filter reach the underlying scan."""
    df = spark.table(name)
    if where:
        df = df.where(where)
    return df.select(*columns) if columns else df


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, replacing (``overwrite``) or adding to (``append``) ``path``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rerunning one partition replaces it and leaves the others in place.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def store_snapshots(df: DataFrame, path: str, column: str = "snapshot_date") -> None:
    """Store a table partitioned by its snapshot column, one folder per snapshot.

    Rows of a snapshot are brought together, but a large one is split over tasks.
    """
    write_parquet(df.hint("rebalance", F.col(column)), path, partition_by=[column])


def scan_snapshot(spark: SparkSession, path: str, schema: T.StructType, column: str,
                  value) -> DataFrame:
    """Read one snapshot of a partitioned table.

    The equality filter on the partition column prunes the scan to a single
    folder; ``schema`` declares the partition column's type so no inference runs.
    """
    return spark.read.schema(schema).parquet(path).where(F.col(column) == F.lit(value))


def scan_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = ",",
                   header: bool = True, schema: T.StructType | None = None,
                   with_source: bool = False, null_value: str = "") -> DataFrame:
    """Read CSV or TSV files. Without ``schema`` every column is text.

    Values are read as written, white space included. A field equal to
    ``null_value`` is null; with the default '' every empty field is null,
    with another marker (such as ``\\N``) empty text stays empty text.

    With ``with_source`` the file name each row came from is added as
    ``source_file`` (taken from the scan's hidden file metadata).
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("escape", '"').option("nullValue", null_value).option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    return df


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite",
                    single_file: bool = False, null_value: str = "") -> None:
    """Write delimited text with a header.

    ``single_file`` funnels the data through one task and is meant for small
    published extracts only; by default every partition writes its own part.
    """
    out = df.coalesce(1) if single_file else df
    delimited_writer(out, sep, null_value).mode(mode).csv(path)


def delimited_writer(df: DataFrame, sep: str = ",", null_value: str = ""):
    """CSV writer that keeps values exactly: no trimming, quotes doubled, null
    as ``null_value`` and empty text as a quoted empty field."""
    return (df.write.option("header", True).option("sep", sep).option("escape", '"')
              .option("nullValue", null_value).option("emptyValue", '""')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def conform_columns(df: DataFrame, keep: Iterable[str] | None = None,
                    rename: dict[str, str] | None = None,
                    casts: dict[str, str | T.DataType] | None = None) -> DataFrame:
    """One ``select`` that keeps, renames and casts columns."""
    rename = rename or {}
    casts = casts or {}
    names = list(keep) if keep is not None else df.columns
    cols: list[Column] = []
    for n in names:
        c = F.col(n)
        if n in casts:
            c = c.cast(casts[n])
        cols.append(c.alias(rename.get(n, n)))
    return df.select(*cols)
