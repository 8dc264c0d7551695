"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.session import work_path


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table of ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Cuts lineage, fixes row ids that were drawn on the way, and survives the
    loss of any executor. What was shuffled for it is deleted right after. While it is written,
    Python workers get batches of at most 1,000 rows and about 2 MB, since rows hold whole texts.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    rows, size = spark.conf.get(_BATCH_ROWS), spark.conf.get(_BATCH_BYTES)
    free = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    spark.conf.set(_BATCH_ROWS, str(min(int(rows), 1000) if int(rows) > 0 else 1000))
    spark.conf.set(_BATCH_BYTES, str(2 << 20))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, rows)
        spark.conf.set(_BATCH_BYTES, size)
        spark.conf.set(_FREE_SHUFFLES, free)
    return spark.read.schema(df.schema).parquet(path)
