"""Helpers shared by the jobs in ``keyloom.plans``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.session import shared_dir, work_path
from keyloom.sources.files import write_parquet
from keyloom.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a project table from ``base_dir`` with its declared schema."""
    return read_table(spark, base_dir, name)


def output_dir(spark: SparkSession, name: str, out: str | None) -> str:
    """``out`` when given, else a fresh folder below the shared folder."""
    return out if out else work_path(spark, name)


def built_once(spark: SparkSession, name: str, source: DataFrame, build: Callable[[str], None],
               path: str | None = None) -> str:
    """A folder that ``build`` has filled from ``source``, now or in an earlier run.

    Without ``path`` it lies in the shared folder under a key made of the source's rows, so
    changed rows get a new one. A folder given by ``path`` is used as it is once complete.
    """
    if path is None:
        row = F.xxhash64(*source.columns)
        found = source.agg(F.bit_xor(row), F.sum(F.pmod(row, F.lit(2 ** 31))), F.count(F.lit(1))).first()
        path = f"{shared_dir(spark)}/keyloom/{name}/" + "-".join(f"{(v or 0) % 2 ** 64:x}" for v in found)
    try:
        spark.read.parquet(f"{path}/complete").count()
    except AnalysisException:
        build(path)
        write_parquet(spark.range(1), f"{path}/complete")
    return path
