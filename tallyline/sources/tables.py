"""Catalog tables (bucketed writes, copies, truncation and drops) and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_dir


def write_bucketed(df: DataFrame, name: str, key: str, buckets: int, path: str,
                   files_per_bucket: int = 8, reads_itself: bool = False) -> None:
    """Replace table ``name`` (stored at ``path``) with ``df`` hashed on ``key`` into ``buckets``.

    If the plan of ``df`` reads the table's previous version (``reads_itself``), it is first
    materialised with a reliable checkpoint. Later joins and aggregations on ``key`` against a
    table bucketed the same way need no shuffle. Each bucket is written by ``files_per_bucket`` tasks.
    """
    if reads_itself:
        df = df.checkpoint()
    (
        df.repartition(buckets * files_per_bucket, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(name)
    )


def write_table(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("path", path).saveAsTable(name)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a narrow intermediate table once to the shared work folder and read it from there.

    Later steps start from these files, also after the loss of an executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
