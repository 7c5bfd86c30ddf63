"""Pick up landed files once each, as a stream with a checkpoint.

The file source records every file it has read in its checkpoint, so a rerun
(or a restart after a failure) reads only files that landed since. Each
micro-batch is written to its own ``batch_id=<n>`` folder with overwrite, so a
replayed batch replaces its own output and the table never holds a batch twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Files landed at ``path``, a folder or a single file, as a stream."""
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def wait_for_files(spark: SparkSession, path: str, seconds: float, every: float = 60) -> None:
    """Return once a file lies at or below ``path``; fail if none has landed after so many seconds."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    end = time.monotonic() + seconds
    while not (files.exists(place) and files.listFiles(place, True).hasNext()):
        if (left := end - time.monotonic()) <= 0:
            raise TimeoutError(f"no file has landed at {path} within {seconds} seconds")
        time.sleep(min(every, left))


def ingest(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], reason_col: str,
           table_path: str, rejects_path: str, checkpoint: str) -> None:
    """Run ``transform`` over everything landed so far; accepted rows and rejects go to two tables."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = transform(batch).persist()
        typed.where(F.col(reason_col).isNull()).drop(reason_col).write.mode("overwrite").parquet(
            f"{table_path}/batch_id={batch_id}")
        typed.where(F.col(reason_col).isNotNull()).write.mode("overwrite").parquet(
            f"{rejects_path}/batch_id={batch_id}")
        typed.unpersist()

    query = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The ingested table without its batch folders (empty when nothing has landed)."""
    try:
        return spark.read.parquet(table_path).drop("batch_id")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
