"""Headerless delimited files with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: What the parser gives for a field without any text. Empty text is written in quotes, so the two stay apart.
NOTHING = "\0"


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headerless comma-separated files; nulls are written as empty fields, empty text as ``""``."""
    (df.write.mode("overwrite").option("header", False).option("timestampNTZFormat", TIME_FORMAT)
     .option("timestampFormat", TIME_FORMAT).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, corrupt: str | None = None) -> DataFrame:
    """Apply ``schema`` to headerless files; malformed lines go to ``corrupt`` when it is given."""
    reader = (spark.read.schema(schema if not corrupt else T.StructType(schema.fields + [T.StructField(corrupt, T.StringType())]))
              .option("header", False).option("mode", "PERMISSIVE").option("timestampNTZFormat", TIME_FORMAT)
              .option("timestampFormat", TIME_FORMAT).option("nullValue", NOTHING))
    if corrupt:
        reader = reader.option("columnNameOfCorruptRecord", corrupt)
    return reader.csv(path)
