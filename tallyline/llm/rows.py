"""Reading documents, and carrying decisions about them back to their whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def row_key(docs: DataFrame) -> Column:
    """Identifies a row of ``docs`` by its id and digests of its text and of its other columns; only repeated rows share a key.

    Maps have no digest in Spark; rows that differ only in them count as repeated.
    """
    others = [F.col(f"`{f.name}`") for f in docs.schema if f.name not in ("doc_id", "text") and "map<" not in f.dataType.simpleString()]
    return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.hex(F.xxhash64("text")), F.length("text"),
                       *[F.hex(F.xxhash64(*others))] * bool(others))


def rows_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Whole rows of ``docs`` for the keys in ``chosen`` (key, copies), each as often as ``copies`` says.

    Repeated rows count as one here: their copies are already added up under their common key. The
    row travels as one struct, so columns of ``docs`` can have any name.
    """
    keyed = docs.select(F.struct("*").alias("row"), row_key(docs).alias("key"))
    once = keyed.join(chosen, "key").dropDuplicates(["key"])
    return once.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
