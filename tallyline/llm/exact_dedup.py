"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. Each batch of documents is reduced to its
digests, those already in the index are removed by a sort-merge anti-join, and the rest is
appended. A daily batch thus costs a scan of the batch and a merge with the index, never a
second look at old texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.rows import BLANKS, read_documents, row_key, rows_of
from tallyline.session import table_name, work_dir
from tallyline.sources.tables import saved

INDEX_SCHEMA = "digest string, keep_id long, batch string"


def without_blanks(text: Column) -> Column:
    """The text with all ASCII white space deleted; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that stands for it.

    ``table`` names the catalog table, made at the first use below ``path``; later sessions go on
    with the same table. One bucket should hold some ten million digests, so choose ``buckets`` by
    the size that the index is to reach.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 32):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({INDEX_SCHEMA}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Judge a batch of documents (doc_id, text) and add its new texts to the index.

        Texts are equal if they agree once white space is deleted; null and empty texts are equal.
        Of equal texts in the batch the one with most characters stays, then the one with the
        smallest id (null last); of repeated rows, one. If the index already knows a text, none of
        the batch stays.

        Name the ``batch`` if the job may have to run again: digests that an earlier run of the same batch added are then its own,
        so the second run gives the verdicts of the first.

        Returns a row per document: key, doc_id, keep_id (the document that stands for the text),
        group_size (documents of the batch with the text), kept and text_sha256.
        """
        digested = saved(
            docs.select("doc_id", row_key(docs).alias("key"), F.sha2(without_blanks(F.col("text")), 256).alias("digest"),
                        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
                        F.monotonically_increasing_id().alias("row")), "digests")
        first = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"),
                               "doc_id", "row")).alias("first")
        groups = digested.groupBy("digest").agg(first, F.count("*").alias("group_size"))
        batch = batch or uuid.uuid4().hex
        fresh = (groups.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
                 .select("digest", F.col("first.doc_id").alias("keep_id"), F.lit(batch).alias("batch")))
        (fresh.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))
        # Read from files, so that Spark can split the rows of a very common text over several tasks.
        known = saved(groups.join(self.rows(), "digest"), "known-digests")
        return digested.join(known, "digest").select(
            "key", "doc_id", "keep_id", "group_size",
            ((F.col("batch") == batch) & (F.col("row") == F.col("first.row"))).alias("kept"),
            F.col("digest").alias("text_sha256"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index of its own in the shared work folder."""
    return DigestIndex(spark, table_name("text_digests"), work_dir(spark, "text-digests"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its text, judged against an empty index."""
    return new_index(spark).add(read_documents(spark, folder)).drop("key")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns unchanged."""
    verdicts = new_index(docs.sparkSession).add(docs)
    return rows_of(docs, verdicts.where("kept").select("key", F.lit(1).alias("copies")))
