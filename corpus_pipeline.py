"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor left and is written to the shared work folder before
the next one starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.exact_dedup import drop_exact_copies
from tallyline.llm.languages import drop_undetermined
from tallyline.llm.mixing import mixed_documents
from tallyline.llm.packing import packed_sequences
from tallyline.llm.rows import read_documents
from tallyline.llm.simhash import drop_near_copies
from tallyline.sources.tables import saved


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return drop_undetermined(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents that are equal but for white space."""
    return drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents with nearly equal fingerprints."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that sources come near their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return packed_sequences(docs)


STAGES = [
    ("identify language", identify_language),
    ("drop exact copies", drop_copies),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder`` and return the packed sequences."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
