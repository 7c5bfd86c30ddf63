"""Language identification by compression.

A text is compressed once per language, each time with a dictionary of raw text in that language. The
dictionary whose words and endings it shares most makes it smallest. If two languages do nearly as
well, the text is rejected as undecided.
"""

from __future__ import annotations

import math

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.rows import read_documents
from tallyline.session import ship_package

#: Bounds of the sample that dictionaries are made of: texts per language, and the bytes of each text.
SAMPLE_TEXTS, SAMPLE_BYTES = 200, 512
#: Texts in all dictionaries together. With more languages than fill it, each gets a smaller dictionary, so that all fit into
#: some 300 MB of a Python worker.
ALL_TEXTS = 25_600
#: Texts are compressed in parts of this many bytes, so that the dictionary helps all through a long one.
PART_BYTES = 16_384
#: Texts are rejected if the runner-up's size is within this share of the best. Of labelled texts that no dictionary was made
#: of, this rejects one in a hundred, some of them mixed; of texts half in one language and half in another, one in three.
MARGIN = 0.02
#: Result for texts that have no language.
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw text of each language, from a bounded sample of rows (text, lang).

    Letters are lower-cased. Every language with text is learned. Of each, the distinct texts of lowest hash are taken, so
    copies don't crowd out other texts, and the same rows give the same dictionaries. The passage of a long text starts at a
    place that another hash chooses, so common openings don't fill the dictionaries.
    """
    known = labelled.where("lang is not null and text <> ''")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()
    if not sizes:
        return {}
    most = max(1, min(SAMPLE_TEXTS, ALL_TEXTS // len(sizes)))
    # Hashes spread evenly over all longs. At least twice the texts needed lie below this bound, which makes up for the
    # estimated count.
    bounds = F.broadcast(labelled.sparkSession.createDataFrame(
        [(row["lang"], 2.0**64 * 2 * SAMPLE_TEXTS / row["texts"] - 2.0**63) for row in sizes], "lang string, bound double"))
    start = F.pmod(F.xxhash64(F.lit(1), "text"), F.greatest(F.length("text") - SAMPLE_BYTES + 1, F.lit(1))).cast("int") + 1
    lowest = Window.partitionBy("lang").orderBy("draw", "text")
    sample = (known.withColumn("draw", F.xxhash64("text")).join(bounds, "lang").where("draw <= bound")
              .select("lang", "draw", F.lower(F.substring("text", start, SAMPLE_BYTES)).alias("text")).distinct()
              .withColumn("n", F.row_number().over(lowest)).where(F.col("n") <= most).collect())
    texts: dict[str, list[bytes]] = {row["lang"]: [] for row in sizes}
    for row in sorted(sample):
        texts[row["lang"]].append(row["text"].encode()[:SAMPLE_BYTES])
    return {lang: b"\n".join(parts) for lang, parts in texts.items() if any(parts)}


class Classifier:
    """Chooses the language whose dictionary compresses a text best."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 6):
        self.compressors = {}
        for lang, text in sorted(dictionaries.items()):
            raw = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=level)
            self.compressors[lang] = zstandard.ZstdCompressor(
                dict_data=raw, write_content_size=False, write_dict_id=False)

    def classify(self, text: str | None, margin: float) -> tuple[str, float, bool]:
        """Language, score and whether the text is rejected: the runner-up is within ``margin`` of its size."""
        if not text or not self.compressors or not LETTER.search(text):
            return UNDETERMINED, 0.0, True
        data = text.lower().encode()
        parts = [data[n:n + PART_BYTES] for n in range(0, len(data), PART_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in parts), lang) for lang, c in self.compressors.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0, False
        (best, lang), (second, _) = sizes[:2]
        return lang, 1 / (1 + math.exp((best - second) / 4)), second - best <= margin * second


def language(text: Column, dictionaries: dict[str, bytes], margin: float = 0.0) -> Column:
    """The language of a text as a struct of lang_pred, score (0 to 1) and rejected."""

    def classified(texts: pd.Series) -> pd.DataFrame:
        classifier = Classifier(dictionaries)
        return pd.DataFrame([classifier.classify(t, margin) for t in texts], columns=["lang_pred", "score", "rejected"])

    return F.pandas_udf(classified, "lang_pred string, score double, rejected boolean")(text)


def held_out() -> Column:
    """A quarter of the documents, by id, that no dictionary is made of; rows without an id belong to it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    ship_package(spark)
    docs = read_documents(spark, folder)
    dictionaries = learn_dictionaries(docs.where(~held_out()).select("text", "lang"))
    judged = docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), dictionaries, MARGIN).alias("found"))
    return judged.select("doc_id", "held_out", "found.*")


def drop_undetermined(docs: DataFrame, margin: float = MARGIN) -> DataFrame:
    """The documents with a language that can be told by more than the margin, all columns unchanged.

    Languages are learned from the documents' own labels. If none has a label, no language can be told from another, and all
    documents stay.
    """
    ship_package(docs.sparkSession)
    dictionaries = learn_dictionaries(docs.select("text", "lang"))
    if not dictionaries:
        return docs
    judged = docs.select(F.struct("*").alias("row"), language(F.col("text"), dictionaries, margin).alias("found"))
    return judged.where(~F.col("found.rejected")).select("row.*")
