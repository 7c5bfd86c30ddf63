"""Licence notices in texts, found by their rarest words.

The words of all known notices form a positional index. Of each text, the rarest licence words are looked up in it. Where
several of them stand at the same distances as in a notice, the text may hold that notice, and its key phrases are checked word by
word. How rare a word is, is counted over the whole corpus.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.rows import read_documents
from tallyline.session import ship_package

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII. A-Z are lower-cased.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Rarest words of a notice that are looked up, and the share of them that must stand as they do there.
LOOKED_UP, LEAST_SHARE = 8, 0.6


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


@dataclass(frozen=True)
class Notice:
    """A licence's wording, with the phrases without which a text doesn't count as that licence.

    In an ``exact`` notice no word may differ; in others, words may be changed, added or left out.
    """

    label: str
    text: str
    phrases: tuple[str, ...] = ()
    exact: bool = False

    @cached_property
    def words(self) -> list[bytes]:
        return split_words(self.text)

    @cached_property
    def places(self) -> dict[bytes, list[int]]:
        found = defaultdict(list)
        for n, word in enumerate(self.words):
            found[word].append(n)
        return dict(found)

    @cached_property
    def key_phrases(self) -> list[list[bytes]]:
        return [self.words] if self.exact else [split_words(p) for p in self.phrases]

    @cached_property
    def required(self) -> frozenset[bytes]:
        return frozenset(word for phrase in self.key_phrases for word in phrase)


#: Names of licences, each of which counts wherever it stands.
NAMES = (
    Notice("mit", "mit license", exact=True),
    Notice("apache", "apache license", exact=True),
    Notice("gpl", "general public license", exact=True),
)
#: The standard notices of common licences, or their opening words.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
           ("permission is hereby granted free of charge", "without restriction")),
    Notice("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
           "http://www.apache.org/licenses/LICENSE-2.0", ("in compliance with the license", "apache org licenses")),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation", ("free software", "gnu general public license")),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
           ("gnu lesser general public license",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met", ("redistribution and use in source and binary forms",)),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
           ("mozilla public license",)),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted", ("with or without fee is hereby granted",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain.",
           ("free and unencumbered software",)),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
           ("creative commons attribution",)),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",)),
)


class LicenceIndex:
    """The positional index of some notices. ``rarity`` gives the words' inverse document frequencies."""

    def __init__(self, notices: tuple[Notice, ...], rarity: dict[bytes, float]):
        self.notices, self.rarity = notices, rarity
        self.words = frozenset(word for notice in notices for word in notice.places)

    def find(self, words: list[bytes]) -> list[tuple[str, bool, int, float]]:
        """The notices in a text: label, whether exact, first word and share of looked-up words in place."""
        places = defaultdict(list)
        for n, word in enumerate(words):
            if word in self.words:
                places[word].append(n)
        candidates = [notice for notice in self.notices if notice.required <= places.keys()]
        if not candidates:
            return []
        rarest = sorted(places, key=lambda word: (-self.rarity.get(word, math.inf), word))
        return [found for notice in candidates for found in self._find_notice(notice, words, places, rarest)]

    def _find_notice(self, notice: Notice, words: list[bytes], places: dict[bytes, list[int]],
                     rarest: list[bytes]) -> Iterator[tuple[str, bool, int, float]]:
        looked_up = [word for word in rarest if word in notice.places]
        looked_up = looked_up if notice.exact else looked_up[:LOOKED_UP]
        # Where the notice would begin, by each place of each word.
        begins = sorted((n - at, word) for word in looked_up for n in places[word] for at in notice.places[word])
        expected = len(notice.places) if notice.exact else min(LOOKED_UP, len(notice.places))
        slack = 0 if notice.exact else len(notice.words) // 8
        first = 0
        while first < len(begins):
            start, last, agreeing = begins[first][0], first, set()
            while last < len(begins) and begins[last][0] <= start + slack:
                agreeing.add(begins[last][1])
                last += 1
            share = len(agreeing) / expected
            if share >= (1 if notice.exact else LEAST_SHARE) and self._has_phrases(notice, words, places, start, slack):
                yield notice.label, notice.exact, max(start, 0), share
                first = last
            else:  # a notice may still begin at the next place
                while first < last and begins[first][0] == start:
                    first += 1

    def _has_phrases(self, notice: Notice, words: list[bytes], places: dict[bytes, list[int]], start: int, slack: int) -> bool:
        if notice.exact:
            return words[start:start + len(notice.words)] == notice.words
        low, high = max(start - slack, 0), start + len(notice.words) + 2 * slack
        near = words[low:high]
        return all(any(near[n:n + len(phrase)] == phrase for n in range(len(near) - len(phrase) + 1))
                   for phrase in notice.key_phrases)


def word_rarity(docs: DataFrame, words: frozenset[bytes]) -> dict[bytes, float]:
    """The inverse document frequency of each of the given words over all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = Counter(), 0
        for batch in batches:
            rows += len(batch)
            for text in batch.column("text").to_pylist():
                found.update(words.intersection(split_words(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array([None, *found], pa.binary()),
                                          "texts": pa.array([rows, *found.values()], pa.int64())})

    counts = dict(docs.select("text").mapInArrow(counted, "word binary, texts long").groupBy("word")
                  .agg(F.sum("texts")).collect())
    rows = counts.pop(None, 0)
    return {bytes(word): math.log((1 + rows) / texts) for word, texts in counts.items()}


def find_licences(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + NOTICES) -> DataFrame:
    """The licence notices in every document (doc_id, text).

    Returns a row per document: doc_id, n_words and found, an array of label, exact (whether a name that must stand word for word),
    start (its first word, from 0) and share (of its looked-up words, those in place). Null and empty texts have no words and
    no notices; repeated rows are judged each on their own. Texts are read whole, whatever their length.
    """
    ship_package(docs.sparkSession)
    index = LicenceIndex(notices, {})
    index.rarity = word_rarity(docs, index.words)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    notice = pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("start", pa.int64()), ("share", pa.float64())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                words = split_words(text)
                sizes.append(len(words))
                found.append([dict(zip(("label", "exact", "start", "share"), f)) for f in index.find(words)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(found, pa.list_(notice))], ["doc_id", "n_words", "found"])

    return docs.select("doc_id", "text").mapInArrow(
        searched, f"doc_id {id_type}, n_words long, found array<struct<label:string,exact:boolean,start:long,share:double>>")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document, told by names alone (base_labels) and by names and notices (labels)."""

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    named = F.filter("found", lambda f: f["exact"])
    starts = F.transform("named", lambda f: f["start"])
    return find_licences(read_documents(spark, folder)).withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("named").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0)).alias("score"))
