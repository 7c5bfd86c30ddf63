"""Runs of words that repeat with a fixed period, such as a looping generator's output, and texts without them.

A run is a stretch of a text in which every word equals the one a period earlier, four periods long or more. Blocks of 4, 8,
16, ... words are laid over the text, each half over the one before. If a block lies in a run whose period is at most its
length, its next occurrence is one period further. So each block is looked up in the window that follows it, by range
successor over the suffix array. The distance to that occurrence is a candidate period, which is then followed both ways as
far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.occurrences import RangeSuccessor, Suffixes
from tallyline.session import ship_package

#: A run has at least so many words, and so many periods. Blocks of half-overlapping dyadic length find all such runs, but might
#: miss shorter ones.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: The shortest blocks have 2**2 words; they find periods of 1 to 4.
FIRST_LEVEL = 2
#: Short texts are searched together until they have so many words; a longer text is searched alone.
SEARCHED_WORDS = 65_536


def find_runs(values: np.ndarray) -> np.ndarray:
    """All runs of a sequence of whole numbers, as rows (start, length, period) in order.

    The period is the smallest with which a run repeats, and a run reaches as far both ways as that period holds.
    """
    suffixes = Suffixes(values)
    successor, found = None, []
    for level in range(FIRST_LEVEL, len(suffixes.names)):
        width = 1 << level
        blocks = np.arange(0, max(len(values) - width + 1, 0), width // 2)
        low = suffixes.names[level][blocks].astype(np.int64)
        high = suffixes.ends(level)[low]
        again = high - low > 1
        if not again.any():
            continue
        blocks, low, high = blocks[again], low[again], high[again]
        successor = successor or RangeSuccessor(suffixes.order)
        period = successor.after(low, high, blocks) - blocks
        # Shorter periods were found with shorter blocks.
        near = (period > (0 if level == FIRST_LEVEL else width // 2)) & (period <= width)
        blocks, period = blocks[near], period[near]
        start = blocks - suffixes.common(blocks, blocks + period, backwards=True)
        length = blocks + period + suffixes.common(blocks, blocks + period) - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start, length, period], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as words, with starts counted from the text's first word."""
    sizes = np.array([len(words) for words in texts], np.int64)
    # A word of its own ends every text, so that no run goes on into the next.
    starts = np.cumsum(sizes + 1) - sizes - 1
    words = pa.array([word for text in texts for word in text], pa.binary()).dictionary_encode()
    values = np.empty(int((sizes + 1).sum()), np.int64)
    ends = starts + sizes
    inner = np.ones(len(values), bool)
    inner[ends] = False
    values[inner] = words.indices.to_numpy()
    values[ends] = len(words.dictionary) + np.arange(len(texts))
    runs = find_runs(values)
    cuts = np.searchsorted(runs[:, 0], np.r_[starts, len(values)])
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts, cuts[1:], starts)]


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words with one period left of each run."""
    if not len(runs):
        return words
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return [words[n] for n in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]


def _groups(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of some ``SEARCHED_WORDS``."""
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode().split())
        size += len(group[-1])
        if size >= SEARCHED_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document (doc_id, text), and its text with one period left of each.

    Words are separated by ASCII white space. Returns a row per document: doc_id, runs (an array of start, length and period,
    in this order) and collapsed (the words that stay, joined by one space). Null and empty texts have no runs and collapse to
    an empty text. Repeated rows are judged each on their own. Texts are searched whole, whatever their length; memory grows
    with the longest text.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in _groups(batch.column("text").to_pylist()):
                found = runs_of_texts(group)
                flat = np.concatenate(found)
                structs = pa.StructArray.from_arrays([pa.array(flat[:, n]) for n in range(3)], fields=list(run))
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                texts = [b" ".join(collapsed(words, runs)).decode() for words, runs in zip(group, found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(group)), pa.ListArray.from_arrays(pa.array(offsets), structs),
                     pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])
                done += len(group)

    return docs.select("doc_id", "text").mapInArrow(
        searched, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
