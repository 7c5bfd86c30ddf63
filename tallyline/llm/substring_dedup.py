"""Removing passages that occur more than once, found in suffix trees partitioned by prefix.

A window of N words repeats if two suffixes of the corpus share their first N words, that is if they lie
below the same internal node at least N deep in the corpus's suffix tree. Of equal texts, one stands for all
in the tree, which is built in parts:

1. Every window has an anchor, the phrase in it with the least hash. A suffix's prefix runs to the end of
   its anchor, so its length varies, and equal windows have equal prefixes. Suffixes whose anchor
   occurs once in the corpus have no such node and are dropped by counting anchors alone.
2. The others are grouped by anchor. As neighbouring suffixes mostly share their anchor, they travel
   together, as one stretch of words.
3. Each group's subtree is read off its sorted suffixes: neighbours in that order with N words in common
   lie below a deep node. Groups too large for memory get the longest prefix of all, the window
   itself; then a suffix that isn't alone in its group repeats, and no words travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.rows import read_documents
from tallyline.session import ship_package
from tallyline.sources.tables import saved

#: Words of an anchor.
PHRASE = 6
#: Stretches of words that a group can have before its prefixes grow to whole windows.
GROUP_STRETCHES = 4_000
#: At most so many anchors can each hold one part in so many of all stretches. They are broadcast to their stretches.
HOT_ANCHORS = 1_000
#: Suffixes sorted at once; with 35 words each these are some 10 MB.
SORTED_SUFFIXES = 40_000
#: Whole windows that a task remembers having sent to their groups.
REMEMBERED = 200_000
#: Number of windows that stands for all windows of a text.
WHOLE_TEXT = 2**30
#: Odd factors of two independent hashes.
FACTOR, OTHER_FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def phrase_hashes(words: np.ndarray, length: int, factor: np.uint64 = FACTOR) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words."""
    total = np.zeros(len(words) - length + 1, np.uint64)
    for n in range(length):
        total = (total ^ words[n:n + len(total)]) * factor
        total ^= total >> np.uint64(29)
    return total


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows for each stretch of windows with the same anchor."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    phrases = phrase_hashes(words, PHRASE)
    place = sliding_window_view(phrases, window - PHRASE + 1).argmin(axis=1) + np.arange(len(words) - window + 1)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return phrases[place[first]].view(np.int64), first, np.diff(first, append=len(place))


def find_anchors(texts: DataFrame, window: int) -> DataFrame:
    """All stretches of windows with a common anchor: doc, digest, anchor, start, windows, again, check.

    ``again``: the text has another stretch with this anchor. ``check`` is a second digest of the text, given with its first stretch.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parts = [anchors(word_hashes((t.as_py() or "").encode().split()), window) for t in batch.column("text")]
            sizes = [len(part[0]) for part in parts]
            again = []
            for part in parts:
                _, place, times = np.unique(part[0], return_inverse=True, return_counts=True)
                again.append(times[place] > 1)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.repeat(batch.column(c).to_numpy(), sizes)) for c in ("doc", "digest")),
                 pa.array(np.concatenate([p[0] for p in parts])),
                 *(pa.array(np.concatenate([p[n] for p in parts]).astype(np.int32)) for n in (1, 2)),
                 pa.array(np.concatenate(again)),
                 pa.array([c if n == 0 else None for size, c in zip(sizes, batch.column("check").to_pylist()) for n in range(size)],
                          pa.int64())],
                ["doc", "digest", "anchor", "start", "windows", "again", "check"])

    return texts.mapInArrow(found, "doc long, digest long, anchor long, start int, windows int, again boolean, check long")


def cut_suffixes(located: DataFrame, window: int) -> DataFrame:
    """The suffixes of each text at its repeated anchors: prefix, whole, known, doc, digest, start, windows, words.

    A row is a stretch of windows with the hashes of its words; for large groups (``whole``), it is a single
    window, with a second hash of it instead. Two copies of a window show its group that it repeats. A task that has sent
    two marks all others as ``known`` to repeat and spreads them, so that no group gets all copies of a common window.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[tuple[int, bytes], int] = {}
        for batch in batches:
            for doc, digest, text, stretches in zip(*(batch.column(c) for c in ("doc", "digest", "text", "stretches"))):
                words, rows = word_hashes(text.as_py().encode().split()), []
                wholes = checks = None
                for s in stretches.as_py():
                    start, end = s["start"], s["start"] + s["windows"]
                    if s["large"]:
                        if wholes is None:
                            wholes = phrase_hashes(words, window).view(np.int64)
                            checks = phrase_hashes(words, window, OTHER_FACTOR)
                        if len(sent) > REMEMBERED:
                            sent.clear()
                        for n in range(start, end):
                            suffix = int(wholes[n]), checks[n].tobytes()
                            sent[suffix] = times = sent.get(suffix, 0) + 1
                            rows.append((suffix[0] if times < 3 else digest.as_py() ^ n, True, times > 2, n, 1, suffix[1]))
                    else:
                        rows.append((s["anchor"], False, False, start, end - start, words[start:end + window - 1].tobytes()))
                prefix, whole, known, start, count, spans = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefix, pa.int64()), pa.array(whole), pa.array(known), pa.array([doc.as_py()] * len(rows), pa.int64()),
                     pa.array([digest.as_py()] * len(rows), pa.int64()), pa.array(start, pa.int32()),
                     pa.array(count, pa.int32()), pa.array(spans, pa.binary())],
                    ["prefix", "whole", "known", "doc", "digest", "start", "windows", "words"])

    return located.mapInArrow(cut, "prefix long, whole boolean, known boolean, doc long, digest long, start int, windows int, words binary")


def repeated_suffixes(prefix: np.ndarray, spans: list[bytes], counts: np.ndarray, window: int) -> np.ndarray:
    """For every window of the stretches, whether its suffix shares all its words with another of its group."""
    suffixes = np.concatenate([sliding_window_view(np.frombuffer(span, np.uint64), window) for span in spans])
    keyed = np.column_stack([np.repeat(prefix, counts).view(np.uint64), suffixes])
    order = np.argsort(keyed.view(np.dtype((np.void, keyed.itemsize * keyed.shape[1]))).ravel())
    leaves = keyed[order]
    deep = (leaves[1:] == leaves[:-1]).all(axis=1)
    repeated = np.zeros(len(leaves), bool)
    repeated[order[1:]] |= deep
    repeated[order[:-1]] |= deep
    return repeated


def read_subtrees(suffixes: DataFrame, window: int) -> DataFrame:
    """Runs of repeated windows (doc, digest, start, windows) from suffixes sorted by group."""
    names = ["doc", "digest", "start", "windows"]

    def runs(rows: pa.Table, repeated: np.ndarray) -> pa.RecordBatch:
        counts = rows["windows"].to_numpy()
        owner = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        hit = np.flatnonzero(repeated)
        new = np.flatnonzero((np.diff(hit, prepend=-2) > 1) | (np.diff(owner[hit], prepend=-1) > 0))
        first = hit[new]
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[n].to_numpy()[owner[first]]) for n in names[:2]]
            + [pa.array((rows["start"].to_numpy()[owner[first]] + place[first]).astype(np.int32)),
               pa.array(np.diff(new, append=len(hit)).astype(np.int32))], names)

    def windows(rows: pa.Table) -> np.ndarray:
        """Whole windows as pairs of hashes."""
        return np.column_stack([rows["prefix"].to_numpy().view(np.uint64), np.frombuffer(b"".join(rows["words"].to_pylist()), np.uint64)])

    def judged(rows: pa.Table, before: np.ndarray | None, after: np.ndarray | None) -> pa.RecordBatch:
        """``before`` and ``after``: whole windows that stand next to these rows."""
        prefix = rows["prefix"].to_numpy()
        if rows["whole"][0].as_py():
            pairs = windows(rows)
            alike = (pairs[1:] == pairs[:-1]).all(axis=1)
            ends = [before is not None and (before == pairs[0]).all()], [after is not None and (after == pairs[-1]).all()]
            known = rows["known"].to_numpy()
            return runs(rows, known | np.concatenate([ends[0], alike]) | np.concatenate([alike, ends[1]]))
        return runs(rows, repeated_suffixes(prefix, rows["words"].to_pylist(), rows["windows"].to_numpy(), window))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, before = [], 0, None
        for batch in (part for b in batches for part in by_kind(b)):
            whole = batch.column("whole")[0].as_py()
            if held and held[0].column("whole")[0].as_py() != whole:
                yield judged(pa.Table.from_batches(held), before, None)
                held, size, before = [], 0, None
            held.append(batch)
            size += int(batch.column("windows").to_numpy().sum())
            if size >= SORTED_SUFFIXES:
                rows = pa.Table.from_batches(held)
                prefix = rows["prefix"].to_numpy()
                # the last group, or with whole windows the last row, waits for what may follow
                ready = len(prefix) - 1 if whole else int(np.searchsorted(prefix, prefix[-1]))
                if ready:
                    after = windows(rows.slice(ready, 1))[0] if whole else None
                    yield judged(rows.slice(0, ready), before, after)
                    before = windows(rows.slice(ready - 1, 1))[0] if whole else None
                    held = rows.slice(ready).combine_chunks().to_batches()
                    size = int(rows.slice(ready)["windows"].to_numpy().sum())
        if held:
            yield judged(pa.Table.from_batches(held), before, None)

    return (suffixes.repartition("prefix").sortWithinPartitions("whole", "prefix", F.when(F.col("whole"), F.col("words")))
            .mapInArrow(read, "doc long, digest long, start int, windows int"))


def by_kind(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of at most some thousand rows, each only of stretches or only of whole windows."""
    border = len(batch) - int(batch.column("whole").to_numpy(zero_copy_only=False).sum())
    for start, end in ((0, border), (border, len(batch))):
        for n in range(start, end, 2_000):
            yield batch.slice(n, min(2_000, end - n))


def without_runs(text: str | None, runs: list[dict] | None, window: int) -> tuple[int, int, str]:
    """Number of words, number removed, and the words left, joined by blanks."""
    words = (text or "").encode().split()
    keep = np.ones(len(words), bool)
    for run in runs if runs is not None else ():
        keep[run["start"]:run["start"] + run["windows"] + window - 1] = False
    left = [word for word, kept in zip(words, keep.tolist()) if kept]
    return len(words), len(words) - len(left), b" ".join(left).decode()


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that occurs anywhere else, too.

    Occurrences in the same document count, also overlapping ones; all are removed, the first included. Returns
    a row per document: doc_id, n_words, n_removed and kept_text, the words left joined by single blanks.
    Null texts have no words.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"),
                        F.xxhash64("text").alias("digest"), "text")
    checked = texts.select("doc", "digest", "text", F.xxhash64(F.lit(1), "text").alias("check"))
    stretches = saved(find_anchors(checked, window), "anchors")
    # Of equal texts one stands for all in the trees. In the others, and in it, every window repeats.
    firsts = stretches.where("start = 0").select("doc", "digest", "check")
    equal = firsts.groupBy("digest", "check").agg(F.min("doc").alias("doc"), F.count("*").alias("n"))
    common = saved(stretches.groupBy("anchor")
              .agg(F.min("digest").alias("low"), F.max("digest").alias("high"), F.max("again").alias("again"),
                   F.count("*").alias("n"))
              .where("low <> high or again")
              .select("anchor", (F.col("n") > GROUP_STRETCHES).alias("large"),
                      (F.col("n") * HOT_ANCHORS > stretches.count()).alias("hot")), "common-anchors")
    hot, rest = F.broadcast(common.where("hot").drop("hot")), common.where("not hot").drop("hot")
    shared = stretches.join(hot, "anchor").unionByName(
        stretches.join(hot.select("anchor"), "anchor", "left_anti").join(rest, "anchor"))
    wanted = (shared.groupBy("doc", "digest")
              .agg(F.collect_set(F.struct("anchor", "start", "windows", "large")).alias("stretches"))
              .join(equal.select("doc", "digest"), ["doc", "digest"]))
    # With all columns of texts, unused ones too, the shuffle of texts serves this join and the last one.
    located = texts.join(wanted, ["doc", "digest"]).select("doc_id", "doc", "digest", "text", "stretches")
    copied = (firsts.join(equal.where("n > 1").select("digest", "check"), ["digest", "check"])
              .select("doc", "digest", F.lit(0).alias("start"), F.lit(WHOLE_TEXT).alias("windows")))
    runs = (read_subtrees(cut_suffixes(located, window), window).union(copied).groupBy("doc", "digest")
            .agg(F.collect_set(F.struct("start", "windows")).alias("runs")))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [without_runs(t.as_py(), r.as_py(), window) for t, r in zip(batch.column("text"), batch.column("runs"))]
            n_words, n_removed, left = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()),
                                              pa.array(n_removed, pa.int64()), pa.array(left, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_text"])

    return (texts.join(runs, ["doc", "digest"], "left").select("doc_id", "text", "runs")
            .mapInArrow(removed, f"doc_id {id_type.simpleString()}, n_words long, n_removed long, kept_text string"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 35 or more words that repeat, with a digest of the words left."""
    left = remove_repeats(read_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
