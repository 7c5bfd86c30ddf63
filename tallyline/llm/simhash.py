"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Each document gets a 64-bit fingerprint of its word shingles. Distinct fingerprints are laid into
tiles by the population counts of their four 16-bit quarters. Counts of two fingerprints differ by at
most as many as their bits do, so a tile needs comparing only with tiles whose counts lie within the
radius; there, every pair is compared by exclusive-or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.rows import read_documents, row_key, rows_of
from tallyline.operators.components import connected_components
from tallyline.session import ship_package
from tallyline.sources.tables import saved

SEED = 42
#: Most fingerprints in a tile: two tiles and the matrix of their distances fit a few megabytes.
TILE_ROWS = 512
#: Tiles of the same population counts that a task compares others with at once.
TILE_GROUP = 16
#: For each byte value, its bits, least significant first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text over shingles of so many words, repeats included.

    A-Z are lower-cased. A text with fewer words is one shingle; without any word it gets 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[n:] for n in range(shingle))) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), np.uint64).astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(hashes[:, n], minlength=256) @ BITS for n in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, key and fingerprint (as a signed long) of every document."""
    ship_package(docs.sparkSession)

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", row_key(docs).alias("key"), F.pandas_udf(hashed, "long")("text").alias("fingerprint"))


def tile_counts(fp: Column) -> Column:
    """The population counts of the four quarters as one number, 64 apart so that sums never run over."""
    quarters = [F.bit_count(F.shiftrightunsigned(fp, 16 * n).bitwiseAND(F.lit(0xFFFF))).cast("long") for n in range(4)]
    return sum((q * 64**n for n, q in enumerate(quarters[1:], 1)), quarters[0])


def neighbour_steps(radius: int) -> list[int]:
    """Differences between the counts of a tile and those of each tile to compare it with, one of each pair."""
    near = (d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius)
    return sorted(step for d in near if (step := sum(x * 64**n for n, x in enumerate(d))) >= 0)


def local_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within the radius, at most one per fingerprint."""
    i, j = np.nonzero(np.bitwise_count((left[:, None] ^ right[None, :]).view(np.uint64)) <= radius)
    nodes, ends = np.unique(np.concatenate([left[i], right[j]]), return_inverse=True)
    a, b = ends[: len(i)], ends[len(i):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    joined = root != np.arange(len(nodes))
    return nodes[joined], nodes[root[joined]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect exactly those at most ``radius`` bits apart."""
    tiled = prints.withColumn("counts", tile_counts(F.col("fingerprint")))
    parts = tiled.groupBy("counts").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = saved(
        tiled.join(parts, "counts")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .groupBy("counts", "part").agg(F.collect_list("fingerprint").alias("prints")), "tiles")
    steps = F.explode(F.array(*map(F.lit, neighbour_steps(radius))))
    left = (tiles.select("counts", F.col("part").alias("left_part"), F.col("prints").alias("left_prints"), steps.alias("step"))
            .select((F.col("counts") + F.col("step")).alias("counts"), "left_part", "left_prints", "step"))
    # Where very many fingerprints have the same counts, their tiles are met in groups, each in a task of its own.
    groups = saved(tiles.groupBy("counts").agg(F.floor(F.max("part") / TILE_GROUP).alias("last_group")), "tile-groups")
    grouped = left.join(groups, "counts").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), "last_group")))
    right = tiles.withColumn("group", F.floor(F.col("part") / TILE_GROUP))
    pairs = (grouped.join(right, ["counts", "group"]).where("step > 0 or left_part <= part")
             .select("left_prints", F.col("prints").alias("right_prints")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [local_links(a.values.to_numpy(), b.values.to_numpy(), radius)
                     for a, b in zip(batch.column(0), batch.column(1))]
            for a, b in found:
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """The group of near-duplicates each document belongs to.

    Documents link if their fingerprints differ in at most ``radius`` of 64 bits; a group is what
    links reach. Texts without words all have fingerprint 0 and link like any other. Returns a row
    per document: key, doc_id, fingerprint (16 hex digits), component_id, the smallest doc_id of
    its group (null if no member has an id), and component, the group's smallest fingerprint as a
    signed long. Only component tells groups apart where ids are missing or repeated.
    """
    hashed = saved(fingerprints(docs, shingle), "fingerprints")
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(prints.select("fingerprint"), radius))
    named = (prints.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(smallest, "component").select("fingerprint", "component_id", "component")
    return hashed.join(ids, "fingerprint").select(
        "key", "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "component")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents grouped by fingerprints of three-word shingles at most two bits apart."""
    return near_duplicates(read_documents(spark, folder), shingle=3, radius=2).drop("key", "component")


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, all columns unchanged.

    That with the smallest id stays; documents without an id come last.
    """
    groups = near_duplicates(docs, shingle, radius)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    chosen = groups.groupBy("component").agg(first["key"].alias("key"))
    return rows_of(docs, chosen.select("key", F.lit(1).alias("copies")))
