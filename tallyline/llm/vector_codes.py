"""Short codes for vectors: every part of a vector is replaced by the number of the nearest entry in that part's codebook.

Codebooks are fitted in whole numbers, so results are the same however the work is split. Parts are sorted along a Hilbert curve,
which keeps near ones together, and written once as blocks with their bounding box and sums. In each round most entries are too far from
a block's box to be nearest to anything in it; only the others are compared with its parts. If one entry is left, the block's sums
suffice.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import ship_package
from tallyline.sources.tables import saved

#: Parts in a block.
BLOCK_ROWS = 256
#: Whole numbers must stay below this, so that squared distances fit 64 bits.
MOST = 2**27


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The places of cells (rows of coordinates below 2**bits) along a Hilbert curve through all of them."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # turn and mirror each cube as the curve runs through it
        below = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for n in range(1, len(axes)):
        axes[n] ^= axes[n - 1]
    flips = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    key = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> bit & 1
    return key


def squared_distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two arrays of whole numbers."""
    most = max(np.abs(values).max(), np.abs(entries).max()).item()
    # Floating point is exact up to 2**53, and its matrix product is the fastest.
    kind = np.float64 if 4 * values.shape[1] * most**2 < 2**53 else np.int64
    values, entries = values.astype(kind), entries.astype(kind)
    found = (values**2).sum(1)[:, None] - 2 * (values @ entries.T) + (entries**2).sum(1)
    return found.astype(np.int64)


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entries that may be nearest to a point of the box: those no farther from it than another is from its far corner."""
    nearest = (np.maximum(np.maximum(low - entries, entries - high), 0)**2).sum(1)
    farthest = (np.maximum(np.abs(entries - low), np.abs(entries - high))**2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def nearest_entries(values: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, its nearest listed entry (the lowest of equally near ones) and the squared distance."""
    distances = squared_distances(values, entries[listed])
    best = distances.argmin(1)
    return listed[best], distances[np.arange(len(values)), best]


class Blocks:
    """The parts of all vectors in blocks of near ones, written once and read in every round."""

    def __init__(self, vectors: DataFrame, parts: int, low: np.ndarray, high: np.ndarray):
        """``vectors`` has the columns row (a struct) and values (whole numbers); ``low`` and ``high`` bound most of them."""
        self.width = len(low) // parts
        width, bits = self.width, max(1, min(8, 62 // self.width))
        step = np.maximum((high - low) / 2**bits, 1)

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch.column("values")
                if len(lists) and set(lists.value_lengths().to_pylist()) != {width * parts}:
                    raise ValueError(f"all vectors must have {width * parts} components")
                values = lists.flatten().to_numpy().reshape(-1, width * parts)
                if len(values) and max(values.max(), -values.min()) >= MOST:
                    raise ValueError(f"components must stay below {MOST} when scaled")
                cells = np.clip((values - low) // step, 0, 2**bits - 1).astype(np.int64)
                for part in range(parts):
                    own = slice(part * width, (part + 1) * width)
                    rows = batch.column("row") if part == 0 else pa.nulls(len(batch), batch.column("row").type)
                    data = np.ascontiguousarray(values[:, own], "<i4")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(batch), part, np.int32)),
                         pa.array(hilbert_keys(cells[:, own][:, :62], bits)), batch.column("n"), rows,
                         pa.array([line.tobytes() for line in data], pa.binary())], ["part", "place", "n", "row", "data"])

        row_type = vectors.schema["row"].dataType.simpleString()
        pieces = vectors.withColumn("n", F.monotonically_increasing_id()).mapInArrow(
            cut, f"part int, place long, n long, row {row_type}, data binary")
        # With their number in the order, equal vectors spread over several tasks.
        sorted_pieces = pieces.repartitionByRange("part", "place", "n").sortWithinPartitions("part", "place", "n")
        self.rows = saved(sorted_pieces.mapInArrow(
            self._packed, f"part int, low binary, high binary, sums binary, data binary, ns array<long>, rows array<{row_type}>"),
            "vector-blocks")

    @property
    def _packed(self):
        width = self.width

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part = batch.column("part").to_numpy()
                turns = np.flatnonzero(np.diff(part)) + 1
                starts = np.unique(np.concatenate([np.arange(a, b, BLOCK_ROWS) for a, b in zip([0, *turns], [*turns, len(part)])]))
                offsets = pa.array(np.r_[starts, len(part)].astype(np.int32))
                data = [b"".join(batch.column("data").slice(a, b - a).to_pylist()) for a, b in zip(starts, [*starts[1:], len(part)])]
                values = [np.frombuffer(d, "<i4").reshape(-1, width).astype("<i8") for d in data]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[starts]), *(pa.array([f(v).tobytes() for v in values], pa.binary()) for f in (
                        lambda v: v.min(0), lambda v: v.max(0), lambda v: v.sum(0))), pa.array(data, pa.binary()),
                     pa.ListArray.from_arrays(offsets, batch.column("n")), pa.ListArray.from_arrays(offsets, batch.column("row"))],
                    ["part", "low", "high", "sums", "data", "ns", "rows"])

        return packed

    def sums(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many parts are nearest to each entry (part, entry), and their sums (part, entry, component)."""
        width = self.width

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
            for batch in batches:
                for part, low, high, total, data in zip(*(column.to_pylist() for column in batch.columns)):
                    entries = codebooks[part]
                    listed = shortlist(np.frombuffer(low, "<i8"), np.frombuffer(high, "<i8"), entries)
                    if len(listed) == 1:
                        counts[part, listed[0]] += len(data) // (4 * width)
                        sums[part, listed[0]] += np.frombuffer(total, "<i8")
                        continue
                    values = np.frombuffer(data, "<i4").reshape(-1, width).astype(np.int64)
                    nearest, _ = nearest_entries(values, entries, listed)
                    np.add.at(counts[part], nearest, 1)
                    np.add.at(sums[part], nearest, values)
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                 pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "parts", "sums"])

        partial = self.rows.select("part", "low", "high", "sums", "data").mapInArrow(
            added, "part long, entry long, parts long, sums array<long>")
        found = partial.groupBy("part", "entry").agg(
            F.sum("parts"), F.array(*(F.sum(F.col("sums")[n]) for n in range(width)))).collect()
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
        for part, entry, count, total in found:
            counts[part, entry], sums[part, entry] = count, total
        return counts, sums

    def codes(self, codebooks: np.ndarray) -> DataFrame:
        """Each vector's row, code (entry numbers in part order) and error (squared distances, added up)."""
        width, row_type = self.width, self.rows.schema["rows"].dataType.elementType.simpleString()

        def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for n, (part, low, high, data) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("part", "low", "high", "data")))):
                    listed = shortlist(np.frombuffer(low, "<i8"), np.frombuffer(high, "<i8"), codebooks[part])
                    values = np.frombuffer(data, "<i4").reshape(-1, width).astype(np.int64)
                    nearest, distance = nearest_entries(values, codebooks[part], listed)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("ns").slice(n, 1).flatten(), batch.column("rows").slice(n, 1).flatten(),
                         pa.array(np.full(len(values), part, np.int32)), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                        ["n", "row", "part", "entry", "error"])

        entries = self.rows.select("part", "low", "high", "data", "ns", "rows").mapInArrow(
            assigned, f"n long, row {row_type}, part int, entry int, error long")
        code = F.array(*(F.max(F.when(F.col("part") == n, F.col("entry"))) for n in range(len(codebooks))))
        return entries.groupBy("n").agg(F.first("row", ignorenulls=True).alias("row"), code.alias("code"),
                                        F.sum("error").alias("error")).drop("n")


def whole_numbers(vector: Column, scale: int) -> Column:
    """The vector's components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def is_complete(vector: Column) -> Column:
    """Whether there is a vector, of finite components only."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                   scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes for all vectors (vec_id, embedding and any other columns), and the codebooks (part, entry, component).

    Codebooks start from the vectors of smallest vec_id (null last; of equal ids, the smallest vector first) and are fitted in so many
    rounds; fewer vectors than entries make smaller codebooks. Rows without a vector, or with components that are null or
    not finite, are left out. Repeated rows each get a code and count each. Returns the columns row (the input's columns but
    embedding), code (one entry number per part) and error (squared distance to the entries). All vectors must have the same number of
    components, a multiple of ``parts``, else the job fails. An empty table gives no codes and empty codebooks.
    """
    ship_package(vectors.sparkSession)
    others = [c for c in vectors.columns if c != "embedding"]
    whole = vectors.where(is_complete(F.col("embedding"))).select(
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), whole_numbers(F.col("embedding"), scale).alias("values"))
    first = whole.select("row.vec_id", "values").orderBy(F.asc_nulls_last("vec_id"), "values").limit(entries).collect()
    if not first:
        empty = whole.select("row", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error"))
        return empty.where(F.lit(False)), np.zeros((parts, 0, 0), np.int64)
    if len({len(r["values"]) for r in first}) > 1 or len(first[0]["values"]) % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    start = np.array([r["values"] for r in first], np.int64)
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, -1).swapaxes(0, 1))
    blocks = Blocks(whole, parts, start.min(0), start.max(0))
    for _ in range(rounds):
        counts, sums = blocks.sums(codebooks)
        used = counts > 0
        codebooks[used] = sums[used] // counts[used][:, None]
    return blocks.codes(codebooks), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings in four parts of 256 entries, with their errors, also added up by label."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "label", "embedding")
    codes, codebooks = encode_vectors(vectors)
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.concat_ws("", F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    coded = saved(codes.select("row.vec_id", "row.label", code.alias("code"), "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
