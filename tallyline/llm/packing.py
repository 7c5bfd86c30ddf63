"""Packing tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into full windows first. The rests are packed best fit
decreasing: longest first, each into the open sequence that it leaves the least room in. A segment
tree over remaining room finds that sequence.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm.byte_pairs import (PIECE, SEGMENT, Remembered, byte_ranks, parsed, read_tokenizer, special_strings,
                                      splits_at_spaces, tokenizer_file)
from tallyline.llm.rows import read_documents
from tallyline.session import ship_package

#: Token ids held by a task before it packs them: 16 MB, thousands of sequences.
BLOCK_IDS = 4_000_000
#: Bits for the number of a sequence within its task.
SEQUENCE_BITS = 36
PIECES = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenSequences:
    """Open sequences by remaining room, with a segment tree that tells which amounts of room exist."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.found = bytearray(2 * self.leaves)
        self.waiting: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence: int, room: int) -> None:
        if room:
            self.waiting[room].append(sequence)
            node = room + self.leaves
            while node and not self.found[node]:
                self.found[node] = 1
                node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``, with its room."""
        node = length + self.leaves
        while not self.found[node]:
            while node % 2:  # up, until there is something to the right
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.found[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.waiting[room].pop()
        if not self.waiting[room]:
            while node:
                self.found[node] = node < self.leaves and (self.found[2 * node] or self.found[2 * node + 1])
                node //= 2
        return sequence, room


def pack(lengths: list[int], size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: (document, start, length, sequence, offset) for every piece."""
    sequence, rests = 0, []
    for doc, length in enumerate(lengths):
        whole = length // size * size
        for start in range(0, whole, size):
            yield doc, start, size, sequence, 0
            sequence += 1
        if length > whole:
            rests.append((length - whole, doc, whole))
    open_ = OpenSequences(size)
    for length, doc, start in sorted(rests, key=lambda r: -r[0]):
        if (fit := open_.take(length)) is None:
            fit, sequence = (sequence, size), sequence + 1
        yield doc, start, length, fit[0], size - fit[1]
        open_.add(fit[0], fit[1] - length)


@lru_cache(maxsize=1)
def encoder(description: str) -> Callable[[str], bytes]:
    """Maps a text to its token ids, as little-endian unsigned 32-bit numbers.

    It stays with the Python worker, whose later tasks find most words known.
    """
    tokenizer, spec = Tokenizer.from_str(description), parsed(description)

    def encoded(text: str) -> bytes:
        return id_bytes(tokenizer.encode(text, add_special_tokens=False).ids)

    if not splits_at_spaces(spec):
        return encoded
    if ranks := byte_ranks(spec):  # the same merges, several times as fast
        merges = tiktoken.Encoding("words", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
        known = Remembered(lambda segment: id_bytes(merges.encode_ordinary(segment)))
    else:
        known = Remembered(encoded)
    special = special_strings(spec)
    return lambda text: (encoded(text) if special and special.search(text)
                         else b"".join(map(known.__getitem__, SEGMENT.findall(text))))


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them into sequences of at most ``size`` ids.

    Returns a row per piece of a document: doc_id, start (ids of its document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens (of the whole document, with the end), sequence_id and
    offset (in the sequence). Null texts are packed as empty ones. Each task packs its own documents in
    blocks, so nothing is shuffled; sequence ids are unique within one computation of the result,
    and stay the same for as long as the input is split the same way.
    """
    spark = docs.sparkSession
    ship_package(spark)
    description = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    schema = PIECES.format(docs.schema["doc_id"].dataType.simpleString())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(description.value), end_id.to_bytes(4, "little")
        first, block, held = TaskContext.get().partitionId() << SEQUENCE_BITS, [], 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal first, held
            rows = list(pack([len(ids) // 4 for _, ids in block], size))
            for n in range(0, len(rows), 10_000):
                part = rows[n:n + 10_000]
                doc, start, length, sequence, offset = zip(*part)
                yield pa.RecordBatch.from_arrays([
                    pa.array([block[d][0] for d in doc], batch.schema.field("doc_id").type), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([block[d][1][4 * s:4 * (s + k)] for d, s, k, _, _ in part], pa.binary()),
                    pa.array([len(block[d][1]) // 4 for d in doc], pa.int64()),
                    pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64())],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += 1 + max(row[3] for row in rows)
            block.clear()
            held = 0

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + end
                block.append((doc_id, ids))
                held += len(ids) // 4
                if held >= BLOCK_IDS:
                    yield from placed()
        if block:
            yield from placed()

    return docs.select("doc_id", "text").mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, with a checksum instead of the ids of each piece."""
    pieces = pack_documents(read_documents(spark, folder), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def packed_sequences(docs: DataFrame) -> DataFrame:
    """The pieces of all sequences with their token ids, ready to be written for training."""
    return pack_documents(docs, tokenizer_file())
