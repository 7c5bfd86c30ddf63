"""Token counts of texts under a byte-pair vocabulary, without making tokens.

Merging a pair of symbols turns two into one, so a word's token count is its number of initial
symbols less the number of merges. The merges follow the vocabulary's order: a heap yields the
adjacent pair of lowest rank, and a linked list of symbols joins it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.byte_pairs import (PIECE, SEGMENT, Remembered, byte_letters, parsed, read_tokenizer, special_strings,
                                      splits_at_spaces, tokenizer_file)
from tallyline.llm.rows import read_documents
from tallyline.session import ship_package


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of the given JSON description makes them."""

    def __init__(self, description: str):
        spec = parsed(description)
        if not splits_at_spaces(spec):
            raise ValueError("only byte-level byte-pair vocabularies without normalisation can be counted")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.letters = byte_letters()
        self.special = special_strings(spec)
        self.pieces = regex.compile(PIECE).findall
        self.known = Remembered(lambda segment: sum(map(self.merged, self.pieces(segment))))

    def merged(self, piece: str) -> int:
        """Number of symbols left of a piece once no adjacent pair has a rank."""
        symbols: list[str | None] = [self.letters[b] for b in piece.encode()]
        count, end, ranks = len(symbols), len(symbols), self.ranks
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(ranks[pair], n, *pair) for n, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        while heap:
            _, left, first, second = heappop(heap)
            right = after[left]
            if symbols[left] != first or right == end or symbols[right] != second:
                continue  # one of the two has merged with another neighbour since
            joined = symbols[left] = first + second
            symbols[right] = None
            count -= 1
            after[left] = follower = after[right]
            if follower < end:
                before[follower] = left
                if (rank := ranks.get((joined, symbols[follower]))) is not None:
                    heappush(heap, (rank, left, joined, symbols[follower]))
            if (previous := before[left]) >= 0 and (rank := ranks.get((symbols[previous], joined))) is not None:
                heappush(heap, (rank, previous, symbols[previous], joined))
        return count

    def count(self, text: str) -> int:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) // 2 + sum(map(self.count, parts[::2]))
        return sum(map(self.known.__getitem__, SEGMENT.findall(text)))


@lru_cache(maxsize=1)
def token_counter(description: str) -> TokenCounter:
    """A counter that stays with the Python worker, whose later tasks find most words known."""
    return TokenCounter(description)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Size of every document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a byte-level byte-pair vocabulary as JSON. No begin, end or padding
    tokens are added; special strings in a text count as one token. Null texts count as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    description = spark.sparkContext.broadcast(read_tokenizer(tokenizer))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(description.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = [counter.count(t) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array([n > limit for n in tokens], pa.bool_())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-pair vocabulary."""
    return count_tokens(read_documents(spark, folder), tokenizer_file())
