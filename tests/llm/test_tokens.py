import os
import random
import struct
from collections import defaultdict

import pytest
from odd_rows import by_row, clashing, odd_documents, table
from tokenizers import Tokenizer

from tallyline.llm import byte_pairs, packing, token_counts

PATH = byte_pairs.tokenizer_file()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_counts_equal_the_library(spark, tokenizer):
    rows = odd_documents()
    want = [(r[0], len((r[1] or "").encode()), n := len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids), n > 512)
            for r in rows]
    got = token_counts.count_tokens(clashing(table(spark, rows)), PATH)
    assert by_row(map(tuple, got.collect())) == by_row(want)


def test_segments_are_independent(tokenizer):
    """Random strings of letters, marks and all kinds of white space, made up for this test."""
    rng, counter = random.Random(3), token_counts.TokenCounter(byte_pairs.read_tokenizer(PATH))
    encode = packing.encoder(byte_pairs.read_tokenizer(PATH))
    signs = "ab  \n\r\t\x0b\x1c\x1f\x85\xa0    　​᠎'sé1٣½.,<|endoftext|>"
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 12))) + rng.choice(["", "<|endoftext|>"]) + rng.choice(["", " x"])
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert counter.count(text) == len(ids), repr(text)
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids), repr(text)


def test_other_kinds_of_vocabulary():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(byte_pairs.read_tokenizer(byte_pairs.tokenizer_file("word_bpe_49k.json")))
    other = byte_pairs.tokenizer_file("word_bpe_49k.json")
    encode, ids = packing.encoder(byte_pairs.read_tokenizer(other)), Tokenizer.from_file(other)
    assert encode("Two  words") == struct.pack("<2I", *ids.encode("Two  words", add_special_tokens=False).ids)


def test_packing_loses_no_token(spark, tokenizer):
    rows = odd_documents()
    pieces = packing.pack_documents(clashing(table(spark, rows)).coalesce(2), PATH, size=256).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert 0 < p.length <= 256 and len(p.ids) == 4 * p.length
        texts[p.doc_id, p.doc_tokens].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    want = defaultdict(int)
    for r in rows:
        ids = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]
        want[r[0], struct.pack(f"<{len(ids)}I", *ids)] += 1
    for (doc_id, data), times in want.items():
        found = sorted((p.start, p.ids) for p in texts[doc_id, len(data) // 4])
        assert found == sorted((s, data[4 * s:4 * s + 1024]) for s in range(0, len(data) // 4, 256) for _ in range(times))


def test_best_fit_decreasing():
    rng = random.Random(1)
    lengths = [rng.randint(1, 64) for _ in range(400)] + [0, 64, 128, 200]
    room, got = [], [p for p in packing.pack(lengths, 64) if p[2] < 64]
    for _, _, length, _, offset in got:  # the tightest open sequence, found by looking at all
        fits = [r for r in room if r >= length]
        best = min(fits, default=64)
        assert offset == 64 - best
        if fits:
            room.remove(best)
        room.append(best - length)
    assert sum(p[2] for p in packing.pack(lengths, 64)) == sum(lengths)


def test_empty_table(spark):
    assert packing.pack_documents(table(spark, []), PATH).count() == 0
    assert token_counts.count_tokens(table(spark, []), PATH).count() == 0
    assert os.path.basename(PATH) == "byte_bpe_50k.json"
