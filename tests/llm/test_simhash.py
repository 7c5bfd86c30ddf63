import random

import xxhash
from odd_rows import by_row, clashing, odd_documents, prose, table

from tallyline.llm import simhash
from tallyline.operators.components import connected_components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[n:n + 3]) for n in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Group number of every fingerprint, by comparing all pairs."""
    group = list(range(len(prints)))

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                group[root(i)] = root(j)
    return [root(n) for n in range(len(prints))]


def expected(rows, radius):
    prints = [plain_fingerprint(r[1]) for r in rows]
    groups, first = plain_groups(prints, radius), {}
    for r, g in zip(rows, groups):
        if r[0] is not None:
            first[g] = min(first.get(g, r[0]), r[0])
    signed = [p - (p >> 63 << 64) for p in prints]
    lowest = {g: min(p for p, other in zip(signed, groups) if other == g) for g in set(groups)}
    return by_row((r[0], f"{p:016x}", first.get(g), lowest[g]) for r, p, g in zip(rows, prints, groups))


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    rows = odd_documents()
    for n in range(100, 160):  # families of texts that differ in a few words
        words = (prose(random.Random(n % 7), 150)).split()
        words[rng.randrange(150)] = prose(rng, 1)
        rows.append((n, " ".join(words), None, None))
    for radius in (0, 2, 6):
        got = simhash.near_duplicates(clashing(table(spark, rows)), 3, radius).drop("key")
        assert by_row(map(tuple, got.collect())) == expected(rows, radius)


def test_links_between_crowded_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    monkeypatch.setattr(simhash, "TILE_GROUP", 2)
    rng = random.Random(4)
    prints = {rng.getrandbits(6) << 40 | rng.getrandbits(7) for _ in range(300)} | {rng.getrandbits(63) for _ in range(50)}
    prints = sorted(prints)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    groups = {}
    for p, g in zip(prints, plain_groups(prints, 2)):
        groups.setdefault(g, set()).add(found.get(p, p))
    assert all(len(names) == 1 for names in groups.values()) and len(set().union(*groups.values())) == len(groups)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 140)}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(8)
    rows = odd_documents() + [(None, prose(rng, 50), None, None) for _ in range(5)]
    groups = plain_groups([plain_fingerprint(r[1]) for r in rows], 2)
    ids = {}
    for r, g in zip(rows, groups):
        ids.setdefault(g, []).append(r[0])
    docs = clashing(table(spark, rows))
    left = simhash.drop_near_copies(docs)
    kept = left.collect()
    group_of = {r[:2]: g for r, g in zip(rows, groups)}
    assert left.columns == docs.columns and sorted(group_of[r.doc_id, r.text] for r in kept) == sorted(ids)
    assert all(r.doc_id == min((n for n in ids[group_of[r.doc_id, r.text]] if n is not None), default=None) for r in kept)
    assert simhash.drop_near_copies(table(spark, [])).count() == 0
