import random
from collections import Counter

import pytest
from odd_rows import by_row, clashing, odd_documents, prose, table

from tallyline.llm import substring_dedup
from tallyline.llm.substring_dedup import read_subtrees


def expected(rows, window):
    """Counts every window of the table."""
    texts = [(r[1] or "").encode().split() for r in rows]
    counts = Counter(tuple(w[n:n + window]) for w in texts for n in range(len(w) - window + 1))
    out = []
    for row, words in zip(rows, texts):
        gone = {k for n in range(len(words) - window + 1) if counts[tuple(words[n:n + window])] > 1
                for k in range(n, n + window)}
        left = b" ".join(w for n, w in enumerate(words) if n not in gone).decode()
        out.append((row[0], len(words), len(gone), left))
    return by_row(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    shared = [prose(rng, n) for n in (10, 34, 35, 36, 50, 90)]
    return odd_documents() + [
        (n, " ".join(rng.choice([rng.choice(shared), prose(rng, 30)]) for _ in range(rng.randint(1, 6))), None, None)
        for n in range(200, 330)]


@pytest.mark.parametrize("group, suffixes", [(4_000, 40_000), (4_000, 50), (5, 50), (1, 100)])
def test_removal_equals_counting_all_windows(spark, rows, monkeypatch, group, suffixes):
    monkeypatch.setattr(substring_dedup, "GROUP_STRETCHES", group)
    monkeypatch.setattr(substring_dedup, "SORTED_SUFFIXES", suffixes)
    got = substring_dedup.remove_repeats(clashing(table(spark, rows)), 35)
    assert by_row(map(tuple, got.collect())) == expected(rows, 35)


def test_copies_of_a_common_window_do_not_all_meet_in_its_group(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "GROUP_STRETCHES", 1)
    monkeypatch.setattr(substring_dedup, "read_subtrees", lambda suffixes, window: groups.append(suffixes) or read(suffixes, window))
    groups, read = [], read_subtrees
    rng = random.Random(2)
    common = prose(rng, 35)
    rows = [(n, f"{prose(rng, 5)} {common} {n}", None, None) for n in range(400)]
    docs = table(spark, rows).coalesce(2)
    assert by_row(map(tuple, substring_dedup.remove_repeats(docs, 35).collect())) == expected(rows, 35)
    sizes = [r["count"] for r in groups[0].groupBy("prefix").count().collect()]
    assert sum(sizes) >= 400 and max(sizes) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_empty_table(spark):
    assert substring_dedup.remove_repeats(table(spark, [])).count() == 0
