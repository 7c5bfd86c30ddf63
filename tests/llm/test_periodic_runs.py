import random

import numpy as np
from odd_rows import by_row, clashing, odd_documents, table

from tallyline.llm.occurrences import RangeSuccessor, Suffixes
from tallyline.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words):
    """All runs, by comparing the words with themselves at every distance."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period) and not any(
                    words[start:start + length - d] == words[start + d:start + length] for d in range(1, period)):
                found.append((start, length, period))
            start = max(end, start) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 70))]
    if words:
        start, period = rng.randrange(len(words)), rng.randint(1, 12)
        for n in range(start + period, min(len(words), start + period * rng.randint(3, 9))):
            words[n] = words[n - period]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(3000):
        words = looping(rng)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words), words


def test_suffixes_and_next_occurrences():
    rng = random.Random(2)
    for _ in range(200):
        values = looping(rng)
        suffixes = Suffixes(np.array(values, np.int64))
        assert suffixes.order.tolist() == sorted(range(len(values)), key=lambda n: values[n:])
        if values:
            tree = RangeSuccessor(suffixes.order)
            low, bound = rng.randrange(len(values)), rng.randrange(len(values))
            high = rng.randint(low, len(values))
            want = min((v for v in suffixes.order[low:high].tolist() if v > bound), default=-1)
            assert tree.after(*(np.array([x]) for x in (low, high, bound))).tolist() == [want]


def test_odd_documents(spark):
    rng = random.Random(3)
    rows = odd_documents() + [(900 + n, " ".join(map(str, looping(rng))), None, None) for n in range(40)]
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        if len(words) > 5000:
            assert len(set(words)) > 100  # prose without runs, too long for the plain search
            runs = []
        else:
            runs = plain_runs(words)
        gone = {n for start, length, period in runs for n in range(start + period, start + length)}
        want.append((doc_id, runs, b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(clashing(table(spark, rows))).collect()]
    assert by_row(got) == by_row(want)
    assert periodic_runs(table(spark, [])).count() == 0
