import random
from collections import Counter

import pytest
from odd_rows import clashing, odd_documents, prose, table

from tallyline.llm import mixing


def targets(sizes, weights, most):
    """Shares by weight, with what a source can't take given to the others again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    fixed, rest = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in fixed]
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > most * sizes[s]]
        if not above:
            return fixed | share
        for s in above:
            fixed[s] = most * sizes[s]
            rest -= fixed[s]


def test_targets_and_words_taken(spark):
    rng = random.Random(5)
    rows = [(n, prose(rng, rng.randint(1, 40)), None, source) for n, source in enumerate(
        ["b"] * 700 + ["a"] * 20 + ["é"] * 300 + [None] * 90 + ["z"] * 5 + ["Z"] * 200)]
    got = mixing.mix_sources(table(spark, rows)).collect()
    sizes, source = {}, {r[0]: r[3] for r in rows}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + len(r[1].split())
    want, taken = targets(sizes, (5, 2, 1), 3), dict.fromkeys(sizes, 0)
    for r in got:
        s = source[r.doc_id]
        taken[s] += r.taken
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s]) and r.taken in {k * r.size for k in range(4)}
    assert all(abs(taken[s] - want[s]) <= 80 for s in sizes)
    assert sum(sizes.values()) - 40 <= sum(taken.values()) <= sum(sizes.values())


def test_reruns_agree_and_odd_rows_pass(spark):
    docs = clashing(table(spark, odd_documents()))
    first, second = (sorted(map(repr, mixing.mix_sources(d).collect())) for d in (docs, docs.repartition(7)))
    assert first == second and len(first) == docs.count()
    mixed = mixing.mixed_documents(docs)
    taken = sum(r.copies for r in mixing.mix_sources(docs).collect())
    assert mixed.columns == docs.columns and mixed.count() == taken


def test_a_table_without_words_gives_an_empty_mix(spark):
    for rows in ([], [(1, None, None, None), (2, " ", None, "a")]):
        assert mixing.mixed_documents(table(spark, rows)).count() == 0
        assert mixing.mix_sources(table(spark, rows)).count() == len(rows)


def test_rows_that_differ_only_in_their_source_are_told_apart(spark):
    text = "one and the same text"
    docs = table(spark, [(1, text, None, source) for source in "xy" for _ in range(10)])
    mixed = Counter(r.source for r in mixing.mixed_documents(docs).collect())
    assert mixed.total() == 20 and abs(mixed["x"] - 20 * 5 / 7) <= 1  # weights 5 and 2


@pytest.mark.parametrize("slices, turns", [(4096, 100_000), (3, 1), (7, 5)])
def test_the_mix_is_what_a_sorted_queue_serves(spark, monkeypatch, slices, turns):
    """However finely virtual time is cut, the documents taken are the first ones in order of finish time."""
    monkeypatch.setattr(mixing, "TIME_SLICES", slices)
    monkeypatch.setattr(mixing, "SORTED_TURNS", turns)
    rng = random.Random(6)
    docs = table(spark, [(n, prose(rng, rng.randint(1, 30)), None, rng.choice("aab")) for n in range(150)])
    for budget in (0, 1, 500, None):
        got = mixing.mix_sources(docs, budget=budget).collect()
        queues = {}
        for r in spark.createDataFrame(got).join(docs.select("doc_id", "text"), "doc_id").selectExpr(
                "*", "xxhash64(0, doc_id, text) AS place").collect():
            queues.setdefault(r.source_size, []).append(r)
        turns_ = []
        for size, rows in queues.items():
            sent = 0
            for r in sorted(rows, key=lambda r: (r.place % 4096, r.place)):
                sent += r.size
                turns_ += [((size * k + sent) / r.target, r.place, k, r.doc_id, r.size) for k in range(3)]
        left, want = sum(r.size for r in got) if budget is None else budget, Counter()
        for *_, doc_id, size in sorted(turns_):
            left -= size
            if left < 0:
                break
            want[doc_id] += 1
        assert {r.doc_id: r.copies for r in got if r.copies} == want, budget
