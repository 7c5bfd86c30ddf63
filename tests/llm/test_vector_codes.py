import random
from collections import Counter

import numpy as np
import pytest

from tallyline.llm.vector_codes import embedding_codes, encode_vectors, hilbert_keys, shortlist, squared_distances
from tallyline.session import work_dir

SCHEMA = "vec_id long, embedding array<float>, label int, row string, part string, n string"


def vectors(count, seed=1, size=8):
    """Random vectors around a few centres, with ties, repeated rows, one very common vector and rows without a whole vector."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    rows = [(n, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.choice([1, 2, None]), "r", "p", "n") for n in range(count)]
    rows += [(1000 + n, [0.25] * size, 7, None, None, None) for n in range(count // 3)] + rows[:3]
    rows += [(5, None, 1, "r", "p", "n"), (6, [None] * size, 1, "r", "p", "n"), (7, [float("nan")] * size, 1, "r", "p", "n"),
             (8, [float("-inf")] * size, 1, "r", "p", "n"), (None, [0.5] * size, None, None, None, None)]
    return rows


def plain_codes(rows, parts, entries, rounds):
    whole = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    values = np.floor(np.array([r[1] for r in whole], np.float32).astype(float) * 1024).astype(np.int64)
    order = sorted(range(len(whole)), key=lambda n: (whole[n][0] is None, whole[n][0] or 0, values[n].tolist()))[:entries]
    codes, error, books = [], 0, []
    for own in np.split(np.arange(values.shape[1]), parts):
        book = values[order][:, own]
        for step in range(rounds + 1):
            distances = ((values[:, None, own] - book)**2).sum(2)
            code = distances.argmin(1)
            if step < rounds:
                for n in set(code):
                    book[n] = values[code == n][:, own].sum(0) // (code == n).sum()
        codes.append(code)
        books.append(book)
        error = error + distances.min(1)
    return Counter((r[0], r[2], c, int(e)) for r, c, e in zip(whole, map(tuple, np.stack(codes, 1).tolist()), error)), np.array(books)


@pytest.mark.parametrize("count, entries", [(600, 16), (20, 64)])
def test_codes_equal_a_plain_search(spark, count, entries):
    rows = vectors(count)
    codes, books = encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=2, entries=entries, rounds=3)
    want, want_books = plain_codes(rows, 2, entries, 3)
    assert Counter((r.row.vec_id, r.row.label, tuple(r.code), r.error) for r in codes.collect()) == want
    assert (books == want_books).all()


def test_errors_by_label_and_empty_tables(spark):
    folder = work_dir(spark, "vectors")
    spark.createDataFrame(vectors(300), SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    got, sums = embedding_codes(spark, folder).collect(), Counter()
    for r in got:
        sums[r.label_error] += r.error
    assert all(total == error for total, error in sums.items()) and len(sums) == 4 and all(len(r.code) == 8 for r in got)
    empty = work_dir(spark, "no-vectors")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{empty}/embeddings.parquet")
    assert embedding_codes(spark, empty).count() == 0


def test_vectors_of_several_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        encode_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0, 3.0, 4.0])], "vec_id long, embedding array<float>"), parts=2)


def test_the_curve_moves_one_step_at_a_time():
    cells = np.stack([a.ravel() for a in np.meshgrid(*[np.arange(8)] * 3)], 1)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_shortlists_keep_every_nearest_entry():
    rng = np.random.default_rng(3)
    for most in (50, 2**26):
        for _ in range(100):
            values, entries = (rng.integers(-most, most, (n, 4)) for n in (5, 40))
            values = values[:1] + (values - values[:1]) // 20
            distances = np.array([[sum(int(d)**2 for d in v - e) for e in entries] for v in values])
            assert (squared_distances(values, entries) == distances).all()
            assert set(distances.argmin(1)) <= set(shortlist(values.min(0), values.max(0), entries))
