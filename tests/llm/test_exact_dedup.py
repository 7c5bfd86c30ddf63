import hashlib
from collections import defaultdict

from odd_rows import by_row, clashing, odd_documents, table

from tallyline.llm import exact_dedup
from tallyline.session import table_name, work_dir


def bare(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[bare(row[1])].append(row)
    out = []
    for text, members in groups.items():
        best = min(members, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        kept = False
        for r in members:
            stays = not kept and (r[0], len(r[1] or "")) == (best[0], len(best[1] or ""))
            kept |= stays
            out.append((r[0], best[0], len(members), stays, hashlib.sha256(text.encode()).hexdigest()))
    return by_row(out)


def test_verdicts_equal_a_plain_grouping(spark):
    rows = odd_documents()
    got = exact_dedup.new_index(spark).add(clashing(table(spark, rows))).drop("key")
    assert by_row(map(tuple, got.collect())) == expected(rows)


def test_later_batches_lose_texts_that_the_index_knows(spark):
    name, path = table_name("digests"), work_dir(spark, "digests")
    exact_dedup.DigestIndex(spark, name, path).add(table(spark, [(1, "a b", None, None), (2, "c", None, None)]))
    second = exact_dedup.DigestIndex(spark, name, path)
    got = second.add(table(spark, [(3, "ab", None, None), (4, "d", None, None), (5, "d ", None, None)])).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in got} == {(3, 1, False), (4, 5, False), (5, 5, True)}
    assert second.rows().count() == 3


def test_a_batch_that_runs_again_keeps_its_texts(spark):
    docs = table(spark, odd_documents())
    index = exact_dedup.new_index(spark)
    first = sorted(map(repr, index.add(docs, "monday").collect()))
    digests = index.rows().count()
    assert sorted(map(repr, index.add(docs, "monday").collect())) == first and index.rows().count() == digests
    assert not any(r.kept for r in index.add(docs, "tuesday").collect())


def test_whole_rows_stay_once_per_text(spark):
    rows = odd_documents()
    docs = clashing(table(spark, rows))
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    texts = [bare(r.text) for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({bare(r[1]) for r in rows})


def test_empty_table(spark):
    assert exact_dedup.drop_exact_copies(table(spark, [])).count() == 0
