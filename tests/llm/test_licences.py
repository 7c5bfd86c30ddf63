import random
import re

from odd_rows import by_row, clashing, odd_documents, prose, table

from tallyline.llm import licences
from tallyline.session import work_dir

NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def plain_names(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(n, label) for label, name in NAMES.items() for n in range(len(words)) if words[n:n + len(name.split())] == name.split()]
    starts = [n for n, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def documents():
    rng = random.Random(4)
    rows = odd_documents()
    # Made-up texts around real licence names.
    for n in range(60):
        words = prose(rng, 30).split()
        for _ in range(rng.randint(0, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(
                ["MIT License.", "mit\n\nlicense", "MIT licenses", "the APACHE-License", "General Public License", "general license", "É MIT"]))
        rows.append((700 + n, " ".join(words), None, None))
    return rows


def test_names_equal_a_plain_search(spark):
    rows = documents()
    folder = work_dir(spark, "licences")
    clashing(table(spark, rows)).write.parquet(f"{folder}/documents.parquet")
    got = licences.document_licences(spark, folder).collect()
    assert by_row((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == by_row(
        (r[0], *plain_names(r[1])) for r in rows)
    assert all(set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1 for r in got)
    assert all((r.score > 0) == bool(r.labels) for r in got)


def test_notices_are_found_with_changed_words_and_anywhere(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for n, notice in enumerate(licences.NOTICES):
        words = notice.text.split()
        rows.append((n, " ".join([prose(rng, 500), *words, prose(rng, 300)]), None, None))
        want[n] = notice.label
        if len(words) > 20:
            words[len(words) // 2] = "changed"
            words.insert(len(words) - 3, "added")
            rows.append((100 + n, " ".join(words), None, None))
            if all(f" {p} " in f" {' '.join(w.decode() for w in licences.split_words(rows[-1][1]))} " for p in notice.phrases):
                want[100 + n] = notice.label
    got = {r.doc_id: {f.label for f in r.found} for r in licences.find_licences(table(spark, rows)).collect()}
    assert all(label in got[n] for n, label in want.items()) and len(want) > len(licences.NOTICES)
    assert not any(got[n] for n in got.keys() - want.keys())


def test_licence_words_alone_make_no_licence(spark):
    rng = random.Random(6)
    words = [w for notice in licences.NOTICES for w in notice.text.split()]
    rows = [(n, " ".join(rng.sample(words, len(words))), None, None) for n in range(20)]
    assert not any(f for r in licences.find_licences(table(spark, rows), licences.NOTICES).collect() for f in r.found)
    assert licences.find_licences(table(spark, [])).count() == 0
