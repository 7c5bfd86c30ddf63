import random

from odd_rows import clashing, odd_documents, table

from tallyline.llm import languages

#: Two invented languages with sounds of their own.
SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "erf", "ung", "iz"]}


def speech(rng, lang, words):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(words)).capitalize()


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(6)
    rows = [(n, speech(rng, lang := rng.choice("ab") * 2, 60), lang, None) for n in range(300)]
    dictionaries = languages.learn_dictionaries(table(spark, rows[:150]))
    assert sorted(dictionaries) == ["aa", "bb"]
    judge = languages.Classifier(dictionaries)
    assert all(judge.classify(r[1], 0.0)[0] == r[2] for r in rows[150:])
    assert all(judge.classify(r[1].upper(), 0.0)[0] == r[2] for r in rows[150:])
    assert judge.classify(rows[0][1], 0.99)[2]


def test_odd_rows(spark):
    docs = clashing(table(spark, odd_documents()))
    left = languages.drop_undetermined(docs)
    assert left.columns == docs.columns and 0 < left.count() < docs.count()
    assert all(any(c.isalpha() for c in r.text) for r in left.collect())
    judge = languages.Classifier({"aa": b"ka lo mi"})
    for text in (None, "", " \n", "123 $$$"):
        assert judge.classify(text, 0.0) == ("und", 0.0, True)
    assert languages.Classifier({}).classify("words", 0.0)[0] == "und"
    assert languages.drop_undetermined(table(spark, [])).count() == 0


def test_texts_in_two_languages_are_dropped(spark):
    rng = random.Random(9)
    clean = [(n, speech(rng, lang := rng.choice("ab") * 2, 60), lang, None) for n in range(300)]
    mixed = [(n, f'{speech(rng, "aa", 36)} {speech(rng, "bb", 30)}', None, None) for n in range(300, 500)]
    docs = table(spark, clean + mixed)
    left = {r.doc_id for r in languages.drop_undetermined(docs).collect()}
    assert {r[0] for r in clean} <= left and len(left) <= 480


def test_copies_do_not_crowd_out_other_texts(spark):
    rng = random.Random(10)
    texts = [speech(rng, "aa", 20) for _ in range(40)]
    docs = table(spark, [(n, t, "aa", None) for n, t in enumerate(texts)])
    copies = docs.where("doc_id = 0").crossJoin(spark.range(400_000).select()).select(docs.columns)
    learned = languages.learn_dictionaries(docs.union(copies))
    assert sorted(learned["aa"].decode().split("\n")) == sorted(t.lower() for t in texts)


def test_every_language_is_learned(spark, monkeypatch):
    docs = table(spark, [(n, f"text {n} of some language", f"l{n % 100}", None) for n in range(300)])
    learned = languages.learn_dictionaries(docs)
    assert len(learned) == 100 and all(text.count(b"\n") == 2 for text in learned.values())
    monkeypatch.setattr(languages, "ALL_TEXTS", 50)
    learned = languages.learn_dictionaries(docs)
    assert len(learned) == 100 and all(text.count(b"\n") == 0 for text in learned.values())


def test_common_openings_do_not_fill_dictionaries(spark):
    rng = random.Random(12)
    opening = "All rights reserved by the authors of this text. " * 12
    rows = [(n, opening + speech(rng, lang := rng.choice("ab") * 2, 300), lang, None) for n in range(100)]
    judge = languages.Classifier(languages.learn_dictionaries(table(spark, rows)))
    assert all(judge.classify(speech(rng, lang, 60), 0.0)[0] == lang for lang in ["aa", "bb"] * 20)


def test_without_labels_no_document_is_dropped(spark):
    rows = [(r[0], r[1], None, r[3]) for r in odd_documents()]
    assert languages.drop_undetermined(table(spark, rows)).count() == len(rows)
