"""Small document tables that tests build, with every oddity the operators must bear. All texts are made up."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ka", "lo", "mi", "tu", "re", "san", "vor", "ne", "pi", "dul"]


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def odd_documents(seed=1):
    """(doc_id, text, lang, source): nulls, empty and very long texts, ties, repeated rows and repeated ids."""
    rng = random.Random(seed)
    passage, base = prose(rng, 60), prose(rng, 120)
    near = base.split()
    near[60] = "changed"
    texts = [
        None, "", " \n\t ", "one", "one  two", "A b\x1cc\x85d\xa0e", "Ünï cødé — 中文 текст 🙂", "<|endoftext|> end <|endoftext|>",
        base, base, base.replace(" ", "\n"), " ".join(near), base.upper(), passage, prose(rng, 40) + " " + passage,
        passage + "\r\n\r\n" + prose(rng, 80), prose(rng, 20_000), "word " * 300, "x" * 50_000, "don't   stop\n\n\n  here 123 $$$ it's",
        *(prose(rng, rng.randint(3, 90)) for _ in range(30))]
    rows = [(n, t, rng.choice(["aa", "bb", None]), rng.choice(["s1", "s2", "s3", None])) for n, t in enumerate(texts)]
    rows += [rows[8], rows[8], (3, "another text under a known id", "aa", "s1"), (None, base, None, None), (None, None, None, None)]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, len(r[1]) if r[1] else None) for r in rows], SCHEMA)


def clashing(docs):
    """The same documents with extra columns named like those that operators make."""
    names = ["key", "row", "copies", "digest", "size", "place", "part", "sent", "score", "fingerprint", "found", "slot"]
    return docs.withColumns({n: F.lit("extra") for n in names})


def by_row(rows):
    return sorted(rows, key=repr)
