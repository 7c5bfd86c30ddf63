import random
from collections import Counter

from odd_rows import by_row, clashing, odd_documents, prose, table
from pyspark.sql import functions as F

from tallyline.llm import quality_rules, rule_ensemble


def plain_counts(text):
    words = (text or "").encode().split()
    windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k for n, w in enumerate(windows) if often[w] > 1 for k in range(n, n + 3)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            sum(line in lines[:n] for n, line in enumerate(lines)), len(repeated))


def test_counts_and_base_verdict(spark):
    rows = odd_documents() + [(900, "a b c\n a b c\na b c\na b c\n\n\n" * 20, None, None)]
    got = quality_rules.judge_quality(clashing(table(spark, rows))).collect()
    want = []
    for r in rows:
        counts = plain_counts(r[1])
        want.append((r[0], *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]))
    assert by_row(tuple(r)[:-1] for r in got) == by_row(want)
    assert not any(r.kept and r.base_failed for r in got)


def test_the_order_of_rules_changes_no_verdict():
    rng = random.Random(3)
    texts = [prose(rng, 80), prose(rng, 80).upper(), " ".join(w + "$$$" for w in prose(rng, 80).split())]
    for rules in (quality_rules.PROSE_RULES, quality_rules.PROSE_RULES[::-1]):
        assert [any(r.rejects(quality_rules.Text(t)) for r in rules) for t in texts] == [False, True, True]


def test_rules_run_by_rejections_per_second():
    a, b, c = (quality_rules.Rule(n, bool) for n in "abc")
    order = quality_rules.cascade((a, b, c), {"a": (1.0, 5), "b": (0.1, 5)})
    assert [r.name for r in order] == ["b", "a", "c"]


def test_ensemble_tells_junk_from_prose_in_held_out_rows(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for n in range(400):
        good = rng.random() < 0.7
        text = prose(rng, rng.randint(20, 80))
        rows.append((n, text if good else " ".join(w + "$$$" for w in text.split()), None, None))
        labels.append((n, int(good)))
    rows += odd_documents()[:8]
    held_out = F.coalesce(F.col("doc_id") % 3 == 1, F.lit(True))
    got = rule_ensemble.score_quality(clashing(table(spark, rows)), spark.createDataFrame(labels, "doc_id long, quality int"),
                                      held_out).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    truth = dict(labels)
    tested = [r for r in got if r.held_out and r.doc_id in truth and r.doc_id > 8]
    assert sum(r.predicted == truth[r.doc_id] for r in tested) > 0.97 * len(tested)


def test_ensemble_without_labels_or_rows(spark):
    docs, none = table(spark, odd_documents()), spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in rule_ensemble.score_quality(docs, none, F.lit(False)).collect()} == {0.5}
    ones = spark.createDataFrame([(1, 1), (2, 1), (None, 0), (3, None)], "doc_id long, quality int")
    assert all(r.predicted == 1 for r in rule_ensemble.score_quality(docs, ones, F.lit(False)).collect())
    assert rule_ensemble.score_quality(table(spark, []), none, F.lit(False)).count() == 0


def test_tree_paths_become_rules():
    tree = """DecisionTreeClassificationModel: uid=x, depth=2, numNodes=5
  If (feature 0 <= 0.5)
   If (feature 1 <= 2.0)
    Predict: 0.0
   Else (feature 1 > 2.0)
    Predict: 1.0
  Else (feature 0 > 0.5)
   Predict: 1.0
"""
    c = rule_ensemble.Condition
    low, high = c("a", False, 0.5), c("a", True, 0.5)
    assert rule_ensemble.tree_rules(tree, ["a", "b"]) == {
        (low,), (high,), (low, c("b", False, 2.0)), (low, c("b", True, 2.0))}


def test_rules_are_timed_on_texts_that_reach_them(spark):
    rng = random.Random(4)
    rows = [(n, prose(rng, 80) if n % 2 else "too short", None, None) for n in range(40)]
    rows += [(99, " ".join(w + "$$$" for w in prose(rng, 80).split()), None, None)]
    measured = quality_rules.measure(table(spark, rows), quality_rules.PROSE_RULES, 100)
    assert measured["symbols"][1] == 1 and measured["word_length"][1] == 0
    assert all(seconds > 0 for seconds, _ in measured.values())
