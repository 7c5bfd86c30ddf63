"""Differences between versions of a table, and order days that are delivered again. All rows are made up."""

import datetime as dt
import json
import random
from collections import Counter

from pyspark.sql import functions as F

from tallyline.operators.versions import compare_versions
from tallyline.plans import deliveries
from tallyline.plans.workforce.changes import compare_staff, job_changes
from tallyline.plans.workforce.tables import STAFF, job_history
from tallyline.session import work_dir


def plain_differences(old, new):
    """(key, old row, new row) after cancelling equal rows and pairing the rest in order."""
    gone, come = Counter(old) - Counter(new), Counter(new) - Counter(old)

    def order(row):
        return [(v is None, v or 0) for v in row]

    found = []
    for key in {r[0] for r in [*gone, *come]}:
        a, b = (sorted((r for r in side.elements() if r[0] == key), key=order) for side in (gone, come))
        size = max(len(a), len(b))
        found += [(key, *pair) for pair in zip(a + [None] * (size - len(a)), b + [None] * (size - len(b)))]
    return Counter(found)


def test_versions_of_a_table(spark):
    rng = random.Random(1)
    values = [None, 1, 2]
    old, new = ([(rng.choice([None, *range(8)]), rng.choice(values), rng.choice(values)) for _ in range(60)] for _ in range(2))
    frames = [spark.createDataFrame(rows, "k long, a int, b int") for rows in (old, new)]
    got = compare_versions(*frames, "k").collect()
    assert Counter((r.k, r.old and tuple(r.old), r.new and tuple(r.new)) for r in got) == plain_differences(old, new)
    for r in got:
        assert r.change == ("added" if r.old is None else "removed" if r.new is None else "changed")
        assert r.changed_columns == ([c for c in "kab" if r.old[c] != r.new[c]] if r.change == "changed" else None)
    swapped = Counter(r.change for r in compare_versions(*frames[::-1], "k").collect())
    assert swapped["added"] == sum(r.change == "removed" for r in got)
    assert compare_versions(frames[0], frames[0], "k").count() == 0


def test_job_changes_become_history(spark, small):
    def staff(rows):
        given = spark.createDataFrame(rows, "employee_id long, job_id string, department_id long, salary int, hire_date date")
        return given.select(*((F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in STAFF))

    hired = dt.date(2020, 1, 1)
    old = staff([(1, "A", 1, 5, hired), (2, "A", 1, 5, hired), (3, "A", None, 5, hired), (4, "A", 1, 5, hired), (4, "A", 1, 5, hired)])
    new = staff([(1, "B", 1, 5, hired), (2, "A", 1, 6, hired), (3, "A", 2, 5, hired), (4, "A", 2, 5, hired), (4, "A", 1, 5, hired)])
    history = job_history(spark, small).limit(0)
    path = work_dir(spark, "history")
    assert compare_staff(old, new, history, path).count() == 4
    want = [(1, hired, "A", 1), (3, hired, "A", None), (4, hired, "A", 1)]
    assert sorted((r.employee_id, r.start_date, r.job_id, r.department_id) for r in spark.read.parquet(path).collect()) == want
    assert job_changes(compare_versions(old, old, "employee_id"), history).count() == 0


def _land(folder, name, day, delivery, ids):
    lines = [{"order_day": day, "delivery": delivery}] + [
        {"order_id": n, "order_date": f"{day} 00:00:00.0", "order_customer_id": 1, "order_status": "closed"} for n in ids]
    (folder / name).write_text("".join(json.dumps(line) + "\n" for line in lines))


def test_a_day_delivered_again_is_replaced(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "orders")
    landing.mkdir()

    def table():
        rows = deliveries.order_deliveries(spark, str(landing), out).collect()
        return sorted((str(r.order_day), r.delivery, r.order_id) for r in rows)

    _land(landing, "a", "2025-01-01", 1, [1, 2, 2])
    _land(landing, "b", "2025-01-02", 2, [5])
    assert table() == [("2025-01-01", 1, 1), ("2025-01-01", 1, 2), ("2025-01-01", 1, 2), ("2025-01-02", 2, 5)]
    _land(landing, "c", "2025-01-01", 2, [])  # corrected to nothing
    _land(landing, "d", "2025-01-02", 1, [5, 6])  # an original after its correction
    _land(landing, "e", "2025-01-02", 2, [5])  # the same delivery under another name
    assert table() == [("2025-01-02", 2, 5)]
    assert table() == [("2025-01-02", 2, 5)]
