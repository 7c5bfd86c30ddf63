"""Parameters of queries that their default runs leave alone, and columns that have no reference SQL."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fold_reference import haversine
from tallyline import session
from tallyline.plans.fraud import scoring
from tallyline.plans.workforce import changes, subqueries
from tallyline.plans.workforce.tables import SCHEMAS, job_history, staff
from tallyline.streaming import jobs as streams


def _pairs(df):
    return [(r.employee_id, r.job_id) for r in df.collect()]


def test_set_operations(spark, small):
    now, before = _pairs(staff(spark, small)), _pairs(job_history(spark, small))
    assert sorted(map(repr, _pairs(subqueries.staff_history_job_union(spark, small, all=True)))) == sorted(map(repr, now + before))
    both = _pairs(subqueries.staff_history_job_except(spark, small, op="intersect"))
    assert len(both) == len(set(both)) and set(both) == set(now) & set(before)


def test_an_employee_with_two_jobs_has_no_single_job(spark):
    base = tempfile.mkdtemp(prefix="tallyline-staff-")
    rows = spark.createDataFrame([(1, "CLERK"), (1, "CHEF"), (2, "CHEF")], "employee_id long, job_id string")  # made up
    (rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in SCHEMAS["staff"])).write.parquet(os.path.join(base, "staff.parquet")))
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        subqueries.same_job_as_employee(spark, base, 1).collect()
    assert sorted(r.employee_id for r in subqueries.same_job_as_employee(spark, base, 2).collect()) == [1, 2]


def test_a_sequence_stops_at_its_maximum(spark, small):
    keys = sorted(r.new_id for r in changes.assign_sequence_keys(spark, small, start=10, step=5).collect())
    assert keys == list(range(10, 10 + 5 * len(keys), 5))
    assert changes.assign_sequence_keys(spark, small, start=10, step=5, maximum=keys[-1]).count() == len(keys)
    with pytest.raises(ValueError, match="maximum"):
        changes.assign_sequence_keys(spark, small, start=10, step=5, maximum=keys[-1] - 1)


def test_distance_is_measured_from_the_place_before(spark, small):
    cards = {}
    for r in scoring.prepared_events(spark, small).collect():
        cards.setdefault(r.card_id, []).append(r)
    expected = {}
    for rows in cards.values():
        rows.sort(key=lambda r: (r.transaction_dt, r.msg_id))
        time, postcode, place = rows[0].last_txn_time, rows[0].last_txn_zip, (rows[0].l_lat, rows[0].l_lon)
        for r in rows:
            known = time is not None and None not in (*place, r.lat, r.lon)
            expected[r.msg_id] = (postcode, time, pytest.approx(haversine(*place, r.lat, r.lon), abs=1e-3) if known else None)
            if time is None or r.transaction_dt >= time:
                time, postcode, place = r.transaction_dt, r.postcode, (r.lat, r.lon)
    got = {r.msg_id: (r.prev_postcode, r.prev_time, r.distance_km) for r in scoring.postcode_distance(spark, small).collect()}
    assert got == expected


def test_streams_keep_their_state_on_disk_or_heap_alike(spark, small):
    key = "spark.sql.streaming.stateStore.providerClass"
    heap = sorted(map(repr, streams.stream_score_stateful(spark, small).collect()))
    spark.conf.set(key, session.DEFAULT_CONF[key])
    try:
        assert sorted(map(repr, streams.stream_score_stateful(spark, small).collect())) == heap
    finally:
        spark.conf.unset(key)
