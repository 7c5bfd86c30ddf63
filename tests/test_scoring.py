"""The distributed scorer equals a one-swipe-at-a-time fold, and the hand-worked cases hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fold_reference import fold
from tallyline.plans.fraud import scoring, segments


@pytest.mark.parametrize("advance", ["always", "genuine"])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_scoring_equals_sequential_fold(spark, small, odd, scale, advance):
    base = small if scale == "small" else odd
    events = scoring.prepared_events(spark, base)
    expected = fold([r.asDict() for r in events.collect()], advance)
    got = {r.msg_id: (r.speed_rule, r.status)
           for r in scoring.score_transactions(spark, base, advance).collect()}
    assert got == expected


def _events(spark, rows):
    """Enriched swipes made up for the test: (msg_id, card, time, lat, lon, score_rule, amount_rule)."""
    data = [(m, c, dt.datetime(2025, 7, 1) + dt.timedelta(minutes=t), f"p{m}", la, lo, s, a,
             None, None, None, None)
            for m, c, t, la, lo, s, a in rows]
    schema = ("msg_id long, card_id long, transaction_dt timestamp_ntz, postcode string, lat double, lon double, "
              "score_rule boolean, amount_rule boolean, last_txn_time timestamp_ntz, last_txn_zip string, "
              "l_lat double, l_lon double")
    return spark.createDataFrame(data, schema)


def _statuses(spark, rows, advance):
    out = scoring.score_events(_events(spark, rows), advance).select("msg_id", "status").collect()
    return {r.msg_id: r.status for r in out}


# Two points about 3,000 km apart at the same latitude.
A = (40.0, -100.0)
B = (40.0, -64.8)


def test_genuine_mode_only_moves_on_genuine_swipes(spark):
    rows = [(1, 7, 600, *A, False, False), (2, 7, 630, *B, False, False), (3, 7, 660, *A, False, False)]
    assert _statuses(spark, rows, "genuine") == {1: "GENUINE", 2: "FRAUD", 3: "GENUINE"}
    assert _statuses(spark, rows, "always") == {1: "GENUINE", 2: "FRAUD", 3: "FRAUD"}


def test_same_instant_fires_only_for_another_place(spark):
    rows = [(1, 8, 0, *A, False, False), (2, 8, 0, *A, False, False), (3, 8, 0, *B, False, False)]
    assert _statuses(spark, rows, "always") == {1: "GENUINE", 2: "GENUINE", 3: "FRAUD"}


def test_speed_threshold_by_elapsed_time(spark):
    # 600 km north of A is about 5.4 degrees of latitude.
    north = (A[0] + 600 / 111.195, A[1])
    fast = [(1, 9, 0, *A, False, False), (2, 9, 30, *north, False, False)]
    slow = [(1, 10, 0, *A, False, False), (2, 10, 60, *north, False, False)]
    assert _statuses(spark, fast, "always")[2] == "FRAUD"
    assert _statuses(spark, slow, "always")[2] == "GENUINE"


def test_a_hot_card_spread_over_many_buckets_matches_the_fold(spark):
    rows = [(i, 11, i * 7, *(A if i % 5 else B), i % 13 == 0, False) for i in range(1, 400)]
    df = _events(spark, rows)
    expected = fold([r.asDict() for r in df.collect()], "genuine")
    got = {r.msg_id: (r.speed_rule, r.status) for r in scoring.score_events(df, "genuine").collect()}
    assert got == {k: v for k, v in expected.items()}


def test_segments_stay_whole_when_swipes_lie_in_many_partitions(spark):
    rows = [(i, 20 + i % 9, i * 3, *(A if i % 7 else B), i % 13 == 0, False) for i in range(1, 2000)]
    df = _events(spark, rows).repartition(6)
    got = {r.msg_id: (r.speed_rule, r.status) for r in scoring.score_events(df, "genuine").collect()}
    assert got == fold([r.asDict() for r in df.collect()], "genuine")


def test_hand_overs_settle_in_few_rounds(spark, small, monkeypatch):
    rounds, handed_over = [], segments._handed_over
    monkeypatch.setattr(segments, "_handed_over", lambda ends: rounds.append(1) or handed_over(ends))
    scoring.score_transactions_genuine(spark, small)
    assert len(rounds) <= 6


def test_rules_treat_missing_values_as_passing(spark):
    df = spark.createDataFrame(
        [(1, 199.0, None, 10), (2, 200.0, 50.0, 50), (3, None, 50.0, 51)],
        "msg_id long, score double, ucl double, amount int").withColumn("amount", F.col("amount").cast("decimal(18,3)"))
    got = {r.msg_id: (r.score_rule, r.amount_rule) for r in scoring.base_rules(df).collect()}
    assert got == {1: (True, False), 2: (False, False), 3: (False, True)}
