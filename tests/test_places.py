"""Places where cards were used before they were defrauded."""

from datetime import datetime

import pytest

from compare import assert_matches_sql
from tallyline.plans.fraud import places

SCHEMA = "card_id long, transaction_dt timestamp_ntz, postcode string, status string"


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_a_search_for_each_swipes_frauds(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches_sql(places.card_use_before_fraud(spark, base), places.PLACES_BEFORE_FRAUD_SQL, base)


def test_a_fraud_counts_for_places_visited_shortly_before(spark):
    march = lambda day, hour=0: datetime(2025, 3, day, hour)
    rows = [
        (1, march(1), "10001", "GENUINE"), (1, march(2), "10001", "GENUINE"), (1, march(12), "20002", "FRAUD"),
        (2, march(1), "10001", "GENUINE"), (2, march(11, 1), "20002", "FRAUD"),  # an hour too late
        (3, march(5), "20002", "FRAUD"), (3, march(6), "20002", "GENUINE"),  # the fraud came first
        (4, march(6), None, "GENUINE"), (4, march(7), "30003", None), (4, march(8), "20002", "FRAUD"),
    ]
    got = {r.postcode: tuple(r)[1:] for r in places.places_before_fraud(spark.createDataFrame(rows, SCHEMA), days=10).collect()}
    assert got == {"10001": (2, 1, 0.5, 1.5, march(2), march(2)), "20002": (1, 0, 0.0, 0.0, None, None)}


def test_without_frauds_no_place_stands_out(spark):
    calm = spark.createDataFrame([(1, datetime(2025, 3, 1), "10001", "GENUINE")], SCHEMA)
    assert [tuple(r) for r in places.places_before_fraud(calm).collect()] == [("10001", 1, 0, 0.0, None, None, None)]
    assert places.places_before_fraud(calm.limit(0)).collect() == []
