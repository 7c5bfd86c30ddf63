"""Explanations of declined swipes follow from the verdicts, taken one at a time."""

import pytest

from fold_reference import haversine
from tallyline.plans.fraud.members import card_details, read_members
from tallyline.plans.fraud.profile import card_lookup
from tallyline.plans.fraud.scoring import read_geo
from tallyline.streaming import jobs


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_declined_swipe_is_explained(spark, request, folder):
    base = request.getfixturevalue(folder)
    places = {r.postcode: (r.latitude, r.longitude) for r in read_geo(spark, base).collect() if None not in (r.latitude, r.longitude)}
    lookup = {r.card_id: r for r in card_lookup(spark, base).collect()}
    holders = {r.card_id: (r.member_id, r.country, r.city) for r in card_details(read_members(spark, base)).collect()}
    ledger = {r.msg_id for r in jobs.stream_ledger_sink(spark, base).where("status = 'FRAUD'").collect()}
    last = {card: (r.last_txn_time, r.last_txn_zip) for card, r in lookup.items()}
    got = {r.msg_id: r for r in jobs.explain_declined_swipes(spark, base).collect()}
    assert set(got) == ledger
    for r in sorted(jobs.stream_score_stateful(spark, base).collect(), key=lambda r: r.msg_id):
        if found := got.get(r.msg_id):
            known = lookup.get(r.card_id)
            assert (found.last_time, found.last_postcode) == last.get(r.card_id, (None, None))
            assert (found.score, found.ucl) == ((known.score, known.ucl) if known else (None, None))
            assert (found.holder_id, found.country, found.city) == holders.get(r.card_id, (None, None, None))
            here, there = places.get(r.postcode), places.get(found.last_postcode)
            far = haversine(*there, *here) if here and there else None
            assert found.distance_km == (None if far is None else pytest.approx(far, abs=1e-3))
            fired = {"score": found.score is not None and found.score < 200,
                     "amount": found.ucl is not None and float(found.amount) > found.ucl,
                     "speed": found.distance_km is not None and found.distance_km > 1000 * found.hours}
            assert found.reasons == ",".join(name for name, fires in fired.items() if fires) != ""
        if r.status == "GENUINE" and not r.is_late:
            last[r.card_id] = r.transaction_dt, r.postcode
