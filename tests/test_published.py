"""Tables that one job publishes and another reads."""

from tallyline.operators.dedup import keep_first
from tallyline.plans.fraud import scores, scoring
from tallyline.plans.fraud.profile import LOOKUP_ORDER
from tallyline.session import table_name, work_dir
from tallyline.streaming import feedback, swipes
from tallyline.streaming import jobs as streams


def test_profiles_from_live_verdicts_serve_the_next_run(spark, small):
    profiles = work_dir(spark, "profiles")
    rows = feedback.card_profile_feedback(spark, small, profiles)
    published = swipes.published_profiles(spark, profiles)
    assert sorted(published.collect()) == sorted(keep_first(rows, ["card_id"], LOOKUP_ORDER).collect())
    limits = {r.card_id: r.ucl for r in published.collect()}
    known = {r.card_id: r.ucl for r in scoring.card_lookup(spark, small).collect()}
    assert limits != known
    ledger = {r.msg_id: r for r in streams.fraud_stream_job(spark, small, profiles).collect()}
    for r in ledger.values():
        limit = limits.get(r.card_id, known.get(r.card_id))
        assert r.status == "FRAUD" or limit is None or float(r.amount) <= limit


def test_a_card_is_found_in_the_published_ledger(spark, small, monkeypatch):
    target = work_dir(spark, "ledger")
    whole = feedback.ledger_by_card_prefix(spark, small, target=target).collect()
    monkeypatch.setattr(feedback, "read_ledger", None)  # a second build would fail
    card = whole[0].card_id
    found = feedback.ledger_by_card_prefix(spark, small, card, target)
    assert sorted(found.collect()) == sorted(r for r in whole if r.card_id == card)


def test_a_folder_of_score_files_as_a_table(spark, tmp_path):
    # Made-up lines: padded id, carriage return, blank for the comma, empty, readable id but no score, embedded carriage return.
    lines = ["000123,250", "7,1.5 \r", "8 300", "", "9,N/A", "1\r2,3", "000123,250"]
    (tmp_path / "week1.txt").write_bytes("".join(line + "\n" for line in lines).encode())
    table = scores.score_files_table(spark, str(tmp_path), table_name("score_files"))
    bad = ["8 300", "", "9,N/A", "1\r2,3"]
    want = [(123, 250.0, None), (7, 1.5, None), (123, 250.0, None), *((None, None, line) for line in bad)]
    assert sorted(map(repr, map(tuple, table.collect()))) == sorted(map(repr, want))
