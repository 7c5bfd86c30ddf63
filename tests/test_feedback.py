"""The ledger of history and live verdicts, against plain dictionaries."""

import tempfile

import pytest

from tallyline.plans.fraud.load import clean_transactions, read_staging
from tallyline.plans.fraud.profile import card_profile
from tallyline.plans.fraud.scoring import read_geo, score_transactions_genuine
from tallyline.streaming import feedback, jobs


@pytest.fixture(scope="module")
def ledger(spark, small):
    rows = {(r.card_id, r.transaction_dt): r for r in clean_transactions(read_staging(spark, small)).collect()}
    return rows | {(r.card_id, r.transaction_dt): r for r in jobs.stream_ledger_sink(spark, small).collect()}


def test_ledger_holds_every_key_once_and_finds_cards(spark, small, ledger):
    keyed = feedback.ledger_by_card_prefix(spark, small).cache()
    got = {(r.card_id, r.transaction_dt): (r.row_key, r.amount, r.status) for r in keyed.collect()}
    assert keyed.count() == len(got)
    assert got == {k: (f"{k[0]}~{k[1]:%Y-%m-%d %H:%M:%S}", r.amount, r.status) for k, r in ledger.items()}
    card = min(k[0] for k in ledger)
    assert feedback.find_card(keyed, card).count() == sum(k[0] == card for k in ledger)
    assert feedback.find_card(keyed, card // 10).count() == 0


def test_publishing_makes_each_ledger_row_once(spark, small):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    txns = spark.createDataFrame(clean_transactions(read_staging(spark, small)).limit(500).collect())
    path = tempfile.mkdtemp(prefix="tallyline-ledger-")
    feedback.publish_ledger(txns.mapInPandas(counted, txns.schema), path)
    assert spark.read.parquet(path).count() == made.value == 500


def test_profiles_count_genuine_swipes_only(spark, small, ledger):
    latest = {}
    for (card, time), r in ledger.items():
        if r.status == "GENUINE":
            latest[card] = max(latest.get(card, time), time)
    rows = feedback.card_profile_feedback(spark, small).collect()
    assert rows and all(r.last_txn_time <= latest[r.card_id] for r in rows)
    unchanged = {k[0] for k in ledger} - {k[0] for k, r in ledger.items() if r.status != "GENUINE"} - {
        r.card_id for r in jobs.stream_ledger_sink(spark, small).collect()}
    before = {r for r in card_profile(spark, small).collect() if r.card_id in unchanged}
    assert before == {r for r in rows if r.card_id in unchanged}


def test_daily_figures_add_up_to_the_ledger(spark, small, ledger):
    states = {r.postcode: r.state for r in read_geo(spark, small).collect()}
    expected = {}
    for (_, time), r in ledger.items():
        figures = expected.setdefault((time.date(), states.get(r.postcode)), [0, 0, 0, 0])
        fraud = r.status == "FRAUD"
        for n, value in enumerate((1, r.amount, fraud, r.amount * fraud)):
            figures[n] += value
    rows = feedback.daily_fraud_report(spark, small).collect()
    assert {(r.day, r.state): [r.swipes, r.amount, r.frauds, r.fraud_amount] for r in rows} == expected
    assert len(rows) == len(expected)


def test_verdicts_are_given_again_in_time_order(spark, small):
    live = {r.msg_id: r for r in jobs.stream_ledger_sink(spark, small).collect()}
    again = {r.msg_id: r.status for r in score_transactions_genuine(spark, small).collect()}
    rows = feedback.correct_late_verdicts(spark, small).collect()
    assert {r.msg_id: (r.live_status, r.status, r.corrected) for r in rows} == {
        n: (r.status, again[n], again[n] != r.status) for n, r in live.items()}
    assert len(rows) == len(live)


def test_ledger_and_first_lookup_share_one_cleaned_history(spark, small, monkeypatch):
    cleaned = []
    monkeypatch.setattr(feedback, "clean_transactions", lambda staging: cleaned.append(1) or clean_transactions(staging))
    monkeypatch.setattr(jobs, "card_lookup", lambda *_: pytest.fail("history is cleaned again"))
    assert feedback.read_ledger(spark, small).count() > 0
    assert len(cleaned) == 1
