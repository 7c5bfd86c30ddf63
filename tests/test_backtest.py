"""Replayed verdicts equal a plain loop over each card's history, however the cards are cut."""

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fold_reference import haversine
from tallyline.plans.fraud import backtest
from tallyline.plans.fraud.load import clean_transactions, read_staging
from tallyline.plans.fraud.scores import parse_scores, read_score_lines
from tallyline.plans.fraud.scoring import read_geo


def plain_profile(earlier, scores):
    """(score, mean, sd, time, postcode) known from a card's earlier transactions, or None."""
    kept = [r for r in earlier[-10:] if r.member_id in scores]
    if not kept:
        return None
    own = [float(r.amount) for r in kept if r.member_id == kept[-1].member_id]
    sd = statistics.stdev(float(r.amount) for r in kept) if len(kept) > 1 else None
    return scores[kept[-1].member_id], sum(own) / len(own), sd, kept[-1].transaction_dt, earlier[-1].postcode


def plain_rules(row, profile, places, min_score=200, sigmas=3, max_speed=1000):
    if profile is None:
        return False, False, False
    score, mean, sd, time, postcode = profile
    here, there = places.get(row.postcode), places.get(postcode)
    far = False
    if here and there:
        hours = (row.transaction_dt - time).total_seconds() / 3600
        far = haversine(*there, *here) > max_speed * hours
    limit = None if sd is None else mean + sigmas * sd
    return score < min_score, limit is not None and float(row.amount) > int(limit + 0.5), far


@pytest.fixture(scope="module", params=["small", "odd"])
def history(request, spark):
    base = request.getfixturevalue(request.param)
    scores = {r.member_id: r.score for r in parse_scores(read_score_lines(spark, base)).collect()}
    places = {r.postcode: (r.latitude, r.longitude) for r in read_geo(spark, base).collect() if None not in (r.latitude, r.longitude)}
    cards, known = defaultdict(list), []
    for row in sorted(clean_transactions(read_staging(spark, base)).collect(), key=lambda r: r.transaction_dt):
        known.append((row, plain_profile(cards[row.card_id], scores)))
        cards[row.card_id].append(row)
    return base, places, known


def test_verdicts_equal_a_plain_loop(spark, history):
    base, places, known = history
    want = {(row.card_id, row.transaction_dt): plain_rules(row, profile, places) for row, profile in known}
    got = backtest.fraud_rule_backtest(spark, base).collect()
    assert {(r.card_id, r.transaction_dt): (r.score_rule, r.amount_rule, r.speed_rule) for r in got} == want
    assert len(got) == len(want) and all((r.verdict == "FRAUD") == (r.score_rule or r.amount_rule or r.speed_rule) for r in got)


def test_thresholds_equal_a_plain_count(spark, history):
    base, places, known = history
    rows = backtest.fraud_threshold_tuning(spark, base).collect()
    assert len(rows) == 27
    for r in rows:
        counts, missed = Counter(), 0
        for row, profile in known:
            alarm = any(plain_rules(row, profile, places, r.min_score, r.sigmas, r.max_speed))
            counts[row.status, alarm] += 1
            missed += row.amount if row.status == "FRAUD" and not alarm else 0
        assert (r.caught, r.missed, r.false_alarms, r.passed, r.missed_amount) == (
            counts["FRAUD", True], counts["FRAUD", False], counts["GENUINE", True], counts["GENUINE", False], missed)
        assert r.fraud_recall == pytest.approx(r.caught / (r.caught + r.missed))


def test_short_segments_change_nothing(spark, small):
    """Segments of 16 rows cut the busiest card into many; each keeps what the one before told."""
    txns, scores = clean_transactions(read_staging(spark, small)), parse_scores(read_score_lines(spark, small))
    whole, cut = (backtest.known_before(txns, scores, segment_rows=n) for n in (10**9, 16))
    assert sorted(map(repr, whole.collect())) == sorted(map(repr, cut.collect()))
    segments = backtest.with_rows_before(txns, "card_id", "transaction_dt", F.to_date("transaction_dt"), 10, 16)
    assert segments.groupBy("card_id", "_segment").count().agg(F.max("count")).first()[0] <= 26


def test_history_is_cleaned_once(spark, small):
    """Segments take several looks at the transactions, which therefore come from a table and not from staged text."""
    assert not any("card_txn_staging" in file for file in backtest.read_known(spark, small).inputFiles())
