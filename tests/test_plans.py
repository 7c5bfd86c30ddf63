"""Physical plans keep the shapes the jobs rely on at scale."""

import pytest

from tallyline.plans import customers
from tallyline.plans.fraud import history, load, messages, profile, scoring
from tallyline.plans.workforce import joins, ranking


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def latest_customer_orders(spark, base):
    """The customer lookup before it is written."""
    return customers.latest_per_customer(customers.customer_orders(spark, base))


@pytest.mark.parametrize("query", [profile.card_profile, history.card_latest_postcode, scoring.rule_credit_score,
                                   latest_customer_orders, joins.department_scorecard,
                                   ranking.staff_sorted_listing])
def test_no_cartesian_product_or_row_python(spark, small, query):
    plan = _plan(query(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_top_ten_per_card_is_limited_before_the_shuffle(spark, small):
    assert "WindowGroupLimit" in _plan(history.latest_ten_per_card(spark, small))


def test_customer_scan_reads_only_the_key(spark, small):
    assert "customer_email" not in _plan(customers.orphan_orders(spark, small))


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_staged_times_are_parsed_once(spark, small):
    txns = load.clean_transactions(load.read_staging(spark, small))
    later = txns.join(txns.groupBy("card_id", "transaction_dt").count(), ["card_id", "transaction_dt"])
    assert _optimized(txns).count("make_timestamp_ntz(") == 1
    assert _optimized(later).count("make_timestamp_ntz(") == 2  # once for each side


def test_messages_are_parsed_once(spark, small):
    plan = _optimized(scoring.incoming_swipes(messages.decode(messages.read_messages(spark, small))))
    assert plan.count("from_json(") == plan.count("parseJson(") == 1
