"""The streaming job gives the same final ledger and lookup however the stream is split or restarted."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fold_reference import haversine
from tallyline.plans.fraud.messages import decode
from tallyline.plans.fraud.profile import LOOKUP_COLUMNS, card_lookup
from tallyline.plans.fraud.scoring import base_rules, enrich, incoming_swipes, read_geo
from tallyline.plans.fraud.schemas import MESSAGES
from tallyline.streaming import jobs, swipes


def _land(spark, base, folder, parts):
    """Copy the recorded messages into ``parts`` files, in msg_id order, one write at a time."""
    msgs = spark.read.schema(MESSAGES).parquet(os.path.join(base, "pos_messages.parquet"))
    bounds = msgs.approxQuantile("msg_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [-math.inf, *bounds, math.inf]
    paths = []
    for i in range(parts):
        part = msgs.where((F.col("msg_id") > edges[i]) & (F.col("msg_id") <= edges[i + 1]))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrival_fold(rows):
    """Score in msg_id order per card: late swipes never move the state, genuine on-time ones do."""
    out, state = {}, {}
    for r in sorted(rows, key=lambda r: r["msg_id"]):
        card = r["card_id"]
        if card not in state:
            state[card] = (r["last_txn_time"], r["l_lat"], r["l_lon"]) if r["last_txn_time"] is not None else None
        s = state[card]
        late, speed = False, False
        if s is not None:
            late = r["transaction_dt"] < s[0]
            if None not in (s[1], s[2], r["lat"], r["lon"]):
                hours = abs((r["transaction_dt"] - s[0]).total_seconds()) / 3600.0
                speed = haversine(s[1], s[2], r["lat"], r["lon"]) > 1000.0 * hours
        fraud = bool(r["score_rule"]) or bool(r["amount_rule"]) or speed
        if not late and not fraud:
            state[card] = (r["transaction_dt"], r["lat"], r["lon"])
        out[r["msg_id"]] = (late, speed, "FRAUD" if fraud else "GENUINE")
    return out


@pytest.fixture(scope="module")
def landed(spark, small):
    folder = tempfile.mkdtemp(prefix="tallyline-landing-")
    return folder, _land(spark, small, os.path.join(folder, "all"), 4)


def _run(spark, small, source, out, **options):
    lookup = card_lookup(spark, small).checkpoint()
    swipes.run_scoring(spark, swipes.file_message_stream(spark, source, files_per_batch=1), lookup,
                       read_geo(spark, small), out, os.path.join(out, "_ckpt"), **options)


def test_stream_matches_arrival_order_fold(spark, small, landed):
    folder, _ = landed
    out = tempfile.mkdtemp(prefix="tallyline-stream-")
    _run(spark, small, os.path.join(folder, "all"), out)
    got = {r.msg_id: (r.is_late, r.speed_rule, r.status) for r in swipes.ledger_rows(spark, out).collect()}
    events = base_rules(enrich(incoming_swipes(decode(spark.read.schema(MESSAGES).parquet(
        os.path.join(small, "pos_messages.parquet")))), card_lookup(spark, small), read_geo(spark, small)))
    assert got == _arrival_fold([r.asDict() for r in events.collect()])


def test_restart_gives_the_same_ledger_and_lookup(spark, small, landed):
    folder, parts = landed
    once = tempfile.mkdtemp(prefix="tallyline-once-")
    _run(spark, small, os.path.join(folder, "all"), once)

    staged = tempfile.mkdtemp(prefix="tallyline-staged-")
    source = os.path.join(staged, "landing")
    twice = os.path.join(staged, "out")
    for i, path in enumerate(parts):
        spark.read.parquet(path).coalesce(1).write.parquet(os.path.join(source, f"part-{i:03d}"))
        if i in (1, len(parts) - 1):
            _run(spark, small, source, twice)

    def view(out):
        return sorted(swipes.ledger_view(swipes.ledger_rows(spark, out)).collect())

    assert view(once) == view(twice)
    assert sorted(swipes.lookup_state(spark, once).collect()) == sorted(swipes.lookup_state(spark, twice).collect())


def test_lookup_moves_with_each_cards_newest_genuine_swipe(spark, small, landed):
    """Batches write only changed cards; writing the lookup whole now and then changes nothing."""
    folder, _ = landed
    out = tempfile.mkdtemp(prefix="tallyline-lookup-")
    _run(spark, small, os.path.join(folder, "all"), out, whole_every=2)
    expected = {r.card_id: r.asDict() for r in card_lookup(spark, small).select(*LOOKUP_COLUMNS).collect()}
    known, touched = set(expected), set()
    for r in sorted(swipes.ledger_rows(spark, out).collect(), key=lambda r: r.msg_id):
        if r.status == "GENUINE" and not r.is_late:
            new = dict.fromkeys(LOOKUP_COLUMNS) | {"card_id": r.card_id, "member_id": r.member_id}
            expected.setdefault(r.card_id, new).update(last_txn_time=r.transaction_dt, last_txn_zip=r.postcode)
            touched.add(r.card_id)
    assert {r.card_id: r.asDict() for r in swipes.lookup_state(spark, out).collect()} == expected
    assert os.path.isdir(os.path.join(out, "lookup", "whole", "v=2"))
    changes = spark.read.parquet(os.path.join(out, "lookup", "changes"))
    assert {r.card_id for r in changes.select("card_id").collect()} == touched and known - touched


def test_a_subscription_from_the_latest_offset_reads_only_what_lands_later(spark, landed):
    _, parts = landed
    base = tempfile.mkdtemp(prefix="tallyline-latest-")
    target = os.path.join(base, "subscription")

    def land(path):
        spark.read.parquet(path).write.mode("append").parquet(os.path.join(base, "pos_messages.parquet"))
        rows = jobs.stream_from_latest_offset(spark, base, target).collect()
        return sum(r.skipped_messages for r in rows), sum(r.read_messages for r in rows)

    n = [spark.read.parquet(path).count() for path in parts[:3]]
    assert [land(path) for path in parts[:3]] == [(n[0], 0), (n[0], n[1]), (n[0], n[1] + n[2])]


def test_a_busy_card_is_judged_in_segments(spark, small, landed):
    """Cards cut into segments of 20 swipes get the verdicts that they get whole."""
    folder, _ = landed
    whole, cut = (tempfile.mkdtemp(prefix="tallyline-segments-") for _ in range(2))
    _run(spark, small, os.path.join(folder, "all"), whole)
    _run(spark, small, os.path.join(folder, "all"), cut, segment_swipes=20)
    assert sorted(swipes.ledger_rows(spark, whole).collect()) == sorted(swipes.ledger_rows(spark, cut).collect())


def _profile_all(spark, small, ucl):
    """Profiles made up for the test: every card of the stream has the same spending limit."""
    cards = decode(spark.read.schema(MESSAGES).parquet(os.path.join(small, "pos_messages.parquet"))).select("card_id").distinct()
    return cards.where("card_id is not null").selectExpr(
        "card_id", "card_id AS member_id", f"CAST({ucl} AS DOUBLE) AS ucl", "500D AS score",
        "TIMESTAMP_NTZ '2020-01-01 00:00:00' AS last_txn_time", "CAST(NULL AS STRING) AS last_txn_zip")


def test_refreshed_profiles_change_later_verdicts_only(spark, small, landed):
    _, parts = landed
    out = tempfile.mkdtemp(prefix="tallyline-refresh-")
    source, profiles = os.path.join(out, "landing"), os.path.join(out, "profiles")
    seen = set()
    for n, ucl in enumerate([1e12, 0]):
        swipes.publish_profiles(_profile_all(spark, small, ucl), profiles)
        spark.read.parquet(parts[n]).coalesce(1).write.parquet(os.path.join(source, f"part-{n}"))
        _run(spark, small, source, out, profiles=profiles)
        rows = {r.msg_id: r for r in swipes.ledger_rows(spark, out).collect()}
        later = [r for m, r in rows.items() if m not in seen]
        assert later and all(r.amount_rule == (ucl == 0 and r.amount > 0) for r in later)
        seen |= set(rows)
    assert {r.ucl for r in swipes.lookup_state(spark, out).collect() if r.ucl is not None} >= {0.0}
    # A batch that runs again takes the profiles that it took first.
    assert {r.ucl for r in swipes._profiles_for(spark, profiles, out, 0).collect()} == {1e12}


def test_a_live_run_skips_the_past_stops_and_resumes(spark, small, landed):
    _, parts = landed
    base = tempfile.mkdtemp(prefix="tallyline-live-")
    for name in ("card_txn_staging", "score_lines", "postcode_geo"):
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(base, f"{name}.parquet"))
    landing, target = os.path.join(base, "pos_messages.parquet"), os.path.join(base, "run")

    def land(n):
        spark.read.parquet(parts[n]).coalesce(1).write.parquet(os.path.join(landing, f"part-{n}"))

    land(0)
    first = spark.read.parquet(parts[0])
    start = str(first.agg(F.percentile_approx("broker_ts", 0.5)).first()[0])
    queries = jobs.start_live_run(spark, base, target, start, {"processingTime": "1 second"})
    try:
        for query in queries:
            query.processAllAvailable()
        before = {r.msg_id for r in jobs.live_ledger(spark, target).collect()}
        land(1)
        for query in queries:
            query.processAllAvailable()
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    skipped = {r.msg_id for r in first.where(F.col("broker_ts") < F.lit(start).cast("timestamp_ntz")).collect()}
    assert before and skipped and not before & skipped
    land(2)
    resumed = sorted(jobs.live_fraud_run(spark, base, "2030-01-01 00:00:00", target).collect())
    assert resumed == sorted(jobs.live_fraud_run(spark, base, start).collect())
    assert not skipped & {r.msg_id for r in swipes.read_batches(spark, f"{target}/rejects", swipes.REJECTS).collect()}
    assert sorted(jobs.live_fraud_run(spark, base, "2000-01-01 00:00:00").collect()) == sorted(jobs.fraud_stream_job(spark, base).collect())
