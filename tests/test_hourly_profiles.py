"""Hourly refreshed profiles against a plain loop over hours, cards and messages."""

import json
import os
import random
import statistics
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from fold_reference import haversine
from tallyline.plans.fraud.profile import card_profile_rows, one_per_card
from tallyline.plans.fraud.schemas import GEO, MESSAGES
from tallyline.streaming import hourly_profiles, swipes

TRANSACTIONS = ("card_id long, transaction_dt timestamp_ntz, member_id long, amount decimal(18,3), postcode string, pos_id long, "
                "status string")
SCORES = {1: 500.0, 2: 640.0, 3: 150.0}
PLACES = {"00001": (40.0, -74.0), "00002": (40.5, -74.5), "00003": (60.0, 30.0), "00004": (None, None)}
START = datetime(2025, 7, 1)


@pytest.fixture(scope="module")
def made_up():
    """Swipes made up for the test: few times, so that messages often replace history and each other."""
    rng = random.Random(6)

    def swipe(last_hour):
        time = START + timedelta(minutes=20 * rng.randrange(-100, 3 * last_hour + 1))
        card = rng.choice([1, 1, 2, 3, 4])
        return card, time, rng.choice([card, card, card, 1, 9, None]), rng.choice([20, 25, 30, 35, 60, 300]), rng.choices(
            [*PLACES, "99999", None], [20, 8, 1, 2, 1, 1])[0]

    history = {s[:2]: (*s, 7, rng.choice(["GENUINE", "GENUINE", "GENUINE", "FRAUD", None])) for s in (swipe(0) for _ in range(150))}
    messages = []
    for n in range(500):
        arrived = START + timedelta(minutes=n // 2 * 7)
        card, time, member, amount, postcode = swipe(n // 18)
        body = {"card_id": card if card != 4 or n > 99 else 5, "member_id": member, "amount": amount,
                "pos_id": 7, "postcode": postcode and int(postcode), "transaction_dt": str(time)}
        value = messages[-5]["value"] if n % 40 == 39 else b"{" if n % 50 == 49 else json.dumps(body).encode()
        messages.append({"msg_id": 1000 - n if n % 2 else n, "topic_partition": 0, "partition_offset": n, "broker_ts": arrived,
                         "msg_key": None, "value": value})
    return list(history.values()), messages


def profile(rows):
    """Limit and score from a card's rows {time: (member, amount, status)}, or None."""
    latest = sorted((t, *r) for t, r in rows.items() if r[2] == "GENUINE")[-10:]
    known = [r for r in latest if r[1] in SCORES]
    if not known:
        return None
    own = [r[2] for r in known if r[1] == known[-1][1]]
    limit = int(statistics.mean(own) + 3 * statistics.stdev([r[2] for r in known]) + 0.5) if len(known) > 1 else None
    return limit, SCORES[known[-1][1]]


def expected(history, messages, lookup):
    ledger, out, seen = {}, {}, set()
    for card, time, member, amount, _, _, status in history:
        ledger.setdefault(card, {})[time] = (member, float(amount), status)
    limits = {r.card_id: (r.ucl, r.score) for r in lookup}
    last = {r.card_id: (r.last_txn_time, *PLACES.get(r.last_txn_zip, (None, None))) for r in lookup}
    refresh = START + timedelta(minutes=10)
    for m in sorted(messages, key=lambda m: (m["broker_ts"], m["msg_id"])):
        while refresh <= m["broker_ts"]:
            limits |= {card: found for card, rows in ledger.items() if (found := profile(rows))}
            refresh += timedelta(hours=1)
        if m["value"] in seen or m["value"] == b"{":
            continue
        seen.add(m["value"])
        body = json.loads(m["value"])
        card, time, amount = body["card_id"], datetime.fromisoformat(body["transaction_dt"]), float(body["amount"])
        place = PLACES.get(f"{body['postcode']:05d}" if body["postcode"] else None, (None, None))
        ucl, score = limits.get(card, (None, None))
        fraud = score is not None and score < 200 or ucl is not None and amount > ucl
        before = last.get(card)
        if before and None not in (*before, *place):
            fraud |= haversine(*before[1:], *place) > 1000 * abs((time - before[0]).total_seconds()) / 3600
        if not fraud and (not before or time >= before[0]):
            last[card] = (time, *place)
        status = "FRAUD" if fraud else "GENUINE"
        ledger.setdefault(card, {})[time] = (body["member_id"], amount, status)
        out[card, time] = (m["msg_id"], ucl, score, status)
    return out, limits


@pytest.mark.parametrize("parts, carried", [(1, 40), (4, 10)])
def test_verdicts_and_limits_equal_an_hourly_loop(spark, made_up, parts, carried):
    """Also when stopped between files, and when cards carry so few swipes that more must be taken from the ledger."""
    history, messages = made_up
    transactions = spark.createDataFrame(history, TRANSACTIONS.replace("decimal(18,3)", "int")).selectExpr(
        "* EXCEPT (amount)", "CAST(amount AS decimal(18,3)) AS amount")
    scores = spark.createDataFrame(list(SCORES.items()), "member_id long, score double")
    geo = spark.createDataFrame([(z, *p, None, None) for z, p in PLACES.items()], GEO)
    out = tempfile.mkdtemp(prefix="tallyline-hourly-")
    landing = os.path.join(out, "landing")
    for n in range(parts):
        part = messages[n * len(messages) // parts:(n + 1) * len(messages) // parts]
        spark.createDataFrame(part, MESSAGES).coalesce(1).write.parquet(os.path.join(landing, f"part-{n}"))
        if n != 1:  # the second and third file are read by one run
            hourly_profiles.start_hourly_scoring(
                swipes.file_message_stream(spark, landing, files_per_batch=1), transactions, scores, geo, out,
                os.path.join(out, "_ckpt"), carried=carried).awaitTermination()
    verdicts, limits = expected(history, messages, one_per_card(card_profile_rows(transactions, scores)).collect())
    assert {(r.card_id, r.transaction_dt): (r.msg_id, r.ucl, r.score, r.status)
            for r in hourly_profiles.verdicts(spark, out).collect()} == verdicts
    assert {s for *_, s in verdicts.values()} == {"FRAUD", "GENUINE"}
    assert len({v[1] for v in verdicts.values()}) > 10
    lookup = {r.card_id: (r.ucl, r.score) for r in hourly_profiles.refreshed_lookup(spark, out).collect()}
    assert {c: v for c, v in lookup.items() if v[1] is not None} == limits


def test_cards_with_nothing_new_are_passed_on_unread(spark, monkeypatch):
    recent = [{"micros": n, "member_id": None if n else 1, "amount": 2.5, "score": None if n else 500.0} for n in range(3)]
    cards = [{"card_id": n, "swipe": None, "card": {"ucl": None, "score": 500.0, "hour": 7, "recent": recent, "short": False, "fresh": n != 2}}
             for n in range(5)]
    schema = spark.createDataFrame([], hourly_profiles.ROWS).toArrow().schema
    batch, read = pa.RecordBatch.from_pylist(cards, schema), []
    monkeypatch.setattr(hourly_profiles, "read_cards", lambda column, f=hourly_profiles.read_cards: read.append(len(column)) or f(column))
    rows = pa.Table.from_batches(hourly_profiles.judge_cards(iter([batch]), 0, 9, 40)).to_pylist()
    assert sum(read) == 2  # the card with new swipes, and the last, whose swipes could follow in another batch
    before = {row["card_id"]: row["card"] for row in batch.to_pylist()}
    before[2] |= {"hour": 9, "fresh": True}
    assert {row["card_id"]: row["card"] for row in rows} == before
