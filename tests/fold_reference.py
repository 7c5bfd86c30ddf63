"""A plain-Python, one-swipe-at-a-time scorer used to check the distributed one."""

from __future__ import annotations

import math


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def haversine(lat1, lon1, lat2, lon2, radius=6371.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * radius * math.asin(min(1.0, math.sqrt(a)))


def fold(rows: list[dict], advance: str) -> dict:
    """msg_id -> (distance_km, speed_rule, status) for enriched rows of many cards."""
    out = {}
    by_card: dict = {}
    for r in rows:
        by_card.setdefault(r["card_id"], []).append(r)
    for card_rows in by_card.values():
        card_rows.sort(key=lambda r: (r["transaction_dt"], r["msg_id"]))
        first = card_rows[0]
        state = None
        if first["last_txn_time"] is not None:
            state = (first["last_txn_time"], first["l_lat"], first["l_lon"])
        for r in card_rows:
            dist, speed = None, False
            if state is not None and not any(_missing(v) for v in (state[1], state[2], r["lat"], r["lon"])):
                dist = haversine(state[1], state[2], r["lat"], r["lon"])
                hours = abs((r["transaction_dt"] - state[0]).total_seconds()) / 3600.0
                speed = dist > 1000.0 * hours
            fraud = bool(r["score_rule"]) or bool(r["amount_rule"]) or speed
            out[r["msg_id"]] = (speed, "FRAUD" if fraud else "GENUINE")
            moves = advance == "always" or not fraud
            if moves and (state is None or r["transaction_dt"] >= state[0]):
                state = (r["transaction_dt"], r["lat"], r["lon"])
    return out
