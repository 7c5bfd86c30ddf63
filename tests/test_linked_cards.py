"""Linked cards against a search that follows one link at a time."""

import random

import pytest
from pyspark.sql import functions as F

from tallyline.plans.fraud.members import read_members
from tallyline.streaming.feedback import read_ledger
from tallyline.streaming.linked_cards import card_groups, linked_card_groups


def expected(swipes, members):
    """Rows (card, group, cards, frauds, frauds of the group) for swipes (card, member, status) and members (card, member)."""
    holders, owned, frauds = {}, {}, {}
    for card, member, status in [*swipes, *((*m, None) for m in members)]:
        if card is None:
            continue
        frauds[card] = frauds.get(card, 0) + (status == "FRAUD")
        if member is not None:
            holders.setdefault(member, set()).add(card)
            owned.setdefault(card, set()).add(member)
    out, seen = [], set()
    for card in frauds:
        if card in seen:
            continue
        group, waiting = {card}, [card]
        while waiting:
            near = {c for m in owned.get(waiting.pop(), ()) for c in holders[m]} - group
            group |= near
            waiting += near
        seen |= group
        out += [(c, min(group), len(group), frauds[c], sum(frauds[g] for g in group)) for c in group]
    return sorted(out)


def made_up(kind):
    rng = random.Random(4)
    some = [(rng.randrange(80), rng.choice([None, *range(100)]), rng.choice(["FRAUD", "GENUINE", None])) for _ in range(90)]
    chain = [(1000 - n, n + k, "FRAUD") for n in range(200, 260) for k in (0, 1)]
    crowd = [(2000 + n, 7777, "GENUINE") for n in range(50)]
    odd = [(None, 5, "FRAUD"), (3000, None, None), (3001, None, "FRAUD"), (3001, None, "FRAUD")]
    return {"all": (some + chain + crowd + odd, [(3000, 1), (3000, 1), (3002, 7777), (3003, None), (None, 7777)]),
            "members only": ([], [(1, 2), (3, 2), (4, 5)]), "nothing": ([], [])}[kind]


@pytest.mark.parametrize("kind", ["all", "members only", "nothing"])
def test_groups_of_made_up_cards(spark, kind):
    swipes, members = made_up(kind)
    got = card_groups(spark.createDataFrame(swipes, "card_id long, member_id long, status string"),
                      spark.createDataFrame(members, "card_id long, member_id long"))
    assert sorted(map(tuple, got.collect())) == expected(swipes, members)


def test_groups_of_all_cards(spark, odd):
    swipes = read_ledger(spark, odd).select("card_id", "member_id", "status").collect()
    members = read_members(spark, odd).select("card_id", "member_id").collect()
    groups = linked_card_groups(spark, odd).cache()
    assert sorted(map(tuple, groups.collect())) == expected(swipes, members)
    assert groups.where(F.col("cards") > 1).count()
