from collections import Counter

import pytest
from odd_rows import clashing, odd_documents, table

from tallyline.llm import sharding


def test_slots_are_shared_evenly_and_move_little():
    shards = [f"s{n}" for n in range(10)]
    before, after = (sharding.fill_slots(s, 10_007) for s in (shards, shards[:-1]))
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if b is not None and a != 9)
    assert moved < 0.1 * 10_007


def test_every_row_gets_the_shard_of_its_slot(spark):
    docs = clashing(table(spark, odd_documents()))
    owner = sharding.fill_slots(["a", "b", "c"], 101)
    rows = sharding.assign_shards(docs, ["a", "b", "c"], 101).collect()
    assert len(rows) == docs.count() and all(r.shard == "abc"[owner[r.slot]] for r in rows)
    assert sharding.assign_shards(table(spark, []), ["a"]).count() == 0


@pytest.mark.parametrize("shards, slots", [([], 101), (["a", "a"], 101), (["a"], 100)])
def test_bad_parameters_are_refused(shards, slots):
    with pytest.raises(ValueError):
        sharding.fill_slots(shards, slots)
