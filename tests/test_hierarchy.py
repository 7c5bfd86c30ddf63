"""The reporting tree against chains followed one manager at a time."""

import random

import pytest

from tallyline.plans.workforce.hierarchy import management_hierarchy, reporting_tree
from tallyline.plans.workforce.tables import clean_staff


def expected(managers):
    chains, endless = {}, set()
    for employee in managers:
        chain = [employee]
        while (boss := managers[chain[-1]]) in managers and boss not in chain:
            chain.append(boss)
        chains[employee] = chain
        if boss in managers:
            endless.add(employee)
    below, direct = dict.fromkeys(managers, 0), dict.fromkeys(managers, 0)
    for employee, chain in chains.items():
        for boss in chain[1:]:
            below[boss] += 1
        if managers[employee] in managers and managers[employee] != employee:
            direct[managers[employee]] += 1
    return {e: (*((None,) * 3 if e in endless else (len(c), c[-1], "/".join(map(str, reversed(c))))), direct[e], below[e])
            for e, c in chains.items()}


def found(tree):
    rows = [tuple(r) for r in tree.collect()]
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1:] for r in rows}


def made_up(kind):
    rng = random.Random(3)
    tree = {n: rng.randrange(n) if n else None for n in range(60)} | {60: 999}
    chain = {n: n - 1 for n in range(101, 140)} | {100: None}
    loops = {200: 200, 201: 200, 210: 211, 211: 212, 212: 210} | {n: rng.choice([210, 212, n - 1]) for n in range(213, 240)}
    return {"tree": tree, "all": tree | chain | loops, "loops": loops, "none": {}}[kind]


@pytest.mark.parametrize("kind", ["tree", "all", "loops", "none"])
def test_made_up_managers(spark, kind):
    managers = made_up(kind)
    staff = spark.createDataFrame(list(managers.items()), "employee_id long, manager_id long")
    assert found(reporting_tree(staff)) == expected(managers)


def test_staff(spark, small, odd):
    for base in (small, odd):
        managers = {r.employee_id: r.manager_id for r in clean_staff(spark, base).collect()}
        assert found(management_hierarchy(spark, base)) == expected(managers)
