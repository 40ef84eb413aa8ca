"""Stand-ins, against comparing everybody with everybody."""

import random
from collections import defaultdict

from recordflow.operators.stand_ins import find_stand_ins
from recordflow.plans import people
from recordflow.plans.merge import merge_job

SCHEMA = "person_id string, city string, skills array<string>, needs_stand_in boolean, available boolean"


def brute_force(persons, k):
    """``persons`` are tuples in the order of SCHEMA."""
    out = set()
    for person, city, skills, needs, _ in persons:
        if needs and city is not None:
            shared = [(len(set(skills or []) & set(s or []) - {None}), int(p[1:]), p) for p, c, s, n, free in persons
                      if free and not n and c == city]
            ranked = sorted((r for r in shared if r[0]), key=lambda r: (-r[0], r[1]))[:k]
            out |= {(person, i + 1, p, n) for i, (n, _, p) in enumerate(ranked)}
    return out


def test_made_up_people(spark):
    """Short and long skill lists, repeated and missing skills, missing cities, and person
    numbers of different lengths."""
    rng = random.Random(3)
    skills = [None, *(f"s{i}" for i in range(14))]
    rows = [(f"P{9850 + i}", rng.choice(["Pune", "Pune", "Delhi", None]),
             rng.choice([None, [], *(rng.choices(skills, k=rng.choice([1, 3, 5, 14, 20])) for _ in range(12))]),
             rng.random() < 0.2, rng.random() < 0.7) for i in range(300)]
    for k in (1, 5):
        found = find_stand_ins(spark.createDataFrame(rows, SCHEMA), k).collect()
        want = brute_force(rows, k)
        assert len(found) == len(want) > 20 and {tuple(r) for r in found} == want
    assert find_stand_ins(spark.createDataFrame([], SCHEMA)).collect() == []


def test_paused_workers(spark, data_dir):
    base = data_dir("odd")
    job = merge_job(spark, base)
    numbers = {r["cluster"]: i + 1 for i, r in enumerate(sorted(
        (r for r in people.resolve_entities_capped(spark, base).collect() if r["row_id"] == r["cluster"]),
        key=lambda r: (r["row_id"][:2], int(r["row_id"][3:]))))}
    statuses = defaultdict(set)
    status = {r["row_id"]: r["status"] for r in job.workers.collect()}
    for r in people.resolve_entities_capped(spark, base).collect():
        statuses[f"P{numbers[r['cluster']]:04d}"].add(status.get(r["row_id"]))
    persons = [(p["person_id"], p["city"], (p["skills"] or "").split(", ") if p["skills"] else [],
                "paused" in statuses[p["person_id"]], not statuses[p["person_id"]] & {"paused", "inactive"})
               for p in people.merge_people_capped(spark, base).collect()]
    found = people.find_stand_ins(spark, base).collect()
    want = brute_force(persons, 5)
    assert want and len(found) == len(want) and {tuple(r) for r in found} == want
