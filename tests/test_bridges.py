"""Rows and keys that hold a person together, against taking each one away."""

import random
from collections import defaultdict

import pytest
from recordflow.plans import people
from recordflow.plans.merge import merge_job


def groups(rows, ignored=None):
    """Sizes of the clusters of ``rows`` (id, phone, email), largest first."""
    carriers = defaultdict(list)
    for i, row in enumerate(rows):
        for key in (("phone", row[1]), ("email", row[2])):
            if key[1] is not None and key != ignored:
                carriers[key].append(i)
    near = defaultdict(set)
    for ids in carriers.values():
        for i in ids:
            near[i].add(ids[0])
            near[ids[0]].add(i)
    sizes, seen = [], set()
    for i in range(len(rows)):
        todo, size = [i], 0
        while todo:
            j = todo.pop()
            if j not in seen:
                seen.add(j)
                size += 1
                todo.extend(near[j])
        if size:
            sizes.append(size)
    return sorted(sizes, reverse=True)


def brute_force(persons):
    out = set()
    for person, rows in persons.items():
        trials = [("row", r[0], groups([o for o in rows if o is not r])) for r in rows]
        keys = {(kind, r[i]) for r in rows for i, kind in ((1, "phone"), (2, "email")) if r[i] is not None}
        trials += [(*key, groups(rows, key)) for key in keys]
        out |= {(person, kind, name, len(sizes), sum(sizes[1:])) for kind, name, sizes in trials if len(sizes) > 1}
    return out


def by_person(members):
    persons = defaultdict(list)
    for r in members.collect():
        persons[r["person_id"]].append((r["row_id"], r["phone"], r["email"]))
    return persons


def test_persons_of_a_merge(spark, data_dir):
    base = data_dir("odd")
    job = merge_job(spark, base)
    persons = by_person(job.nodes.join(job.assigned.select("ord", "person_id"), "ord"))
    found = people.find_bridge_rows(spark, base).collect()
    want = brute_force(persons)
    assert want and len(found) == len(want) and {tuple(r) for r in found} == want
