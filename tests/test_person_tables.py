"""Persons tables against a brute-force merge of the stacked rows: plain
union-find over shared keys, clusters numbered by first row, fields taken
from the earliest row that has them."""

from collections import defaultdict

import pytest

from recordflow.plans import people
from recordflow.plans.merge import merge_job


def brute_clusters(nodes, cap=None):
    by_key = defaultdict(list)
    for n in nodes:
        for key_type in ("phone", "email"):
            if n[key_type] is not None:
                by_key[(key_type, n[key_type])].append(n["ord"])
    parent = {n["ord"]: n["ord"] for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for ords in by_key.values():
        if cap is not None and len(ords) > cap:
            continue
        for o in ords[1:]:
            a, b = find(ords[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    clusters = defaultdict(list)
    for n in nodes:
        clusters[find(n["ord"])].append(n)
    ordered = sorted(clusters.values(), key=lambda ms: min(m["ord"] for m in ms))
    return {f"P{i:04d}": sorted(ms, key=lambda m: m["ord"]) for i, ms in enumerate(ordered, 1)}


def brute_persons(nodes, cap=None):
    out = {}
    for pid, ms in brute_clusters(nodes, cap).items():
        def first(field):
            return next((m[field] for m in ms if m[field] is not None), None)
        skills = sorted({s for m in ms for s in (m["skills"] or [])})
        sources = sorted({m["source"] for m in ms})
        out[pid] = (first("name"), first("email"), first("phone"), first("city"),
                    ", ".join(skills) or None, ", ".join(sources), len(sources))
    return out


def as_dict(df):
    return {r["person_id"]: (r["name"], r["email"], r["phone"], r["city"], r["skills"],
                             r["sources"], r["source_count"]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_people_matches_brute_force(spark, scale, data_dir):
    base = data_dir(scale)
    nodes = [r.asDict() for r in merge_job(spark, base).nodes.collect()]
    assert as_dict(people.merge_people(spark, base)) == brute_persons(nodes)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("cap", [1, 3])
def test_merge_people_capped_matches_brute_force(spark, scale, cap, data_dir):
    base = data_dir(scale)
    nodes = [r.asDict() for r in merge_job(spark, base).nodes.collect()]
    got = as_dict(people.merge_people_capped(spark, base, cap=cap))
    assert got == brute_persons(nodes, cap)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_person_phones_matches_brute_force(spark, scale, data_dir):
    base = data_dir(scale)
    nodes = [r.asDict() for r in merge_job(spark, base).nodes.collect()]
    want = set()
    for pid, ms in brute_clusters(nodes).items():
        master = next((m["phone"] for m in ms if m["phone"] is not None), None)
        counts = defaultdict(int)
        for m in ms:
            if m["phone"] is not None:
                counts[m["phone"]] += 1
        want |= {(pid, ph, n, ph == master) for ph, n in counts.items()}
    got = {tuple(r) for r in people.person_phones(spark, base).collect()}
    assert got == want
