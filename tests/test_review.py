"""Flags for reviewers, against plain loops over all rows."""

import random
from collections import Counter, defaultdict

import pytest
from recordflow.plans import people
from recordflow.plans.merge import merge_job


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wrong_merges(spark, scale, data_dir):
    base = data_dir(scale)
    ids = {r["row_id"]: r["person_id"] for r in people.attach_person_ids(spark, base).collect()}
    members = defaultdict(list)
    for node in merge_job(spark, base).nodes.collect():
        members[ids[node["row_id"]]].append(node)
    want = set()
    for person, nodes in members.items():
        names = {(n["name"][0], n["name"].split(" ")[-1]) for n in nodes if n["name"]}
        keys = Counter((kind, n[kind]) for n in nodes for kind in ("phone", "email") if n[kind] is not None)
        if len(names) > 1:
            (kind, key), count = min(keys.items(), key=lambda k: (-k[1], k[0][0] == "email", k[0][1]))
            want.add((person, len(nodes), len(names), kind, key, count))
    assert want and {tuple(r) for r in people.flag_wrong_merges(spark, base).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missed_links(spark, scale, data_dir):
    base = data_dir(scale)
    groups = defaultdict(list)
    for person in merge_job(spark, base).persons.collect():
        if person["name"] is not None and person["city"] is not None:
            groups[person["name"], person["city"]].append(person)
    want = {(*(p["person_id"] for p in sorted(pair, key=lambda p: p["sources"], reverse=True)), *key)
            for key, pair in groups.items()
            if sorted(p["sources"] for p in pair) == ["contacts", "workers"]}
    found = people.suggest_missed_links(spark, base).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert want or scale == "odd"


def mistakes(text):
    """All texts that one typing mistake makes of ``text``, over the letters a to c."""
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return (out | {a + c + b[k:] for a, b in cuts for c in "abc" for k in (0, 1)}) - {text}
