"""Persons that keep their ids, against a full clustering of all rows."""

from collections import defaultdict

import pytest

from recordflow.plans import person_store, people
from recordflow.plans.merge import merge_job

NODES = ("row_id string, source string, ord long, row_pos long, email string, phone string, name string, "
         "city string, skills array<string>")


def number(person_id):
    return int(person_id[1:])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ids_stay_valid_when_applicants_arrive(spark, scale, data_dir):
    base = data_dir(scale)
    rows = person_store.update_persons(spark, base).collect()
    full = dict(tuple(r) for r in people.resolve_entities(spark, base).collect())
    assert len(rows) == len(full)
    clusters = defaultdict(list)
    for r in rows:
        clusters[full[r["row_id"]]].append(r)
    assert len({r["person_id"] for r in rows}) == len(clusters)
    last = max(number(r["previous_id"]) for r in rows if r["previous_id"])
    fresh = []
    for members in clusters.values():
        (person,) = {r["person_id"] for r in members}
        before = [r["previous_id"] for r in members if r["previous_id"]]
        if before:
            assert person == min(before, key=number)
        else:
            fresh.append((min(int(r["row_id"][3:]) for r in members), number(person)))
    assert [n for _, n in sorted(fresh)] == list(range(last + 1, last + 1 + len(fresh)))


def row(i, email=None, phone=None, name="A B", source="applicants"):
    return (f"s_{i}", source, i, i, email, phone, name, "Pune", ["sql"])


def test_several_updates_retire_ids_for_good(spark, tmp_path):
    store = person_store.PersonStore(str(tmp_path))
    frame = lambda *rows: spark.createDataFrame(list(rows), NODES)
    store.create(frame(row(1, "a"), row(2, "b"), row(3, "c"), row(4, "d")))
    store.add(frame(row(10, "c", "7"), row(11, "d", "7"), row(12, "new")))
    assert {tuple(r) for r in store.retired().collect()} == {("P0004", "P0003")}
    store.add(frame(row(20, "b", "7"), row(21), row(22, "new")))
    ids = {r["row_id"]: (r["previous_id"], r["person_id"]) for r in store.rows().collect()}
    assert ids == {"s_1": ("P0001", "P0001"), "s_2": ("P0002", "P0002"), "s_3": ("P0003", "P0002"),
                   "s_4": ("P0003", "P0002"), "s_10": ("P0003", "P0002"), "s_11": ("P0003", "P0002"),
                   "s_12": ("P0005", "P0005"), "s_20": (None, "P0002"), "s_21": (None, "P0006"),
                   "s_22": (None, "P0005")}
    assert {tuple(r) for r in store.retired().collect()} == {("P0004", "P0002"), ("P0003", "P0002")}
    persons = {r["person_id"]: r for r in store.persons().collect()}
    assert sorted(persons) == ["P0001", "P0002", "P0005", "P0006"]
    assert persons["P0002"]["email"] == "b" and persons["P0002"]["phone"] == "7"


def test_stored_persons_equal_a_full_merge(spark, data_dir):
    """Master records after an update, by the rows they were built from."""
    base = data_dir("odd")
    job = merge_job(spark, base)
    store = person_store.PersonStore(job.output_path("test_store"))
    store.create(job.nodes.where("source != 'applicants'"))
    store.add(job.nodes.where("source = 'applicants'"))
    strip = lambda df: sorted((tuple(r)[1:] for r in df.collect()), key=str)
    assert strip(store.persons()) == strip(job.persons)
