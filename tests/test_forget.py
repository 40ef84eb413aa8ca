"""Erasure of people, against plain loops over all rows."""

from collections import defaultdict

from recordflow.functions import clean as C
from recordflow.plans import forget, people
from recordflow.plans.merge import merge_job
from recordflow.sources.tables import read_table

CAP = 50


def test_nothing_is_left_of_forgotten_people(spark, data_dir):
    base = data_dir("odd")
    job, recordings = merge_job(spark, base), read_table(spark, base, "recordings")
    nodes = {r["row_id"]: r for r in job.nodes.collect()}
    carriers = defaultdict(set)
    for row_id, r in nodes.items():
        for kind in ("phone", "email"):
            if r[kind] is not None:
                carriers[kind, r[kind]].add(row_id)
    placeholder = max(carriers, key=lambda k: len(carriers[k]))
    sent = {r[0]: r[1] for r in recordings.select("submission_key", C.clean_phone(recordings["phone"])).collect()}
    called = sorted({("phone", p) for p in sent.values()} & set(carriers) - {placeholder})
    asked = [*sorted(carriers)[::40], *called[::3], placeholder, placeholder, ("phone", "unknown"), ("email", None)]

    clusters = defaultdict(set)
    of_row = {r["row_id"]: r["cluster"] for r in people.resolve_entities_capped(spark, base, CAP).collect()}
    for row_id, cluster in of_row.items():
        clusters[cluster].add(row_id)
    refused = {k for k in asked if len(carriers.get(k, ())) > CAP}
    erased = {row for k in set(asked) - refused for c in carriers.get(k, ()) for row in clusters[of_row[c]]}
    lost = {k for k, rows in carriers.items() if rows <= erased}
    assert placeholder in refused and erased and lost

    before = {r["person_id"]: r for r in job.persons.collect()}
    snap = forget.store_all(job, recordings)
    stored = {t: snap.read(t).collect() for t in ("issues", "recording_metrics", "recording_rejects", "quarantine")}
    after = {r["person_id"]: r for r in forget.forget_people(
        snap, job, recordings, spark.createDataFrame(asked, "key_type string, key string"), CAP).collect()}

    members = defaultdict(list)
    for r in people.attach_person_ids(spark, base).collect():
        members[r["person_id"]].append(nodes[r["row_id"]])
    for person, rows in members.items():
        left = sorted((r for r in rows if r["row_id"] not in erased), key=lambda r: r["ord"])
        if len(left) == len(rows):
            assert after[person] == before[person]
        elif left:
            first = [next((r[f] for r in left if r[f] is not None), None) for f in ("name", "email", "phone", "city")]
            assert list(after[person])[1:5] == first
            assert after[person]["skills"] == (", ".join(sorted({s for r in left for s in r["skills"] or []})) or None)
            assert after[person]["sources"] == ", ".join(sorted({r["source"] for r in left}))
        else:
            assert person not in after
    assert len(after) == sum(any(r["row_id"] not in erased for r in rows) for rows in members.values())

    for table in ("applicants", "workers", "contacts"):
        assert {r["row_id"] for r in snap.read(table).collect()} == {
            i for i, r in nodes.items() if r["source"] == table and i not in erased}
    gone = {key for _, key in lost}
    for table in ("issues", "quarantine"):
        now = snap.read(table).collect()
        assert 0 < len(now) <= len(stored[table]) and not {r["row_id"] for r in now} & erased
        words = {w.strip("'\" ").lower() for r in now for v in r for w in str(v).split()}
        assert not words & gone
    gone_phones = {key for kind, key in lost if kind == "phone"}
    for table in ("recording_metrics", "recording_rejects"):
        want = {r["submission_key"] for r in stored[table] if sent[r["submission_key"]] not in gone_phones}
        assert {r["submission_key"] for r in snap.read(table).collect()} == want
    assert any(phone in gone_phones for phone in sent.values())
    assert {(r["key_type"], r["key"]) for r in snap.read("refused_requests").collect()} == refused - lost
