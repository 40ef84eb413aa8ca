"""Label extraction and tag application on made-up replies and records."""

import json

from recordflow.session import scratch_path
from recordflow.operators import tagging as G


def test_extract_label_odd_bodies(spark):
    # Made-up model responses, including broken ones.
    ok = json.dumps({"choices": [{"index": 1, "message": {"content": " Data.\n"}},
                                 {"index": 0, "message": {"content": "web dev"}}]})
    rows = [(1, "P1", "n", "s", json.dumps({"choices": [{"message": {"content": "\n data \n"}}]})),
            (2, "P1", "n", "s", ok),
            (3, "P2", "n", "s", '{"choices": [{"message": {"content": "web d'),
            (4, "P2", "n", "s", None),
            (5, "P3", "n", "s", json.dumps({"error": {"message": "rate limited"}})),
            (6, "P3", "n", "s", json.dumps({"choices": []})),
            (7, "P3", "n", "s", "{'choices': [{'message': {'content': 'data'}}]}"),
            (8, "P3", "n", "s", '{"cost": NaN, "choices": [{"message": {"content": "data"}}]}'),
            (9, "P3", "n", "s", '{"choices": [{"message": {"content": "data"}}]} done')]
    df = spark.createDataFrame(rows, "reply_id long, person_id string, name string, "
                               "skills string, response string")
    got = {r["reply_id"]: (r["label"], r["label_valid"]) for r in G.extract_label(df).collect()}
    assert got == {1: ("data", True), 2: ("Data.", False), 3: (None, False), 4: (None, False),
                   5: (None, False), 6: (None, False), 7: (None, False), 8: (None, False),
                   9: (None, False)}


def test_bundled_items_keep_null_fields(spark):
    rows = spark.createDataFrame([(1, "P1", None, "s", None)],
                                 "reply_id long, person_id string, name string, skills string, label string")
    doc = json.loads(G.bundle_results(rows, 5).first()["doc"])
    assert doc == {"data": [{"person_id": "P1", "name": None, "skills": "s", "skill_category": None}]}


def test_apply_tags_last_wins_and_never_inserts(spark):
    persons = spark.createDataFrame([("P0001", "A", "x"), ("P0002", "B", "y"),
                                     ("P0003", "C", None)],
                                    "person_id string, name string, skills string")
    tags = spark.createDataFrame(
        [(0, "P0001", "data"), (1, "P0001", "web dev"), (2, "P0002", "data"),
         (3, "P0002", None), (4, "P9999", "data"), (5, " P0003", "data")],
        "rec_pos long, person_id string, skill_category string")
    got = {r["person_id"]: r["skill_category"] for r in G.apply_tags(persons, tags).collect()}
    assert got == {"P0001": "web dev", "P0002": None, "P0003": None}
    summary = G.tag_summary(tags, persons).collect()[0]
    assert (summary["tags_read"], summary["updates_applied"]) == (6, 4)


def test_build_requests_parse(spark):
    persons = spark.createDataFrame([("P1", "A", 'sql, "quoted", c++')],
                                    "person_id string, name string, skills string")
    row = G.build_requests(persons, "m1").collect()[0]
    req = json.loads(row["request"])
    assert req["model"] == "m1"
    assert req["messages"] == [{"role": "user", "content": row["prompt"]}]
    assert 'Skills: sql, "quoted", c++.' in row["prompt"] and "A" not in row["prompt"].split(
        "Skills:")[1]


def test_bundles_cover_every_item_once(spark):
    rows = [(i, f"P{i}", "n", "s", "data", True) for i in range(23)]
    df = spark.createDataFrame(rows, "reply_id long, person_id string, name string, "
                               "skills string, label string, label_valid boolean")
    docs = sorted(G.bundle_results(df, 5).collect())
    assert [d["bundle"] for d in docs] == [0, 1, 2, 3, 4]
    items = [i for d in docs for i in json.loads(d["doc"])["data"]]
    assert [i["person_id"] for i in items] == [f"P{i}" for i in range(23)]


def test_classify_with_budget(spark):
    persons = spark.createDataFrame([(f"P{i}", "n", "sql, pandas") for i in range(10)],
                                    "person_id string, name string, skills string")
    out = G.classify_skills(G.build_requests(persons), calls_per_second=200.0,
                            partitions=2).collect()
    assert len(out) == 10 and all(r["error"] is None for r in out)
    labels = {json.loads(r["response"])["choices"][0]["message"]["content"] for r in out}
    assert labels == {"data"}


def test_classify_calls_each_distinct_request_once(spark):
    persons = spark.createDataFrame(
        [(f"P{i}", "n", ["sql, pandas", "react, css", "docker"][i % 3]) for i in range(30)],
        "person_id string, name string, skills string")
    requests = G.build_requests(persons)
    assert G.call_model(requests).count() == 3
    out = {r["person_id"]: json.loads(r["response"])["choices"][0]["message"]["content"]
           for r in G.classify_skills(requests, partitions=4).collect()}
    assert len(out) == 30
    assert {out[f"P{i}"] for i in range(0, 30, 3)} == {"data"}
    assert {out[f"P{i}"] for i in range(1, 30, 3)} == {"web dev"}
    assert {out[f"P{i}"] for i in range(2, 30, 3)} == {"automation-heavy"}


def test_failed_calls_are_tried_again(spark):
    calls = []

    def fails_once(request):
        calls.append(request)
        if calls.count(request) == 1:
            raise TimeoutError("made up")
        return "{}"

    requests = spark.createDataFrame([("a",), ("b",)], "request string")
    assert [r["error"] for r in G.call_model(requests, fails_once).collect()] == [None, None]


def test_tags_are_applied_in_one_pass_over_persons(spark):
    path = scratch_path(spark, "few_persons")
    spark.createDataFrame([("P1", "a"), ("P2", "b")], "person_id string, name string").write.parquet(path)
    tags = spark.createDataFrame([(1, "P1", "data"), (2, "P9", "data")],
                                 "rec_pos long, person_id string, skill_category string")
    tagged = G.apply_tags(spark.read.parquet(path), tags)
    assert {tuple(r) for r in tagged.collect()} == {("P1", "a", "data"), ("P2", "b", None)}
    plan = tagged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1
