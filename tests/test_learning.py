from recordflow.operators import learning


def test_learns_from_labelled_people(spark):
    people = ([(f"a{i}", "n8n, excel", "automation-heavy") for i in range(3)]
              + [(f"b{i}", "React,  docker", "web dev") for i in range(4)]
              + [("c0", "sql, excel", "data"), ("c1", "sql", "data"), ("c2", "pandas", "other")]
              + [("x0", "react", None), ("x1", "react", None), ("x2", "sql, unheard of", None),
                 ("x3", "unheard of", None), ("x4", "n8n, docker, n8n, excel", None)])
    frame = spark.createDataFrame(people, "person_id string, skills string, skill_category string")
    found = {r["person_id"]: (r["skill_category"], r["predicted"])
             for r in learning.complete_categories(frame).collect()}
    assert found == {p: (c, False) for p, _, c in people if c} | {
        "x0": ("web dev", True), "x1": ("web dev", True), "x2": ("data", True), "x3": ("web dev", True),
        "x4": ("automation-heavy", True)}


def test_nobody_labelled(spark):
    frame = spark.createDataFrame([("a", "sql", None)], "person_id string, skills string, skill_category string")
    assert [tuple(r) for r in learning.complete_categories(frame).collect()] == [("a", "automation-heavy", True)]


def test_persons_are_read_once(spark):
    frame = spark.createDataFrame([("a", "sql", None), ("b", "sql", "data")],
                                  "person_id string, skills string, skill_category string")
    assert not frame.inputFiles()
    assert any("/recordflow/persons/" in name for name in learning.complete_categories(frame).inputFiles())
