"""CSV and JSON round trips with awkward values."""

import json

from pyspark.sql import types as T

from recordflow.session import scratch_path
from recordflow.sources.scratch import materialize
from recordflow.sources import files


def test_csv_round_trip(spark):
    rows = [("1", 'a, "b"', "line\nbreak"), ("2", None, "NA"), ("3", "  spaced ", "é")]
    df = spark.createDataFrame(rows, "id string, x string, y string")
    report = files.write_csv(df, scratch_path(spark, "test_csv"))
    assert report.rows == 3
    back = files.read_csv(spark, report.path, df.columns).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_json_array_keeps_order(spark):
    items = [{"person_id": f"P{i}", "name": "é\"q\"", "skills": None,
              "skill_category": "data"} for i in range(5)]
    path = scratch_path(spark, "test_json")
    spark.createDataFrame([(json.dumps(items),)], "value string").write.text(path)
    schema = T.StructType([T.StructField(c, T.StringType())
                           for c in ("person_id", "name", "skills", "skill_category")])
    got = files.read_json_array(spark, path, schema).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(5))
    assert [r["person_id"] for r in got] == [f"P{i}" for i in range(5)]
    assert got[0]["name"] == "é\"q\"" and got[0]["skills"] is None


def test_json_array_many_lines_odd_values(spark):
    # Made-up tag items with awkward text.
    odd = ["  edge spaces  ", "", "back\\slash", "tab\tand\nnewline", "emoji 🎙", " sep",
           'quote "x"', "नाम"]
    items = [{"person_id": f"P{i:04d}", "name": odd[i % len(odd)],
              "skills": None if i % 3 == 0 else "a, b", "skill_category": odd[(i + 1) % len(odd)]}
             for i in range(700)]
    path = scratch_path(spark, "test_json_lines")
    text = json.dumps(items, indent=2, ensure_ascii=bool(len(items) % 2))
    spark.createDataFrame([(text,)], "value string").write.text(path)
    schema = T.StructType([T.StructField(c, T.StringType())
                           for c in ("person_id", "name", "skills", "skill_category")])
    got = files.read_json_array(spark, path, schema).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(700))
    assert [(r["person_id"], r["name"], r["skills"], r["skill_category"]) for r in got] == [
        (d["person_id"], d["name"], d["skills"], d["skill_category"]) for d in items]


def test_malformed_csv_lines_are_reported(spark, tmp_path):
    # Made-up text whose second line has a field too many.
    (tmp_path / "rows.csv").write_text("a,b\n1,2\n3,4,5\n")
    rows = files.read_csv(spark, str(tmp_path / "rows.csv"), ["a", "b"], report_malformed=True)
    assert files.write_malformed(rows, str(tmp_path / "bad")).rows == 1
    assert spark.read.json(str(tmp_path / "bad")).first()["line"] == "3,4,5"


def test_intermediate_tables_are_stored_small(spark):
    stored = materialize(spark.range(10), "small")
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())
