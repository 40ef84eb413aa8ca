"""The stored snapshot: merge tables are replaced on every run, the
submissions table is created once and only appended to, and a replayed
batch adds nothing."""

import datetime

from pyspark.sql import types as T

from recordflow.plans.merge import merge_job


def table(snap, name):
    return sorted(tuple(r) for r in snap.read(name).collect())


def ids(snap):
    return {r["submission_key"]: r["id"] for r in snap.submissions().collect()}


def test_failed_attempt_is_ignored_and_versions_read_newest(spark, tmp_path):
    from recordflow.sources.batches import Batches, Versions
    root = str(tmp_path / "batches")
    # A made-up attempt that died before committing: no _SUCCESS, broken file.
    broken = tmp_path / "batches" / "batch=0001" / "attempt=00000000000000000000-dead"
    broken.mkdir(parents=True)
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    batches = Batches(root)
    schema = "k string"
    assert batches.committed() == {}
    assert batches.write(spark.createDataFrame([("a",), ("b",)], schema), "0001")
    assert not batches.write(spark.createDataFrame([("z",)], schema), "0001")
    rows = batches.read(spark.createDataFrame([], schema).schema).collect()
    assert sorted(r["k"] for r in rows) == ["a", "b"]

    versions = Versions(str(tmp_path / "table"))
    versions.write(spark.createDataFrame([("old",)], schema))
    versions.write(spark.createDataFrame([("new",)], schema))
    assert [r["k"] for r in versions.read().collect()] == ["new"]
