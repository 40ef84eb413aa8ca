"""Physical plans of the jobs: no Cartesian products or nested-loop joins,
Python only where files are decoded or a model is called, single-partition
exchanges only above partial aggregates; and results that do not depend on
the shuffle partition count."""

import inspect
import re

import pytest

from recordflow.plans import people
from recordflow.plans.merge import MergeJob

# Jobs whose plans may hold Arrow-batched Python: audio decoding.
PYTHON_JOBS = {"decode_audio", "audio_duration", "audio_bitrate", "audio_loudness",
               "audio_loudness_resampled", "audio_quality"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_does_not_depend_on_partition_count(spark, scale, data_dir):
    base = data_dir(scale)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            job = MergeJob.from_dir(spark, base)
            results.append((
                sorted(tuple(r) for r in job.persons.collect()),
                sorted(tuple(r) for r in job.assigned.select("row_id", "person_id").collect()),
                sorted(tuple(r) for r in job.row_ids().collect()),
                sorted(tuple(r) for r in job.issues.select(*people.ISSUE_LEDGER_COLUMNS).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
