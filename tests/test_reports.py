"""Row fates, the issue ledger and the summaries obey the laws that define
them, on the small and the odd tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.plans import people

SOURCES = {"applicants": "applicant_rows", "workers": "worker_rows", "contacts": "contact_rows"}
ISSUE_TYPES = {"duplicated_header_mid_file", "blank_row", "column_shifted_row", "unparseable_date",
               "invalid_phone", "inconsistent_units", "inconsistent_casing",
               "duplicate_row_within_source", "name_collision_different_people"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return data_dir(request.param)


def test_fates_cover_every_raw_row_once(spark, base):
    fates = people.row_fates(spark, base).collect()
    for label, table in SOURCES.items():
        raw = [r[0] for r in spark.read.parquet(f"{base}/{table}.parquet").select("row_pos").collect()]
        got = [r["row_pos"] for r in fates if r["source"] == label]
        assert sorted(got) == sorted(raw)
    assert {r["fate"] for r in fates} <= {"kept", "header", "blank", "shifted", "duplicate"}
    assert all((r["row_id"] is None) == (r["fate"] == "header") for r in fates)


def test_kept_rows_are_the_conformed_rows(spark, base):
    kept = {r["row_id"] for r in people.row_fates(spark, base).where("fate = 'kept'").collect()}
    conformed = set()
    for job in (people.conform_applicants, people.conform_workers, people.conform_contacts):
        conformed |= {r["row_id"] for r in job(spark, base).select("row_id").collect()}
    assert kept == conformed


def test_fates_match_the_drop_steps(spark, base):
    fates = people.row_fates(spark, base)
    count = {k: v for k, v in Counter((r["source"], r["fate"]) for r in fates.collect()).items()}
    headers = people.drop_repeated_headers(spark, base).count()
    contacts = spark.read.parquet(f"{base}/contact_rows.parquet").count()
    assert count.get(("contacts", "header"), 0) == contacts - headers
    assert count.get(("workers", "shifted"), 0) == people.quarantine_shifted_rows(spark, base).count()
    blank = people.issue_ledger(spark, base).where("issue_type = 'blank_row'").collect()
    assert count.get(("workers", "blank"), 0) == sum(r["n_rows"] for r in blank)
    dup_groups = people.audit_duplicates(spark, base).collect()
    assert count.get(("applicants", "duplicate"), 0) == sum(r["n_rows"] - 1 for r in dup_groups)


def test_ledger_shape(spark, base):
    ledger = people.issue_ledger(spark, base).collect()
    assert {r["issue_type"] for r in ledger} <= ISSUE_TYPES
    assert all((r["line"] is not None) == (r["issue_type"] == "duplicated_header_mid_file")
               for r in ledger)
    assert all(r["n_rows"] >= 1 for r in ledger)
    headers = [r for r in ledger if r["issue_type"] == "duplicated_header_mid_file"]
    assert all(r["row_id"] is None and r["n_rows"] == 1 for r in headers)
    assert len([r for r in ledger if r["issue_type"] == "blank_row"]) <= 1


def test_summaries_regroup_the_ledger(spark, base):
    ledger = people.issue_ledger(spark, base).collect()
    want = Counter()
    covered = Counter()
    for r in ledger:
        want[(r["source"], r["issue_type"])] += 1
        covered[(r["source"], r["issue_type"])] += r["n_rows"]
    got = {(r["source"], r["issue_type"]): (r["entries"], r["rows_covered"])
           for r in people.issue_summary(spark, base).collect()}
    assert got == {k: (want[k], covered[k]) for k in want}

    summary = people.merge_summary(spark, base).collect()[0].asDict()
    persons = people.merge_people(spark, base)
    assert summary == {
        "applicants": people.conform_applicants(spark, base).count(),
        "workers": people.conform_workers(spark, base).count(),
        "contacts": people.conform_contacts(spark, base).count(),
        "persons": persons.count(),
        "multi_source_persons": persons.where(F.col("source_count") >= 2).count(),
        "issues": len(ledger),
    }
