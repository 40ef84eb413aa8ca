"""One small merge worked out by hand: raw exports built here (made-up
people, phones and emails) with a repeated header, a blank and a shifted
worker row, a within-source duplicate, a placeholder phone shared across
sources, an all-null row and an invalid phone."""

import pytest

from recordflow.plans.merge import MergeJob
from recordflow.session import scratch_path

APPLICANTS = [
    (10, " asha  rao ", "Asha@Mail.com ", "+91 98765 43210", "bangalore", "3", "1200000",
     "05-03-2021", "Python, SQL"),
    (20, "ASHA RAO", "asha@mail.com", "9876543210", "Bengaluru", "3", "12", "2021-03-05", "sql"),
    (30, "Ravi K", None, "9999999999", "pune", None, None, None, None),
    (40, "Meena", "meena@x.com", "09999999999", "Delhi NCR", "1", "4.5", "3/5/2021", "excel"),
    (50, None, None, None, None, None, None, None, None),
]
WORKERS = [
    (1, "ASHA@mail.com", "Asha R", "500/hr", "Bangalore", "Active", "react"),
    (2, None, None, None, None, None, None),
    (3, "react, css", "w3@x.com", "Asha S", "400/hr", "Pune", "active"),
    (4, "new@w.com", "Neo", "44k/month", "Mumbai", " paused ", "docker"),
]
CONTACTS = [
    (5, "RAVI K", "9999999999", "Pune", "Y", "3"),
    (6, "Name", "Phone Number", "City", "Verified", "Projects Completed"),
    (7, "Zed", "12345", "Goa", "maybe", "n/a"),
]


@pytest.fixture(scope="module")
def job(spark):
    base = scratch_path(spark, "hand_made_exports")
    tables = {
        "applicant_rows": (APPLICANTS, "full_name, email, phone, city, experience_years, "
                                       "current_ctc, applied_date, skills"),
        "worker_rows": (WORKERS, "email_id, worker_name, rate, location, status, skill_tags"),
        "contact_rows": (CONTACTS, "name, phone_number, city, verified, projects_completed"),
    }
    for name, (rows, columns) in tables.items():
        schema = "row_pos bigint, " + ", ".join(f"{c} string" for c in columns.split(", "))
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return MergeJob.from_dir(spark, base)


def test_persons(job):
    got = sorted(tuple(r) for r in job.persons.collect())
    assert got == [
        ("P0001", "Asha Rao", "asha@mail.com", "9876543210", "Bengaluru", "python, react, sql",
         "applicants, workers", 2),
        ("P0002", "Ravi K", "meena@x.com", "9999999999", "Pune", "excel",
         "applicants, contacts", 2),
        ("P0003", None, None, None, None, None, "applicants", 1),
        ("P0004", "Neo", "new@w.com", None, "Mumbai", "docker", "workers", 1),
        ("P0005", "Zed", None, None, "Goa", None, "contacts", 1),
    ]


def test_row_fates(job):
    got = sorted(tuple(r) for r in job.row_fates().collect())
    assert got == sorted([
        ("applicants", 10, "s1_0", "kept"), ("applicants", 20, "s1_1", "duplicate"),
        ("applicants", 30, "s1_2", "kept"), ("applicants", 40, "s1_3", "kept"),
        ("applicants", 50, "s1_4", "kept"),
        ("workers", 1, "s2_0", "kept"), ("workers", 2, "s2_1", "blank"),
        ("workers", 3, "s2_2", "shifted"), ("workers", 4, "s2_3", "kept"),
        ("contacts", 5, "s3_0", "kept"), ("contacts", 6, None, "header"),
        ("contacts", 7, "s3_1", "kept"),
    ])


def test_person_of_every_kept_row(job):
    got = dict(tuple(r) for r in job.assigned.select("row_id", "person_id").collect())
    assert got == {"s1_0": "P0001", "s2_0": "P0001", "s1_2": "P0002", "s1_3": "P0002",
                   "s3_0": "P0002", "s1_4": "P0003", "s2_3": "P0004", "s3_1": "P0005"}


def test_header_line_and_shifted_row_issues(job):
    issues = {(r["issue_type"], r["row_id"], r["line"]) for r in job.issues.collect()}
    assert ("duplicated_header_mid_file", None, 3) in issues
    assert ("column_shifted_row", "s2_2", None) in issues
    assert ("duplicate_row_within_source", "s1_0", None) in issues
