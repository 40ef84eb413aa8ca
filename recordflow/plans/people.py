"""Merge-side jobs over a folder of raw exports, one function per result.

Every function takes a session and the folder holding ``applicant_rows``,
``worker_rows`` and ``contact_rows`` (one Parquet file each) and returns a
DataFrame. Functions that need the linked records share one
:class:`~recordflow.plans.merge.MergeJob` per session and folder, so the
numbering, cleaning and clustering stages are stored once and read by all.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import clean as C
from recordflow.operators import audits as A
from recordflow.operators import conform as K
from recordflow.operators import master as M
from recordflow.operators import resolve as R
from recordflow.operators import bridges, repair, review, stand_ins
from recordflow.plans.merge import MergeJob, headline_counts, merge_job
from recordflow.sources import tables as T
from recordflow.sources.files import NULL_TOKENS, read_csv_export, write_json_records
from recordflow.sources.scratch import materialize
from recordflow.sources.snapshot import Snapshot

log = logging.getLogger(__name__)

ISSUE_LEDGER_COLUMNS = ["source", "issue_type", "column", "row_id", "line", "n_rows"]
# Default minimum node count for a key to be listed as hot.
HOT_KEY_MIN_ROWS = 25
# Default cap for capped resolution: keys on more nodes than this make no links.
KEY_CAP = 50


def _job(spark: SparkSession, base_dir: str) -> MergeJob:
    return merge_job(spark, base_dir)


def _log_issues(job: MergeJob, issues: DataFrame, name: str) -> DataFrame:
    """Write ``issues`` as JSON lines to a fresh folder and read them back."""
    path = job.output_path(name)
    stored = write_json_records(issues, path)
    log.info("issues in %s", path)
    return stored


def _sources(spark: SparkSession, base_dir: str, columns: dict[str, str]) -> DataFrame:
    """Union of (source, row_pos, value) over the exports named in ``columns``
    (label -> raw column)."""
    lab = K.DEFAULT_LABELS
    tables = {lab.applicants: "applicant_rows", lab.workers: "worker_rows",
              lab.contacts: "contact_rows"}
    parts = [T.read_table(spark, base_dir, tables[label])
             .select(F.lit(label).alias("source"), "row_pos", F.col(col).alias("value"))
             for label, col in columns.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- value cleaners over whole exports ------------------------------------

def clean_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """City of every row of the three exports, standardised."""
    rows = _sources(spark, base_dir, {"applicants": "city", "workers": "location",
                                      "contacts": "city"})
    return rows.select("source", "row_pos", C.clean_city(F.col("value")).alias("city"))


def clean_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name of every row of the three exports, normalised."""
    rows = _sources(spark, base_dir, {"applicants": "full_name", "workers": "worker_name",
                                      "contacts": "name"})
    return rows.select("source", "row_pos", C.clean_name(F.col("value")).alias("name"))


def clean_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-digit phone of every applicant and contact row, or null."""
    rows = _sources(spark, base_dir, {"applicants": "phone", "contacts": "phone_number"})
    return rows.select("source", "row_pos", C.clean_phone(F.col("value")).alias("phone"))


def clean_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed lower-case email of every applicant and worker row."""
    rows = _sources(spark, base_dir, {"applicants": "email", "workers": "email_id"})
    return rows.select("source", "row_pos", C.clean_email(F.col("value")).alias("email"))


def clean_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct skill list of every applicant and worker row."""
    rows = _sources(spark, base_dir, {"applicants": "skills", "workers": "skill_tags"})
    return rows.select("source", "row_pos", C.clean_skills(F.col("value")).alias("skills"))


def serialize_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill lists in their stored text forms: source tables and persons."""
    rows = _sources(spark, base_dir, {"applicants": "skills", "workers": "skill_tags"})
    skills = C.clean_skills(F.col("value"))
    return rows.select("source", "row_pos", C.skills_text(skills).alias("skills_text"),
                       C.person_skills_text(skills).alias("person_form"))


def clean_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed application date of every applicant row."""
    return T.read_table(spark, base_dir, "applicant_rows").select(
        "row_pos", C.clean_dates(F.col("applied_date")).alias("applied_date"))


def unify_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual pay in lakhs and the detected unit, per applicant row."""
    pay = C.unify_salary(F.col("current_ctc"))
    return T.read_table(spark, base_dir, "applicant_rows").select(
        "row_pos", pay["value"].alias("ctc_lpa"), pay["scale"].alias("scale"))


def unify_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly rate in rupees and the detected form, per worker row."""
    rate = C.unify_rate(F.col("rate"))
    return T.read_table(spark, base_dir, "worker_rows").select(
        "row_pos", rate["value"].alias("rate_hourly_inr"), rate["scale"].alias("scale"))


def clean_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed lower-case status per worker row."""
    return T.read_table(spark, base_dir, "worker_rows").select(
        "row_pos", C.clean_status(F.col("status")).alias("status"))


def clean_boolean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verified flag of every contact row as a nullable boolean."""
    return T.read_table(spark, base_dir, "contact_rows").select(
        "row_pos", C.clean_boolean(F.col("verified")).alias("verified"))


# -- conforming the exports -----------------------------------------------

def assign_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).row_ids()


def drop_repeated_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact rows without repeated header lines, which go to an issue log with
    their line numbers."""
    job = _job(spark, base_dir)
    _log_issues(job, A.header_issues(job.header_lines, job.labels.contacts), "header_issues")
    return K.drop_repeated_headers(
        T.read_table(spark, base_dir, "contact_rows").select("row_pos", *K.CONTACT_COLUMNS))


def drop_blank_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worker rows that hold any value. The number of the others goes to an issue
    log."""
    job = _job(spark, base_dir)
    _log_issues(job, A.blank_row_issues(job.workers_prepared, job.labels.workers), "blank_row_issues")
    return K.drop_blank_rows(job.workers_prepared).select("row_id", "row_pos", *K.WORKER_COLUMNS)


def quarantine_shifted_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worker rows with shifted columns, stored as a table, with one logged issue
    each."""
    job = _job(spark, base_dir)
    snap = Snapshot(job.output_path("quarantine"))
    snap.replace({"quarantine": job.quarantine})
    stored = snap.read("quarantine")
    _log_issues(job, A.shifted_row_issues(stored, job.labels.workers), "shifted_row_issues")
    return stored


def verify_shifted_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    job = _job(spark, base_dir)
    return K.verify_shifted_duplicates(job.workers_prepared)


def dedupe_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    job = _job(spark, base_dir)
    return job.applicants.select("row_id", "email", "phone")


def conform_applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).applicants.drop("row_pos")


def conform_workers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).workers.drop("row_pos")


def conform_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).contacts.drop("row_pos")


def row_fates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).row_fates()


# -- audits ---------------------------------------------------------------

def _ledger(frame: DataFrame) -> DataFrame:
    return frame.select(*ISSUE_LEDGER_COLUMNS)


def audit_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ledger(_job(spark, base_dir).issue_frames["unparseable_date"])


def audit_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ledger(_job(spark, base_dir).issue_frames["invalid_phone"])


def audit_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ledger(_job(spark, base_dir).issue_frames["inconsistent_units"])


def audit_casing(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ledger(_job(spark, base_dir).issue_frames["inconsistent_casing"])


def audit_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ledger(_job(spark, base_dir).issue_frames["duplicate_row_within_source"])


def audit_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).name_collisions


def issue_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every finding of the merge, written as an issue log and read back."""
    job = _job(spark, base_dir)
    return _ledger(_log_issues(job, job.issues, "issues"))


def issue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.issue_summary(_job(spark, base_dir).issues)


def export_issues_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the issue log as JSON lines and return the records read back."""
    job = _job(spark, base_dir)
    return _log_issues(job, job.issues.drop("line"), "issues_json")


# -- linking --------------------------------------------------------------

def stack_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).nodes.select("row_id", "source", "email", "phone")


def match_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.match_edges(_job(spark, base_dir).nodes).select("row_id", "first_row_id", "key_type")


def resolve_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).assigned.select("row_id", "cluster")


def resolve_entities_capped(spark: SparkSession, base_dir: str, cap: int = KEY_CAP) -> DataFrame:
    job = _job(spark, base_dir)
    resolved = job.capped_resolution(cap)
    firsts = resolved.where(F.col("root") == F.col("ord")).select(
        "root", F.col("row_id").alias("cluster"))
    return (resolved.join(firsts, "root")
            .join(R.capped_flags(job.nodes, cap), "ord")
            .select("row_id", "cluster", "capped"))


def hot_keys(spark: SparkSession, base_dir: str, min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    return R.hot_keys(_job(spark, base_dir).nodes, min_rows)


def number_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).clusters.select("cluster", "person_id")


def attach_person_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).assigned.select("row_id", "source", "person_id")


# -- master records and reports -------------------------------------------

def master_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).master.select("person_id", *M.MASTER_FIELDS)


def merge_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).master.select("person_id", "skills")


def source_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).master.select(
        "person_id", "sources", F.size("sources").cast("int").alias("source_count"))


def source_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.source_overlap(_job(spark, base_dir).persons)


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.cluster_sizes(_job(spark, base_dir).assigned)


def store_merge(job: MergeJob) -> Snapshot:
    """Store persons, the three source tables with their person ids and the
    quarantined worker rows together, write the issue log as JSON lines, and log
    the headline counts."""
    snap = Snapshot(job.output_path("merge"))
    snap.write_merge(job)
    issues = _log_issues(job, job.issues.drop("line"), "merge_issues")
    stored = (snap.read(table) for table in ("applicants", "workers", "contacts", "persons"))
    log.info("merged into %s: %s", snap.root, headline_counts(*stored, issues).first().asDict())
    return snap


def merge_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """The persons table: one master record per distinct person, as
    :func:`store_merge` stores it."""
    return store_merge(_job(spark, base_dir)).read("persons")


def merge_csv_exports(spark: SparkSession, applicants: str, workers: str, contacts: str,
                      null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """:func:`merge_people` over one CSV file per export, whose records are in
    export order. A field equal to one of ``null_tokens`` is missing."""
    read = [read_csv_export(spark, path, columns, null_tokens) for path, columns in (
        (applicants, K.APPLICANT_COLUMNS), (workers, K.WORKER_COLUMNS), (contacts, K.CONTACT_COLUMNS))]
    return store_merge(MergeJob(T.PeopleExports(*read))).read("persons")


def repair_shifted_rows(exports: T.PeopleExports) -> DataFrame:
    """Worker rows that were set aside for slipped columns, with their fields moved back
    where it is clear how far. Those rows take part in the merge, which is stored as
    :func:`store_merge` does; the unclear ones stay in its quarantine."""
    job = MergeJob(exports)
    found = materialize(repair.repair_shifted_rows(job.quarantine, K.kept_workers(job.workers_prepared)),
                        "repaired_rows")
    store_merge(MergeJob(replace(exports, workers=repair.give_back(exports.workers, found))))
    return found.drop("row_pos")


def merge_people_capped(spark: SparkSession, base_dir: str, cap: int = KEY_CAP) -> DataFrame:
    """Persons built as :func:`merge_people` builds them, from the capped
    clustering of :func:`resolve_entities_capped`: a placeholder phone or a
    shared portal address on more than ``cap`` rows links nobody, so it
    cannot fuse unrelated people into one giant master record."""
    return _job(spark, base_dir).capped_persons(cap)


def find_stand_ins(spark: SparkSession, base_dir: str, k: int = 5, cap: int = KEY_CAP) -> DataFrame:
    """For every person with a paused worker row, the ``k`` people in the same city who
    share most skills and aren't paused or inactive themselves. Persons are those of
    :func:`merge_people_capped`."""
    job = _job(spark, base_dir)
    resolved = job.capped_resolution(cap)
    status = (job.workers.select("row_id", "status").join(resolved, "row_id").groupBy("root")
              .agg(F.bool_or(F.col("status") == "paused").alias("paused"),
                   F.bool_or(F.col("status").isin("paused", "inactive")).alias("away"))
              .join(R.number_persons(resolved), "root").select("person_id", "paused", "away"))
    flag = lambda name: F.coalesce(name, F.lit(False))
    return stand_ins.find_stand_ins(
        job.capped_persons(cap).join(status, "person_id", "left")
        .select("person_id", "city", F.split("skills", ", ").alias("skills"),
                flag("paused").alias("needs_stand_in"), (~flag("away")).alias("available")), k)


def person_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct clean phone of each person, with the number of the
    person's surviving rows that carry it and whether it is the phone of the
    master record. The master record keeps only one phone; this table lets
    recordings and contacts be matched on any known number.

    One partial aggregation per (person, phone): a placeholder phone on a
    third of all rows is combined within each task before the shuffle."""
    job = _job(spark, base_dir)
    carried = (job.nodes.where(F.col("phone").isNotNull()).select("ord", "phone")
               .join(job.assigned.select("ord", "person_id"), "ord")
               .groupBy("person_id", "phone")
               .agg(F.count(F.lit(1)).alias("n_rows")))
    master = job.persons.select("person_id", F.col("phone").alias("master_phone"))
    return (carried.join(master, "person_id")
            .select("person_id", "phone", F.col("n_rows").cast("long"),
                    F.col("phone").eqNullSafe(F.col("master_phone")).alias("is_master")))


def flag_wrong_merges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons whose rows carry clashing names, and the key that probably joined
    them."""
    job = _job(spark, base_dir)
    return review.flag_wrong_merges(job.nodes.join(job.assigned.select("ord", "person_id"), "ord"))


def find_bridge_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single rows, phones and emails that alone hold a person together, and how many
    rows would be cut off without them."""
    job = _job(spark, base_dir)
    return bridges.find_bridge_rows(job.nodes.join(job.assigned.select("ord", "person_id"), "ord"))


def suggest_missed_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worker and contact persons that are probably one human."""
    return review.suggest_missed_links(_job(spark, base_dir).persons)


def find_mistyped_keys(nodes: DataFrame) -> DataFrame:
    """Persons who were split in two because a phone or email was mistyped in a row, from
    the stacked rows of a merge, which are linked and numbered here."""
    resolved = R.resolve_entities(nodes)
    assigned = R.attach_person_ids(resolved, R.number_persons(resolved)).select("ord", "person_id")
    return review.find_mistyped_keys(nodes.join(assigned, "ord"))


def merge_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir).summary()


def write_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the merge result and return the stored applicants read back."""
    job = _job(spark, base_dir)
    snap = Snapshot(job.output_path("snapshot"))
    snap.write_merge(job)
    return snap.read("applicants")


def pay_by_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    """What people with a skill earn in a city: number and exact median pay of
    applicants (lakhs a year) and of workers (rupees an hour)."""
    job = _job(spark, base_dir)
    pay = [("applicants", "median_ctc_lpa", job.applicants, "ctc_lpa"),
           ("workers", "median_rate_hourly_inr", job.workers, "rate_hourly_inr")]
    rows = [frame.where(F.col(value).isNotNull())
            .select(F.explode(F.array_distinct("skills")).alias("skill"), "city",
                    *(F.col(value).cast("double").alias(v) if v == value else F.lit(None).cast("double").alias(v)
                      for *_, v in pay))
            for *_, frame, value in pay]
    # The median keeps a count per distinct value, which tasks combine before
    # the shuffle, so a common skill costs as many entries as it has pay levels.
    return rows[0].unionByName(rows[1]).groupBy("skill", "city").agg(*(
        c for count, median, _, value in pay
        for c in (F.count(value).alias(count), F.median(value).alias(median))))
