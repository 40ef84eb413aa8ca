"""Conform the three people exports: number rows, drop repeated headers,
blank and shifted rows, clean every field and drop within-source duplicates.

Each ``prepare_*`` function returns every row of its export that gets a row
id, with the raw columns, the cleaned columns and flags; the ``conform_*``
functions select the stored columns of the rows that survive. Audits read the
prepared frames, so the cleaning expressions are written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions import clean as C
from recordflow.operators.numbering import dense_index
from recordflow.sources.scratch import materialize

APPLICANT_COLUMNS = ["full_name", "email", "phone", "city", "experience_years",
                     "current_ctc", "applied_date", "skills"]
WORKER_COLUMNS = ["email_id", "worker_name", "rate", "location", "status", "skill_tags"]
CONTACT_COLUMNS = ["name", "phone_number", "city", "verified", "projects_completed"]
# The header line of the contacts export, as it reappears mid-file.
CONTACT_HEADER = {"name": "Name", "phone_number": "Phone Number", "city": "City",
                  "verified": "Verified", "projects_completed": "Projects Completed"}

# An email-shaped value, matched in full against the raw text.
EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"


@dataclass(frozen=True)
class SourceLabels:
    """Label and row-id prefix of each source, in priority order."""

    applicants: str = "applicants"
    workers: str = "workers"
    contacts: str = "contacts"
    applicant_prefix: str = "s1_"
    worker_prefix: str = "s2_"
    contact_prefix: str = "s3_"

    def rank(self, source: str) -> int:
        return [self.applicants, self.workers, self.contacts].index(source)


DEFAULT_LABELS = SourceLabels()


def _row_id(prefix: str, idx: str = "idx") -> Column:
    return F.concat(F.lit(prefix), F.col(idx).cast("string"))


def assign_row_ids(df: DataFrame, prefix: str, order: str = "row_pos") -> DataFrame:
    """Add ``row_id``: ``prefix`` and the row's 0-based position in ``order``."""
    return (dense_index(df, [order], "idx")
            .withColumn("row_id", _row_id(prefix))
            .drop("idx"))


# Numbered sets of :func:`number_exports`.
APPLICANT_SET, WORKER_SET, CONTACT_SET, CONTACT_LINE_SET = 0, 1, 2, 3


def number_exports(applicants: DataFrame, workers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Positions of every row in one range-partitioned pass: ``set, row_pos,
    idx``. Sets are the applicants, the workers (blank and shifted rows
    included), the contacts other than repeated headers, and all contact
    lines (for the line numbers of repeated headers). Only the narrow
    ``row_pos`` column is shuffled."""
    def part(df, set_id, where=None):
        rows = df if where is None else df.where(where)
        return rows.select(F.lit(set_id).alias("set"), "row_pos")
    narrow = (part(applicants, APPLICANT_SET)
              .unionByName(part(workers, WORKER_SET))
              .unionByName(part(contacts, CONTACT_SET, ~is_contact_header(contacts)))
              .unionByName(part(contacts, CONTACT_LINE_SET)))
    return dense_index(narrow, ["row_pos"], "idx", group="set")


def _numbered(raw: DataFrame, ids: DataFrame, set_id: int, prefix: str) -> DataFrame:
    """A raw export with the ``row_id`` of each row. The join comes before any
    cleaning, so only raw columns are shuffled, and the shuffle deals an export in
    one file over all tasks."""
    own = ids.where(F.col("set") == set_id).select("row_pos", _row_id(prefix).alias("row_id"))
    return raw.join(own.hint("shuffle_hash"), "row_pos")


def is_contact_header(df: DataFrame) -> Column:
    """True for a contact row that repeats the header line exactly."""
    cond = F.lit(True)
    for col, text in CONTACT_HEADER.items():
        cond = cond & F.col(col).eqNullSafe(F.lit(text))
    return cond


def header_lines(contacts: DataFrame, ids: DataFrame) -> DataFrame:
    """Header rows repeated inside the contacts export with their line
    number: 2 plus the number of rows before them (the file's first line is
    the real header)."""
    lines = ids.where(F.col("set") == CONTACT_LINE_SET).select("row_pos", "idx")
    return (contacts.where(is_contact_header(contacts)).select("row_pos")
            .join(lines, "row_pos")
            .select("row_pos", (F.col("idx") + 2).alias("line")))


def prepare_applicants(raw: DataFrame, ids: DataFrame,
                       labels: SourceLabels = DEFAULT_LABELS) -> DataFrame:
    """Every applicant row with row id and cleaned fields, stored once in
    the checkpoint folder; audits and conforming read the stored copy."""
    salary = C.unify_salary(F.col("current_ctc"))
    cleaned = _numbered(raw, ids, APPLICANT_SET, labels.applicant_prefix).select(
        "row_id", "row_pos", *APPLICANT_COLUMNS,
        C.clean_name(F.col("full_name")).alias("clean_name"),
        C.clean_email(F.col("email")).alias("clean_email"),
        C.clean_phone(F.col("phone")).alias("clean_phone"),
        C.clean_city(F.col("city")).alias("clean_city"),
        C.plain_decimal(F.col("experience_years")).alias("clean_experience"),
        salary.alias("salary"),
        C.clean_dates(F.col("applied_date")).alias("clean_date"),
        C.clean_skills(F.col("skills")).alias("clean_skills"),
    )
    return materialize(cleaned, "prepared")


def duplicate_groups(applicants: DataFrame, collapse_keyless: bool = False) -> DataFrame:
    """Groups of applicant rows with equal clean email and phone (null equal
    to null): ``keep_pos`` (the earliest row_pos, which survives), ``n``.

    Rows with neither key form no group unless ``collapse_keyless``. The
    aggregation is partial per task, so a hot key pair costs no more than a
    small one."""
    rows = applicants
    if not collapse_keyless:
        rows = rows.where(F.col("clean_email").isNotNull() | F.col("clean_phone").isNotNull())
    return (rows.groupBy("clean_email", "clean_phone")
            .agg(F.min("row_pos").alias("keep_pos"), F.count(F.lit(1)).alias("n")))


def dedupe_keep_first(applicants: DataFrame, collapse_keyless: bool = False) -> DataFrame:
    """Applicant rows that survive de-duplication: the earliest row of each
    (email, phone) group, and every row with neither key unless
    ``collapse_keyless``. Joins back on the unique ``row_pos``, never on the
    possibly hot key pair."""
    keep = duplicate_groups(applicants, collapse_keyless).select(F.col("keep_pos").alias("row_pos"))
    kept = applicants.join(keep, "row_pos", "left_semi")
    if collapse_keyless:
        return kept
    keyless = applicants.where(F.col("clean_email").isNull() & F.col("clean_phone").isNull())
    return kept.unionByName(keyless)


def conform_applicants(prepared: DataFrame, collapse_keyless: bool = False) -> DataFrame:
    """Stored applicant columns of the rows kept by :func:`dedupe_keep_first`."""
    return applicant_fields(dedupe_keep_first(prepared, collapse_keyless))


def applicant_fields(prepared: DataFrame) -> DataFrame:
    """The cleaned columns of prepared applicant rows under their stored names."""
    return prepared.select(
        "row_id", "row_pos",
        F.col("full_name").alias("raw_name"),
        F.col("clean_name").alias("name"),
        F.col("clean_email").alias("email"),
        F.col("clean_phone").alias("phone"),
        F.col("clean_city").alias("city"),
        F.col("clean_experience").alias("experience_years"),
        F.col("salary.value").alias("ctc_lpa"),
        F.col("clean_date").alias("applied_date"),
        F.col("clean_skills").alias("skills"),
    )


def prepare_workers(raw: DataFrame, ids: DataFrame,
                    labels: SourceLabels = DEFAULT_LABELS) -> DataFrame:
    """Every worker row (numbered before any drop) with blank and shifted
    flags and cleaned fields."""
    blank = F.lit(True)
    for col in WORKER_COLUMNS:
        blank = blank & F.col(col).isNull()
    shifted = ~blank & F.col("email_id").isNotNull() & ~F.col("email_id").rlike(EMAIL_SHAPE)
    rate = C.unify_rate(F.col("rate"))
    cleaned = _numbered(raw, ids, WORKER_SET, labels.worker_prefix).select(
        "row_id", "row_pos", *WORKER_COLUMNS,
        blank.alias("is_blank"),
        shifted.alias("is_shifted"),
        C.clean_name(F.col("worker_name")).alias("clean_name"),
        C.clean_email(F.col("email_id")).alias("clean_email"),
        C.clean_city(F.col("location")).alias("clean_city"),
        rate.alias("rate_parsed"),
        C.clean_status(F.col("status")).alias("clean_status"),
        C.clean_skills(F.col("skill_tags")).alias("clean_skills"),
    )
    return materialize(cleaned, "prepared")


def drop_blank_rows(prepared_workers: DataFrame) -> DataFrame:
    """Worker rows whose six data columns are not all null."""
    return prepared_workers.where(~F.col("is_blank"))


def quarantine_shifted_rows(prepared_workers: DataFrame) -> DataFrame:
    """Non-blank worker rows whose raw email is not email-shaped, with their
    raw columns. Nothing is repaired."""
    return prepared_workers.where(F.col("is_shifted")).select("row_id", "row_pos", *WORKER_COLUMNS)


def kept_workers(prepared_workers: DataFrame) -> DataFrame:
    return prepared_workers.where(~F.col("is_blank") & ~F.col("is_shifted"))


def conform_workers(prepared: DataFrame) -> DataFrame:
    """Stored worker columns of the rows that are neither blank nor shifted."""
    return kept_workers(prepared).select(
        "row_id", "row_pos",
        F.col("worker_name").alias("raw_name"),
        F.col("clean_name").alias("name"),
        F.col("clean_email").alias("email"),
        F.col("clean_city").alias("city"),
        F.col("rate_parsed.value").alias("rate_hourly_inr"),
        F.col("clean_status").alias("status"),
        F.col("clean_skills").alias("skills"),
    )


def drop_repeated_headers(raw_contacts: DataFrame) -> DataFrame:
    """Contact rows that do not repeat the header line, columns unchanged."""
    return raw_contacts.where(~is_contact_header(raw_contacts))


def prepare_contacts(raw: DataFrame, ids: DataFrame,
                     labels: SourceLabels = DEFAULT_LABELS) -> DataFrame:
    """Contact rows other than repeated headers, numbered after the headers
    are removed, with cleaned fields."""
    body = drop_repeated_headers(raw.select("row_pos", *CONTACT_COLUMNS))
    cleaned = _numbered(body, ids, CONTACT_SET, labels.contact_prefix).select(
        "row_id", "row_pos", *CONTACT_COLUMNS,
        C.clean_name(F.col("name")).alias("clean_name"),
        C.clean_phone(F.col("phone_number")).alias("clean_phone"),
        C.clean_city(F.col("city")).alias("clean_city"),
        C.clean_boolean(F.col("verified")).alias("clean_verified"),
        C.plain_whole_number(F.col("projects_completed")).alias("clean_projects"),
    )
    return materialize(cleaned, "prepared")


def conform_contacts(prepared: DataFrame) -> DataFrame:
    """Stored contact columns; repeated rows are all kept."""
    return prepared.select(
        "row_id", "row_pos",
        F.col("name").alias("raw_name"),
        F.col("clean_name").alias("name"),
        F.col("clean_phone").alias("phone"),
        F.col("clean_city").alias("city"),
        F.col("clean_verified").alias("verified"),
        F.col("clean_projects").alias("projects_completed"),
    )


def verify_shifted_duplicates(prepared_workers: DataFrame) -> DataFrame:
    """For each shifted worker row: its fields moved back one column
    (email_id takes worker_name, ..., skill_tags takes email_id), the
    recovered clean email, and whether a kept worker row has the same clean
    email, name, rate text, city, status and skills (null equal to null).

    A semi join on all six values finds the matches, so a repeated kept row
    never multiplies a quarantined one."""
    shifted = prepared_workers.where(F.col("is_shifted"))
    moved = dict(zip(WORKER_COLUMNS, WORKER_COLUMNS[1:] + WORKER_COLUMNS[:1]))
    recovered = shifted.select(
        "row_id",
        C.clean_email(F.col(moved["email_id"])).alias("k_email"),
        C.clean_name(F.col(moved["worker_name"])).alias("k_name"),
        F.col(moved["rate"]).alias("k_rate"),
        C.clean_city(F.col(moved["location"])).alias("k_city"),
        C.clean_status(F.col(moved["status"])).alias("k_status"),
        C.clean_skills(F.col(moved["skill_tags"])).alias("k_skills"))
    kept = kept_workers(prepared_workers).select(
        F.col("clean_email").alias("c_email"), F.col("clean_name").alias("c_name"),
        F.col("rate").alias("c_rate"), F.col("clean_city").alias("c_city"),
        F.col("clean_status").alias("c_status"), F.col("clean_skills").alias("c_skills"))
    fields = ["email", "name", "rate", "city", "status", "skills"]
    cond = [F.col(f"k_{f}").eqNullSafe(F.col(f"c_{f}")) for f in fields]
    matched = (recovered.join(kept, cond, "left_semi").select("row_id")
               .withColumn("is_duplicate", F.lit(True)))
    return (recovered.join(matched, "row_id", "left")
            .select("row_id", F.col("k_email").alias("recovered_email"),
                    F.coalesce("is_duplicate", F.lit(False)).alias("is_duplicate")))
