"""Data-quality audits of the merge. Every audit returns rows of one issue
schema, so the ledger is a plain union:

``source, issue_type, column, row_id, line, n_rows, detail``

``line`` is set only for repeated header lines; ``n_rows`` is 1 for a
single-row finding and the number of rows covered otherwise. Audits that
summarise a column (units, casing) emit at most one row and only when the
data actually shows the problem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import strip

ISSUE_COLUMNS = ["source", "issue_type", "column", "row_id", "line", "n_rows", "detail"]


def _issue(source: str, issue_type: str, column: str | None, row_id: Column | None = None,
           line: Column | None = None, n_rows: Column | None = None,
           detail: Column | None = None) -> list[Column]:
    return [
        F.lit(source).alias("source"),
        F.lit(issue_type).alias("issue_type"),
        F.lit(column).cast("string").alias("column"),
        (row_id if row_id is not None else F.lit(None)).cast("string").alias("row_id"),
        (line if line is not None else F.lit(None)).cast("long").alias("line"),
        (n_rows if n_rows is not None else F.lit(1)).cast("long").alias("n_rows"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    ]


def header_issues(lines: DataFrame, source: str) -> DataFrame:
    """One ``duplicated_header_mid_file`` per repeated header line."""
    return lines.select(*_issue(
        source, "duplicated_header_mid_file", None, line=F.col("line"),
        detail=F.format_string("header line repeated at file line %d; row removed", F.col("line"))))


def blank_row_issues(prepared_workers: DataFrame, source: str) -> DataFrame:
    """One ``blank_row`` entry with the number of all-null rows, if any."""
    counted = prepared_workers.agg(F.count_if(F.col("is_blank")).alias("n"))
    return counted.where("n > 0").select(*_issue(
        source, "blank_row", None, n_rows=F.col("n"),
        detail=F.format_string("%d rows with every data column empty removed", F.col("n"))))


def shifted_row_issues(quarantine: DataFrame, source: str) -> DataFrame:
    """One ``column_shifted_row`` per quarantined row."""
    return quarantine.select(*_issue(
        source, "column_shifted_row", "email_id", row_id=F.col("row_id"),
        detail=F.format_string("email_id '%s' is not an email address; row set aside",
                               F.col("email_id"))))


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def audit_dates(prepared_applicants: DataFrame, source: str) -> DataFrame:
    """``unparseable_date`` per row with a date text but no parsed date."""
    bad = prepared_applicants.where(_filled(F.col("applied_date")) & F.col("clean_date").isNull())
    return bad.select(*_issue(
        source, "unparseable_date", "applied_date", row_id=F.col("row_id"),
        detail=F.format_string("applied_date '%s' matches no known layout", F.col("applied_date"))))


def audit_phones(prepared: DataFrame, source: str, raw_column: str) -> DataFrame:
    """``invalid_phone`` per row whose phone text does not reduce to ten
    digits. The row itself stays."""
    bad = prepared.where(_filled(F.col(raw_column)) & F.col("clean_phone").isNull())
    return bad.select(*_issue(
        source, "invalid_phone", raw_column, row_id=F.col("row_id"),
        detail=F.format_string("phone '%s' is not a ten-digit mobile number", F.col(raw_column))))


def _mixed_units(scales: Column, source: str, column: str, first: str, second: str,
                 counted: str, frame: DataFrame, what: str) -> DataFrame:
    stats = frame.agg(F.count_if(scales == first).alias("a"),
                      F.count_if(scales == second).alias("b"))
    n = F.col("a") if counted == first else F.col("b")
    return stats.where("a > 0 and b > 0").select(*_issue(
        source, "inconsistent_units", column, n_rows=n,
        detail=F.format_string(f"{what}: %d rows as {first}, %d as {second}",
                               F.col("a"), F.col("b"))))


def audit_salary_units(prepared_applicants: DataFrame, source: str) -> DataFrame:
    """Salary in both lakhs and rupees; n_rows counts the lakh figures.
    Counted over every applicant row, before duplicates are dropped."""
    return _mixed_units(F.col("salary.scale"), source, "current_ctc", "lpa", "raw_rupees",
                        "lpa", prepared_applicants, "pay mixes lakhs and rupees")


def audit_rate_units(kept_workers: DataFrame, source: str) -> DataFrame:
    """Rates both per hour and per month; n_rows counts the monthly ones."""
    return _mixed_units(F.col("rate_parsed.scale"), source, "rate", "per_hour", "per_month_k",
                        "per_month_k", kept_workers, "rates mix hourly and monthly")


def audit_status_casing(kept_workers: DataFrame, source: str) -> DataFrame:
    """Status spelled in several cases; n_rows counts rows not in lower case."""
    s = strip(F.col("status"))
    rows = kept_workers.select(s.alias("s")).where(F.col("s").isNotNull() & (F.col("s") != ""))
    per_word = rows.groupBy(F.lower("s").alias("k")).agg(
        F.count_distinct("s").alias("v"), F.count_if(F.col("s") != F.lower("s")).alias("n"))
    stats = per_word.agg(F.max("v").alias("v"), F.sum("n").alias("n"))
    return stats.where("v > 1").select(*_issue(
        source, "inconsistent_casing", "status", n_rows=F.col("n"),
        detail=F.format_string("status written in several cases; %d rows not lower case",
                               F.col("n"))))


def audit_email_casing(kept_workers: DataFrame, source: str) -> DataFrame:
    """Emails not in lower case; n_rows counts them."""
    e = F.col("email_id")
    counted = kept_workers.agg(F.count_if(e.isNotNull() & (e != F.lower(e))).alias("n"))
    return counted.where("n > 0").select(*_issue(
        source, "inconsistent_casing", "email_id", n_rows=F.col("n"),
        detail=F.format_string("%d email addresses not in lower case", F.col("n"))))


def audit_verified_casing(prepared_contacts: DataFrame, source: str) -> DataFrame:
    """Several spellings of one yes/no value; n_rows is the number of
    distinct spellings among rows that read as true or false."""
    rows = (prepared_contacts.where(F.col("clean_verified").isNotNull())
            .select("clean_verified", strip(F.col("verified")).alias("s")).distinct())
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.count_distinct("clean_verified").alias("values"))
    return stats.where("n > values").select(*_issue(
        source, "inconsistent_casing", "verified", n_rows=F.col("n"),
        detail=F.format_string("yes/no flag written %d different ways", F.col("n"))))


def audit_duplicates(groups: DataFrame, prepared_applicants: DataFrame, source: str) -> DataFrame:
    """``duplicate_row_within_source`` per group that loses rows, naming the
    kept (earliest) row and the group size."""
    dup = groups.where("n > 1").select(F.col("keep_pos").alias("row_pos"), "n")
    named = dup.join(prepared_applicants.select("row_pos", "row_id"), "row_pos")
    return named.select(*_issue(
        source, "duplicate_row_within_source", None, row_id=F.col("row_id"), n_rows=F.col("n"),
        detail=F.format_string("%d rows share email and phone; only %s kept",
                               F.col("n"), F.col("row_id"))))


def name_collisions(prepared_contacts: DataFrame) -> DataFrame:
    """Contact names carried by rows with two or more distinct phones:
    ``name, n_rows, phones, first_row_id``. Phones are reduced per
    (name, phone) first, so a common name costs one row per phone."""
    named = prepared_contacts.where(F.col("clean_name").isNotNull())
    per_phone = (named.groupBy("clean_name", "clean_phone")
                 .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row_pos", "row_id")).alias("first")))
    return (per_phone.groupBy("clean_name")
            .agg(F.sum("n").alias("n_rows"),
                 F.array_sort(F.collect_list("clean_phone")).alias("phones"),
                 F.min("first").alias("first"))
            .where(F.size("phones") >= 2)
            .select(F.col("clean_name").alias("name"), F.col("n_rows").cast("long"), "phones",
                    F.col("first.row_id").alias("first_row_id")))


def name_collision_issues(collisions: DataFrame, source: str) -> DataFrame:
    return collisions.select(*_issue(
        source, "name_collision_different_people", "name", row_id=F.col("first_row_id"),
        n_rows=F.col("n_rows"),
        detail=F.format_string("'%s' is used by %d rows with %d different phones; kept apart",
                               F.col("name"), F.col("n_rows"), F.size("phones"))))


def union_issues(*frames: DataFrame) -> DataFrame:
    out = frames[0].select(*ISSUE_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*ISSUE_COLUMNS))
    return out


def issue_summary(issues: DataFrame) -> DataFrame:
    """Issue rows and covered rows per (source, issue_type)."""
    return (issues.groupBy("source", "issue_type")
            .agg(F.count(F.lit(1)).cast("long").alias("entries"),
                 F.sum("n_rows").cast("long").alias("rows_covered")))
