"""What a merge stores, and that it follows changes of its exports."""

import datetime
import glob
import os
import statistics

from recordflow.operators import audio
from recordflow.plans import people
from recordflow.plans.merge import merge_job
from recordflow.session import checkpoint_dir
from recordflow.sources import files


def test_failed_analyses_are_counted_by_utc_hour(spark):
    at = datetime.datetime(2024, 6, 1, 10, 20, tzinfo=datetime.timezone.utc)
    rows = spark.createDataFrame([("k", at, "empty")], "submission_key string, submitted_at timestamp, reject_reason string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        hours = audio.monitor_failed_analyses(rows, rows).selectExpr("unix_seconds(hour) h", "share").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in hours] == [(int(at.timestamp()) // 3600 * 3600, 1.0)]


def test_csv_exports_merge_like_tables(spark, tmp_path):
    # Made-up exports in the layout of the original files.
    (tmp_path / "applicants.csv").write_text(
        "Full Name,Email,Phone,City,Experience (Years),Current CTC,Applied Date,Skills\n"
        'ann lee,ann@x.in,98765 43210,Pune,3,5.5,2024-01-02,"SQL, Python"\n'
        'Bo Rai,N/A,N/A,"Old\nTown",1,4,2024-01-03,Excel\n'
        "Cy Das,NaN,null,Pune,1,4,2024-01-04,Excel\n")
    (tmp_path / "workers.csv").write_text(
        "email_id,worker_name,rate,location,status,skill_tags\n"
        "ANN@X.IN,Ann Lee,100/hr,pune,active,spark\n,,,,,\nAnn Lee,100/hr,pune,active,spark,ANN@X.IN\n")
    (tmp_path / "contacts.csv").write_text(
        "Name,Phone Number,City,Verified,Projects Completed\n"
        "ANN LEE,9876543210,Pune,Y,2\nName,Phone Number,City,Verified,Projects Completed\n")
    persons = people.merge_csv_exports(
        spark, *(f"{tmp_path}/{name}.csv" for name in ("applicants", "workers", "contacts"))).orderBy("person_id")
    assert [tuple(r) for r in persons.select("person_id", "name", "email", "skills", "source_count").collect()] == [
        ("P0001", "Ann Lee", "ann@x.in", "python, spark, sql", 3),
        ("P0002", "Bo Rai", None, "excel", 1), ("P0003", "Cy Das", None, "excel", 1)]


def test_csv_rows_keep_their_order_when_the_file_is_split(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("n\n" + "".join(f"{i}\n" for i in range(5000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        rows = files.read_csv_export(spark, f"{tmp_path}/rows.csv", ["n"], multi_line=False)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows.select("row_pos").distinct().count() == 5000
    assert [r["n"] for r in rows.orderBy("row_pos").collect()] == [str(i) for i in range(5000)]


def test_csv_fields_with_line_breaks_are_read_by_several_tasks(spark, tmp_path):
    # Made-up texts with quotes, commas and line breaks, some longer than a split.
    texts = ["plain", 'two\nlines, "quoted"', '"\n"', "", "\n\n,", "long\n" * 900, 'ends with "', "é\r\nx", " edge "]
    rows = [(str(i), texts[i * 7 % len(texts)], '5" pipe' if i % 3 else "x") for i in range(900)]
    quote = lambda text: '"' + text.replace('"', '""') + '"' if set(text) & set('",\n\r') else text
    (tmp_path / "rows.csv").write_bytes(
        ('n,"te\nxt",size\n' + "".join(f"{n},{quote(text)},{size}\n" for n, text, size in rows)).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        found = files.read_csv_export(spark, f"{tmp_path}/rows.csv", ["n", "text", "size"])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [tuple(r)[1:] for r in found.orderBy("row_pos").collect()] == [(n, text or None, size) for n, text, size in rows]
    assert len(found.inputFiles()) > 1


def test_findings_are_stored_once(spark, data_dir):
    issues = merge_job(spark, data_dir("odd")).issues
    assert issues.inputFiles() and all("/recordflow/issues/" in name for name in issues.inputFiles())


def test_pay_by_skill_is_an_exact_median(spark, data_dir):
    job = people._job(spark, data_dir("odd"))
    want = {}
    for at, frame, value in ((0, job.applicants, "ctc_lpa"), (1, job.workers, "rate_hourly_inr")):
        for r in frame.select("skills", "city", value).where(f"{value} is not null").collect():
            for skill in set(r["skills"] or []):
                want.setdefault((skill, r["city"]), ([], []))[at].append(float(r[value]))
    got = {(r["skill"], r["city"]): tuple(r)[2:] for r in people.pay_by_skill(spark, data_dir("odd")).collect()}
    assert got.keys() == want.keys()
    for key, pay in want.items():
        assert got[key] == tuple(x for values in pay for x in (
            len(values), statistics.median(values) if values else None)), key


def test_removed_rows_are_logged(spark, data_dir):
    folder = data_dir("sf0.001")
    root = checkpoint_dir(spark).removeprefix("file:") + "/recordflow"
    kept = people.drop_repeated_headers(spark, folder)
    logged = spark.read.json(max(glob.glob(f"{root}/header_issues/*"), key=os.path.getmtime))
    assert kept.count() + logged.count() == spark.read.parquet(f"{folder}/contact_rows.parquet").count()
    kept = people.drop_blank_rows(spark, folder)
    blank = spark.read.json(max(glob.glob(f"{root}/blank_row_issues/*"), key=os.path.getmtime)).first()["n_rows"]
    assert kept.count() + blank == spark.read.parquet(f"{folder}/worker_rows.parquet").count()
