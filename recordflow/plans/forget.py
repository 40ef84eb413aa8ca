"""Erase people who ask to be forgotten from every stored table.

Nobody else changes: persons keep their ids, and only those who lose a row get a new
master record. The tables are published together as new versions. As everywhere in the
library, older versions and logs stay on disk, so whoever runs the storage has to remove
them to end an erasure.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions import clean as C
from recordflow.operators import audio as AO
from recordflow.operators import master as M
from recordflow.operators import resolve as R
from recordflow.operators.conform import WORKER_COLUMNS
from recordflow.plans.merge import MergeJob
from recordflow.plans.people import KEY_CAP, store_merge
from recordflow.sources.scratch import materialize
from recordflow.sources.snapshot import Snapshot

log = logging.getLogger(__name__)

_KEY = ["key_type", "key"]


def store_all(job: MergeJob, recordings: DataFrame) -> Snapshot:
    """Everything that is kept about people in one snapshot: the tables of
    :func:`~recordflow.plans.people.store_merge`, and ``issues``, ``recording_metrics``
    and ``recording_rejects``."""
    snap = store_merge(job)
    metrics, rejects = AO.analyze(recordings)
    snap.replace({"issues": job.issues, "recording_metrics": AO.submission_rows(metrics), "recording_rejects": rejects})
    return snap


def _named_rows(job: MergeJob, requests: DataFrame, cap: int) -> tuple[DataFrame, DataFrame]:
    """Rows to erase (``ord, row_id``), and refused requests (``key_type, key, n_rows``)."""
    keys = R.node_keys(job.nodes)
    wanted = materialize(requests.select(*_KEY).distinct(), "requests")
    asked = materialize(keys.join(wanted, _KEY, "left_semi").groupBy(*_KEY)
                        .agg(F.count(F.lit(1)).alias("n_rows")), "requested_keys")
    resolved = job.capped_resolution(cap)
    clusters = (keys.join(asked.where(F.col("n_rows") <= cap), _KEY, "left_semi").select("ord")
                .join(resolved, "ord").select("root").distinct())
    rows = materialize(resolved.join(clusters, "root", "left_semi").select("ord", "row_id"), "erased_rows")
    return rows, asked.where(F.col("n_rows") > cap)


def _traces(job: MergeJob, quarantine: DataFrame, erased: DataFrame, lost: DataFrame) -> DataFrame:
    """``row_id`` of the erased rows, of repeated applicant rows that were dropped in
    favour of one, and of quarantined rows with a lost key in any column."""
    prepared = job.applicants_prepared.select("row_id", "clean_email", "clean_phone")
    kept = prepared.join(erased, "row_id", "left_semi").select(F.col("clean_email").alias("e"), F.col("clean_phone").alias("p"))
    repeated = prepared.join(kept, F.col("clean_email").eqNullSafe(F.col("e")) & F.col("clean_phone").eqNullSafe(F.col("p")),
                             "left_semi").select("row_id")
    fields = quarantine.select("row_id", F.explode(F.array(*WORKER_COLUMNS)).alias("field"))
    slipped = (fields.select("row_id", F.lit("email").alias("key_type"), C.clean_email(F.col("field")).alias("key"))
               .unionByName(fields.select("row_id", F.lit("phone").alias("key_type"),
                                          C.clean_phone(F.col("field")).alias("key")))
               .join(lost, _KEY, "left_semi").select("row_id"))
    return materialize(erased.select("row_id").unionByName(repeated).unionByName(slipped).distinct(), "traces")


def forget_people(snap: Snapshot, job: MergeJob, recordings: DataFrame, requests: DataFrame,
                  cap: int = KEY_CAP) -> DataFrame:
    """Erase whoever carries the phones and emails in ``requests`` (``key_type, key``) from
    ``snap``, which :func:`store_all` wrote for ``job`` and ``recordings``, and return the
    persons that are left.

    All rows linked to a requested key go, where keys on more than ``cap`` rows link nobody.
    A request for such a key names nobody either: it is refused and listed in the table
    ``refused_requests``. Requests for unknown keys change nothing. With the rows go their
    findings in the issue log, quarantined rows that hold a phone or email which nobody left
    carries, and recordings sent from such a phone. Findings that only count rows stay as
    they were found."""
    erased, refused = _named_rows(job, requests, cap)
    is_erased = F.coalesce("erased", F.lit(False))
    lost = materialize(
        R.node_keys(job.nodes).join(erased.select("ord", F.lit(True).alias("erased")), "ord", "left")
        .groupBy(*_KEY).agg(F.bool_and(is_erased).alias("lost")).where("lost").select(*_KEY), "lost_keys")

    ids = job.assigned.select("ord", "person_id")
    touched = materialize(ids.join(erased, "ord", "left_semi").select("person_id").distinct(), "touched_persons")
    left = (job.nodes.join(erased, "ord", "left_anti")
            .join(ids.join(touched, "person_id", "left_semi"), "ord"))
    persons = (snap.read("persons").join(touched, "person_id", "left_anti")
               .unionByName(M.persons_table(M.master_records(left))))

    traces = _traces(job, snap.read("quarantine"), erased, lost)
    phones = lost.where("key_type = 'phone'").select(F.col("key").alias("clean"))
    sent = materialize(recordings.select("submission_key", C.clean_phone(F.col("phone")).alias("clean"))
                       .join(phones, "clean", "left_semi").select("submission_key"), "erased_recordings")
    without = lambda table, rows, key: snap.read(table).join(rows, key, "left_anti")
    snap.replace({
        "persons": persons,
        **{t: without(t, traces, "row_id") for t in ("applicants", "workers", "contacts", "quarantine", "issues")},
        **{t: without(t, sent, "submission_key") for t in ("recording_metrics", "recording_rejects")},
        "refused_requests": refused.join(lost, _KEY, "left_anti")})
    log.info("%d requests refused, see %s", snap.read("refused_requests").count(), snap.path("refused_requests"))
    return snap.read("persons")
