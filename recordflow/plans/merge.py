"""The merge job: three raw people exports to one master record per person,
stored source tables with person ids, and an issue log.

Stages (each built once, on first use):

1. number and clean each export, dropping repeated headers, blank and shifted
   rows and within-source duplicates;
2. stack the surviving rows as graph nodes and link rows sharing a phone or
   an email;
3. find connected components, number the clusters by first appearance;
4. build master records and the issue ledger.

Row numbering and every connected-components round write a reliable
checkpoint, so the stages after them read short lineages.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.clean import skills_text
from recordflow.operators import audits as A
from recordflow.operators import conform as K
from recordflow.operators import master as M
from recordflow.operators import resolve as R
from recordflow.session import scratch_path
from recordflow.sources.scratch import materialize
from recordflow.sources.tables import PEOPLE_TABLES, PeopleExports, read_table

STORED_APPLICANT_COLUMNS = ["row_id", "person_id", "raw_name", "email", "phone", "city",
                            "experience_years", "ctc_lpa", "applied_date", "skills"]
STORED_WORKER_COLUMNS = ["row_id", "person_id", "raw_name", "name", "email", "city",
                         "rate_hourly_inr", "status", "skills"]
STORED_CONTACT_COLUMNS = ["row_id", "person_id", "raw_name", "name", "phone", "city",
                          "verified", "projects_completed"]


class MergeJob:
    """Lazily built stages of the merge over one set of raw exports."""

    def __init__(self, exports: PeopleExports, labels: K.SourceLabels = K.DEFAULT_LABELS,
                 collapse_keyless: bool = False, max_rounds: int = R.MAX_ROUNDS):
        self.exports = exports
        self.labels = labels
        self.collapse_keyless = collapse_keyless
        self.max_rounds = max_rounds
        # Run figures, such as the connected-component rounds used.
        self.stats: dict = {}
        self._capped: dict[int, DataFrame] = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, **options) -> MergeJob:
        return cls(PeopleExports.from_dir(spark, base_dir), **options)

    def output_path(self, name: str) -> str:
        """A fresh folder under the session's checkpoint folder."""
        return scratch_path(self.exports.applicants.sparkSession, name)

    # -- stage 1: conform ------------------------------------------------
    @cached_property
    def row_positions(self) -> DataFrame:
        """``set, row_pos, idx`` of every numbered row of the three exports."""
        ex = self.exports
        return K.number_exports(ex.applicants, ex.workers, ex.contacts)

    @cached_property
    def applicants_prepared(self) -> DataFrame:
        return K.prepare_applicants(self.exports.applicants, self.row_positions, self.labels)

    @cached_property
    def workers_prepared(self) -> DataFrame:
        return K.prepare_workers(self.exports.workers, self.row_positions, self.labels)

    @cached_property
    def contacts_prepared(self) -> DataFrame:
        return K.prepare_contacts(self.exports.contacts, self.row_positions, self.labels)

    @cached_property
    def header_lines(self) -> DataFrame:
        return K.header_lines(self.exports.contacts, self.row_positions)

    def row_ids(self) -> DataFrame:
        """``source, row_pos, row_id`` of every row that gets an id."""
        lab = self.labels
        sets = [(K.APPLICANT_SET, lab.applicants, lab.applicant_prefix),
                (K.WORKER_SET, lab.workers, lab.worker_prefix),
                (K.CONTACT_SET, lab.contacts, lab.contact_prefix)]
        source = F.lit(None).cast("string")
        prefix = F.lit(None).cast("string")
        for set_id, label, pre in reversed(sets):
            source = F.when(F.col("set") == set_id, F.lit(label)).otherwise(source)
            prefix = F.when(F.col("set") == set_id, F.lit(pre)).otherwise(prefix)
        return (self.row_positions.where(F.col("set") != K.CONTACT_LINE_SET)
                .select(source.alias("source"), "row_pos",
                        F.concat(prefix, F.col("idx").cast("string")).alias("row_id")))

    @cached_property
    def duplicate_groups(self) -> DataFrame:
        return K.duplicate_groups(self.applicants_prepared, self.collapse_keyless)

    @cached_property
    def applicants(self) -> DataFrame:
        return K.conform_applicants(self.applicants_prepared, self.collapse_keyless)

    @cached_property
    def workers(self) -> DataFrame:
        return K.conform_workers(self.workers_prepared)

    @cached_property
    def contacts(self) -> DataFrame:
        return K.conform_contacts(self.contacts_prepared)

    @cached_property
    def quarantine(self) -> DataFrame:
        return K.quarantine_shifted_rows(self.workers_prepared)

    # -- stage 2 and 3: link and cluster ---------------------------------
    @cached_property
    def nodes(self) -> DataFrame:
        """The stacked surviving rows, stored once: linking, clustering,
        master records and attaching ids all read this table, so the
        de-duplication aggregate is not recomputed in each branch."""
        return materialize(
            R.stack_sources(self.applicants, self.workers, self.contacts, self.labels), "nodes")

    @cached_property
    def resolved(self) -> DataFrame:
        return R.resolve_entities(self.nodes, max_rounds=self.max_rounds, stats=self.stats)

    @cached_property
    def clusters(self) -> DataFrame:
        return R.number_persons(self.resolved)

    def capped_resolution(self, cap: int) -> DataFrame:
        """Clusters as :attr:`resolved`, but keys carried by more than
        ``cap`` nodes make no links (built once per cap)."""
        if cap not in self._capped:
            self._capped[cap] = R.resolve_entities(self.nodes, cap=cap, max_rounds=self.max_rounds)
        return self._capped[cap]

    def capped_persons(self, cap: int) -> DataFrame:
        """The persons table built from :meth:`capped_resolution`."""
        resolved = self.capped_resolution(cap)
        members = self.nodes.join(resolved.select("ord", "root"), "ord")
        per_cluster = M.master_records(members, group="root")
        numbered = R.number_persons(resolved).select("root", "person_id")
        return M.persons_table(per_cluster.join(numbered, "root").drop("root"))

    @cached_property
    def assigned(self) -> DataFrame:
        """Every node with ``root, cluster, person_id``, stored once: the source
        tables and master records all read it."""
        return materialize(R.attach_person_ids(self.resolved, self.clusters), "assigned")

    # -- stage 4: master records and issues ------------------------------
    @cached_property
    def master(self) -> DataFrame:
        return M.master_records(self.nodes.join(self.assigned.select("ord", "person_id"), "ord"))

    @cached_property
    def persons(self) -> DataFrame:
        return M.persons_table(self.master)

    def _person_ids(self) -> DataFrame:
        return self.assigned.select("row_id", "person_id")

    @cached_property
    def stored_applicants(self) -> DataFrame:
        # Only rows that survive de-duplication have a person, so this join drops the others.
        return (K.applicant_fields(self.applicants_prepared).join(self._person_ids(), "row_id")
                .withColumn("skills", skills_text(F.col("skills")))
                .select(*STORED_APPLICANT_COLUMNS))

    @cached_property
    def stored_workers(self) -> DataFrame:
        return (self.workers.join(self._person_ids(), "row_id")
                .withColumn("skills", skills_text(F.col("skills")))
                .select(*STORED_WORKER_COLUMNS))

    @cached_property
    def stored_contacts(self) -> DataFrame:
        return self.contacts.join(self._person_ids(), "row_id").select(*STORED_CONTACT_COLUMNS)

    @cached_property
    def name_collisions(self) -> DataFrame:
        return A.name_collisions(self.contacts_prepared)

    @cached_property
    def issue_frames(self) -> dict[str, DataFrame]:
        lab = self.labels
        kept_workers = K.kept_workers(self.workers_prepared)
        return {
            "duplicated_header_mid_file": A.header_issues(self.header_lines, lab.contacts),
            "blank_row": A.blank_row_issues(self.workers_prepared, lab.workers),
            "column_shifted_row": A.shifted_row_issues(self.quarantine, lab.workers),
            "unparseable_date": A.audit_dates(self.applicants_prepared, lab.applicants),
            "invalid_phone": A.union_issues(
                A.audit_phones(self.applicants_prepared, lab.applicants, "phone"),
                A.audit_phones(self.contacts_prepared, lab.contacts, "phone_number")),
            "inconsistent_units": A.union_issues(
                A.audit_salary_units(self.applicants_prepared, lab.applicants),
                A.audit_rate_units(kept_workers, lab.workers)),
            "inconsistent_casing": A.union_issues(
                A.audit_status_casing(kept_workers, lab.workers),
                A.audit_email_casing(kept_workers, lab.workers),
                A.audit_verified_casing(self.contacts_prepared, lab.contacts)),
            "duplicate_row_within_source": A.audit_duplicates(
                self.duplicate_groups, self.applicants_prepared, lab.applicants),
            "name_collision_different_people": A.name_collision_issues(
                self.name_collisions, lab.contacts),
        }

    @cached_property
    def issues(self) -> DataFrame:
        """All findings, stored once: the issue log and the stored tables both read them."""
        return materialize(A.union_issues(*self.issue_frames.values()), "issues")

    def summary(self) -> DataFrame:
        """One row of headline counts."""
        return headline_counts(self.applicants, self.workers, self.contacts, self.persons, self.issues)

    def row_fates(self) -> DataFrame:
        """Fate of every raw row: kept, header, blank, shifted or duplicate."""
        lab = self.labels
        kept_app = self.applicants.select("row_pos").withColumn("kept", F.lit(True))
        app = (self.applicants_prepared.select("row_pos", "row_id")
               .join(kept_app, "row_pos", "left")
               .select(F.lit(lab.applicants).alias("source"), "row_pos", "row_id",
                       F.when(F.col("kept"), "kept").otherwise("duplicate").alias("fate")))
        wrk = self.workers_prepared.select(
            F.lit(lab.workers).alias("source"), "row_pos", "row_id",
            F.when(F.col("is_blank"), "blank").when(F.col("is_shifted"), "shifted")
            .otherwise("kept").alias("fate"))
        con = self.contacts_prepared.select(
            F.lit(lab.contacts).alias("source"), "row_pos", "row_id", F.lit("kept").alias("fate"))
        hdr = self.header_lines.select(
            F.lit(lab.contacts).alias("source"), "row_pos",
            F.lit(None).cast("string").alias("row_id"), F.lit("header").alias("fate"))
        return app.unionByName(wrk).unionByName(con).unionByName(hdr)


def headline_counts(applicants: DataFrame, workers: DataFrame, contacts: DataFrame,
                    persons: DataFrame, issues: DataFrame) -> DataFrame:
    """One row of counts, from one aggregation over a union of tagged rows: no
    join, and each task counts its share before the single-row merge."""
    tables = {"applicants": applicants, "workers": workers, "contacts": contacts, "persons": persons,
              "issues": issues}
    rows = reduce(DataFrame.unionByName, (
        df.select(F.lit(kind).alias("kind"),
                  (F.col("source_count") >= 2 if kind == "persons" else F.lit(False)).alias("several"))
        for kind, df in tables.items()))
    counts = {kind: F.count_if(F.col("kind") == kind).cast("long").alias(kind) for kind in tables}
    last = counts.pop("issues")
    return rows.agg(*counts.values(), F.count_if("several").cast("long").alias("multi_source_persons"), last)


# One job per session and state of the exports: the stored stages are reused by
# every result that is asked for until a file changes.
_JOBS: dict[tuple[int, str], tuple[tuple, MergeJob]] = {}


def _state(spark: SparkSession, base_dir: str) -> tuple:
    """Row count and a checksum of the names, sizes and times of the exports'
    files. Reads no column."""
    files = [read_table(spark, base_dir, name).select("_metadata") for name in PEOPLE_TABLES]
    mark = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.file_size",
                             "_metadata.file_modification_time"), F.lit(1 << 20))
    return tuple(files[0].unionAll(files[1]).unionAll(files[2]).agg(F.count(mark), F.sum(mark)).first())


def merge_job(spark: SparkSession, base_dir: str) -> MergeJob:
    """The shared :class:`MergeJob` of ``base_dir`` in this session; a new one
    once an export has changed."""
    key, state = (id(spark.sparkContext._jsc), base_dir.rstrip("/")), _state(spark, base_dir)
    if key not in _JOBS or _JOBS[key][0] != state:
        _JOBS[key] = state, MergeJob.from_dir(spark, base_dir)
    return _JOBS[key][1]
