"""Stored persons that keep their ids while new exports arrive.

A full merge numbers everybody anew, which breaks tags and other references. The
store instead links new rows to the persons it has: it keeps the person behind
every phone and email, looks up the keys of the new rows there, and finds the
components of new rows and the persons they touch. Stored rows take no part in
that, so an update costs as much as the new export and the persons it touches.
Spark sends the new keys to the stored ones, not the other way round, as long as
they are few enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import master as M
from recordflow.operators import resolve as R
from recordflow.operators.numbering import dense_index
from recordflow.plans.merge import merge_job
from recordflow.sources.scratch import materialize
from recordflow.sources.snapshot import Snapshot

# New rows are graph nodes above all person numbers, so that a component's
# smallest node is the person with the smallest number if it has any.
NEW = 1 << 62
_KEY = ["key_type", "key"]


def link_new_rows(rows: DataFrame, person_keys: DataFrame, last: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Persons of new ``rows`` (as :func:`~recordflow.operators.resolve.stack_sources`
    gives them): ``ord, person``; the persons that they join to others: ``person,
    replaced_by``; and the new keys: ``key_type, key, ord``.

    ``person_keys`` (``key_type, key, person``) holds each known key once. A component
    keeps the smallest number of its persons. One without any gets a number after
    ``last``, in the order of first rows."""
    keys = R.node_keys(rows)
    firsts = materialize(R.key_stats(keys).select(*_KEY, "first_ord"), "new_keys")
    known = materialize(person_keys.join(firsts, _KEY), "known_keys")
    among_new = (keys.join(firsts, _KEY).where("ord != first_ord")
                 .select((F.col("ord") + NEW).alias("src"), (F.col("first_ord") + NEW).alias("dst")))
    to_known = known.select((F.col("first_ord") + NEW).alias("src"), F.col("person").alias("dst"))
    roots = materialize(R.connected_components(among_new.unionByName(to_known)), "touched_persons")
    of_rows = roots.where(F.col("node") >= NEW).select((F.col("node") - NEW).alias("ord"), "root")
    placed = materialize(rows.select("ord").join(of_rows, "ord", "left")
                         .withColumn("root", F.coalesce("root", F.col("ord") + NEW)), "placed_rows")
    fresh = (dense_index(placed.where(F.col("root") == F.col("ord") + NEW).select("root"), ["root"], "at")
             .select("root", (F.col("at") + last + 1).alias("person")))
    persons = materialize(placed.join(fresh, "root", "left")
                          .select("ord", F.coalesce("person", "root").alias("person")), "persons_of_rows")
    joined = (roots.where((F.col("node") < NEW) & (F.col("node") != F.col("root")))
              .select(F.col("node").alias("person"), F.col("root").alias("replaced_by")))
    return persons, joined, firsts.join(known, _KEY, "left_anti").withColumnRenamed("first_ord", "ord")


def _replace(table: DataFrame, joined: DataFrame, column: str = "person") -> DataFrame:
    """``table`` with the persons in ``column`` replaced where they were joined to
    others."""
    moved = joined.select(F.col("person").alias(column), F.col("replaced_by").alias("__now"))
    return (table.join(moved, column, "left").withColumn(column, F.coalesce("__now", column))
            .select(*table.columns))


class PersonStore:
    """Under one folder: ``rows``, the linked rows with their ``person`` and the
    ``previous`` one; ``persons``, their master records; ``person_keys``, the person
    behind each phone and email; and ``retired`` persons with those that replace
    them. Persons are numbers there; the readers below return ids."""

    def __init__(self, root: str):
        self.snapshot = Snapshot(root)

    def create(self, rows: DataFrame) -> None:
        """Start with the persons of ``rows``."""
        spark = rows.sparkSession
        self._update(rows, {
            "rows": rows.limit(0).select("*", *(F.lit(None).cast("long").alias(c) for c in ("person", "previous"))),
            "persons": None,
            "person_keys": spark.createDataFrame([], "key_type string, key string, person long"),
            "retired": spark.createDataFrame([], "person long, replaced_by long")})

    def add(self, rows: DataFrame) -> None:
        """Link newly arrived ``rows`` to the stored persons. Readers see all tables
        change at once."""
        self._update(rows, {t: self.snapshot.read(t) for t in ("rows", "persons", "person_keys", "retired")})

    def _update(self, rows: DataFrame, stored: dict[str, DataFrame | None]) -> None:
        given = stored["rows"].select("person").unionByName(stored["retired"].select("person"))
        last = given.agg(F.max("person")).first()[0] or 0
        persons, joined, new_keys = link_new_rows(rows, stored["person_keys"], last)
        new_rows = rows.join(persons, "ord").withColumn("previous", F.lit(None).cast("long"))
        old_rows = _replace(stored["rows"].withColumn("previous", F.col("person")), joined)
        all_rows = old_rows.unionByName(new_rows)
        changed = materialize(persons.select("person").unionByName(joined.select("person"))
                              .unionByName(joined.select(F.col("replaced_by").alias("person"))).distinct(), "changed_persons")
        masters = M.persons_table(M.master_records(all_rows.join(changed, "person", "left_semi"), group="person")
                                  .withColumnRenamed("person", "person_id")).withColumnRenamed("person_id", "person")
        if stored["persons"] is not None:
            masters = stored["persons"].join(changed, "person", "left_anti").unionByName(masters)
        self.snapshot.replace({
            "rows": all_rows,
            "persons": masters,
            "person_keys": _replace(stored["person_keys"], joined).unionByName(
                new_keys.join(persons, "ord").select(*_KEY, "person")),
            "retired": _replace(stored["retired"], joined, "replaced_by").unionByName(joined)})

    def persons(self) -> DataFrame:
        """One master record per person, as a full merge builds it."""
        persons = self.snapshot.read("persons")
        return persons.select(_id("person").alias("person_id"), *(c for c in persons.columns if c != "person"))

    def rows(self) -> DataFrame:
        """``row_id``, the ``previous_id`` of rows that were stored before the last
        update, and ``person_id``."""
        return self.snapshot.read("rows").select("row_id", _id("previous").alias("previous_id"),
                                                 _id("person").alias("person_id"))

    def retired(self) -> DataFrame:
        """Every ``retired_id`` with the ``person_id`` that replaces it."""
        return self.snapshot.read("retired").select(_id("person").alias("retired_id"),
                                                    _id("replaced_by").alias("person_id"))


def _id(column: str) -> Column:
    return F.when(F.col(column).isNotNull(), R.person_id(F.col(column)))


def update_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the persons of workers and contacts, then link the applicants to them:
    ``row_id, previous_id, person_id`` of every row."""
    job = merge_job(spark, base_dir)
    late = F.col("source") == job.labels.applicants
    store = PersonStore(job.output_path("person_store"))
    store.create(job.nodes.where(~late))
    store.add(job.nodes.where(late))
    return store.rows()
