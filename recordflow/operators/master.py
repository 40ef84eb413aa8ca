"""Master records: one row per person built from the person's source rows.

Every field survives independently: it is the first non-null value in
(source priority, row order). All per-person work is one partial
aggregation, so a giant cluster is combined per task before it is shuffled;
skill lists are exploded first, so a person's collected set holds distinct
skills only, never one list per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.clean import person_skills_text

MASTER_FIELDS = ("name", "email", "phone", "city")


def first_present(value: str, order: str = "ord") -> Column:
    """Value of the earliest row where ``value`` is not null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def master_records(members: DataFrame, group: str = "person_id") -> DataFrame:
    """Per ``group``: first present name, email, phone and city, the sorted
    distinct skills, and the sorted distinct sources with their count.

    ``members`` holds one row per node with ``ord, source, name, email,
    phone, city, skills`` and the group column."""
    exploded = members.select(group, "ord", "source", *MASTER_FIELDS,
                              F.posexplode_outer("skills").alias("at", "skill"))
    # The aggregation may sort these rows, so only a node's first one repeats its texts.
    exploded = exploded.select(group, "ord", "skill", *(
        F.when(F.coalesce("at", F.lit(0)) == 0, F.col(c)).alias(c) for c in ("source", *MASTER_FIELDS)))
    return (exploded.groupBy(group)
            .agg(*[first_present(f).alias(f) for f in MASTER_FIELDS],
                 F.array_sort(F.collect_set("skill")).alias("skills"),
                 F.array_sort(F.collect_set("source")).alias("sources")))


def persons_table(master: DataFrame) -> DataFrame:
    """The stored persons form: skills and sources as text, source_count."""
    return master.select(
        "person_id", *MASTER_FIELDS,
        person_skills_text(F.col("skills")).alias("skills"),
        F.array_join("sources", ", ").alias("sources"),
        F.size("sources").cast("int").alias("source_count"))


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """How many persons have exactly k nodes, for every k present."""
    sizes = assigned.groupBy("person_id").agg(F.count(F.lit(1)).alias("rows_per_person"))
    return (sizes.groupBy("rows_per_person").agg(F.count(F.lit(1)).alias("persons"))
            .select(F.col("rows_per_person").cast("long"), F.col("persons").cast("long")))


def source_overlap(persons: DataFrame) -> DataFrame:
    """Persons per exact combination of sources (labels joined by ', ')."""
    return (persons.groupBy("sources").agg(F.count(F.lit(1)).cast("long").alias("persons")))
