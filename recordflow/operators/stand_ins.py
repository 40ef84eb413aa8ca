"""People who can take over for others: same city, most skills in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.sources.scratch import materialize

# Skill lists up to this length are entered under each of their parts, at most 255.
SHORT_LIST = 8


def _first(rows: DataFrame, by: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``place``. Spark cuts the groups to
    ``k`` rows in each task before it shuffles them."""
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("place") <= k)


def _parts(rows: DataFrame) -> DataFrame:
    """``rows`` once for every non-empty ``part`` of their sorted ``skills``."""
    chosen = F.explode(F.expr("sequence(1, shiftleft(1, size(skills)) - 1)"))
    return (rows.withColumn("bits", chosen)
            .withColumn("part", F.filter("skills", lambda _, i: F.getbit(F.col("bits"), i) == 1)).drop("bits"))


def find_stand_ins(persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` people who can best take over for each person that ``needs_stand_in``:
    ``person_id, place, stand_in_id, shared_skills``.

    ``persons`` holds ``person_id, city, skills, needs_stand_in, available``, skills being
    an array in any order. Those who are available, live in the same city and share a skill
    are ranked by the number of shared skills, then by person number. Persons without a
    city or skills get nobody; nobody who needs a stand-in is one.

    People are not compared in pairs. The first ``k`` are kept for every city and part of a
    skill list; whoever is among the best for a list is among the first under the part that
    both share. Lists longer than :data:`SHORT_LIST`, which have too many parts, are
    compared with the different lists that share a skill with them."""
    number = [F.length("stand_in_id"), F.col("stand_in_id")]
    known = materialize(
        persons.withColumn("skills", F.array_sort(F.array_distinct(F.array_compact("skills"))))
        .where("city is not null and size(skills) > 0 and (needs_stand_in or available)"), "stand_in_persons")
    wanted = known.where("needs_stand_in").select("city", "skills").distinct()
    offered = materialize(
        _first(known.where("available and not needs_stand_in")
               .select("city", "skills", F.col("person_id").alias("stand_in_id")), ["city", "skills"], number, k)
        .drop("place"), "stand_ins")
    short = F.size("skills") <= SHORT_LIST
    by_part = _first(_parts(offered.where(short)).select("city", "part", "stand_in_id"), ["city", "part"], number, k)
    matched = (_parts(wanted.where(short)).join(by_part, ["city", "part"])
               .groupBy("city", "skills", "stand_in_id").agg(F.max(F.size("part")).alias("shared_skills")))

    def compare(wants: DataFrame, offers: DataFrame) -> DataFrame:
        listed = offers.groupBy("city", F.col("skills").alias("offered")).agg(F.collect_list("stand_in_id").alias("ids"))
        pairs = (wants.withColumn("skill", F.explode("skills"))
                 .join(listed.withColumn("skill", F.explode("offered")), ["city", "skill"])
                 .groupBy("city", "skills", "offered").agg(F.count(F.lit(1)).alias("shared_skills"), F.first("ids").alias("ids")))
        return pairs.select("city", "skills", F.explode("ids").alias("stand_in_id"), "shared_skills")

    found = (matched.unionByName(compare(wanted.where(~short), offered))
             .unionByName(compare(wanted.where(short), offered.where(~short))))
    best = materialize(_first(found, ["city", "skills"], [F.desc("shared_skills"), *number], k), "best_stand_ins")
    return (known.where("needs_stand_in").join(best, ["city", "skills"])
            .select("person_id", "place", "stand_in_id", F.col("shared_skills").cast("long")))
