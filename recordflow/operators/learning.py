"""Skill categories learnt from people who have one, without a model call.

A naive Bayes classifier over single skills: how often each skill occurs with each
category is one grouped aggregation, and scoring is another. Skills texts are scored
once each, however many people share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.tagging import CATEGORIES
from recordflow.sources.scratch import materialize

SEPARATOR = r"\s*,\s*"


def _skills(texts: DataFrame) -> DataFrame:
    listed = F.array_distinct(F.split(F.lower(F.trim("skills")), SEPARATOR))
    return texts.select("*", F.explode(listed).alias("skill"))


def learn_categories(labelled: DataFrame, texts: DataFrame,
                     categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """``skills, skill_category`` for every distinct text in ``texts`` (``skills``),
    learnt from ``labelled`` (``skills, skill_category``).

    A skill speaks for a category by its share of the people in it, with one
    imaginary person more who has it and one who hasn't. Skills that no labelled person
    has say nothing; a text of such skills gets the most frequent category. Of equal
    scores the category named first wins. Labels outside ``categories`` are ignored."""
    per_category = [F.count_if(F.col("skill_category") == c).cast("double").alias(f"n{i}")
                    for i, c in enumerate(categories)]
    people = labelled.agg(*per_category).first()
    learnt = materialize(_skills(labelled).groupBy("skill").agg(*per_category), "skill_counts")
    evidence = [F.coalesce(F.log((F.col(f"n{i}") + 1) / (people[i] + 2)), F.lit(0.0))
                for i in range(len(categories))]
    total = sum(people) + len(categories)
    # Rounded, so that the order in which skills are added decides nothing.
    scores = [F.struct(F.round(F.sum(e) + F.log(F.lit((people[i] + 1) / total)), 9).alias("score"),
                       F.lit(-i).alias("rank"), F.lit(c).alias("category"))
              for i, (c, e) in enumerate(zip(categories, evidence))]
    return (_skills(texts.select("skills").distinct()).join(learnt, "skill", "left")
            .groupBy("skills").agg(F.greatest(*scores)["category"].alias("skill_category")))


def complete_categories(persons: DataFrame) -> DataFrame:
    """``person_id, skill_category, predicted`` for all ``persons`` (``person_id, skills,
    skill_category``): the given category, or the learnt one where it is null. ``persons``
    are stored first, as they are read several times."""
    persons = materialize(persons.select("person_id", "skills", "skill_category"), "persons")
    open_texts = persons.where("skill_category is null")
    learnt = materialize(learn_categories(persons.where("skill_category is not null"), open_texts),
                         "learnt_categories")
    return (persons.where("skill_category is not null")
            .select("person_id", "skill_category", F.lit(False).alias("predicted"))
            .unionByName(open_texts.drop("skill_category").join(learnt, "skills")
                         .select("person_id", "skill_category", F.lit(True).alias("predicted"))))
