"""Likely typing errors in city names, found by comparing names with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.clean import CITY_SYNONYMS, city_key, clean_city
from recordflow.sources.scratch import materialize


def _swapped(a: Column, b: Column) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``."""
    rest = F.length(a)
    return (rest > 1) & (rest == F.length(b)) & F.exists(
        F.sequence(F.lit(1), F.greatest(rest - 1, F.lit(1))),
        lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)),
                           F.substring(a, i, F.lit(1)), F.substring(a, i + 2, rest)) == b)


def suggest_city_spellings(cities: DataFrame, known: dict[str, str] | None = None) -> DataFrame:
    """``spelling, row_count, suggested_city`` for every spelling in ``cities``
    (``city``, as typed) that is not ``known`` and has a more frequent one close by: one
    character more, less or other, or two neighbouring ones swapped. The most frequent
    one is suggested, of equal ones the smaller. Case and spaces don't matter; null and
    blank cities are ignored.

    Close spellings have an entry in common: both list themselves and what is left of
    them without one character. So they meet in a join by equality, and no two
    spellings without a common entry are compared."""
    known = CITY_SYNONYMS if known is None else known
    counted = materialize(cities.select(city_key(F.col("city")).alias("spelling")).where("spelling != ''")
                          .groupBy("spelling").agg(F.count(F.lit(1)).alias("row_count")), "city_spellings")
    spelling = F.col("spelling")
    shorter = F.transform(F.sequence(F.lit(1), F.length(spelling)), lambda i: F.concat(
        F.substring(spelling, F.lit(1), i - 1), F.substring(spelling, i + 1, F.length(spelling))))
    entries = counted.select("*", F.explode(F.array_distinct(F.concat(F.array(spelling), shorter))).alias("entry"))
    rare = entries.where(~spelling.isin(*known)).alias("a")
    a, b = F.col("a.spelling"), F.col("b.spelling")
    return (rare.join(entries.alias("b"), "entry").where(F.col("b.row_count") > F.col("a.row_count"))
            .where((F.levenshtein(a, b) <= 1) | _swapped(a, b))
            .groupBy(a.alias("spelling"), F.col("a.row_count").alias("row_count"))
            .agg(F.min(F.struct((-F.col("b.row_count")).alias("n"), b.alias("spelling"))).alias("best"))
            .select("spelling", "row_count", clean_city(F.col("best.spelling"), known).alias("suggested_city")))
