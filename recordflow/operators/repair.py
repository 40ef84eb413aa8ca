"""Worker rows whose fields slipped into other columns, put back in order.

Rows that are in order show what each column holds: how often each value stands in it,
and how often each kind of value (with an ``@``, with digits, of how many words). Every
rotation of a slipped row is scored by these counts, and the likeliest one wins if it is
clearly ahead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import strip
from recordflow.operators.conform import WORKER_COLUMNS
from recordflow.sources.scratch import materialize

# A rotation has to be this many times as likely as the next one.
LEAST_ODDS = 20
# What a row with a value of the same kind counts for beside one with the same value.
KIND_WEIGHT = 0.001
MARKS = ("@", ",", "/", "[0-9]")
MOST_WORDS = 3
_N = len(WORKER_COLUMNS)


def _kind(value: Column) -> Column:
    """One of 64 kinds: which marks a value has, and its number of words up to three."""
    words = F.least(F.size(F.split(value, r"\s+")), F.lit(MOST_WORDS)).cast("string")
    return F.concat(*(F.when(value.rlike(mark), "1").otherwise("0") for mark in MARKS),
                    F.when(value == "", "0").otherwise(words))


def _fields(rows: DataFrame, *keep: str) -> DataFrame:
    """``at, value, kind`` of every field. Case and outer spaces don't matter, and null
    is the same as empty."""
    values = F.array(*(F.coalesce(F.lower(strip(F.col(c))), F.lit("")) for c in WORKER_COLUMNS))
    return rows.select(*keep, F.posexplode(values).alias("at", "value")).withColumn("kind", _kind(F.col("value")))


def _counts(fields: DataFrame, by: str) -> DataFrame:
    """``by`` and how often it stands in each column, as an array named ``n_<by>``."""
    return fields.groupBy(by).agg(F.array(*(F.count_if(F.col("at") == i) for i in range(_N))).alias(f"n_{by}"))


def repair_shifted_rows(shifted: DataFrame, in_order: DataFrame) -> DataFrame:
    """``row_id, row_pos, shift`` and the six fields of every row of ``shifted``.

    ``shift`` is how many columns to the right the fields have moved, the last ones
    wrapping to the front; they are returned moved back. Where no rotation is clearly the
    likeliest it is null and the fields stay. ``in_order`` holds rows to learn from; with
    none, every shift is null. Values are counted before they are joined, so one that a
    third of all rows have is one row."""
    learnt = _fields(in_order)
    values = materialize(_counts(learnt, "value"), "column_values")
    known = (_fields(shifted, "row_id").join(values, "value", "left")
             .join(F.broadcast(_counts(learnt, "kind")), "kind", "left"))
    count = lambda by, i: F.coalesce(F.col(f"n_{by}")[i], F.lit(0))
    fits = F.array(*(F.log(count("value", i) + KIND_WEIGHT * (count("kind", i) + 1)) for i in range(_N)))
    # A field at place p that has moved s columns belongs to column p - s.
    scores = [F.round(F.sum(F.get("fits", F.pmod(F.col("at") - s, F.lit(_N)))), 6) for s in range(_N)]
    ranked = F.sort_array(F.array(*(F.struct(score.alias("score"), F.lit(s).alias("shift"))
                                    for s, score in enumerate(scores))), asc=False)
    best = known.withColumn("fits", fits).groupBy("row_id").agg(ranked.alias("ranked")).select(
        "row_id", F.when(F.col("ranked")[0]["score"] - F.col("ranked")[1]["score"] >= math.log(LEAST_ODDS),
                         F.col("ranked")[0]["shift"]).alias("shift"))
    fields = F.array(*WORKER_COLUMNS)
    moved = F.coalesce("shift", F.lit(0))
    return shifted.join(best, "row_id").select(
        "row_id", "row_pos", "shift",
        *(F.get(fields, F.pmod(moved + i, F.lit(_N))).alias(c) for i, c in enumerate(WORKER_COLUMNS)))


def give_back(workers: DataFrame, repaired: DataFrame) -> DataFrame:
    """The raw export ``workers`` with the rows of :func:`repair_shifted_rows` whose shift
    is known in place of their slipped forms. Outer spaces of the email go, as they would
    set the row aside again."""
    sure = repaired.where("shift is not null").select("row_pos", *WORKER_COLUMNS)
    return (workers.select("row_pos", *WORKER_COLUMNS).join(sure.select("row_pos"), "row_pos", "left_anti")
            .unionByName(sure.withColumn("email_id", strip(F.col("email_id")))))
