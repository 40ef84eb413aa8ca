"""Mixing sources to target weights.

Every source gets a target number of words. The ratio of target to size is the
source's repetition rate: each of its documents is taken ``floor(rate)`` times,
plus once more with a probability equal to the fraction, decided by a hash of
the document's id, so reruns take the same copies.

Only one row per source is ever gathered. The documents meet it in a join on
the source whose sides both come from storage: Spark broadcasts the targets
while they are small, and otherwise splits the partition of a hot source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.numbering import dense_index
from recordflow.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MOST_REPEATS = 2.0
SEED = 17


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: Column, text: Column, seed: int = SEED) -> Column:
    """A number in [0, 1) that a document's id fixes, or its text where the id
    is null."""
    bits = F.when(doc_id.isNull(), F.xxhash64(F.lit(seed), text)).otherwise(
        F.xxhash64(F.lit(seed), doc_id))
    return F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target, rate`` from rows of ``source, size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``budget`` times all sizes. No target exceeds ``most_repeats`` times its
    source's size; what is cut there is shared again by weight among the rest
    until none exceeds it. A source without words has target and rate 0."""
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                         "source_sizes")
    turn = (F.col("turn") % len(weights) + 1).cast("int")
    totals = materialize(
        dense_index(totals, [F.col("source").asc_nulls_last()], "turn")
        .select("source", "source_size",
                F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"),
                (F.col("source_size") * most_repeats).alias("most")), "source_weights")
    total, weight = totals.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = budget * (total or 0) / (weight or 1), -1
    while True:
        over = F.col("most") <= F.col("weight") * level
        capped, free, count = totals.agg(
            F.sum(F.when(over, F.col("most")).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.count_if(over)).first()
        if not free or count == full:
            break
        level, full = (budget * total - capped) / free, count
    target = F.least("most", F.col("weight") * level)
    return totals.select("source", "source_size", target.alias("target"),
                         F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)).alias("rate"))


def copies(rate: Column, chance: Column) -> Column:
    """How often a document is taken at ``rate``, given its draw."""
    whole = F.floor(rate)
    return whole + (chance < rate - whole).cast("long")


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
             most_repeats: float = MOST_REPEATS) -> DataFrame:
    """What a mix takes of each row of ``docs`` (``doc_id, text, source``):
    ``doc_id, size, source_size, target, taken``, ``copies``.

    A null text has size 0, null is a source of its own, and repeated rows are
    taken alike. Other columns of ``docs`` are ignored."""
    sized = materialize(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        draw(F.col("doc_id"), F.col("text")).alias("chance")), "document_sizes")
    targets = materialize(source_targets(sized, weights, budget, most_repeats), "source_targets")
    times = copies(F.col("t.rate"), F.col("d.chance"))
    return (sized.alias("d").join(targets.alias("t"),
                                  F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.doc_id", "d.size", "t.source_size", "t.target",
                    (F.col("d.size") * times).alias("taken"), times.alias("copies")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                  most_repeats: float = MOST_REPEATS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the same
    columns."""
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    targets = materialize(source_targets(sizes, weights, budget, most_repeats), "source_targets")
    times = copies(F.col("t.rate"), draw(F.col("d.doc_id"), F.col("d.text")))
    return (docs.alias("d").join(targets.alias("t"),
                                 F.col("d.source").eqNullSafe(F.col("t.source")))
            .where(times > 0)
            .select("d.*", F.explode(F.array_repeat(F.lit(True), times.cast("int"))).alias("__copy"))
            .drop("__copy"))
