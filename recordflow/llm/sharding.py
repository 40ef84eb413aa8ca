"""Cutting a corpus into shards of near equal bytes.

Equal texts are atomic: they hash to the same one of :data:`GROUPS` ordered
groups. The groups' sizes, a list of fixed length whatever the corpus holds,
are cut into contiguous runs: a binary search finds the smallest capacity with
which a greedy pass needs no more runs than there are shards, and the cuts are
placed within it so that the runs come out as even as they can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.numbering import dense_index
from recordflow.sources.scratch import materialize

GROUPS = 1 << 16
SHARDS = 40
ROW_BYTES = 16


def _runs_needed(sizes: Column, capacity: Column) -> Column:
    """Contiguous runs of at most ``capacity`` that a greedy pass makes."""
    start = F.struct(F.lit(1).alias("runs"), F.lit(0).cast("long").alias("fill"))
    return F.aggregate(sizes, start, lambda run, size: F.when(
        run["fill"] + size <= capacity,
        F.struct(run["runs"].alias("runs"), (run["fill"] + size).alias("fill"))).otherwise(
        F.struct((run["runs"] + 1).alias("runs"), size.alias("fill"))))["runs"]


def _smallest_capacity(sizes: Column, total: Column, shards: int) -> Column:
    """The least capacity with which ``shards`` runs are enough."""
    low = F.greatest(F.array_max(sizes), F.ceil(total / shards))
    start = F.struct(low.alias("low"), total.alias("high"))

    def halve(span: Column, _: Column) -> Column:
        middle = span["low"] + F.shiftright(span["high"] - span["low"], 1)
        return F.when(span["low"] >= span["high"], span).when(
            _runs_needed(sizes, middle) <= shards,
            F.struct(span["low"].alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), span["high"].alias("high")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), start, halve)["high"]


def _earliest_cuts(ends: Column, total: Column, capacity: Column, shards: int) -> Column:
    """For each shard the first end at which it may stop so that the shards
    after it can still hold the rest."""
    return F.aggregate(
        F.sequence(F.lit(2), F.lit(shards)), F.array(total),
        lambda cuts, _: F.concat(F.array(F.array_min(
            F.filter(ends, lambda end: end >= cuts[0] - capacity))), cuts)
    ) if shards > 1 else F.array(total)


def _even_cuts(ends: Column, total: Column, capacity: Column, earliest: Column,
               shards: int) -> Column:
    """Where each shard stops: of the ends within its capacity from which the
    rest still fits, the one nearest to an even share of what is left."""
    def cut(cuts: Column, shard: Column) -> Column:
        last = F.element_at(cuts, -1)
        share = last + (total - last) / (F.lit(shards) - shard + 1)
        possible = F.filter(ends, lambda end: (end > last) & (end <= last + capacity)
                            & (end >= F.element_at(earliest, shard)))
        nearest = F.array_min(F.transform(
            possible, lambda end: F.struct(F.abs(end - share).alias("off"), end.alias("end"))))
        return F.concat(cuts, F.array(F.coalesce(nearest["end"], total)))

    return F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(shards)),
                               F.array(F.lit(0).cast("long")), cut), 2, shards)


def cut_groups(sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``group, shard`` from one row of ``group, bytes`` (above 0) for each of a
    bounded number of groups.

    Groups larger than an even share come first and fill shards of their own,
    which keeps the others even; the rest keep the order of ``group``."""
    large = F.when(F.col("bytes") * shards > F.sum("bytes").over(Window.partitionBy()),
                   -F.col("bytes")).otherwise(F.lit(0))
    placed = (sizes.withColumn("large", large)
              .withColumn("end", F.sum("bytes").over(Window.orderBy("large", "group"))))
    ends, total, capacity = F.col("ends"), F.col("total"), F.col("capacity")
    cuts = (placed.agg(F.array_sort(F.collect_list(F.struct("end", "bytes"))).alias("groups"))
            .select(F.col("groups.end").alias("ends"), F.col("groups.bytes").alias("sizes"))
            .select("ends", "sizes", F.array_max("ends").alias("total"))
            .select("ends", "total",
                    _smallest_capacity(F.col("sizes"), total, shards).alias("capacity"))
            .select("*", _earliest_cuts(ends, total, capacity, shards).alias("earliest"))
            .select(F.posexplode(_even_cuts(ends, total, capacity, F.col("earliest"), shards))
                    .alias("shard", "stop")))
    # A group belongs to the first shard that stops at or behind its end.
    stops = materialize(cuts, "shard_cuts")
    before = [row["stop"] for row in stops.orderBy("shard").collect()]
    shard = F.size(F.filter(F.array(*map(F.lit, before)), lambda stop: stop < F.col("end")))
    return placed.select("group", (shard if before else F.lit(0)).alias("shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``
    (``doc_id, text``).

    A row's size is its text's UTF-8 bytes plus :data:`ROW_BYTES`; a null text
    counts as an empty one. Rows with equal texts share a shard, also where
    these alone exceed an even share. Slots number a shard's rows from 0 by
    ``doc_id``, null first. Other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group")), "sized_documents")
    groups = cut_groups(rows.groupBy("group").agg(F.sum("size").alias("bytes")), shards)
    placed = rows.join(F.broadcast(groups), "group").drop("group")
    return dense_index(placed, ["doc_id", "text_crc32"], "slot", group="shard")
