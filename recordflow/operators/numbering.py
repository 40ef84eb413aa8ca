"""Dense, gap-free numbering of rows in a given order, without sending all
rows to one task.

``row_number()`` over a window with no partition moves every row into a
single task. Instead, rows are range-partitioned on the order key, sorted
within each partition and numbered locally; each partition then adds the
row count of all earlier partitions. The only data gathered in one place is
one count per partition (and per group), a table whose size is bounded by the
partition count, which is why it may be broadcast.

The order key must be unique. The locally numbered rows are written once to
the session's shared checkpoint folder before partition sizes are counted,
so the counts and the numbers always come from the same physical partitions,
whatever adaptive execution does to the shuffle and whichever executor is
lost afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.sources.scratch import materialize

_PART = "__part"
_LOCAL = "__local"
_GROUP = "__group"
# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_PARTITION_SHIFT = 33


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_index(df: DataFrame, order: Sequence[str | Column], name: str = "idx",
                group: str | Column | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the 0-based position of each row among the rows
    of its ``group`` sorted by ``order`` (ascending; unique within a group).

    ``group`` is meant for a handful of large groups, such as the sources of
    a union: rows are ordered by (group, order) and each group's count per
    partition goes into the small broadcast table. Without ``group`` all rows
    form one group."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gcol = F.lit(0) if group is None else (F.col(group) if isinstance(group, str) else group)
    keys = [F.col(_GROUP), *_cols(order)]
    ranged = materialize(
        df.withColumn(_GROUP, gcol)
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id()
                    - F.shiftleft(F.col(_PART).cast("long"), _PARTITION_SHIFT)),
        "numbered")
    # Per (partition, group): rows of the group in earlier partitions, and
    # rows of earlier groups in the same partition (they sort first).
    counts = ranged.groupBy(_PART, _GROUP).agg(F.count(F.lit(1)).alias("__n"))
    before_parts = Window.partitionBy(_GROUP).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    before_groups = Window.partitionBy(_PART).orderBy(_GROUP).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, _GROUP,
        F.coalesce(F.sum("__n").over(before_parts), F.lit(0)).cast("long").alias("__earlier"),
        F.coalesce(F.sum("__n").over(before_groups), F.lit(0)).cast("long").alias("__ahead"))
    return (ranged.join(F.broadcast(offsets), [_PART, _GROUP])
            .withColumn(name, F.col("__earlier") + F.col(_LOCAL) - F.col("__ahead"))
            .drop(_PART, _LOCAL, _GROUP, "__earlier", "__ahead"))


def index_within(df: DataFrame, group: Sequence[str | Column], order: Sequence[str | Column],
                 name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the number of rows of the same group that come
    before the row in ``order``, for any number of groups. Large groups are
    split across partitions by the range partitioning, so a hot group does
    not land in one task; the group starts are a partial aggregation."""
    group_cols = _cols(group)
    tmp = "__gidx"
    ranked = dense_index(df, [*group_cols, *_cols(order)], tmp, partitions=partitions)
    names = [f"__g{i}" for i in range(len(group_cols))]
    keyed = ranked.select("*", *[c.alias(a) for c, a in zip(group_cols, names)])
    starts = keyed.groupBy(*names).agg(F.min(tmp).alias("__start"))
    cond = [F.col(f"l.{a}").eqNullSafe(F.col(f"s.{a}")) for a in names]
    joined = keyed.alias("l").join(starts.alias("s"), cond, "inner")
    return (joined.select("l.*", F.col("s.__start"))
            .withColumn(name, F.col(tmp) - F.col("__start"))
            .drop(tmp, "__start", *names))
