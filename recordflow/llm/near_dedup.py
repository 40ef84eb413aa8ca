"""Near-duplicate documents by MinHash with tensored bands.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least :data:`SIMILARITY`. A document's table keys are all
pairs of a *left* and a *right* band: with ``n`` bands of two minimum hashes on
each side it has ``n * n`` keys of four hashes each, but only ``4 * n`` hashes
are computed. At a similarity of 0.75 two documents share no key with
probability 0.0001, and far less often above it.

Documents with equal sets are one class from the start, so exact copies meet in
an aggregation and never in a join. Classes that share a key are first compared with
the key's leader, the class that shares most keys, which in a group of edited
copies is the one nearest to their original. Every link is confirmed on the full
sets.

Classes that share a key and are still apart then are compared by a prefix filter,
which loses no pair. With all shingles in one fixed order, two sets that are
similar enough have their first common shingle among the first quarter or so of
both, and enough shingles after it. Shingles that few sets have come first, so a
passage that many otherwise different texts share makes no pairs. Every step is a
shuffle whose hot keys are pre-aggregated or dealt in blocks of about
:data:`BLOCK_ROWS` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm import shingles
from recordflow.operators.resolve import connected_components
from recordflow.sources.scratch import materialize

SIMILARITY = 0.75
BANDS = 12
BAND_HASHES = 2
BUCKET_BITS = 18
BLOCK_ROWS = 2000

_SIGNED = "node bigint, doc_id bigint, n_shingles bigint, set_id binary, "
_MEMBER = ("set_id", "root", "size", "at")


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), _longs(values))


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """16 bytes that name each text's shingle set: two sums over its hashes."""
    sums = np.zeros((len(bounds) - 1, 2), dtype=np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        sums[full, 0] = np.add.reduceat(hashes, bounds[full])
        sums[full, 1] = np.add.reduceat(shingles.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)),
                                        bounds[full])
    raw = pa.py_buffer(sums.tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(sums), [None, raw]).cast(pa.binary())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    functions = shingles.permutations(2 * BANDS * BAND_HASHES, seed=8)
    salt = np.arange(1, 2 * BANDS + 1, dtype=np.uint64) << np.uint64(32)
    for batch in batches:
        for part in shingles.text_slices(batch):
            hashes, bounds = shingles.shingle_sets(part.column("text"))
            mins = shingles.min_hashes(hashes, bounds, functions).astype(np.uint64)
            bands = shingles.mix(mins[:, 0::2] + salt) + mins[:, 1::2]
            step = np.arange(len(mins) + 1) * BANDS
            yield pa.RecordBatch.from_arrays([
                part.column("node"), part.column("doc_id"), pa.array(np.diff(bounds)),
                set_ids(hashes, bounds), _lists(bands[:, :BANDS].ravel(), step),
                _lists(bands[:, BANDS:].ravel(), step)],
                names=["node", "doc_id", "n_shingles", "set_id", "lefts", "rights"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in shingles.text_slices(batch):
            hashes, bounds = shingles.shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays([set_ids(hashes, bounds), _lists(hashes, bounds)],
                                             names=["set_id", "shingles"])


def _node() -> Column:
    """A document's id, or a hash of its text where the id is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))))


def _texts(docs: DataFrame) -> DataFrame:
    """``node, doc_id, text`` without nulls in node and text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(_node().alias("node"),
                       F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def _table_keys(classes: DataFrame) -> DataFrame:
    """``set_id, key`` for every pair of a class's left and right bands."""
    return (classes.select("set_id", F.explode("lefts").alias("left"), "rights")
            .select("set_id", "left", F.explode("rights").alias("right"))
            .select("set_id", F.xxhash64("left", "right").alias("key")))


def shared_keys(keys: DataFrame) -> DataFrame:
    """``key, set_id, sharers`` for every table key that several classes have."""
    shared = materialize(keys.groupBy("key").agg(F.count(F.lit(1)).alias("sharers"))
                         .where("sharers > 1"), "shared_keys")
    return materialize(keys.join(shared, "key"), "key_members")


def confirm(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ``src, dst`` pairs whose full sets are similar enough."""
    common = F.size(F.array_intersect("a.shingles", "b.shingles"))
    union = F.size("a.shingles") + F.size("b.shingles") - common
    return (pairs.join(sets.alias("b"), F.col("src") == F.col("b.set_id"))
            .join(sets.alias("a"), F.col("dst") == F.col("a.set_id"))
            .where(common * 100 >= union * round(similarity * 100)).select("src", "dst"))


def _pairs_with_leader(members: DataFrame) -> DataFrame:
    """Each member of a key with the key's leader, the member with the widest reach."""
    leaders = materialize(members.groupBy("key").agg(
        F.max_by("set_id", F.struct("reach", "set_id")).alias("leader")), "leaders")
    return (members.join(leaders, "key").where(F.col("set_id") != F.col("leader"))
            .select(F.greatest("set_id", "leader").alias("src"), F.least("set_id", "leader").alias("dst"))
            .distinct())


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``set_id, root`` of all classes that share a key with a class of another root."""
    rooted = materialize(members.select("key", "set_id").join(roots, "set_id", "left")
                         .withColumn("root", F.coalesce("root", "set_id")), "rooted_members")
    split = materialize(rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                        .where("low != high").select("key"), "split_keys")
    return materialize(rooted.join(split, "key").select("set_id", "root").distinct(), "apart")


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the offsets of each list."""
    return (column.flatten().to_numpy(zero_copy_only=False).view(np.uint64),
            np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)))))


def _bucket_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all ``sets`` fall in each bucket of their hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            totals += np.bincount(_bucket(_hashes(batch.column(0))[0]), minlength=len(totals))
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["bucket", "n"])

    found = (sets.select("shingles").mapInArrow(count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The first shingles of each set, rare ones first: ``shingle, at`` (from 1),
    ``set_id, root, size`` and ``short``, whether the shingle is also in the
    shorter prefix that is enough to meet sets of at least the same size."""
    shared = sets.sparkSession.sparkContext.broadcast(_bucket_counts(sets))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            hashes, bounds = _hashes(batch.column("shingles"))
            sizes = np.diff(bounds)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            hashes = hashes[np.lexsort((hashes, counts[_bucket(hashes)], owner))]
            at = np.arange(len(hashes)) - bounds[owner] + 1
            size = sizes[owner]
            # Sets that are alike share at least so many shingles (rounded up).
            least = -(-percent * size // 100)
            least_of_larger = -(-2 * percent * size // (100 + percent))
            kept = np.flatnonzero(at <= size - least + 1)
            rows = pa.array(owner[kept])
            yield pa.RecordBatch.from_arrays(
                [_longs(hashes[kept]), pa.array(at[kept]), batch.column("set_id").take(rows),
                 batch.column("root").take(rows), pa.array(size[kept]),
                 pa.array((at <= size - least_of_larger + 1)[kept])],
                names=["shingle", "at", "set_id", "root", "size", "short"])

    return sets.select("set_id", "root", "shingles").mapInArrow(
        cut, "shingle bigint, at bigint, set_id binary, root binary, size bigint, short boolean")


def pairs_apart(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``src, dst`` for every two ``sets`` (``set_id, root, shingles``) of different
    roots that can be similar enough; see the module notes."""
    percent = round(similarity * 100)
    rows = materialize(_prefixes(sets, percent), "prefixes")
    by_root = rows.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n"))
    split = materialize(by_root.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("roots"), F.max_by("root", F.struct("n", "root")).alias("main"),
        F.ceil(F.sum("n") / BLOCK_ROWS).cast("int").alias("blocks"))
        .where("roots > 1").drop("roots"), "split_shingles")
    rows = materialize(rows.join(split, "shingle").withColumn("main", F.col("root") == F.col("main"))
                       .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")),
                       "split_prefixes")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Members of a shingle's main root meet only the others: most of them are
    # connected already.
    meets = F.explode(F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
    smaller = (rows.where("short").withColumn("other_block", every)
               .select("shingle", "main", "block", "other_block", *(F.col(c).alias(f"a_{c}") for c in _MEMBER)))
    larger = (rows.withColumnRenamed("block", "other_block").withColumn("block", every)
              .select("shingle", meets.alias("main"), "block", "other_block",
                      *(F.col(c).alias(f"b_{c}") for c in _MEMBER)))
    # What two sets can still share from their first common shingle on.
    most = F.least(F.col("a_size") - F.col("a_at"), F.col("b_size") - F.col("b_at")) + 1
    return (smaller.join(larger, ["shingle", "main", "block", "other_block"])
            .where((F.col("a_root") != F.col("b_root"))
                   & (F.struct("a_size", "a_set_id") < F.struct("b_size", "b_set_id"))
                   & (most * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent))
            .select(F.greatest("a_set_id", "b_set_id").alias("src"), F.least("a_set_id", "b_set_id").alias("dst"))
            .distinct())


def link_classes(members: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node, root`` for every class with a link; see the module notes."""
    reach = members.groupBy("set_id").agg(F.sum("sharers").alias("reach"))
    pairs = materialize(_pairs_with_leader(members.join(reach, "set_id")), "candidate_pairs")
    links = materialize(confirm(pairs, sets, similarity), "links")
    roots = materialize(connected_components(links), "class_roots").withColumnRenamed("node", "set_id")
    apart = _apart(members, roots).join(sets, "set_id")
    pairs = materialize(pairs_apart(apart, similarity), "candidate_pairs")
    return connected_components(links.unionByName(confirm(pairs, sets, similarity)))


def group_copies(docs: DataFrame, sign: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                 signature: str, keys: Callable[[DataFrame], DataFrame],
                 similarity: float = SIMILARITY) -> DataFrame:
    """:func:`near_duplicates` and ``node``, with other candidates: ``sign`` adds the columns
    ``signature`` to each text's set id, and ``keys`` makes ``set_id, key`` rows
    of them. Classes that share a key are compared."""
    signed = materialize(_texts(docs).mapInArrow(sign, _SIGNED + signature), "signatures")
    extra = [c for c in signed.columns if c not in ("node", "doc_id", "n_shingles", "set_id")]
    classes = materialize(
        signed.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"),
             *(F.first(c).alias(c) for c in extra))
        # A class has many keys, so the small table is spread over all tasks.
        .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "set_id"), "classes")
    members = shared_keys(keys(classes))
    compared = materialize(classes.join(members.select("set_id").distinct(), "set_id", "left_semi"),
                           "compared_classes")
    needed = compared.select("node", F.col("set_id").alias("wanted"))
    sets = materialize(
        _texts(docs).join(needed.select("node").distinct().hint("shuffle_hash"), "node")
        .select("text").mapInArrow(_full_sets, "set_id binary, shingles array<bigint>")
        .join(needed, F.col("set_id") == F.col("wanted"), "left_semi")
        .dropDuplicates(["set_id"]), "full_sets")
    roots = link_classes(members, sets, similarity).withColumnRenamed("node", "set_id")
    rooted = materialize(classes.select("set_id", "first_id").join(roots, "set_id", "left")
                         .withColumn("root", F.coalesce("root", "set_id")), "rooted_classes")
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("lowest"))
    named = materialize(rooted.join(lowest, "root").select("set_id", "lowest"), "named_classes")
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    return (signed.select("node", "doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("node", "doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``
    (``doc_id, text``).

    ``component_id`` is the smallest id among all documents that links reach,
    the document's own included, and ``kept`` marks the document that has it. A
    text without words is linked with nothing. Rows with a null id take part and
    are kept only where no linked row has an id. Other columns are ignored."""
    return _grouped(docs, similarity).drop("node")


def _grouped(docs: DataFrame, similarity: float) -> DataFrame:
    return group_copies(docs, _signatures, "lefts array<bigint>, rights array<bigint>", _table_keys,
                        similarity)


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, one of each group,
    with all their columns. Rows with the same id stay or go together; of those
    with the same text too, one stays."""
    kept = materialize(_grouped(docs, similarity).where("kept").select(F.col("node").alias("__node")).distinct(),
                       "kept_documents")
    return (docs.withColumn("__node", _node()).join(kept.hint("shuffle_hash"), "__node", "left_semi")
            .dropDuplicates(["__node", "text"]).select(*docs.columns))
