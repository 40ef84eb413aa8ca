"""A Merkle manifest of a corpus: one digest for all documents, and for each
document a proof that it belongs to it.

Every :data:`ARITY` neighbouring nodes of a tree have a parent, whose digest is that
of their joined digests. Each language has a tree over its documents, and one more
tree joins the roots of the languages.

The trees are worked out by time-forward processing. A node is labelled with its
level and its number there; its digest is a message to its parent, and messages wait
in a queue ordered by label, so all children of a node arrive together. The queue
is external: a shuffle sorts the messages by tree and block, a block being the
nodes below one node :data:`BLOCK_LEVELS` levels up, and within a block a heap takes
over. The block's top is a message to the next block. A reversed sweep then
sends each node's proof down: a child's proof is its siblings and its parent's
proof. No task holds more than one block.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.numbering import dense_index
from recordflow.sources.scratch import materialize

ARITY = 8
BLOCK_LEVELS = 4
_BLOCK_BITS = 3 * BLOCK_LEVELS
_BLOCK_NODES = ARITY ** BLOCK_LEVELS
_PROOF = "array<struct<before: string, after: string>>"
RECORD = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields, each led by its length in bytes; null is ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings in its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]), 256))


def sweep_up(digests: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """The digest ``levels`` above the neighbouring ``digests``, and the children of
    every node on the way in the order of their labels."""
    queue = [(0, i, digest) for i, digest in enumerate(digests)]
    families = []
    while queue[0][0] < levels:
        level, number, _ = queue[0]
        parent = number // ARITY
        children = []
        while queue and queue[0][0] == level and queue[0][1] // ARITY == parent:
            children.append(heapq.heappop(queue)[2])
        families.append(children)
        heapq.heappush(queue, (level + 1, parent, hashlib.sha256("".join(children).encode()).hexdigest()))
    return queue[0][2], families


def sweep_down(families: list[list[str]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of every node at the bottom, in order: what stands before and after
    it among its siblings, level by level. ``above`` is the top's proof."""
    proofs = [above]  # of the nodes whose families follow, last first
    waiting = 0
    for children in reversed(families):
        proof = proofs[waiting]
        waiting += 1
        for i in range(len(children) - 1, -1, -1):
            proofs.append([("".join(children[:i]), "".join(children[i + 1:])), *proof])
    return proofs[waiting:][::-1]


def _levels(block: int, nodes: int) -> int:
    """Levels from the nodes of a block to its top. A tree within one block ends
    where one node is left."""
    if block:
        return BLOCK_LEVELS
    levels = 0
    while ARITY ** levels < nodes:
        levels += 1
    return levels


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted rows again, one batch for each ``tree`` and ``block``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tree, block = (batch.column(c).to_numpy() for c in ("tree", "block"))
        cuts = np.flatnonzero((tree[1:] != tree[:-1]) | (block[1:] != block[:-1])) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            key = (tree[start], block[start])
            if held and key != last:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _in_blocks(rows: DataFrame) -> DataFrame:
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "at")


def _rise(nodes: DataFrame) -> DataFrame:
    """``tree, at, digest`` of the top of every block of ``nodes``."""
    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            block = rows.column("block")[0].as_py()
            top, _ = sweep_up(rows.column("digest").to_pylist(), _levels(block, rows.num_rows))
            yield pa.RecordBatch.from_arrays([rows.column("tree").slice(0, 1), rows.column("block").slice(0, 1),
                                              pa.array([top])], names=["tree", "at", "digest"])

    rows = nodes.select("tree", "at", "digest", F.shiftright("at", _BLOCK_BITS).alias("block"))
    return _in_blocks(rows).mapInArrow(tops, "tree bigint, at bigint, digest string")


def _proof_column(proofs: list[list[tuple[str, str]]]) -> pa.Array:
    sides = [pa.array([step[side] for proof in proofs for step in proof], pa.string()) for side in (0, 1)]
    offsets = np.cumsum([0, *map(len, proofs)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(sides, names=["before", "after"]))


def _fall(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with the ``subroot, root`` and ``proof`` that the ``tops`` of their
    blocks send down."""
    own = nodes.schema.fields
    schema = T.StructType([*own, T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()),
                           T.StructField("proof", T.DataType.fromDDL(_PROOF))])

    def proved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):  # the first row is the message to the block
            message = {c: rows.column(c)[0].as_py() for c in ("block", "subroot", "root", "proof")}
            rows = rows.slice(1)
            _, families = sweep_up(rows.column("digest").to_pylist(), _levels(message["block"], rows.num_rows))
            proofs = sweep_down(families, [(s["before"], s["after"]) for s in message["proof"]])
            same = [pa.array([message[c]] * rows.num_rows, pa.string()) for c in ("subroot", "root")]
            yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in own), *same, _proof_column(proofs)],
                                             names=schema.names)

    messages = tops.select("tree", F.col("at").alias("block"), F.lit(-1).cast("long").alias("at"),
                           "subroot", "root", "proof")
    rows = (nodes.withColumn("block", F.shiftright("at", _BLOCK_BITS))
            .unionByName(messages, allowMissingColumns=True))
    return _in_blocks(rows).mapInArrow(proved, schema)


def _prove(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """:func:`_fall` for ``nodes`` (``tree, at, digest`` and others). ``finish`` gives
    the roots of all trees what they send down."""
    tops = materialize(_rise(nodes), "manifest_nodes")
    several = not tops.where("at > 0").isEmpty()
    return _fall(nodes, materialize(_prove(tops, finish) if several else finish(tops), "manifest_proofs"))


def _join_trees(subroots: DataFrame) -> DataFrame:
    """What the roots of the languages' trees send down, from the tree over them."""
    nodes = dense_index(subroots.select(F.col("tree").alias("own"), "digest"), ["own"], "at") \
        .select(F.lit(0).cast("long").alias("tree"), "at", "digest", "own")
    top = lambda tops: tops.select("tree", "at", F.lit(None).cast("string").alias("subroot"),
                                   F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    return _prove(nodes, top).select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("at"),
                                     F.col("digest").alias("subroot"), "root", "proof")


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``lang, doc_id, leaf`` and others) with ``subroot``, the root of the
    language's tree, the ``root`` of all, and the ``proof`` that leads from the leaf to
    it: for every level what stands ``before`` and ``after`` the node.

    A tree's leaves are ordered by ``doc_id``, then digest; trees by language, by its
    UTF-8 bytes; null comes first in both. Repeated rows are leaves of their own.
    No leaves, no rows."""
    leaves = materialize(leaves, "leaves")
    ranked = dense_index(leaves, ["lang", "doc_id", "leaf"], "__rank")
    trees = materialize(ranked.groupBy("lang").agg(F.min("__rank").alias("tree")), "manifest_trees") \
        .withColumnRenamed("lang", "__lang")
    nodes = (ranked.join(trees, F.col("lang").eqNullSafe(F.col("__lang")))
             .select("tree", (F.col("__rank") - F.col("tree")).alias("at"), F.col("leaf").alias("digest"),
                     *(c for c in leaves.columns if c != "leaf")))
    return _prove(nodes, _join_trees).withColumnRenamed("digest", "leaf").drop("tree", "at")


def audit(docs: DataFrame, copy: dict[str, str]) -> DataFrame:
    """Check copies of documents against the manifest of the originals.

    ``docs`` holds the originals (:data:`RECORD`); ``copy`` names the columns that hold
    the copy's fields where they can differ. One row per document: ``doc_id, leaf,
    subroot, root``, the digest of all siblings in its proof, ``folded_root``, where the
    copy's digest and the proof lead, and ``verified``, whether that is the root.
    Other columns are ignored."""
    leaves = docs.select("doc_id", "lang", record_digest(*RECORD).alias("leaf"),
                         record_digest(*(copy.get(field, field) for field in RECORD)).alias("copied"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return (prove(leaves)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded(F.col("copied"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
