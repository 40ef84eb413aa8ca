"""MinHash fingerprints of whole texts.

A fingerprint holds :data:`HASHES` minimum hashes of the text's word shingles
under universal hash functions, 16 bits each, as hexadecimal text. The share of
positions in which two fingerprints agree estimates the Jaccard similarity of
their shingle sets. :func:`near_copies` joins the fingerprints' bands in Spark
and confirms each match on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm import near_dedup, shingles

HASHES = 128
BAND_DIGITS = 16  # four hashes
_FUNCTIONS = shingles.permutations(HASHES, seed=2)
_LOWEST_ID = -(1 << 63)
_SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def signatures(texts: pa.Array) -> np.ndarray:
    """``(texts, HASHES)`` array of 16-bit minimum hashes."""
    hashes, bounds = shingles.shingle_sets(texts)
    return (shingles.min_hashes(hashes, bounds, _FUNCTIONS) >> np.uint32(16)).astype(">u2")


def as_text(signature: np.ndarray) -> list[str]:
    """The signatures as hexadecimal text."""
    return [row.tobytes().hex() for row in signature]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal positions of each pair of signatures."""
    return (a == b).mean(axis=1)


class _Row(NamedTuple):
    block: int
    guest: bool
    doc_id: int | None
    text: str


def _compare(rows: Sequence[_Row]) -> pa.RecordBatch:
    """Results for all rows but the last; guests are left out."""
    own = [i for i, row in enumerate(rows[:-1]) if not row.guest]
    edited = []
    for i in own:
        text = rows[i].text
        tail = len(text) // 3
        edited.append(text[:len(text) - tail] + rows[i + 1].text[:tail])
    plain = signatures(pa.array([row.text for row in rows], pa.large_string()))
    changed = signatures(pa.array(edited, pa.large_string()))
    at = np.array(own, dtype=np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array([rows[i].doc_id for i in own], pa.int64()),
        pa.array([len(rows[i].text) for i in own], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array(as_text(plain[at]), pa.string()), pa.array(as_text(changed), pa.string()),
        pa.array(likeness(plain[at], changed), pa.float64()),
        pa.array(likeness(plain[at], plain[at + 1]), pa.float64())],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
               "near_edited", "near_next"])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass over the rows of whole blocks, holding about one slice of text."""
    held: list[_Row] = []
    size = 0
    for batch in batches:
        for row in map(_Row, *(column.to_pylist() for column in batch.columns)):
            held.append(row)
            size += len(row.text)
            if size > shingles.SLICE_BYTES and len(held) > 1:
                yield _compare(held)
                held = held[-1:]
                size = len(row.text)
    if held:
        yield _compare([*held, held[-1]])


def _block_of(key: Column, firsts: list[int]) -> Column:
    """Index of the last of the descending ``firsts`` that is at least ``key``,
    by binary search."""
    listed, steps = F.array(*map(F.lit, firsts)), [1 << b for b in range(len(firsts).bit_length())]
    return F.aggregate(
        F.array(*map(F.lit, reversed(steps))), F.lit(0),
        lambda at, step: F.when(F.coalesce(F.get(listed, at + step) >= key, F.lit(False)),
                                at + step).otherwise(at))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs`` (``doc_id, text``), of its edited
    text, and how near it is to that and to the next document's text.

    In descending order of ``doc_id``, null last, the last third of a text is
    replaced by as much of the beginning of the next document's; the last
    document is followed by the first. Rows with equal ids follow each other in
    an order that their texts fix, a null text is empty, and other columns are
    ignored. Two texts without words are alike.

    The order is cut into blocks at ids read off the id column. A block's rows
    are sorted in one task, together with the first row of the next block, so the
    texts are shuffled once and no task sees more than its blocks."""
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST_ID))
    shares = F.array(*(F.lit(i / blocks) for i in range(1, blocks + 1)))
    quantiles = docs.agg(F.percentile_approx(key, shares, F.lit(100 * blocks))).first()[0]
    firsts = sorted(set(quantiles or [0]), reverse=True)
    block = _block_of(F.col("key"), firsts)
    before = F.pmod(F.col("block") - 1, F.lit(len(firsts)))
    own = F.struct(F.col("block").alias("block"), F.lit(False).alias("guest"))
    guest = F.struct(before.alias("block"), F.lit(True).alias("guest"))
    opens = F.get(F.array(*map(F.lit, firsts)), F.col("block")) == F.col("key")
    rows = (docs.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("block", block)
            .select("doc_id", "text", "key",
                    F.explode(F.when(opens, F.array(own, guest)).otherwise(F.array(own))).alias("to"))
            .select("to.block", "to.guest", "doc_id", "text", "key"))
    return (rows.repartition("block")
            .sortWithinPartitions("block", "guest", F.desc("key"), F.xxhash64("text"))
            .select("block", "guest", "doc_id", "text").mapInArrow(_compare_neighbours, _SCHEMA))


def near_copies(docs: DataFrame, similarity: float = near_dedup.SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``, as
    :func:`recordflow.llm.near_dedup.near_duplicates` returns them. Documents
    whose fingerprints share a band are compared."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles.text_slices(batch):
                hashes, bounds = shingles.shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("doc_id"), pa.array(np.diff(bounds)),
                     near_dedup.set_ids(hashes, bounds),
                     pa.array(as_text(signatures(part.column("text"))), pa.string())],
                    names=["node", "doc_id", "n_shingles", "set_id", "signature"])

    def bands(classes: DataFrame) -> DataFrame:
        keys = F.transform(F.sequence(F.lit(0), F.lit(4 * HASHES // BAND_DIGITS - 1)), lambda i: F.xxhash64(
            i, F.substring("signature", i * BAND_DIGITS + 1, F.lit(BAND_DIGITS))))
        return classes.select("set_id", F.explode(keys).alias("key"))

    return near_dedup.group_copies(docs, keyed, "signature string", bands, similarity).drop("node")
