"""Packing tokenized documents into sequences of a fixed length.

A document is its token ids and an end id. Documents longer than a sequence are
cut into full pieces and a rest. Pieces are dealt at random over tasks, and
within a task groups of :data:`GROUP_PIECES` are packed on their own, longest
first, each into the first sequence that still has room. A tournament tree over
the room of the group's sequences finds it in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm import shingles

SEQUENCE_TOKENS = 4096
END_ID = 2
GROUP_PIECES = 4096
CACHED_WORDS = 1_000_000
_WORDS_A_CALL = 2000

_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


class WordTokenizer:
    """Token ids of whole texts for tokenizers that never join characters across
    white space: each distinct word is encoded once and then looked up. The
    store starts afresh at :data:`CACHED_WORDS` words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.ids = np.zeros(1 << 18, dtype=np.uint32)
        self.used = 0

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        for at in range(0, len(texts), _WORDS_A_CALL):
            part = texts[at:at + _WORDS_A_CALL]
            coded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begins = np.cumsum([0, *(len(t) + 1 for t in part)])
            offsets = np.fromiter((o[0] for o in coded.offsets), np.int64, len(coded.ids))
            ends = self.used + np.searchsorted(offsets, begins[1:])
            while ends[-1] > len(self.ids):
                self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
            self.ids[self.used:ends[-1]] = coded.ids
            self.used = int(ends[-1])
            first = len(self.place)
            while first + len(part) + 1 > len(self.starts):
                self.starts = np.concatenate((self.starts, np.zeros_like(self.starts)))
            self.starts[first + 1:first + len(part) + 1] = ends
            self.place.update(zip(hashes[at:at + _WORDS_A_CALL], range(first, first + len(part))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` (no nulls) and the bounds of each text's."""
        found = shingles.words(texts, fold_case=False)
        distinct, sample, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.place) + len(distinct) > CACHED_WORDS:
            self._forget()
        keys = distinct.tolist()
        fresh = [i for i, key in enumerate(keys) if key not in self.place]
        if fresh:
            raw = found.raw.tobytes()
            spans = zip(found.begins[sample[fresh]].tolist(), found.ends[sample[fresh]].tolist())
            self._learn([keys[i] for i in fresh], [raw[b:e].decode() for b, e in spans])
        entry = np.fromiter(map(self.place.__getitem__, keys), np.int64, len(keys))[inverse]
        begins = self.starts[entry]
        sizes = self.starts[entry + 1] - begins
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
        return ids, ends[found.bounds]


_tokenizers: dict[int, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids`` for every piece of every row of
    ``docs`` (``doc_id, text``).

    ``ids`` are little-endian unsigned 32-bit token ids, ``start`` counts the
    document's ids before them. A null text counts as empty and has the end id
    alone. Other columns are ignored."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _tokenizers:
            _tokenizers.clear()
            _tokenizers[key] = WordTokenizer(definition.value)
        for batch in batches:
            for part in shingles.text_slices(batch):
                ids, bounds = _tokenizers[key].encode(part.column("text"))
                totals = np.diff(bounds) + 1
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                pieces = -(-totals // length)
                row = np.repeat(np.arange(len(totals)), pieces)
                first = np.concatenate(([0], np.cumsum(pieces)))[:-1]
                starts = (np.arange(len(row)) - first[row]) * length
                sizes = np.minimum(totals[row] - starts, length)
                ends = np.concatenate(([0], np.cumsum(sizes))) * 4
                coded = pa.Array.from_buffers(
                    pa.binary(), len(row),
                    [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(starts), pa.array(sizes),
                     pa.array(totals[row]), coded],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, _PIECES)


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of every item and its offset there; items are placed longest
    first, each into the first bin with room for it."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # of a bin, or the most of any bin below
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size, node = lengths[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (``doc_id, start, length`` and any other columns) with the
    ``sequence_id`` and ``offset`` of each. Offsets in a sequence have no gaps;
    repeated rows are separate pieces."""
    kept = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    schema = T.StructType([*kept, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            nonlocal sequence, waiting
            group = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            waiting = []
            bins, offsets = first_fit_decreasing(group.column("length").to_pylist(), length)
            ids = np.array(bins) + sequence
            sequence = int(ids.max()) + 1
            return pa.RecordBatch.from_arrays(
                [*group.columns, pa.array(ids), pa.array(offsets, pa.int64())],
                names=[*group.schema.names, "sequence_id", "offset"])

        for batch in batches:
            while batch.num_rows:
                free = GROUP_PIECES - sum(b.num_rows for b in waiting)
                waiting.append(batch.slice(0, free))
                batch = batch.slice(free)
                if sum(b.num_rows for b in waiting) == GROUP_PIECES:
                    yield packed()
        if waiting:
            yield packed()

    # Spark deals the pieces evenly, as many tasks as their bytes call for.
    dealt = pieces.select(*[f.name for f in kept]).hint("rebalance")
    return dealt.sortWithinPartitions(F.xxhash64("doc_id", "start"), "doc_id", "start") \
        .mapInArrow(place, schema)
