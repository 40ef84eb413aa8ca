"""Passages of whole texts that stand earlier in the corpus.

Texts are read as UTF-8 bytes. A passage is repeated if it has at least
:data:`LEAST` bytes and also begins earlier: in a document with a smaller id, or
before in the same one. Every byte of such a passage is removed.

Every window of :data:`LEAST` bytes belongs to its *anchor*, the run of
:data:`GRAM` bytes in it with the lowest hash. Neighbouring windows mostly have the
same one, so a text falls into *fragments*, one for each anchor, about 35 windows
long. Equal windows have equal anchors, so they meet where fragments are sorted by
anchor:

- Of equal fragments all but the earliest are repeated as a whole. The sort spreads
  them over as many tasks as they need.
- Different fragments of one anchor overlap in part: there a repeated passage begins
  or ends. Their suffixes are sorted, and a scan with a stack walks the tree of their
  common prefixes. A prefix that is long enough and stands behind different bytes is
  a maximal repeat; it is reported with all its occurrences.
- Anchors with very many different fragments, such as a common line, are cut into
  single windows, which are aggregated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm import shingles
from recordflow.sources.scratch import materialize

LEAST = 100
GRAM = 32
CROWD = 4096
_REACH = LEAST - GRAM + 1  # anchors to choose from in a window, windows of an anchor at most
_LONGEST = _REACH + LEAST - 1
_PLACE_BITS = 7  # a fragment's place: its start, then its number of windows
_CHUNK = 1 << 20
_SLICE_FRAGMENTS = 2000
_LOWEST_ID = -(1 << 63)

_rng = np.random.default_rng(20250301)
_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER = ("doc", "row", "place")
_OCCURRENCES = "group bigint, doc bigint, row bigint, start bigint, length bigint, earliest boolean"


class _Hashes:
    """Hashes of any stretch of up to :data:`_CHUNK` bytes, read off prefix sums."""

    base = 0x9E3779B97F4A7C15
    powers = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(_CHUNK, base, np.uint64))))
    inverses = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(_CHUNK, pow(base, -1, 1 << 64), np.uint64))))

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[raw] * self.powers[:len(raw)], out=self.sums[1:])

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return shingles.mix((self.sums[ends] - self.sums[begins]) * self.inverses[begins])


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """For each window the first of its grams with the lowest hash, by minima over
    spans of doubling width."""
    low = (hashes & ~np.uint64(_CHUNK - 1)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < _REACH:
        step = min(span, _REACH - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return (low & np.uint64(_CHUNK - 1)).astype(np.int64)


def cut_fragments(raw: np.ndarray, bounds: np.ndarray,
                  chunk: int = _CHUNK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, number of windows, anchor hash and content hash of every fragment of the
    texts that ``bounds`` separates in ``raw``."""
    found = []
    step = chunk - LEAST + 1
    ends = np.repeat(bounds[1:], np.diff(bounds))  # of the text around each byte
    for low in range(0, len(raw) - LEAST + 1, step):
        part = raw[low:low + chunk]
        hashes = _Hashes(part)
        grams = np.arange(len(part) - GRAM + 1)
        grams = hashes.of(grams, grams + GRAM)
        anchors = _anchors(grams)
        windows = np.arange(len(anchors))
        windows = windows[windows + low + LEAST <= ends[low:low + len(windows)]]
        if not len(windows):
            continue
        anchors = anchors[windows]
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        count = np.diff(np.append(first, len(windows)))
        begins = windows[first]
        found.append((begins + low, count, grams[anchors[first]], hashes.of(begins, begins + count + LEAST - 1)))
    if not found:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    return tuple(np.concatenate(column) for column in zip(*found))


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST_ID)).alias("doc"),
                       F.xxhash64("doc_id", text).alias("row"), text.alias("text"))


def _fragments(docs: DataFrame) -> DataFrame:
    """``key, body, doc, row, place`` of every fragment: the hashes of its anchor and of
    its bytes, and where it is."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles.text_slices(batch):
                raw, bounds = shingles.utf8_buffer(part.column("text"))
                begins, count, key, body = cut_fragments(raw, bounds)
                owner = np.searchsorted(bounds, begins, side="right") - 1
                place = (begins - bounds[owner] << _PLACE_BITS) + count
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(body.view(np.int64)), part.column("doc").take(rows),
                     part.column("row").take(rows), pa.array(place)], names=["key", "body", *_ORDER])

    return _texts(docs).mapInArrow(cut, "key bigint, body bigint, doc bigint, row bigint, place bigint")


def _runs(values: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    return np.concatenate(([True], (values[1:] != values[:-1]).any(axis=1)))


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of fragments sorted by key, body and place, those whose body occurs earlier
    (``copy``) and the earliest of each body where the key may have others. The first
    rows of a task count as earliest, though the task before may hold equal ones."""
    last = np.zeros((0, 5), dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate((last, np.column_stack([c.to_numpy() for c in batch.columns])))
        new_body = _runs(rows[:, :2])
        first = np.maximum.accumulate(np.where(new_body, np.arange(len(rows)), 0))
        copy = (rows != rows[first]).any(axis=1)
        key = np.cumsum(_runs(rows[:, :1])) - 1
        several = np.bincount(key, new_body) > 1
        several[-1] = True  # the next batch may go on with this key
        several[0] |= not len(last)
        kept = copy | (new_body & several[key])
        kept[:len(last)] = False
        last = rows[first[-1:]]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(rows[kept, i]) for i in (0, 2, 3, 4)), pa.array(copy[kept])], names=["key", *_ORDER, "copy"])


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed fragments of each text."""
    for batch in batches:
        for part in shingles.text_slices(batch):
            raw, bounds = shingles.utf8_buffer(part.column("text"))
            listed = part.column("fragments")
            owner = np.repeat(np.arange(part.num_rows), listed.value_lengths().to_numpy())
            key, place = (c.to_numpy() for c in listed.flatten().flatten())
            start, sizes = place >> _PLACE_BITS, (place & (1 << _PLACE_BITS) - 1) + LEAST - 1
            ends = np.concatenate(([0], np.cumsum(sizes)))
            at = np.arange(ends[-1]) + np.repeat(bounds[owner] + start - ends[:-1], sizes)
            text = pa.Array.from_buffers(pa.binary(), len(owner), [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw[at])])
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), part.column("doc").take(rows), part.column("row").take(rows), pa.array(start), text],
                names=["key", "doc", "row", "start", "bytes"])


def maximal_repeats(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All passages of at least :data:`LEAST` bytes that occur several times in the
    fragments that ``bounds`` separates, and that neither more to the left nor more to
    the right have in common.

    Returns the length of each, the places in ``raw`` where they occur, and the bounds
    of each one's places."""
    starts = np.flatnonzero(np.arange(len(raw)) + LEAST <= np.repeat(bounds[1:], np.diff(bounds)))
    left = np.repeat(bounds[1:], np.diff(bounds))[starts] - starts
    padded = np.concatenate((raw + np.uint8(1), np.zeros(_LONGEST, np.uint8)))  # UTF-8 has no byte 255
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, _LONGEST)[starts]
    suffixes[np.arange(_LONGEST) >= left[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{_LONGEST}").ravel())
    suffixes, starts, left = suffixes[order], starts[order], left[order]
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), left[1:]) if len(order) > 1 else np.zeros(0, int)
    common = np.concatenate(([0], np.where(common >= LEAST, common, 0), [0]))
    near = (common[:-1] > 0) | (common[1:] > 0)
    starts, common = starts[near], common[:-1][near].tolist() + [0]
    # What stands before a suffix; nothing is known of it at the edge of a fragment.
    edge = np.isin(starts, bounds)
    before = np.where(edge, -1, raw[starts - 1].astype(np.int64)).tolist()
    lengths, firsts, stops = [], [], []
    stack: list[tuple[int, int, int]] = []  # common length, first suffix, byte before all or -1
    for i in range(1, len(starts) + 1):
        length, first, byte = common[i], i - 1, before[i - 1]
        while stack and stack[-1][0] > length:
            depth, first, shared = stack.pop()
            byte = byte if byte == shared else -1
            if byte < 0:
                lengths.append(depth)
                firsts.append(first)
                stops.append(i)
        if length and stack and stack[-1][0] == length:
            _, first, shared = stack.pop()
            byte = byte if byte == shared else -1
        if length:
            stack.append((length, first, byte))
    sizes = np.array(stops, np.int64) - np.array(firsts, np.int64)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return (np.array(lengths, np.int64),
            starts[np.arange(ends[-1]) + np.repeat(np.array(firsts, np.int64) - ends[:-1], sizes)], ends)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The occurrences of all maximal repeats of fragments that are sorted by key."""
    def repeats(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        texts = rows.column("bytes").cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        lengths, places, ends = maximal_repeats(raw, bounds)
        owner = np.searchsorted(bounds, places, side="right") - 1
        doc, row, start = (rows.column(c).to_numpy()[owner] for c in ("doc", "row", "start"))
        start = start + places - bounds[owner]
        order = np.lexsort((start, row, doc))
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.cumsum(_runs(np.column_stack((doc, row, start))[order])) if len(order) else 0
        group = np.repeat(np.arange(len(lengths)), np.diff(ends))
        lowest = np.minimum.reduceat(rank, ends[:-1])[group] if len(lengths) else rank
        names = rows.column("key").to_numpy()[owner] if len(owner) else group
        return pa.RecordBatch.from_arrays(
            [pa.array(names ^ group), pa.array(doc), pa.array(row), pa.array(start), pa.array(lengths[group]),
             pa.array(rank == lowest)], names=["group", "doc", "row", "start", "length", "earliest"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            # Rows go with those of their key; a full slice ends where the key changes.
            key = batch.column("key").to_numpy()
            last = held[-1].column("key")[-1].as_py() if held else None
            free = max(_SLICE_FRAGMENTS - sum(b.num_rows for b in held), 0)
            change = np.flatnonzero(np.concatenate(([bool(held) and key[0] != last], key[1:] != key[:-1])))
            change = change[change >= free]
            stop = int(change[0]) if len(change) else batch.num_rows
            if stop:
                held.append(batch.slice(0, stop))
            if len(change):
                yield repeats(held)
                held = []
            batch = batch.slice(stop)
    if held:
        yield repeats(held)


def _repeated_windows(fragments: DataFrame) -> DataFrame:
    """``row, start, stop`` of every window of ``fragments`` that occurs earlier."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - LEAST)).alias("at")
    window = F.substring("bytes", F.col("at") + 1, F.lit(LEAST))
    windows = (fragments.select("doc", "row", "start", "bytes", at)
               .select(F.xxhash64(window).alias("a"), F.xxhash64(F.lit(1), window).alias("b"),
                       F.struct("doc", "row", (F.col("start") + F.col("at")).alias("start")).alias("place")))
    firsts = materialize(windows.groupBy("a", "b").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"), "repeated_windows")
    return (windows.join(firsts, ["a", "b"]).where("place > first")
            .select("place.row", "place.start", (F.col("place.start") + LEAST).alias("stop")))


def repeated_spans(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``row, start, stop`` of repeated passages, which overlap. ``row`` is that of
    :func:`_texts`. Anchors with more than ``crowd`` different fragments are cut into
    windows."""
    order = ["key", "body", *_ORDER]
    fragments = materialize(_fragments(docs), "fragments")
    shared = materialize(fragments.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare_sorted, "key bigint, doc bigint, row bigint, place bigint, copy boolean"), "shared_fragments")
    start = F.shiftright("place", _PLACE_BITS)
    copies = shared.where("copy").select(
        "row", start.alias("start"),
        (start + F.col("place").bitwiseAND((1 << _PLACE_BITS) - 1) + LEAST - 1).alias("stop"))

    partial = shared.where("not copy")
    sizes = materialize(partial.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "anchor_sizes")
    listed = (partial.join(sizes, "key", "left_semi").groupBy("row")
              .agg(F.collect_list(F.struct("key", "place")).alias("fragments")))
    cut = materialize(_texts(docs).join(listed.hint("shuffle_hash"), "row").select("doc", "row", "text", "fragments")
                      .mapInArrow(_cut_texts, "key bigint, doc bigint, row bigint, start bigint, bytes binary"),
                      "partial_fragments")
    crowded = sizes.where(F.col("n") > crowd)
    repeats = (cut.join(crowded, "key", "left_anti").repartition("key").sortWithinPartitions("key")
               .mapInArrow(_occurrences, _OCCURRENCES))
    return (copies.unionByName(repeats.where("not earliest").select(
                "row", "start", (F.col("start") + F.col("length")).alias("stop")))
            .unionByName(_repeated_windows(cut.join(crowded, "key", "left_semi"))))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and cut them out."""
    for batch in batches:
        for part in shingles.text_slices(batch):
            raw, bounds = shingles.utf8_buffer(part.column("text"))
            listed = part.column("spans")
            owner = np.repeat(np.arange(part.num_rows), listed.value_lengths().fill_null(0).to_numpy())
            start, stop = (c.to_numpy() + bounds[owner] for c in listed.flatten().flatten())
            steps = np.zeros(len(raw) + 1, dtype=np.int64)
            np.add.at(steps, start, 1)
            np.add.at(steps, stop, -1)
            removed = np.cumsum(steps)[:-1] > 0
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            edges = bounds[:-1][np.diff(bounds) > 0]
            begins[edges] = removed[edges]
            totals = [np.concatenate(([0], np.cumsum(mask)))[bounds] for mask in (removed, begins)]
            kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                None, pa.py_buffer((bounds - totals[0]).astype(np.int32)), pa.py_buffer(raw[~removed])])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), *(pa.array(np.diff(t)) for t in totals), kept],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``
    (``doc_id, text``): the size of its text, how many bytes in how many stretches are
    repeated, and the remaining bytes, joined.

    A null text is empty. Null ids come before all others. Of rows with the same id and
    different texts one counts as earlier; rows that repeat both are one document and
    get equal results. Other columns are ignored."""
    spans = (repeated_spans(docs, crowd).groupBy("row")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return (_texts(docs).join(spans.hint("shuffle_hash"), "row", "left")
            .select(F.when(F.col("doc") != _LOWEST_ID, F.col("doc")).alias("doc_id"), "text", "spans")
            .mapInArrow(_remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
