"""Words that repeat periodically: loops of a generator, boilerplate pasted over
and over, filler.

A run is a stretch of words in which words ``period`` apart are equal, with the
smallest such period, at least :data:`LEAST_REPEATS` periods and
:data:`LEAST_WORDS` words long, that no neighbouring word extends.

Every word of a run occurs in it at least :data:`LEAST_REPEATS` times. So a word
that occurs less often in a segment belongs to no run there and splits it, which
makes further words rare in the parts. Splitting goes on until no segment has a
rare word; most texts are gone by then. The segments that are left are scanned
lag by lag: a run holds :data:`LEAST_REPEATS` neighbouring multiples of its
period, so only these positions are compared before a stretch is measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm import shingles

LEAST_REPEATS = 4
LEAST_WORDS = 6
_SCHEMA = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"


def _flat(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that start at ``begins``."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)


def dense_segments(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the segments in which every word is frequent enough for
    a run. ``words`` are numbers below their count, ``bounds`` those of the texts.

    When a segment splits, only the words outside its largest part are counted
    anew, there and in that part, so a word is counted a logarithmic number of
    times."""
    n = max(len(words), 1)
    places = np.sort(words * n + np.arange(len(words)))
    begins, ends = bounds[:-1], bounds[1:]
    text = np.repeat(np.arange(len(begins)), ends - begins)
    word, low, high = words, begins[text], ends[text]
    long = ends - begins >= LEAST_WORDS
    begins, ends = begins[long], ends[long]
    settled: list[tuple[np.ndarray, np.ndarray]] = []
    while len(begins):
        first, behind = (np.searchsorted(places, word * n + at) for at in (low, high))
        count = behind - first
        cuts = np.unique(np.concatenate([
            places[first[(count > k) & (count < LEAST_REPEATS)] + k] % n for k in range(LEAST_REPEATS - 1)]))
        owner = np.searchsorted(begins, cuts, side="right") - 1
        inside = (owner >= 0) & (cuts < ends[owner])
        cuts, owner = cuts[inside], owner[inside]
        split = np.zeros(len(begins), dtype=bool)
        split[owner] = True
        settled.append((begins[~split], ends[~split]))
        parents = begins[split]
        starts = np.sort(np.concatenate((parents, cuts + 1)))
        stops = np.sort(np.concatenate((cuts, ends[split])))
        starts, stops = starts[stops > starts], stops[stops > starts]
        parent, sizes = np.searchsorted(parents, starts, side="right") - 1, stops - starts
        order = np.lexsort((sizes, parent))
        largest = np.zeros(len(parents), dtype=np.int64)
        largest[parent[order]] = order  # the last one written is the largest
        small = np.ones(len(starts), dtype=bool)
        small[largest[parent]] = False
        small = np.flatnonzero(small)
        part = np.repeat(small, sizes[small])
        again = words[_flat(starts[small], sizes[small])]
        both = np.concatenate((part, largest[parent[part]]))
        word, low, high = np.concatenate((again, again)), starts[both], stops[both]
        useful = high - low >= LEAST_WORDS
        word, low, high = word[useful], low[useful], high[useful]
        begins, ends = starts[sizes >= LEAST_WORDS], stops[sizes >= LEAST_WORDS]
    found = [np.concatenate(side) if settled else np.zeros(0, np.int64) for side in zip(*settled)] \
        if settled else [np.zeros(0, np.int64)] * 2
    return found[0], found[1]


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal."""
    done, size, shorter = 0, 64, min(len(a), len(b))
    while done < shorter:
        stop = min(done + size, shorter)
        different = np.flatnonzero(a[done:stop] != b[done:stop])
        if len(different):
            return done + int(different[0])
        done, size = stop, size * 2
    return shorter


def scan_lags(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``(runs, 3)`` array of start, length and period of all runs within the
    segments."""
    order = np.argsort(begins - ends, kind="stable")  # longest first
    begins, sizes = begins[order], (ends - begins)[order]
    after = np.cumsum(sizes + 1)  # each segment is followed by a separator
    if not len(after):
        return np.zeros((0, 3), dtype=np.int64)
    line = -np.arange(1, after[-1] + 1)
    at = after - sizes - 1
    line[_flat(at, sizes)] = words[_flat(begins, sizes)]
    covered = np.zeros(len(line), dtype=np.int64)  # where the farthest run over a word ends
    runs = []
    for period in range(1, int(sizes[0]) // LEAST_REPEATS + 1):
        stop = after[np.searchsorted(-sizes, -LEAST_REPEATS * period, side="right") - 1]
        sample = line[:stop:period]
        equal = sample[1:] == sample[:-1]
        hits = equal[2:] & equal[1:-1] & equal[:-2]
        if not hits.any():
            continue
        hits = np.flatnonzero(hits) * period
        # Two periods within a run of a smaller period belong to that run.
        hits = hits[covered[hits] < hits + 2 * period]
        i = 0
        while i < len(hits):
            hit = int(hits[i])
            behind = hit + _common(line[hit:], line[hit + period:])
            start = hit - _common(line[:hit][::-1], line[period:hit + period][::-1])
            length = behind - start + period
            long = length >= max(LEAST_WORDS, LEAST_REPEATS * period)
            if long and covered[start] < start + length:
                runs.append((start, length, period))
                span = covered[start:start + length]
                np.maximum(span, start + length, out=span)
            i = int(np.searchsorted(hits, behind, side="right"))
    found = np.array(runs, dtype=np.int64).reshape(-1, 3)
    segment = np.searchsorted(at, found[:, 0], side="right") - 1
    found[:, 0] += begins[segment] - at[segment]
    return found


def _joined(found: shingles.Words, kept: np.ndarray, texts: int) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    owner = np.repeat(np.arange(texts), np.diff(found.bounds))[kept]
    begins, ends = found.begins[kept], found.ends[kept]
    steps = np.zeros(len(found.raw) + 1, dtype=np.int8)
    steps[begins] += 1
    steps[ends] -= 1
    taken = np.cumsum(steps, dtype=np.int8)[:-1].astype(bool)
    spaces = ends[:-1][owner[1:] == owner[:-1]]
    raw = found.raw.copy()
    raw[spaces], taken[spaces] = 32, True
    sizes = np.bincount(owner, ends - begins + 1, texts).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(np.maximum(sizes - 1, 0))))
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(raw[taken])).cast(pa.string())


def find_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All runs of ``texts`` (no nulls) as start, length and period, by text, start
    and period; the bounds of each text's runs; and the texts without what runs
    repeat."""
    found = shingles.words(texts, fold_case=False)
    words = np.unique(found.hashes, return_inverse=True)[1].astype(np.int64)
    runs = scan_lags(words, *dense_segments(words, found.bounds))
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    collapsed = _joined(found, np.flatnonzero(np.cumsum(steps)[:-1] == 0), len(texts))
    bounds = np.searchsorted(runs[:, 0], found.bounds)
    runs[:, 0] -= np.repeat(found.bounds[:-1], np.diff(bounds))
    return runs, bounds, collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of every
    run by start, then period. ``text`` holds the words that no run repeats, joined by
    single spaces: of each run its first period stays. A null or empty text has no
    runs and stays empty, repeated rows get equal results, and other columns are
    ignored. Each row is worked out where it was read."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles.text_slices(batch):
                runs, bounds, collapsed = find_runs(part.column("text"))
                listed = pa.ListArray.from_arrays(
                    pa.array(bounds.astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)],
                                               names=["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), listed, collapsed],
                                                 names=["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInArrow(scan, _SCHEMA)


def report_runs(docs: DataFrame) -> DataFrame:
    """How repetitive every row of ``docs`` is: ``doc_id, n_runs``, the longest run
    (of equal ones the first) with its length in thousandths of its period, and
    digests of all runs and of the text that :func:`periodic_runs` leaves."""
    run = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","),
        r["period"].cast("string"), F.lit("\n")))
    return (periodic_runs(docs).withColumn("longest", run)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
