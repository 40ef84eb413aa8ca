"""Word shingles of whole texts, hashed with numpy over Arrow buffers.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A text's shingles are its distinct runs of
``width`` consecutive words; a text with fewer words has one shingle, the whole
word sequence, and a text without words has none.

A word's hash is a polynomial in an odd 64-bit base, read off prefix sums over
the bytes, so a batch of texts is hashed without a Python loop over words.
Work is done on slices of about :data:`SLICE_BYTES`, which bounds the memory
however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WIDTH = 5

_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1
_rng = np.random.default_rng(20240607)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[65:91] = _BYTE_VALUE[97:123]
_POSITION = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2^64."""
    size = max(SLICE_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            out = np.ones(size, dtype=np.uint64)
            done = 1
            while done < size:
                step = min(done, size - done)
                out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64) & _MASK)
                done += step
            tables.append(out)
        if size > SLICE_BYTES:  # one huge word: not worth keeping
            return tables[0], tables[1]
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` (no nulls) and the offsets of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold about ``limit`` bytes; a longer
    text is a run of its own."""
    at = batch.schema.get_field_index(column)
    _, bounds = utf8_buffer(batch.column(at))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


class Words(NamedTuple):
    """The words of an array of texts: the texts' joined ``raw`` bytes, where each
    word begins and ends there, its hash, and the ``bounds`` of each text's
    words."""

    raw: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(texts: pa.Array, fold_case: bool = True) -> Words:
    """All words of ``texts`` in order. With ``fold_case`` A-Z hash as a-z."""
    raw, bounds = utf8_buffer(texts)
    values = _BYTE_VALUE_LOWER if fold_case else _BYTE_VALUE
    is_word = np.empty(len(raw) + 1, dtype=bool)
    np.take(_WORD_BYTE, raw, out=is_word[:-1])
    is_word[-1] = False
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    begins[bounds] = is_word[bounds]
    ends = np.flatnonzero(is_word[:-1] & (~is_word[1:] | begins[1:])) + 1
    begins = np.flatnonzero(begins)
    hashes = np.empty(len(begins), dtype=np.uint64)
    at = 0
    while at < len(begins):
        origin = begins[at]
        stop = max(int(np.searchsorted(ends, origin + SLICE_BYTES, side="right")), at + 1)
        s, e = begins[at:stop] - origin, ends[at:stop] - origin
        n = int(e[-1])
        power, inverse = _power_tables(n)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[raw[origin:origin + n]] * power[:n], out=sums[1:])
        hashes[at:stop] = (sums[e] - sums[s]) * inverse[s]
        at = stop
    return Words(raw, begins, ends, mix(hashes), np.searchsorted(begins, bounds))


def shingle_sets(texts: pa.Array, width: int = WIDTH,
                 fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text and their offsets."""
    found = words(texts, fold_case)
    hashed, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    # The first word of each shingle: shingle i of a text starts at its word i.
    first = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], sizes)
    reach = np.repeat(np.minimum(counts, width), sizes)
    hashes = reach.astype(np.uint64)
    short = counts[counts > 0].min(initial=width) < width
    for j in range(width):
        if short:
            inside = reach > j
            hashes[inside] += hashed[first[inside] + j] * _POSITION[j]
        else:
            hashes += hashed[first + j] * _POSITION[j]
    hashes = mix(hashes)
    for a, b in zip(starts[:-1], starts[1:]):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[starts[:-1][sizes > 0]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return hashes[fresh], kept[starts]


def permutations(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and increments of ``count`` universal hash functions."""
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return a, rng.integers(0, 1 << 63, count, dtype=np.uint64)


def min_hashes(hashes: np.ndarray, bounds: np.ndarray,
               functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """``(texts, functions)`` array of 32-bit minimum hashes; a text without
    shingles has the largest value everywhere."""
    out = np.full((len(bounds) - 1, len(functions[0])), 0xFFFFFFFF, dtype=np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        at = bounds[full]
        for k, (a, b) in enumerate(zip(*functions)):
            out[full, k] = np.minimum.reduceat(hashes * a + b, at) >> np.uint64(32)
    return out
