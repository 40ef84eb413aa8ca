"""Recordings that are the same sound as an earlier one, at any volume and under any
name.

Two recordings match when they have the same rate and number of frames and their
normalised samples have a product of at least :data:`LEAST_CORRELATION`. Such signals
lie at most :data:`_APART` apart, and so do their values of any function that never
changes faster than its argument. :func:`sketch` has two such functions of the
spectrum. Their values are put in cells with enough
overlap that matching recordings share one, so only recordings of one cell are
compared. Recordings with equal samples are one sound from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.audio import DecodeError
from recordflow.operators.audio import Decoder, decode_file
from recordflow.sources.scratch import materialize

LEAST_CORRELATION = 0.99
_APART = (2 - 2 * LEAST_CORRELATION) ** 0.5
_CELL = 0.2
_PLACE = ["native_rate", "n_frames", "cell"]


def _normalised(data: bytes, decoders: Mapping[bytes, Decoder]) -> tuple[np.ndarray, int] | None:
    """The signal with a sum of squares of 1 and its rate; None without a sound."""
    try:
        mono, rate, _ = decode_file(bytes(data), decoders)
    except DecodeError:
        return None
    size = np.sqrt(np.sum(np.square(mono)))
    return (mono / size, rate) if size > 0 else None


def sketch(signal: np.ndarray) -> tuple[float, float]:
    """Two numbers that tell sounds apart, of a signal with a sum of squares of 1: the
    means of two weights over its power by pitch. The weights lie within 0.5 of zero, so
    the numbers of two signals differ by no more than the signals."""
    power = 2 * np.abs(np.fft.rfft(signal, norm="ortho")) ** 2
    power[0] /= 2
    if len(signal) % 2 == 0:
        power[-1] /= 2
    pitch = np.log1p(np.arange(len(power))) / np.log1p(len(power))
    return float(power @ (pitch - 0.5)), float(power @ (0.5 * np.cos(8 * np.pi * pitch)))


def cells(values: tuple[float, ...]) -> list[int]:
    """Numbers of all cells within half the allowed distance of the values."""
    found = [0]
    for value in values:
        low, high = (int(np.floor((value + side * (_APART / 2 + 1e-9)) / _CELL)) for side in (-1, 1))
        found = [1000 * f + i + 1 for f in found for i in range(low, high + 1)]
    return found


def _sounds(recordings: DataFrame, decoders: Mapping[bytes, Decoder]) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, at, data in batch.itertuples(index=False):
                found = _normalised(data, decoders)
                if found:
                    signal, rate = found
                    name = hashlib.blake2b(signal.tobytes(), digest_size=16).digest()
                    rows.append((key, at, rate, len(signal), name, cells(sketch(signal))))
            yield pd.DataFrame(rows, columns=["submission_key", "submitted_at", *_PLACE[:2], "sound", "cells"])

    return recordings.where("content is not null").select("submission_key", "submitted_at", "content").mapInPandas(
        read, "submission_key string, submitted_at timestamp, native_rate int, n_frames long, sound binary, "
              "cells array<long>")


def _earliest_matches(rows: DataFrame, decoders: Mapping[bytes, Decoder]) -> DataFrame:
    """``submission_key, copy_of, copied_at`` for every row that matches an earlier row
    of its cell; a task holds the distinct sounds of one cell."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held, names = None, np.zeros((0, 0)), []
        for batch in batches:
            out = []
            for *here, at, key, data in batch.itertuples(index=False):
                signal, _ = _normalised(data, decoders)
                if here != place:
                    place, held, names = here, np.zeros((4, len(signal))), []
                match = np.flatnonzero(held[:len(names)] @ signal >= LEAST_CORRELATION)
                if len(match):
                    out.append((key, *names[match[0]]))
                if len(names) == len(held):
                    held = np.concatenate((held, np.zeros_like(held)))
                held[len(names)] = signal
                names.append((key, at))
            yield pd.DataFrame(out, columns=["submission_key", "copy_of", "copied_at"])

    order = [*_PLACE, "submitted_at", "submission_key"]
    return (rows.repartition(*_PLACE).sortWithinPartitions(*order).select(*order, "content")
            .mapInPandas(compare, "submission_key string, copy_of string, copied_at timestamp"))


def find_copied_recordings(recordings: DataFrame, decoders: Mapping[bytes, Decoder] | None = None) -> DataFrame:
    """``submission_key, copy_of`` for every recording that matches an earlier one, by
    ``submitted_at``, then key; ``copy_of`` is the earliest it matches.

    ``recordings`` holds ``submission_key, submitted_at, content``. Files that are
    missing, can't be read or have no sound match nothing. The bytes of a recording are
    moved only if another sound shares a cell with it."""
    decoders = decoders or {}
    sounds = materialize(_sounds(recordings, decoders), "sounds")
    sound = [*_PLACE[:2], "sound"]
    firsts = materialize(sounds.groupBy(*sound).agg(
        F.min(F.struct("submitted_at", "submission_key")).alias("first"), F.first("cells").alias("cells")),
        "distinct_sounds")
    placed = firsts.select(*_PLACE[:2], F.explode("cells").alias("cell"), "first.submission_key")
    shared = placed.groupBy(*_PLACE).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    compared = materialize(placed.join(shared, _PLACE, "left_semi"), "compared_sounds")
    files = recordings.select("submission_key", "submitted_at", "content").join(compared, "submission_key")
    links = materialize(_earliest_matches(files, decoders).groupBy("submission_key").agg(
        F.min_by("copy_of", F.struct("copied_at", "copy_of")).alias("earlier")), "copied_sounds")
    named = materialize(firsts.select(*sound, F.col("first.submission_key").alias("original"))
                        .join(links.withColumnRenamed("submission_key", "original"), "original", "left"),
                        "named_sounds")
    copy_of = F.coalesce("earlier", F.when(F.col("submission_key") != F.col("original"), F.col("original")))
    return sounds.join(named, sound).select("submission_key", copy_of.alias("copy_of")).where("copy_of is not null")
