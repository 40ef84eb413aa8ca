"""Copied recordings, against comparing all pairs. All sounds are made up."""

import datetime
import struct

import numpy as np
import pytest

from recordflow.functions.audio import decode_wav
from recordflow.operators import audio_copies

RATE = 8000


def wav(samples: np.ndarray, rate: int = RATE) -> bytes:
    data = np.rint(samples * 32767).astype("<i2").tobytes()
    return (b"RIFF" + struct.pack("<I", 36 + len(data)) + b"WAVEfmt " +
            struct.pack("<IHHIIHH", 16, 1, 1, rate, 2 * rate, 2, 16) + b"data" + struct.pack("<I", len(data)) + data)


def sounds() -> list[bytes]:
    """Tones and noises of equal length, many of them close to each other."""
    rng = np.random.default_rng(4)
    time = np.arange(1600) / RATE
    base = [np.sin(2 * np.pi * f * time + p) * np.exp(-time * d) for f in (90, 200, 215, 900, 3000)
            for p in (0, 0.1, 1) for d in (0, 9)] + [rng.normal(0, 0.2, 1600).clip(-1, 1) for _ in range(10)]
    out = [wav(s * 0.9) for s in base]
    out += [wav(base[i] * level) for i, level in ((3, 0.4), (8, 0.01), (31, 0.5), (31, 0.5), (12, -0.9))]
    out += [wav((base[i] + rng.normal(0, noise, 1600)).clip(-1, 1) * 0.5)
            for i in range(0, 30, 3) for noise in (0.02, 0.07, 0.12)]
    return [*out, wav(base[0][:1599]), wav(base[0], 11025), wav(np.zeros(1600)), b"no sound", b"", None, out[5]]


def correlation(a: bytes, b: bytes) -> float:
    (x, rate, _), (y, other, _) = decode_wav(a), decode_wav(b)
    if rate != other or len(x) != len(y) or not x.any() or not y.any():
        return 0
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def test_equals_comparing_all_pairs(spark):
    start = datetime.datetime(2024, 6, 1)
    files = sounds()
    order = np.random.default_rng(1).permutation(len(files))
    rows = [(f"k{i:03d}", start + datetime.timedelta(minutes=i // 2), files[j]) for i, j in enumerate(order)]
    want = {}
    readable = [r for r in rows if r[2] and r[2][:4] == b"RIFF"]
    for i, (key, _, data) in enumerate(readable):
        for earlier, _, other in readable[:i]:
            if correlation(data, other) >= 0.99:
                want[key] = earlier
                break
    frame = spark.createDataFrame(rows, "submission_key string, submitted_at timestamp, content binary").repartition(4)
    found = dict(tuple(r) for r in audio_copies.find_copied_recordings(frame).collect())
    assert len(want) > 20 and found == want
    assert audio_copies.find_copied_recordings(frame.limit(0)).isEmpty()


def test_sketches_of_matching_sounds_share_a_cell():
    rng = np.random.default_rng(7)
    for n in (1, 2, 31, 500, 501):
        for _ in range(200):
            a = rng.normal(size=n) * rng.choice((0, 1), n, p=(0.3, 0.7)) + 1e-9
            b = a + rng.normal(size=n) * np.linalg.norm(a) / np.sqrt(n) * 0.14
            a, b = a / np.linalg.norm(a), b / np.linalg.norm(b)
            if a @ b >= 0.99:
                x, y = audio_copies.sketch(a), audio_copies.sketch(b)
                assert max(abs(p - q) for p, q in zip(x, y)) <= np.linalg.norm(a - b) + 1e-9
                assert set(audio_copies.cells(x)) & set(audio_copies.cells(y))
