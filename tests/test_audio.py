"""Audio decoding and metrics on WAV bytes made up by the tests."""

import datetime
import io
import math
import struct
import wave

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.functions import audio as AU
from recordflow.operators import audio as AO
from recordflow.plans import recordings


def wav_bytes(samples: np.ndarray, rate: int, width: int, channels: int = 1) -> bytes:
    """PCM WAV of ``samples`` (floats in [-1, 1), shape frames x channels)."""
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(width)
        w.setframerate(rate)
        if width == 1:
            raw = np.clip(np.round(samples * 128 + 128), 0, 255).astype(np.uint8).tobytes()
        elif width == 3:
            v = np.clip(np.round(samples * (1 << 23)), -(1 << 23), (1 << 23) - 1).astype(np.int32)
            raw = b"".join(struct.pack("<i", x)[:3] for x in v.ravel())
        else:
            dt = {2: "<i2", 4: "<i4"}[width]
            scale = 1 << (8 * width - 1)
            raw = np.clip(np.round(samples * scale), -scale, scale - 1).astype(dt).tobytes()
        w.writeframes(raw)
    return buf.getvalue()


def sine(rate, seconds, amp=0.5, freq=440.0):
    t = np.arange(int(rate * seconds)) / rate
    return amp * np.sin(2 * math.pi * freq * t)


def test_half_amplitude_sine_is_minus_9_03(spark):
    data = wav_bytes(sine(44100, 1.0), 44100, 2)
    assert len(data) == 88244
    df = spark.createDataFrame([("k", bytearray(data))], "submission_key string, content binary")
    stats = AO.decode_stats(df.withColumn("size", F.length("content").cast("long")),
                            keep=["submission_key", "size"])
    row = AO.add_metrics(stats).collect()[0]
    assert row["duration_sec"] == 1.0
    assert row["bitrate_kbps"] == 706.0
    assert row["loudness_db"] == -9.03
    assert row["quality_estimate"] == "good"


@pytest.mark.parametrize("width", [1, 2, 3, 4])
def test_widths_decode_to_same_level(width):
    mono, rate, ch = AU.decode_wav(wav_bytes(sine(8000, 0.25), 8000, width))
    assert (rate, ch, len(mono)) == (8000, 1, 2000)
    assert abs(AU.rms(mono) - 0.5 / math.sqrt(2)) < 0.01


def test_cancelling_stereo_is_silent():
    s = sine(16000, 0.1)
    data = wav_bytes(np.stack([s, -s], axis=1), 16000, 2, channels=2)
    mono, _, ch = AU.decode_wav(data)
    assert ch == 2 and AU.rms(mono) == 0.0


@pytest.mark.parametrize("data,reason", [
    (b"ID3\x03\x00rest", "unsupported_codec"),
    (b"\xff\xfb\x90\x00", "unsupported_codec"),
    (b"OggS\x00\x02", "unsupported_codec"),
    (b"\x00\x00\x00\x18ftypmp42", "unsupported_codec"),
    (b"\x1a\x45\xdf\xa3\x01", "unsupported_codec"),
    (b"hello, this is text", "decode_failed"),
    (b"", "decode_failed"),
    (b"RIFF\x10\x00\x00\x00WAVEjunk", "decode_failed"),
])
def test_failures(data, reason):
    with pytest.raises(AU.DecodeError) as exc:
        AU.decode_wav(data)
    assert exc.value.reason == reason


def test_no_frames_is_silence():
    mono, rate, _ = AU.decode_wav(wav_bytes(np.zeros(0), 22050, 2))
    assert len(mono) == 0 and rate == 22050 and AU.rms(mono) == 0.0


def test_band_limited_rms_matches_fft_resampling():
    rng = np.random.default_rng(1)
    x = rng.normal(0, 0.1, 4800)
    rate, target = 48000, 44100
    m = int(round(len(x) * target / rate))
    spec = np.fft.rfft(x)
    kept = np.zeros(m // 2 + 1, dtype=complex)
    n = min(len(kept), len(spec))
    kept[:n] = spec[:n]
    y = np.fft.irfft(kept, m) * (m / len(x))
    want = math.sqrt(np.mean(y ** 2))
    got = AU.band_limited_rms(x, rate, target)
    assert abs(20 * math.log10(got) - 20 * math.log10(want)) < 0.1


def test_quality_bounds(spark):
    df = spark.createDataFrame([(x,) for x in [-30.0, -3.0, -30.01, -2.99, -45.0, -1.0,
                                               -45.01, -0.99]], "l double")
    got = [r[0] for r in df.select(AO.quality_class(AO.quality(F.lit(44100), F.col("l"))))
           .collect()]
    assert got == ["good", "good"] + ["acceptable"] * 4 + ["poor", "poor"]


def test_stored_names(spark):
    df = spark.createDataFrame([("k1", "a.b.MP3"), ("k2", "clip.flac"), ("k3", "clip"),
                                ("k4", "wav"), ("k5", "x.WAV")], "submission_key string, "
                               "original_filename string")
    got = {r[0]: (r[1], r[2]) for r in AO.name_audio_files(df).collect()}
    assert [got[k][0] for k in ["k1", "k2", "k3", "k4", "k5"]] == [
        "mp3", "webm", "webm", "webm", "wav"]
    assert len({v[1][:32] for v in got.values()}) == 5


def test_audio_files_of_a_manifest(spark, tmp_path):
    from recordflow.sources import audio_files
    folder = tmp_path / "files"
    folder.mkdir()
    # Made-up file bytes: a short header, an empty file and a missing one.
    (folder / "a.bin").write_bytes(b"RIFF\x00\x01")
    (folder / "b.bin").write_bytes(b"")
    at = datetime.datetime(2024, 6, 1, 12, 0)
    manifest = spark.createDataFrame(
        [("k1", "A", "1", "a.wav", str(folder / "a.bin"), at),
         ("k2", "B", "2", "b.wav", f"file:{folder}/b.bin", at),
         ("k3", "C", "3", "c.wav", f"file:{folder}/missing.bin", at)],
        "submission_key string, name string, phone string, original_filename string, "
        "path string, submitted_at timestamp")
    got = {r["submission_key"]: (r["content"], r["size"])
           for r in audio_files.scan_audio_files(manifest).collect()}
    assert got == {"k1": (bytearray(b"RIFF\x00\x01"), 6), "k2": (bytearray(), 0),
                   "k3": (None, None)}


def test_given_decoder_reads_other_formats(spark):
    marker = b"\x1a\x45\xdf\xa3"
    plain = wav_bytes(np.full((800, 1), 0.5), 8000, 2)
    at = datetime.datetime(2024, 6, 1, 12, 0)
    # Made-up files: a marked WAV stands in for a browser recording.
    rows = spark.createDataFrame(
        [(key, "Ann", "9876543210", "a.webm", data, at) for key, data in
         [("good", marker + plain), ("broken", marker + b"no audio"), ("wav", plain)]],
        "submission_key string, name string, phone string, original_filename string, content binary, submitted_at timestamp")

    def outcome(decoders):
        return {r["submission_key"]: (r["reject_reason"], r["duration_sec"])
                for r in recordings.analyze_formats(rows, decoders).collect()}

    assert outcome({marker: lambda data: AU.decode_wav(data[4:])}) == {
        "good": (None, 0.1), "broken": ("decode_failed", None), "wav": (None, 0.1)}
    assert outcome({}) == {"good": ("unsupported_codec", None), "broken": ("unsupported_codec", None),
                           "wav": (None, 0.1)}


def test_best_take_of_each_submitter(spark):
    day = lambda n: datetime.datetime(2024, 6, n)
    metrics = spark.createDataFrame(
        [("a", "ann lee", "98765 43210", "good", day(1)), ("b", "Ann  Lee", "+919876543210", "good", day(2)),
         ("c", "ANN LEE", "9876543210", AO.POOR, day(3)), ("d", "Ann Lee", None, AO.POOR, day(1)),
         ("e", "Ann Lee", None, "acceptable", day(1)), ("f", "Bo", "9876543210", "acceptable", day(1)),
         ("g", "Bo", "9876543210", "acceptable", day(1))],
        "submission_key string, name string, phone string, quality_estimate string, submitted_at timestamp")
    got = {r["submission_key"]: r["takes"] for r in AO.pick_best_takes(metrics).collect()}
    assert got == {"b": 3, "d": 1, "e": 1, "g": 2}


def test_recordings_are_linked_by_phone(spark):
    nodes = spark.createDataFrame([("9876543210", "P1"), ("9876543210", "P1"), ("9123456780", "P2"), (None, "P3")],
                                  "phone string, person_id string")
    rec = spark.createDataFrame([("a", "+91 98765 43210"), ("b", None), ("c", "9000000000")],
                                "submission_key string, phone string")
    got = sorted(map(tuple, AO.link_recordings_to_persons(rec, nodes).collect()))
    assert got == [("a", "9876543210", "P1"), ("b", None, None), ("c", "9000000000", None)]
