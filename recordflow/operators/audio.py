"""Recording analysis as DataFrame steps: validation, decoding statistics,
metrics, quality grades, stored file names, and reports over the results.

File bytes go to Python only once, in an Arrow-batched ``mapInPandas`` that
returns a few numbers per file; every other step is a Spark expression.
Rows are decoded where they were read; only the small statistics take part in
joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions import audio as AU
from recordflow.functions.clean import clean_name, clean_phone
from recordflow.functions.text import round_n, strip
from recordflow.operators.numbering import index_within
from recordflow.sources.scratch import materialize

MAX_UPLOAD_BYTES = 25 * 1024 * 1024
ANALYSIS_RATE = 44100
SILENCE_DB = -96.0
SAFE_EXTENSIONS = ("wav", "mp3", "webm", "ogg", "m4a")
DEFAULT_EXTENSION = "webm"
POOR = "poor (check mic distance / sample rate)"
# Quality bands: (grade, minimum rate, lowest loudness, highest loudness),
# checked in order; inclusive bounds.
QUALITY_BANDS = (("good", 44100, -30.0, -3.0), ("acceptable", 16000, -45.0, -1.0))

STATS_FIELDS = [
    T.StructField("n_frames", T.LongType()),
    T.StructField("native_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("rms", T.DoubleType()),
    T.StructField("rms_resampled", T.DoubleType()),
    T.StructField("error", T.StringType()),
]


# -- validation -----------------------------------------------------------

def reject_reason(max_bytes: int = MAX_UPLOAD_BYTES) -> Column:
    """First rule that rejects a submission, or null: file too large,
    missing name or phone, no file, empty file name."""
    def blank(c: Column) -> Column:
        return c.isNull() | (strip(c) == "")
    return (F.when(F.length("content") > max_bytes, "file_too_large")
            .when(blank(F.col("name")) | blank(F.col("phone")), "missing_name_or_phone")
            .when(F.col("content").isNull(), "no_file")
            .when(F.col("original_filename").isNull() | (F.col("original_filename") == ""),
                  "empty_filename"))


def validate_submissions(recordings: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    reason = reject_reason(max_bytes)
    return recordings.select("submission_key", reason.isNull().alias("accepted"),
                             reason.alias("reject_reason"))


# -- decoding -------------------------------------------------------------

# Reads one file to a mono signal in [-1, 1), its rate and number of channels.
Decoder = Callable[[bytes], tuple[np.ndarray, int, int]]


def decode_file(data: bytes, decoders: Mapping[bytes, Decoder]) -> tuple[np.ndarray, int, int]:
    """Decode a file with the decoder whose marker it starts with, by default
    as PCM WAV. Whatever a given decoder raises means that decoding failed."""
    for marker, decoder in decoders.items():
        if data.startswith(marker):
            try:
                return decoder(data)
            except Exception as exc:
                raise AU.DecodeError(AU.DECODE_FAILED) from exc
    return AU.decode_wav(data)


def _decode_batches(keep: Sequence[str], resample_to: int | None, decoders: Mapping[bytes, Decoder]):
    """Files stay in their Arrow batch and are copied out of it one at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in ("n_frames", "native_rate", "channels", "rms",
                                   "rms_resampled", "error")}
            for data in batch.column("content"):
                try:
                    mono, rate, channels = decode_file(data.as_py(), decoders)
                    out["n_frames"].append(len(mono))
                    out["native_rate"].append(rate)
                    out["channels"].append(channels)
                    out["rms"].append(AU.rms(mono))
                    out["rms_resampled"].append(
                        AU.band_limited_rms(mono, rate, resample_to) if resample_to else None)
                    out["error"].append(None)
                except AU.DecodeError as exc:
                    for k in ("n_frames", "native_rate", "channels", "rms", "rms_resampled"):
                        out[k].append(None)
                    out["error"].append(exc.reason)
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep),
                 *(pa.array(values, kind, from_pandas=True) for values, kind in zip(out.values(), kinds))],
                names=[*keep, *out])
    return run


def decode_stats(recordings: DataFrame, keep: Sequence[str] = ("submission_key",),
                 resample_to: int | None = ANALYSIS_RATE,
                 decoders: Mapping[bytes, Decoder] | None = None) -> DataFrame:
    """Decode every row with content: the ``keep`` columns plus
    ``n_frames, native_rate, channels, rms, rms_resampled, error``.
    ``rms_resampled`` is the RMS after band-limited resampling to
    ``resample_to`` Hz (null when not asked for). ``decoders`` maps the first
    bytes of further formats to functions that read them, such as
    ``b"\\x1a\\x45\\xdf\\xa3"`` for WebM."""
    rows = recordings.where(F.col("content").isNotNull())
    schema = T.StructType([f for f in rows.select(*keep).schema.fields] + STATS_FIELDS)
    return rows.select(*keep, "content").mapInArrow(_decode_batches(keep, resample_to, decoders or {}),
                                                        schema)


def estimate_noise(recordings: DataFrame, decoders: Mapping[bytes, Decoder] | None = None) -> DataFrame:
    """``submission_key, noise_db``: the level of each recording's background, on the
    scale of :func:`loudness`, taken where it is quietest. Null where the file is
    missing or can't be read."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = []
            for data in batch.column("content"):
                try:
                    mono, rate, _ = decode_file(data.as_py() or b"", decoders or {})
                    levels.append(AU.background_rms(mono, rate))
                except AU.DecodeError:
                    levels.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("submission_key"), pa.array(levels, pa.float64(), from_pandas=True)],
                                             names=["submission_key", "level"])

    return (recordings.select("submission_key", "content")
            .mapInArrow(measure, "submission_key string, level double")
            .select("submission_key", loudness(F.col("level")).alias("noise_db")))


# -- metrics --------------------------------------------------------------

def loudness(rms: Column) -> Column:
    """20 log10(rms) rounded to 2 places; the silence floor for rms 0."""
    return F.when(rms > 0, round_n(F.log10(rms) * 20.0, 2)).when(rms == 0, F.lit(SILENCE_DB))


def quality(rate: Column, loud: Column) -> Column:
    grade = F.lit(POOR)
    for name, min_rate, low, high in reversed(QUALITY_BANDS):
        grade = F.when((rate >= min_rate) & (loud >= low) & (loud <= high), name).otherwise(grade)
    return grade


def quality_class(estimate: Column) -> Column:
    return F.when(estimate == POOR, "poor").otherwise(estimate)


def add_metrics(stats: DataFrame, report_rate: int | None = ANALYSIS_RATE) -> DataFrame:
    """Metrics of decoded rows (error null): ``duration_sec,
    sample_rate_hz, native_rate_hz, bitrate_kbps, loudness_db,
    quality_estimate, quality_class, native_class``. ``size`` (the byte
    length of the file) must be among the columns for the bitrate."""
    ok = stats.where(F.col("error").isNull())
    duration = round_n(F.col("n_frames") / F.col("native_rate"), 2)
    reported = F.lit(report_rate).cast("int") if report_rate else F.col("native_rate")
    with_base = ok.select(
        "*", duration.alias("duration_sec"), reported.alias("sample_rate_hz"),
        F.col("native_rate").alias("native_rate_hz"),
        loudness(F.col("rms")).alias("loudness_db"))
    bitrate = F.when(F.col("duration_sec") != 0,
                     round_n(F.col("size") * 8.0 / F.col("duration_sec") / 1000.0, 1))
    estimate = quality(F.col("sample_rate_hz"), F.col("loudness_db"))
    return with_base.select(
        "*", bitrate.alias("bitrate_kbps"), estimate.alias("quality_estimate"),
        quality_class(estimate).alias("quality_class"),
        quality_class(quality(F.col("native_rate_hz"), F.col("loudness_db"))).alias("native_class"))


def stored_file_name(key: Column, filename: Column) -> tuple[Column, Column]:
    """``(extension, stored_name)``: the lower-cased text after the last
    '.' when it is a safe audio extension, else the default; the stored name
    is a hash of the submission key and that extension."""
    has_dot = F.instr(filename, ".") > 0
    last = F.lower(F.substring_index(filename, ".", -1))
    ext = F.when(has_dot & last.isin(*SAFE_EXTENSIONS), last).otherwise(F.lit(DEFAULT_EXTENSION))
    return ext, F.concat(F.md5(key.cast("binary")), F.lit("."), ext)


def name_audio_files(recordings: DataFrame) -> DataFrame:
    rows = recordings.where(F.col("original_filename").isNotNull()
                            & (F.col("original_filename") != ""))
    ext, stored = stored_file_name(F.col("submission_key"), F.col("original_filename"))
    return rows.select("submission_key", ext.alias("extension"), stored.alias("stored_name"))


SUBMISSION_COLUMNS = ["submission_key", "name", "phone", "filename", "duration_sec",
                      "sample_rate_hz", "native_rate_hz", "bitrate_kbps", "loudness_db",
                      "quality_estimate", "submitted_at"]


def analyze(recordings: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES,
            report_rate: int = ANALYSIS_RATE,
            decoders: Mapping[bytes, Decoder] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(metrics, rejects)``. Validation runs first on the byte length,
    so rejected files are never decoded; the decoder carries the few
    submitter columns along, so no join touches the bytes. The decoded
    statistics (a few numbers per file) are stored once in the checkpoint
    folder, so both outputs read them without decoding twice. Every input
    row lands in exactly one of the two outputs."""
    checked = recordings.select("*", reject_reason(max_bytes).alias("reject_reason"))
    accepted = checked.where(F.col("reject_reason").isNull()).select(
        "submission_key", "name", "phone", "original_filename", "submitted_at",
        F.length("content").cast("long").alias("size"), "content")
    stats = materialize(
        decode_stats(accepted, keep=["submission_key", "name", "phone", "original_filename",
                                     "submitted_at", "size"], resample_to=None, decoders=decoders),
        "decoded")
    metrics = add_metrics(stats, report_rate)
    _, stored = stored_file_name(F.col("submission_key"), F.col("original_filename"))
    metrics = metrics.withColumn("filename", stored)
    rejects = (checked.where(F.col("reject_reason").isNotNull())
               .select("submission_key", "submitted_at", "reject_reason")
               .unionByName(stats.where(F.col("error").isNotNull())
                            .select("submission_key", "submitted_at",
                                    F.col("error").alias("reject_reason"))))
    return metrics, rejects


def submission_rows(metrics: DataFrame) -> DataFrame:
    return metrics.select(*SUBMISSION_COLUMNS)


# -- reports --------------------------------------------------------------

def quality_distribution(metrics: DataFrame) -> DataFrame:
    return (metrics.groupBy("quality_class")
            .agg(F.count(F.lit(1)).cast("long").alias("recordings"),
                 F.avg("loudness_db").alias("mean_loudness_db")))


def monitor_failed_analyses(rejects: DataFrame, recordings: DataFrame) -> DataFrame:
    """Rejects per (reason, UTC hour) and their share of that hour's
    submissions. Both sides are aggregated before the join on the hour."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("submitted_at") / 3600) * 3600).alias("hour")
    per_reason = rejects.groupBy("reject_reason", hour).agg(F.count(F.lit(1)).alias("rejects"))
    per_hour = recordings.groupBy(hour).agg(F.count(F.lit(1)).alias("total"))
    return (per_reason.join(per_hour, "hour")
            .select("reject_reason", "hour", F.col("rejects").cast("long"),
                    (F.col("rejects") / F.col("total")).alias("share")))


def flag_repeat_submissions(recordings: DataFrame) -> DataFrame:
    """``repeat_no``: 1 plus the earlier submissions of the same cleaned
    name and phone (null without both); ``is_repeat`` when above 1. The
    position within a submitter is computed with range partitioning, so a
    submitter with a huge share of rows is split over many tasks."""
    keyed = recordings.select("submission_key", "submitted_at",
                              clean_name(F.col("name")).alias("sub_name"),
                              clean_phone(F.col("phone")).alias("sub_phone"))
    known = keyed.where(F.col("sub_name").isNotNull() & F.col("sub_phone").isNotNull())
    ranked = index_within(known, ["sub_name", "sub_phone"], ["submitted_at", "submission_key"],
                          "idx").select("submission_key", (F.col("idx") + 1).alias("repeat_no"))
    unknown = keyed.where(F.col("sub_name").isNull() | F.col("sub_phone").isNull()).select(
        "submission_key", F.lit(None).cast("long").alias("repeat_no"))
    return (ranked.unionByName(unknown)
            .select("submission_key", F.col("repeat_no").cast("long"),
                    F.coalesce(F.col("repeat_no") > 1, F.lit(False)).alias("is_repeat")))


def link_recordings_to_persons(recordings: DataFrame, assigned_nodes: DataFrame) -> DataFrame:
    """Person of each recording's cleaned phone, null without one. Node phones
    are reduced to one row per phone and stored, so that adaptive execution can
    split the recordings of a hot phone; those without a phone take no part in
    the join."""
    phones = materialize(assigned_nodes.where(F.col("phone").isNotNull())
                         .groupBy("phone").agg(F.min("person_id").alias("person_id")), "phone_persons")
    rec = recordings.select("submission_key", clean_phone(F.col("phone")).alias("phone"))
    linked = rec.where(F.col("phone").isNotNull()).join(phones, "phone", "left")
    return linked.select("submission_key", "phone", "person_id").unionByName(
        rec.where(F.col("phone").isNull()).withColumn("person_id", F.lit(None).cast("string")))


def pick_best_takes(metrics: DataFrame) -> DataFrame:
    """The best take of every submitter, a pair of cleaned name and phone: the
    best grade, then the latest, then the larger key; and ``takes``, the number
    of the submitter's analysed recordings. A recording without name or phone
    stands alone."""
    rank = F.array_position(F.array(F.lit(POOR), *(F.lit(band[0]) for band in reversed(QUALITY_BANDS))),
                            F.col("quality_estimate"))
    rows = metrics.select("submission_key", clean_name(F.col("name")).alias("name"),
                          clean_phone(F.col("phone")).alias("phone"), "quality_estimate", "submitted_at")
    alone = F.when(F.col("name").isNull() | F.col("phone").isNull(), F.col("submission_key"))
    best = F.max_by(F.struct("submission_key", "quality_estimate", "submitted_at"),
                    F.struct(rank, "submitted_at", "submission_key"))
    return (rows.groupBy("name", "phone", alone.alias("alone"))
            .agg(best.alias("best"), F.count(F.lit(1)).alias("takes"))
            .select("best.submission_key", "name", "phone", "best.quality_estimate", "best.submitted_at", "takes"))
