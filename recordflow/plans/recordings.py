"""Recording jobs over the ``recordings`` table of a folder: validation,
decoding, metrics, grades, stored names, reports and the stored
submissions table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import audio as AO
from recordflow.plans.merge import merge_job
from recordflow.session import scratch_path
from recordflow.sources import tables as T
from recordflow.sources.snapshot import Snapshot


def _recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.read_table(spark, base_dir, "recordings")


def _sized(spark: SparkSession, base_dir: str) -> DataFrame:
    rec = _recordings(spark, base_dir)
    return rec.select("*", F.length("content").cast("long").alias("size"))


def decode_audio(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = AO.decode_stats(_recordings(spark, base_dir), resample_to=None)
    return stats.select("submission_key", "n_frames", "native_rate", "channels", "rms", "error")


def _metrics(spark: SparkSession, base_dir: str, report_rate: int | None = AO.ANALYSIS_RATE,
             resample_to: int | None = None) -> DataFrame:
    stats = AO.decode_stats(_sized(spark, base_dir), keep=["submission_key", "size"],
                            resample_to=resample_to)
    return AO.add_metrics(stats, report_rate)


def audio_duration(spark: SparkSession, base_dir: str,
                   report_rate: int | None = AO.ANALYSIS_RATE) -> DataFrame:
    return _metrics(spark, base_dir, report_rate).select(
        "submission_key", "duration_sec", "sample_rate_hz", "native_rate_hz")


def audio_bitrate(spark: SparkSession, base_dir: str) -> DataFrame:
    return _metrics(spark, base_dir).select("submission_key", "bitrate_kbps")


def audio_loudness(spark: SparkSession, base_dir: str) -> DataFrame:
    return _metrics(spark, base_dir).select("submission_key", "loudness_db")


def audio_loudness_resampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loudness as measured after resampling every file to the analysis rate."""
    metrics = _metrics(spark, base_dir, resample_to=AO.ANALYSIS_RATE)
    return metrics.select("submission_key",
                          AO.loudness(F.col("rms_resampled")).alias("loudness_db"))


def audio_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return _metrics(spark, base_dir).select("submission_key", "quality_estimate",
                                            "quality_class", "native_class")


def validate_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return AO.validate_submissions(_recordings(spark, base_dir))


def name_audio_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return AO.name_audio_files(_recordings(spark, base_dir))


def analyze_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the metrics and rejects tables of every recording and return
    the metrics read back."""
    metrics, rejects = AO.analyze(_recordings(spark, base_dir))
    out = scratch_path(spark, "recordings")
    AO.submission_rows(metrics).write.parquet(f"{out}/metrics")
    rejects.write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/metrics")


def recording_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return AO.analyze(_recordings(spark, base_dir))[1]


def quality_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return AO.quality_distribution(AO.analyze(_recordings(spark, base_dir))[0])


def monitor_failed_analyses(spark: SparkSession, base_dir: str) -> DataFrame:
    rec = _recordings(spark, base_dir)
    return AO.monitor_failed_analyses(AO.analyze(rec)[1], rec)


def flag_repeat_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return AO.flag_repeat_submissions(_recordings(spark, base_dir))


def link_recordings_to_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    job = merge_job(spark, base_dir)
    nodes = job.nodes.select("ord", "phone").join(
        job.assigned.select("ord", "person_id"), "ord")
    return AO.link_recordings_to_persons(_recordings(spark, base_dir), nodes)


def pick_best_takes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One recording per submitter, the best, so that nobody counts twice."""
    return AO.pick_best_takes(AO.analyze(_recordings(spark, base_dir))[0])


def analyze_formats(recordings: DataFrame, decoders: Mapping[bytes, AO.Decoder]) -> DataFrame:
    """Metrics or reject reason of every recording, where ``decoders`` read
    formats other than WAV by their first bytes."""
    metrics, rejects = AO.analyze(recordings, decoders=decoders)
    return metrics.unionByName(rejects, allowMissingColumns=True).select(
        "submission_key", "reject_reason", "duration_sec", "sample_rate_hz", "native_rate_hz",
        "bitrate_kbps", "loudness_db", "quality_estimate")


def append_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the analysed recordings as one batch to a stored submissions
    table and return the table afterwards."""
    snap = Snapshot(scratch_path(spark, "snapshot"))
    snap.ensure_submissions()
    metrics, _ = AO.analyze(_recordings(spark, base_dir))
    snap.append_submissions(AO.submission_rows(metrics), batch="analysis")
    return snap.submissions()
