"""Streaming jobs over folders of Parquet files.

Each job reads a source folder as a file stream, processes micro-batches
with the same DataFrame steps as the batch jobs, and keeps its results in
write-once per-batch folders under an output root (a replayed batch that was
committed writes nothing). Results are read back with a final aggregation
that merges the per-batch pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.clean import clean_phone
from recordflow.operators import audio as AO
from recordflow.operators import tagging as G
from recordflow.sources.batches import Batches
from recordflow.sources.snapshot import Snapshot

# Rows of each batch folder of the phone-burst and label streams.
BURST_SCHEMA = T.StructType([
    T.StructField("phone", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("submissions", T.LongType()),
])
LABEL_SCHEMA = T.StructType([
    T.StructField("person_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reply_id", T.LongType()),
    T.StructField("label", T.StringType()),
])


def _source(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    schema = spark.read.parquet(source_dir).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:010d}"


def _run(query_builder, checkpoint: str, stop_after_batches: int | None) -> StreamingQuery:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    if stop_after_batches is None:
        query.awaitTermination()
        return query
    while query.isActive:
        if len(query.recentProgress) >= stop_after_batches:
            query.stop()
            break
        query.awaitTermination(0.2)
    return query


# -- submissions ----------------------------------------------------------

def start_submission_stream(spark: SparkSession, source_dir: str, snapshot_root: str,
                            checkpoint: str, files_per_batch: int = 1,
                            stop_after_batches: int | None = None) -> StreamingQuery:
    """Validate and measure every recording of ``source_dir`` batch by
    batch; accepted rows are appended to the snapshot's submissions table
    with increasing ids, rejected ones to its rejects table. Runs until all
    files present are processed, or stops after ``stop_after_batches``
    progress reports (a restart resumes from ``checkpoint``)."""
    snap = Snapshot(snapshot_root)
    snap.ensure_submissions()

    def process(batch: DataFrame, batch_id: int) -> None:
        metrics, rejects = AO.analyze(batch)
        name = _batch_name(batch_id)
        snap.write_rejects(rejects, name)
        snap.append_submissions(AO.submission_rows(metrics), name)

    writer = _source(spark, source_dir, files_per_batch).writeStream.foreachBatch(process)
    return _run(writer, checkpoint, stop_after_batches)


def list_submissions(snapshot_root: str) -> DataFrame:
    """Every stored submission, newest first (submitted_at, then id)."""
    return Snapshot(snapshot_root).submissions().orderBy(F.col("submitted_at").desc(),
                                                         F.col("id").desc())


# -- phone bursts ---------------------------------------------------------

def start_phone_burst_stream(spark: SparkSession, source_dir: str, out_dir: str,
                             checkpoint: str, window: str = "1 hour",
                             lateness: str = "7 hours",
                             files_per_batch: int = 1) -> StreamingQuery:
    """Count submissions per cleaned phone and tumbling ``window`` of
    submitted_at. The watermark bounds the state by ``lateness``; update
    mode writes each batch's changed counts to its own folder."""
    rows = (_source(spark, source_dir, files_per_batch)
            .select(clean_phone(F.col("phone")).alias("phone"), "submitted_at")
            .where(F.col("phone").isNotNull())
            .withWatermark("submitted_at", lateness))
    counts = (rows.groupBy("phone", F.window("submitted_at", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("submissions"))
              .select("phone", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "submissions"))

    def process(batch: DataFrame, batch_id: int) -> None:
        Batches(out_dir).write(batch, _batch_name(batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(process)
    return _run(writer, checkpoint, None)


def phone_bursts(spark: SparkSession, out_dir: str, min_count: int) -> DataFrame:
    """Windows whose final count reaches ``min_count``. Counts only grow,
    so the largest reported count of a window is its final one."""
    updates = Batches(out_dir).read(BURST_SCHEMA)
    return (updates.groupBy("phone", "window_start")
            .agg(F.max("window_end").alias("window_end"),
                 F.max("submissions").cast("long").alias("submissions"))
            .where(F.col("submissions") >= min_count))


# -- model labels ---------------------------------------------------------

def start_label_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Extract labels from streamed model replies and keep, per batch, the
    best valid reply of each person (latest received_at, then reply_id)."""
    def process(batch: DataFrame, batch_id: int) -> None:
        Batches(out_dir).write(best_of_batch(G.extract_label_with_time(batch)),
                               _batch_name(batch_id))

    writer = _source(spark, source_dir, files_per_batch).writeStream.foreachBatch(process)
    return _run(writer, checkpoint, None)


def best_of_batch(labels: DataFrame) -> DataFrame:
    """Per person: the valid label with the latest (received_at, reply_id)."""
    valid = labels.where(F.col("label_valid"))
    return (valid.groupBy("person_id")
            .agg(F.max(F.struct("received_at", "reply_id", "label")).alias("best"))
            .select("person_id", "best.received_at", "best.reply_id", "best.label"))


def latest_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    """The final label per person over all processed batches."""
    return best_of_batch(Batches(out_dir).read(LABEL_SCHEMA).withColumn("label_valid", F.lit(True))
                         ).select("person_id", "label", "reply_id")
