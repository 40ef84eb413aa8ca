"""Session settings and shared storage locations.

Jobs that cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``; it is read from the session, never
invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins at
# run time and splits skewed join partitions (a placeholder phone can sit on a
# large share of all rows); the session time zone fixes hour buckets to UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Audio rows carry whole files; keep Arrow batches to a few megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 1024 * 1024),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(master: str | None = None, app_name: str = "recordflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; raises when none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        conf_path = spark.conf.get("spark.checkpoint.dir", None)
        if conf_path:
            spark.sparkContext.setCheckpointDir(conf_path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "recordflow needs a shared checkpoint folder: set spark.checkpoint.dir "
            "or call sparkContext.setCheckpointDir() before running a job")
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/recordflow/{name}/{uuid.uuid4().hex}"
