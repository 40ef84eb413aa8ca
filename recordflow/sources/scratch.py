"""Intermediate tables written to the session's shared checkpoint folder.

Writing a stage as Parquet and reading it back cuts the lineage in one job
(a reliable RDD checkpoint computes its input twice unless it is cached),
keeps column statistics for later filters, and survives lost executors.
Tables are compressed with Zstandard, which takes a third less room than
Parquet's usual codec on texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.session import scratch_path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint folder and
    return the table read back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.parquet(path)
