"""Readers for the raw Parquet exports the jobs start from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PEOPLE_TABLES = ("applicant_rows", "worker_rows", "contact_rows")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class PeopleExports:
    """The three raw people exports, every data column as text."""

    applicants: DataFrame
    workers: DataFrame
    contacts: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> PeopleExports:
        return cls(*(read_table(spark, base_dir, t) for t in PEOPLE_TABLES))
