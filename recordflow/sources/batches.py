"""Write-once folders for tables that are replaced or appended to.

Nothing here overwrites or deletes a path. A replaced table is a new
version folder, and readers take the newest committed one. A batch of an
appended table is written into a fresh attempt folder, and readers take one
committed attempt per batch, so a batch replayed after a failure either finds
its committed attempt (and writes nothing) or writes a new attempt beside the
failed one. A folder is committed when Spark's writer has left ``_SUCCESS``
in it. Listing reads file-system metadata only.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _spark() -> SparkSession:
    return SparkSession.active()


def _fs(path: str):
    spark = _spark()
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed(path: str) -> bool:
    jvm, fs, hpath = _fs(path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS"))


def _children(path: str, prefix: str) -> list[str]:
    """Names after ``prefix`` of the sub-folders of ``path`` called
    ``prefix<name>``, sorted."""
    _, fs, hpath = _fs(path)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


def _read(paths: list[str], schema: T.StructType) -> DataFrame:
    spark = _spark()
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


class Versions:
    """A table replaced by writing a new version folder each time."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as the newest version and return its folder."""
        path = f"{self.root}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return path

    def latest(self) -> str | None:
        """Folder of the newest committed version, or None."""
        for name in reversed(_children(self.root, "v=")):
            path = f"{self.root}/v={name}"
            if _committed(path):
                return path
        return None

    def read(self) -> DataFrame:
        path = self.latest()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return _spark().read.parquet(path)


class Batches:
    """A table appended to one named batch at a time."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _attempt(self, batch: str) -> str | None:
        """Folder of the first committed attempt of ``batch``, or None."""
        base = f"{self.root}/batch={batch}"
        paths = (f"{base}/attempt={attempt}" for attempt in _children(base, "attempt="))
        return next(filter(_committed, paths), None)

    def committed(self) -> dict[str, str]:
        """Batch name -> folder of its first committed attempt."""
        found = {batch: self._attempt(batch) for batch in _children(self.root, "batch=")}
        return {batch: path for batch, path in found.items() if path}

    def write(self, df: DataFrame, batch: str) -> bool:
        """Write ``df`` as batch ``batch`` unless that batch is committed.
        Returns whether it was written."""
        if self._attempt(batch):
            return False
        path = f"{self.root}/batch={batch}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return True

    def read(self, schema: T.StructType, exclude: str | None = None) -> DataFrame:
        """Rows of every committed batch (other than ``exclude``)."""
        paths = [p for b, p in sorted(self.committed().items()) if b != exclude]
        return _read(paths, schema)
