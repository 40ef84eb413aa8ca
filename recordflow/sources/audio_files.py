"""Recording files listed in a manifest, opened by the tasks that hold its rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# File bytes that a task gathers before it hands them on.
BATCH_BYTES = 16 * 1024 * 1024


def read_file(path: str | None) -> bytes | None:
    """The bytes of a file in any storage that Arrow can open, or None when it
    is missing."""
    if path is None:
        return None
    store, name = fs.FileSystem.from_uri(path.removeprefix("file:") if path.startswith("file:/") else path)
    try:
        with store.open_input_stream(name, compression=None) as file:
            return file.read()
    except FileNotFoundError:
        return None


def scan_audio_files(manifest: DataFrame, path_column: str = "path") -> DataFrame:
    """Manifest rows with the bytes of their file: ``content`` (exact
    bytes, empty for a zero-byte file, null when the file is missing) and
    ``size`` (null when missing).

    Only manifest rows are shuffled, to spread the files over the tasks. Their
    bytes stay where they are read."""
    rows = manifest.select("submission_key", "name", "phone", "original_filename", "submitted_at",
                           F.col(path_column).alias("__path"))
    schema = T.StructType([*rows.schema.fields, T.StructField("content", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, contents, held = 0, [], 0
            for row, path in enumerate(batch.column("__path").to_pylist(), start=1):
                contents.append(read_file(path))
                held += len(contents[-1] or b"")
                if held >= BATCH_BYTES or row == batch.num_rows:
                    part = batch.slice(first, row - first)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())],
                                                     names=[*part.schema.names, "content"])
                    first, contents, held = row, [], 0

    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks).mapInArrow(read, schema).select(
        "submission_key", "name", "phone", "original_filename", "content",
        F.length("content").cast("long").alias("size"), "submitted_at")
