"""Text file sinks and sources: CSV with a header, JSON lines, JSON arrays.

Writers spread the rows over as many files as the frame has partitions and
report the number of rows written; nothing is gathered on the driver or in
one task.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.sources.scratch import materialize

log = logging.getLogger(__name__)

# CSV dialect: comma-separated, fields with commas, quotes or line breaks
# quoted, inner quotes doubled, null and empty text both an empty field, and
# edge spaces kept (Spark's writer trims them unless told not to).
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
               "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CORRUPT_COLUMN = "_corrupt_record"
# Texts that exports write for a missing value; case and spaces count.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


@dataclass(frozen=True)
class WriteReport:
    path: str
    rows: int


def write_csv(df: DataFrame, path: str) -> WriteReport:
    """Write ``df`` as CSV with one header line per file and report the
    row count, read back from what was written."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    rows = read_csv(df.sparkSession, path, df.columns).count()
    log.info("wrote %d rows to %s", rows, path)
    return WriteReport(path, rows)


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
             report_malformed: bool = False, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header, every column as nullable text. With
    ``columns`` the schema is fixed to those names; lines with more fields
    than that are malformed, and ``report_malformed`` keeps their raw text
    in ``_corrupt_record`` instead of failing. Without ``multi_line`` no field
    holds a line break, and large files are split over tasks."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    if columns is not None:
        fields = [T.StructField(c, T.StringType()) for c in columns]
        if report_malformed:
            fields.append(T.StructField(CORRUPT_COLUMN, T.StringType()))
            reader = reader.option("mode", "PERMISSIVE").option(
                "columnNameOfCorruptRecord", CORRUPT_COLUMN)
        reader = reader.schema(T.StructType(fields))
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def write_malformed(rows: DataFrame, path: str) -> WriteReport:
    """Write the lines that :func:`read_csv` could not fit to its columns as JSON
    lines, their text as ``line``, and report their number."""
    bad = rows.where(F.col(CORRUPT_COLUMN).isNotNull()).withColumnRenamed(CORRUPT_COLUMN, "line")
    bad.write.mode("errorifexists").json(path)
    count = rows.sparkSession.read.text(path).count()
    log.info("%d malformed lines in %s", count, path)
    return WriteReport(path, count)


def read_csv_export(spark: SparkSession, path: str, columns: Sequence[str],
                    null_tokens: Sequence[str] = NULL_TOKENS, multi_line: bool = True) -> DataFrame:
    """One CSV file as ``row_pos`` and ``columns``, whatever its header calls
    them; ``row_pos`` ascends with the records. A field equal to one of
    ``null_tokens`` is null.

    A large file is split over tasks. With ``multi_line``, quoted fields may hold line
    breaks; lines end with a line feed, with or without a carriage return. The result
    is stored, so positions stay the same however often it is read."""
    if multi_line:
        schema = ", ".join(f"`{c}` string" for c in columns)
        fields = F.from_csv("record", schema, CSV_OPTIONS | {"header": "false", "multiLine": "true"})
        rows = _csv_records(spark, path).select("row_pos", fields.alias("fields")).select("row_pos", "fields.*")
    else:
        rows = read_csv(spark, path, list(columns), multi_line=False).select(_position().alias("row_pos"), *columns)
    return materialize(rows.select(
        "row_pos", *(F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c) for c in columns)), "csv_export")


def _position() -> Column:
    """Ascending position of a row in its text file. A row takes at least a byte, so the
    start of a split and the rows before one in its task give a position below the next
    split's start."""
    return F.col("_metadata.file_block_start") + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))


# A line that starts outside quotes and ends inside a quoted field.
_LEFT_OPEN = re.compile(r'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|),)*+"[^"]*+(?:""[^"]*+)*+')


def _ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was before."""
    if '"' not in line:
        return quoted
    return _LEFT_OPEN.fullmatch('"' + line if quoted else line) is not None


def _csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``row_pos, record``: the text of every record of one CSV file but the header.

    The file is split at line breaks, of which some are inside quoted fields. One pass
    finds for each split how it ends if it starts outside or inside a field; these few
    figures say where each split really starts. Only records that are spread over several
    lines are put together by a shuffle."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_block_start").alias("split"), _position().alias("at"), "value")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: dict[int, list[list]] = {}
        for batch in batches:
            for split, at, line in zip(*(column.to_pylist() for column in batch.columns)):
                # For a start outside and inside quotes: is a field open, and since which record?
                for end in ends.setdefault(split, [[False, None], [True, None]]):
                    if not end[0]:
                        end[1] = at
                    end[0] = _ends_quoted(line, end[0])
        yield pa.RecordBatch.from_pylist(
            [{"split": split, "open0": a[0], "at0": a[1], "open1": b[0], "at1": b[1]} for split, (a, b) in ends.items()],
            schema=pa.schema({"split": pa.int64(), "open0": pa.bool_(), "at0": pa.int64(), "open1": pa.bool_(), "at1": pa.int64()}))

    starts, quoted, record = {}, False, 0
    for end in sorted(lines.mapInArrow(follow, "split long, open0 boolean, at0 long, open1 boolean, at1 long").collect()):
        starts[end["split"]] = quoted, record
        last = end["at1"] if quoted else end["at0"]
        quoted, record = end["open1"] if quoted else end["open0"], record if last is None else last

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: dict[int, tuple[bool, int]] = {}
        for batch in batches:
            records, whole = [], []
            for split, at, line in zip(*(column.to_pylist() for column in batch.columns)):
                quoted, record = now.get(split) or starts[split]
                record = record if quoted else at
                after = _ends_quoted(line, quoted)
                records.append(record)
                whole.append(not quoted and not after)
                now[split] = after, record
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.int64()), batch.column(1), pa.array(whole, pa.bool_()),
                                              batch.column(2)], names=["row_pos", "at", "whole", "value"])

    placed = materialize(lines.mapInArrow(assign, "row_pos long, at long, whole boolean, value string"), "csv_lines")
    spread = (placed.where("not whole").groupBy("row_pos")
              .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("lines"))
              .select("row_pos", F.array_join("lines.value", "\n").alias("record")))
    records = placed.where("whole").select("row_pos", F.col("value").alias("record")).unionByName(spread)
    return (records.withColumn("record", F.regexp_replace("record", "\r\\z", ""))
            .where("row_pos > 0 and record != ''"))


def write_json_records(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines (nulls kept as JSON null) and return the
    records read back with the same schema."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType,
                    position: str = "pos") -> DataFrame:
    """Rows of a file holding one JSON array of objects, each with its
    zero-based array position in ``position``.

    The multi-line JSON reader parses the file with a streaming parser and
    yields one row per array element, in array order, so the array is never
    held as one value. A JSON file cannot be split, so one task reads it;
    its rows are numbered in read order (the file's partition holds them
    all, so the generated id is the position). Use JSON lines for inputs
    that are too large for one task."""
    rows = (spark.read.schema(schema).option("multiLine", "true")
            .option("mode", "PERMISSIVE").json(path))
    return rows.select(F.monotonically_increasing_id().alias(position), *schema.fieldNames())
