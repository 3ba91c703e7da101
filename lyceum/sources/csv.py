"""Header CSV files, read by column name."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dialect of the centre's CSV files: UTF-8, a header line, double-quote quoting
# with doubled inner quotes, null written as an empty field, values kept
# byte-for-byte (no trimming), line breaks allowed inside quoted values.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
}
LINES_AT_ONCE = 10_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes ``df`` as header CSV in the centre's dialect (all values as text) to a new folder."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads header CSV by name: one text column per requested name, in that order.

    Columns missing from the header come back all null; extra file columns are
    dropped by the projection (and pruned by the reader).  Empty text and null
    both read as null.
    """
    raw = spark.read.options(**CSV_OPTIONS, inferSchema="false").csv(path)
    present = set(raw.columns)
    cols = []
    for c in columns:
        if c in present:
            v = F.col(f"`{c}`")
            cols.append(F.when(v != "", v).alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return raw.select(*cols)


def csv_texts_scan(files: DataFrame, columns: list[str]) -> DataFrame:
    """Reads whole CSV files held as text in the column ``content``, each by its own header.

    One row per data line: one text column per requested name, as in :func:`csv_scan`, ``_header`` with the column
    names of the line's file, and the file's ``table_name``.  Null and empty files have no lines.
    """
    schema = pa.schema([*((c, pa.string()) for c in columns), ("_header", pa.list_(pa.string())), ("table_name", pa.string())])

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for text, name in zip(*batch.columns):
                rows = filter(None, csv.reader(io.StringIO((text.as_py() or "").removeprefix("\ufeff"), newline="")))
                header = next(rows, [])
                places = [header.index(c) if c in header else len(header) for c in columns]
                while part := list(islice(rows, LINES_AT_ONCE)):
                    values = [[(r[i] or None) if i < min(len(r), len(header)) else None for r in part] for i in places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, t) for v, t in zip([*values, [header] * len(part), [name.as_py()] * len(part)], schema.types)], schema=schema
                    )

    result = ", ".join(f"`{c}` string" for c in columns) + ", _header array<string>, table_name string"
    return files.select("content", "table_name").mapInArrow(lines, result)
