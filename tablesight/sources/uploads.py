"""Uploaded files to tables, in parallel across files.

``upload_files``-shaped input (file_id, dataset_id, file_name, content_type,
content) is parsed by ``mapInArrow``, one file at a time inside each task,
into long-form cells. Column types, row counts and everything downstream are
Spark aggregates over those cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.session import cut_lineage
from tablesight.sources import parsers

# Every parse yields one 'outcome' row per file, one 'header' row per column
# (row_no 0) and one 'cell' row per data cell.
PARSED_SCHEMA = ("file_id bigint, kind string, format string, status string, reason string, "
                 "row_no bigint, ordinal int, column_name string, value string, "
                 "n_rows bigint, n_columns int")
INT_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(inf|Inf|INF|infinity|Infinity)$"


CHUNK_CELLS = 10_000
_COLUMNS = [(name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind])
            for name, kind in (column.split() for column in PARSED_SCHEMA.split(", "))]


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind, from_pandas=True) for values, (_, kind) in zip(zip(*rows), _COLUMNS)],
                                      [name for name, _ in _COLUMNS])


def _parse_files(chooser: Callable[[str | None, str | None], str | None]):
    """Parse files one at a time and yield cells in chunks of ``CHUNK_CELLS``,
    so beside its batch of files a task holds one parsed file and one chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for batch in batches:
            for i in range(batch.num_rows):
                file_id, file_name, content_type, content = (column[i].as_py() for column in batch.columns)
                fmt = chooser(file_name, content_type)
                try:
                    table = parsers.parse(fmt, content)
                except parsers.ParseError as exc:
                    out.append((file_id, "outcome", fmt, "failed", str(exc), None, None, None, None, None, None))
                    continue
                width = len(table.header)
                out.append((file_id, "outcome", fmt, "ok", None, None, None, None, None, len(table.rows), width))
                for j, name in enumerate(table.header):
                    out.append((file_id, "header", fmt, "ok", None, 0, j + 1, name, None, None, None))
                for row_no, row in enumerate(table.rows, 1):
                    for j, value in enumerate(row):
                        name = table.header[j] if j < width else None
                        out.append((file_id, "cell", fmt, "ok", None, row_no, j + 1, name, value, None, None))
                    if len(out) >= CHUNK_CELLS:
                        yield _record_batch(out)
                        out = []
        if out:
            yield _record_batch(out)
    return run


def parse_uploads(files: DataFrame, chooser=parsers.format_of) -> DataFrame:
    """Parse every file row; see ``PARSED_SCHEMA`` for the output."""
    src = files.select("file_id", "file_name", "content_type", "content")
    return src.mapInArrow(_parse_files(chooser), PARSED_SCHEMA)


def file_columns(parsed: DataFrame) -> DataFrame:
    """One row per file and column that has cells: its name, number of present
    values, last row and inferred type: bigint if every non-NULL value is an
    integer, else double if every one is a number, else string (an all-NULL
    column is double)."""
    v = F.col("value")
    columns = (parsed.where(F.col("kind") == "cell").groupBy("file_id", "ordinal")
               .agg(F.first("column_name").alias("column_name"),
                    F.count_if(v.isNotNull() & ~v.rlike(INT_PATTERN)).alias("__not_int"),
                    F.count_if(v.isNotNull() & ~v.rlike(NUMBER_PATTERN)).alias("__not_num"),
                    F.count(v).alias("n_values"), F.max("row_no").alias("last_row")))
    column_type = (F.when(F.col("n_values") == 0, "double")
                   .when(F.col("__not_int") == 0, "bigint")
                   .when(F.col("__not_num") == 0, "double")
                   .otherwise("string"))
    return columns.select("file_id", "ordinal", "column_name", column_type.alias("column_type"), "n_values", "last_row")


def typed_cells(parsed: DataFrame) -> DataFrame:
    """Cells with the inferred type of their column (see :func:`file_columns`)."""
    types = file_columns(parsed).select("file_id", "ordinal", "column_type")
    return (parsed.where(F.col("kind") == "cell").join(types, ["file_id", "ordinal"])
            .select("file_id", "format", "row_no", "ordinal", "column_name", "column_type", "value"))


def read_format(files: DataFrame, fmt: str) -> DataFrame:
    """Long-form cells of the files whose lower-cased name ends in ``.fmt``."""
    chosen = files.where(F.lower("file_name").endswith("." + fmt))
    cells = typed_cells(cut_lineage(parse_uploads(chosen, lambda name, ctype: fmt)))  # parsed once, read twice
    return cells.select("file_id", "row_no", "ordinal", "column_name", "column_type", "value")


def read_auto(files: DataFrame) -> DataFrame:
    return typed_cells(cut_lineage(parse_uploads(files)))


def read_text(files: DataFrame) -> DataFrame:
    """Plain-text uploads as one row each, invalid UTF-8 bytes replaced."""
    from pyspark.sql.types import StringType

    @F.pandas_udf(StringType())
    def decode(content: pd.Series) -> pd.Series:
        return content.map(lambda b: bytes(b or b"").decode("utf-8", errors="replace"))

    txt = files.where(F.lower("file_name").endswith(".txt")).select("file_id", decode("content").alias("text"))
    return txt.select("file_id", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def file_outcomes(files: DataFrame, parsed: DataFrame) -> DataFrame:
    out = parsed.where(F.col("kind") == "outcome").select("file_id", "format", "status", "reason", "n_rows",
                                                           "n_columns")
    return files.select("file_id", "dataset_id").join(out, "file_id")

