"""Arrow-batch helpers of the corpus operators.

The operators that need Python work on Arrow batches: ``annotate`` keeps the
columns of a frame and appends the columns that a function computes for each
slice of a batch, so memory follows the slice and not the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_ROWS = 500


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of at most ``SLICE_ROWS`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A string column as UTF-8 bytes; null is empty."""
    column = batch.column(batch.schema.get_field_index(name))
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def annotate(df: DataFrame, function: Callable[[pa.RecordBatch], Sequence[pa.Array]], added: str,
             keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the columns ``added`` (DDL) that ``function`` returns, in order.

    ``keep`` names the input columns to return (default: all). An input column
    that has the name of an added one is replaced.
    """
    fields = list(StructType.fromDDL(added))
    names = [f.name for f in fields]
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    schema = StructType([df.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            columns = [part.column(part.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, *function(part)], [*kept, *names])

    return df.mapInArrow(run, schema)
