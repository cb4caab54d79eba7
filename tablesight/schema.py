"""Column kinds and the layout of an analysed table.

The analysis rules select columns by kind (numbers, text, flags, times) and
break ties by column position, so both are made explicit here. A *rows table*
holds many datasets at once: ``by`` names the key columns that split it into
datasets and ``row_id`` the column that gives each dataset its row order. Every
other column is a data column, numbered 1.. in table order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER, TEXT, FLAG, TIME, OTHER = "number", "text", "flag", "time", "other"


def kind_of(data_type: T.DataType) -> str:
    """The kind an analysis rule sees for a Spark type."""
    if isinstance(data_type, T.BooleanType):
        return FLAG
    if isinstance(data_type, T.NumericType):
        return NUMBER
    if isinstance(data_type, T.StringType):
        return TEXT
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return TIME
    return OTHER


@dataclass(frozen=True)
class ColumnInfo:
    name: str
    ordinal: int
    data_type: T.DataType
    kind: str

    @property
    def type_name(self) -> str:
        return self.data_type.simpleString()

    @property
    def is_floating(self) -> bool:
        return isinstance(self.data_type, (T.DoubleType, T.FloatType))


@dataclass(frozen=True)
class RowsLayout:
    """Which columns split a rows table into datasets and which order its rows."""

    by: tuple[str, ...] = ("dataset_id",)
    row_id: str | None = "row_id"

    def data_columns(self, df: DataFrame) -> list[ColumnInfo]:
        skip = set(self.by) | ({self.row_id} if self.row_id else set())
        fields = [f for f in df.schema.fields if f.name not in skip]
        return [ColumnInfo(f.name, i + 1, f.dataType, kind_of(f.dataType))
                for i, f in enumerate(fields)]

    def of_kind(self, df: DataFrame, *kinds: str) -> list[ColumnInfo]:
        return [c for c in self.data_columns(df) if c.kind in kinds]

    def keys(self) -> list[Column]:
        return [F.col(quote(k)) for k in self.by]


DATASETS = RowsLayout()


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and backticks are safe."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def present(info: ColumnInfo) -> Column:
    """The column with NaN mapped to NULL, so NaN counts as missing (as in pandas)."""
    c = col(info.name)
    if info.is_floating:
        return F.nanvl(c, F.lit(None).cast(info.data_type))
    return c


def is_missing(info: ColumnInfo) -> Column:
    c = col(info.name)
    if info.is_floating:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_double(info: ColumnInfo) -> Column:
    return present(info).cast("double")


def select_by_kind(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: name, position, SQL type and kind."""
    rows = [(f.name, i + 1, f.dataType.simpleString(), kind_of(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    schema = "column_name string, ordinal int, data_type string, kind string"
    return spark.createDataFrame(rows, schema)
