"""Row-level views of a rows table: previews, samples, examples, long form and row text.

Top-k per dataset uses ``row_number() <= k``, which Spark plans as a partial
group limit before the shuffle, so a hot dataset never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.functions.text import display_number, value_text
from tablesight.operators import profile as P
from tablesight.operators import stats
from tablesight.schema import col, present


def _data_select(p: P.TableProfile) -> list[Column]:
    return [col(c.name) for c in p.columns]


def preview(p: P.TableProfile, k: int = 5) -> DataFrame:
    w = Window.partitionBy(*p.by).orderBy(col(p.layout.row_id))
    return (p.rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*p.by, F.col("rank").cast("int"), col(p.layout.row_id), *_data_select(p)))


def sample_rows(p: P.TableProfile, seed: int = 42, k: int = 2) -> DataFrame:
    """min(k, n) rows per dataset, chosen by a seeded hash of the row id so the
    same seed and input give the same rows whatever the partitioning."""
    w = Window.partitionBy(*p.by).orderBy(F.xxhash64(F.lit(seed), col(p.layout.row_id)),
                                          col(p.layout.row_id))
    return (p.rows.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k)
            .select(*p.by, col(p.layout.row_id), *_data_select(p)))


def example_values(p: P.TableProfile, k: int = 3) -> DataFrame:
    """Up to k distinct present values per dataset and column, in order of first
    appearance (smallest row id), as text. Values are compared in their exact
    text form and only the k winners per column are formatted."""
    items = [F.struct(F.lit(c.name).alias("column_name"), F.lit(c.ordinal).alias("ordinal"),
                      stats.cell_text(c).alias("key")) for c in p.columns]
    cells = (p.rows.select(*p.layout.keys(), col(p.layout.row_id).alias("__rid"), F.inline(F.array(*items)))
             .where(F.col("key").isNotNull()))
    firsts = cells.groupBy(*p.by, "column_name", "ordinal", "key").agg(F.min("__rid").alias("__first"))
    w = Window.partitionBy(*p.by, "column_name").orderBy("__first", "key")
    top = firsts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    key = F.col("key")
    text = F.coalesce(*[F.when(F.col("ordinal") == c.ordinal,
                               value_text(key.cast(c.data_type) if c.kind != "text" else key, c.data_type))
                        for c in p.columns])
    return top.select(*p.by, "column_name", "ordinal", F.col("rank").cast("int"), text.alias("value"))


def non_null_values(p: P.TableProfile) -> DataFrame:
    cells = stats.numeric_cells(p.rows, p.layout, p.numeric, keep_row_id=True)
    return cells.select(F.col(p.layout.row_id), *p.by, "column_name", "value")


def format_numbers(p: P.TableProfile) -> DataFrame:
    items = [F.struct(F.lit(c.name).alias("column_name"), display_number(col(c.name)).alias("text"))
             for c in p.numeric]
    return p.rows.select(col(p.layout.row_id), *p.layout.keys(), F.inline(F.array(*items)))


def row_text_column(p: P.TableProfile, sparse: bool = False) -> Column:
    """``name: value`` for every data column. Dense form: joined by ``'; '``
    with missing values printed as ``nan``. Sparse form: joined by ``' | '``
    leaving missing values out. Booleans print as True/False."""
    parts = []
    for c in p.columns:
        text = value_text(present(c), c.data_type, bool_style="title")
        if sparse:
            parts.append(F.concat(F.lit(f"{c.name}: "), text))
        else:
            parts.append(F.concat(F.lit(f"{c.name}: "), F.coalesce(text, F.lit("nan"))))
    return F.concat_ws(" | " if sparse else "; ", *parts)


def row_text(p: P.TableProfile, sparse: bool = False) -> DataFrame:
    return p.rows.select(col(p.layout.row_id), *p.layout.keys(),
                         row_text_column(p, sparse).alias("text"))
