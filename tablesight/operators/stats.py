"""The three shared aggregates behind profiles, KPIs, signals and charts.

* **Column statistics** -- one wide ``groupBy(by).agg`` over all data columns
  (missing counts, moments, extremes), turned into one row per column with
  ``inline``. Partial aggregation runs map-side, so a dataset holding a third of
  all rows costs no more than any other.
* **Value frequencies** -- cells as text, ``groupBy(by, column, value).count()``;
  gives top-k lists. Distinct counts group the cells in their own types instead.
* **Pair correlations** -- one aggregate of ``regr_*`` sums per pair of numeric
  columns (pairwise-complete Pearson r).

Exact quartiles use :func:`exact_quantiles`, which keeps every task bounded:
groups of at most ``accuracy`` values use Spark's exact ``percentile``; larger
groups are bracketed by a mergeable sketch and only the values inside the
bracket are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesight.functions.text import EXACT_SUM_TYPE
from tablesight.schema import (DATASETS, NUMBER, ColumnInfo, RowsLayout, as_double,
                               col, is_missing, present)
from tablesight.session import in_small_tasks

QUANTILE_SKETCH_ACCURACY = 10_000
REFINE_BUCKETS = 4096


def _inline(items: list[Column]) -> Column:
    return F.inline(F.array(*items))


def column_stats(rows: DataFrame, layout: RowsLayout = DATASETS,
                 columns: Sequence[ColumnInfo] | None = None) -> DataFrame:
    """One row per dataset and data column.

    Columns: by..., column_name, ordinal, data_type, kind, n_rows, missing, and
    for numeric columns (NULL otherwise) ``count`` (non-missing values, m),
    ``mean``, ``std`` (sample), ``min``, ``max``, ``g1`` (population skewness,
    NULL when all values are equal), and ``dec_sum`` / ``dec_count``, the exact
    decimal sum of the values and how many of them it holds (for display text
    that must not depend on summation order).
    """
    cols = list(columns) if columns is not None else layout.data_columns(rows)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        i = c.ordinal
        aggs.append(F.count_if(is_missing(c)).alias(f"__miss{i}"))
        if c.kind == NUMBER:
            v = as_double(c)
            aggs += [F.count(v).alias(f"__m{i}"), F.avg(v).alias(f"__mean{i}"),
                     F.stddev_samp(v).alias(f"__std{i}"), F.min(v).alias(f"__min{i}"),
                     F.max(v).alias(f"__max{i}"), F.skewness(v).alias(f"__g1{i}"),
                     F.try_sum(v.try_cast(EXACT_SUM_TYPE)).alias(f"__dsum{i}"),
                     F.count(v.try_cast(EXACT_SUM_TYPE)).alias(f"__dn{i}")]
    wide = rows.groupBy(*layout.keys()).agg(*aggs)
    null_d = F.lit(None).cast("double")
    items = []
    for c in cols:
        i = c.ordinal
        num = c.kind == NUMBER
        items.append(F.struct(
            F.lit(c.name).alias("column_name"), F.lit(i).alias("ordinal"),
            F.lit(c.type_name).alias("data_type"), F.lit(c.kind).alias("kind"),
            F.col("__n").alias("n_rows"), F.col(f"__miss{i}").alias("missing"),
            (F.col(f"__m{i}") if num else F.lit(None).cast("bigint")).alias("count"),
            (F.col(f"__mean{i}") if num else null_d).alias("mean"),
            (F.col(f"__std{i}") if num else null_d).alias("std"),
            (F.col(f"__min{i}") if num else null_d).alias("min"),
            (F.col(f"__max{i}") if num else null_d).alias("max"),
            (F.col(f"__g1{i}") if num else null_d).alias("g1"),
            (F.col(f"__dsum{i}") if num else F.lit(None).cast(EXACT_SUM_TYPE)).alias("dec_sum"),
            (F.col(f"__dn{i}") if num else F.lit(None).cast("bigint")).alias("dec_count"),
        ))
    return wide.select(*layout.keys(), _inline(items))


def bias_corrected_skew(g1: Column, m: Column) -> Column:
    """Sample skewness G1 from population skewness g1 and count m.

    NULL when m < 3; 0 when all values are equal (g1 is then NULL)."""
    md = m.cast("double")
    return (F.when(m < 3, F.lit(None).cast("double"))
            .when(g1.isNull(), F.lit(0.0))
            .otherwise(g1 * F.sqrt(md * (md - 1)) / (md - 2)))


def signed_cv(mean: Column, std: Column) -> Column:
    """std / mean, signed; NULL when the mean is 0 or either is NULL."""
    return F.when(mean == 0, F.lit(None).cast("double")).otherwise(std / mean)


def numeric_cells(rows: DataFrame, layout: RowsLayout = DATASETS,
                  columns: Sequence[ColumnInfo] | None = None,
                  keep_row_id: bool = False) -> DataFrame:
    """Long form of the numeric data: by..., [row_id], column_name, ordinal,
    value (double); missing values (NULL, NaN) dropped per column, not per row."""
    cols = list(columns) if columns is not None else layout.of_kind(rows, NUMBER)
    extra = [col(layout.row_id)] if keep_row_id and layout.row_id else []
    items = [F.struct(F.lit(c.name).alias("column_name"), F.lit(c.ordinal).alias("ordinal"),
                      as_double(c).alias("value")) for c in cols]
    return (rows.select(*layout.keys(), *extra, _inline(items))
            .where(F.col("value").isNotNull()))


def cell_text(c: ColumnInfo) -> Column:
    """A cell as comparable text: NaN dropped, -0.0 equal to 0.0, exact otherwise."""
    v = present(c)
    if c.is_floating:
        v = F.when(v == 0, F.lit(0.0)).otherwise(v)
    return v.cast("string")


def value_frequencies(rows: DataFrame, layout: RowsLayout = DATASETS,
                      columns: Sequence[ColumnInfo] | None = None) -> DataFrame:
    """by..., column_name, ordinal, value (text), count -- non-missing values only."""
    cols = list(columns) if columns is not None else layout.data_columns(rows)
    items = [F.struct(F.lit(c.name).alias("column_name"), F.lit(c.ordinal).alias("ordinal"),
                      cell_text(c).alias("value")) for c in cols]
    # Before the shuffle, a task holds the different values of all its cells.
    return (in_small_tasks(rows).select(*layout.keys(), _inline(items))
            .where(F.col("value").isNotNull())
            .groupBy(*layout.by, "column_name", "ordinal", "value").count())


def _cell_key(c: ColumnInfo) -> Column:
    """A cell in the field for its type, the others NULL; equal values have equal keys, and all are NULL if it is missing.

    Only what has no such field is turned into text, which takes longer to make and to compare."""
    fields = {"whole": "bigint", "real": "double", "moment": "timestamp_ntz", "text": "string"}
    if isinstance(c.data_type, (T.IntegralType, T.BooleanType)):
        own = "whole"
    elif c.is_floating:
        own = "real"
    else:
        own = "moment" if isinstance(c.data_type, (T.DateType, T.TimestampNTZType)) else "text"
    return F.struct(F.lit(c.ordinal).alias("ordinal"), *[
        (present(c) if name == own else F.lit(None)).cast(kind).alias(name) for name, kind in fields.items()])


def distinct_value_counts(rows: DataFrame, layout: RowsLayout = DATASETS,
                          columns: Sequence[ColumnInfo] | None = None) -> DataFrame:
    """by..., ordinal, ndv -- the exact number of different present values of each column that has any."""
    cols = list(columns) if columns is not None else layout.data_columns(rows)
    # Before the shuffle, a task holds the different values of all its cells.
    cells = in_small_tasks(rows).select(*layout.keys(), _inline([_cell_key(c) for c in cols]))
    return (cells.where("whole is not null or real is not null or moment is not null or text is not null")
            .distinct().groupBy(*layout.by, "ordinal").agg(F.count(F.lit(1)).alias("ndv")))


def distinct_counts(rows: DataFrame, layout: RowsLayout = DATASETS,
                    columns: Sequence[ColumnInfo] | None = None) -> DataFrame:
    """by..., column_name, ordinal, ndv (exact), n_rows -- one row per data column,
    ndv 0 for a column with no value."""
    cols = list(columns) if columns is not None else layout.data_columns(rows)
    ndv = distinct_value_counts(rows, layout, cols)
    shape = column_stats(rows, layout, cols).select(*layout.by, "column_name", "ordinal",
                                                    "kind", "n_rows")
    return (shape.join(ndv, [*layout.by, "ordinal"], "left")
            .select(*shape.columns, "ndv")
            .withColumn("ndv", F.coalesce("ndv", F.lit(0)).cast("bigint")))


def top_values(rows: DataFrame, k: int, layout: RowsLayout = DATASETS,
               columns: Sequence[ColumnInfo] | None = None) -> DataFrame:
    """The k most frequent values per dataset and column: by..., column_name,
    ordinal, rank, value, count. Ties by value in code-point order."""
    freq = value_frequencies(rows, layout, columns)
    w = Window.partitionBy(*layout.by, "column_name").orderBy(F.desc("count"), F.asc("value"))
    return (freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*layout.by, "column_name", "ordinal", "rank", "value", "count"))


def exact_quantiles(cells: DataFrame, keys: Sequence[str], probs: Sequence[float],
                    value: str = "value",
                    accuracy: int = QUANTILE_SKETCH_ACCURACY) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``keys``.

    Returns keys..., ``q0``, ``q1``, ... (one column per probability): the value
    at position p*(m-1) of the sorted values, interpolated between neighbours.

    Groups of at most ``accuracy`` values go through ``percentile`` (its buffer
    stays bounded). Larger groups are bracketed: a ``percentile_approx`` sketch
    (rank error at most m/accuracy, mergeable, so partial aggregation works for
    hot groups) brackets each target rank with a 5-error margin and the rows
    below the bracket are counted. The bracket is then cut into equal-width
    buckets whose counts locate ranks k and k + 1, and only the distinct values
    of those buckets are sorted, one small task per group and quantile.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    v = F.col(value)
    eps = 1.0 / accuracy
    margin = 5 * eps
    bounds = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    # One pass gives every group's size and its sketch; the sketch is used
    # only for groups above ``accuracy`` values.
    sized = cells.groupBy(*keys).agg(F.count(v).alias("__m"),
                                     F.percentile_approx(v, bounds, accuracy).alias("__b"))
    small_keys = sized.where(F.col("__m") <= accuracy).select(*keys)

    small = (cells.join(small_keys, keys, "left_semi")
             .groupBy(*keys).agg(F.percentile(v, F.array(*[F.lit(p) for p in probs])).alias("__q"))
             .select(*keys, *[F.col("__q")[i].alias(f"q{i}") for i in range(len(probs))]))

    n = len(probs)
    targets = sized.where(F.col("__m") > accuracy).select(*keys, "__m", F.inline(F.array(*[
        F.struct(F.lit(i).alias("__qi"), F.lit(p).alias("__p"),
                 F.col("__b")[i].alias("__lo"), F.col("__b")[n + i].alias("__hi"))
        for i, p in enumerate(probs)])))
    targets = (targets.withColumn("__pos", F.col("__p") * (F.col("__m") - 1))
               .withColumn("__k", F.floor("__pos").cast("bigint"))
               .withColumn("__frac", F.col("__pos") - F.col("__k")))
    tagged = cells.select(*keys, value).join(targets, keys).where(v <= F.col("__hi"))
    # Cut each bracket into equal-width buckets; values below the bracket form
    # bucket -1. Bucket counts locate ranks k and k + 1, and only the distinct
    # values of those buckets are ranked.
    width = F.col("__hi") - F.col("__lo")
    bucket = (F.when(v < F.col("__lo"), F.lit(-1))
              .when(width > 0, F.least(F.floor((v - F.col("__lo")) / width * REFINE_BUCKETS).cast("int"),
                                       F.lit(REFINE_BUCKETS - 1)))
              .otherwise(F.lit(0)))
    bucketed = tagged.withColumn("__b", bucket)
    wb = Window.partitionBy(*keys, "__qi").orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (bucketed.groupBy(*keys, "__qi", "__k", "__frac", "__b").agg(F.count(F.lit(1)).alias("__bn"))
             .withColumn("__bend", F.sum("__bn").over(wb))
             .withColumn("__bstart", F.col("__bend") - F.col("__bn"))
             .where((F.col("__b") >= 0) & (F.col("__bstart") <= F.col("__k") + 1) & (F.col("__bend") > F.col("__k")))
             .groupBy(*keys, "__qi", "__k", "__frac")
             .agg(F.min("__b").alias("__b0"), F.max("__b").alias("__b1"), F.min("__bstart").alias("__below")))
    inside = (bucketed.join(spans.select(*keys, "__qi", "__b0", "__b1"), [*keys, "__qi"])
              .where((F.col("__b") >= F.col("__b0")) & (F.col("__b") <= F.col("__b1")))
              .groupBy(*keys, "__qi", value).count())
    w = Window.partitionBy(*keys, "__qi").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (inside.join(spans.select(*keys, "__qi", "__k", "__frac", "__below"), [*keys, "__qi"])
              .withColumn("__cum", F.sum("count").over(w) + F.col("__below"))
              .withColumn("__start", F.col("__cum") - F.col("count")))
    # value at 0-based rank r is the one with start <= r < cum
    at_k = (F.col("__start") <= F.col("__k")) & (F.col("__k") < F.col("__cum"))
    at_k1 = (F.col("__start") <= F.col("__k") + 1) & (F.col("__k") + 1 < F.col("__cum"))
    aggs = []
    for i in range(n):
        mine = F.col("__qi") == i
        aggs += [F.max(F.when(mine & at_k, v)).alias(f"__lo{i}"), F.max(F.when(mine & at_k1, v)).alias(f"__hi{i}"),
                 F.max(F.when(mine, F.col("__frac"))).alias(f"__f{i}")]
    picked = ranked.groupBy(*keys).agg(*aggs)

    def interp(i: int) -> Column:
        lo, hi, frac = F.col(f"__lo{i}"), F.coalesce(F.col(f"__hi{i}"), F.col(f"__lo{i}")), F.col(f"__f{i}")
        return F.when(frac == 0, lo).otherwise((1 - frac) * lo + frac * hi)

    large = picked.select(*keys, *[interp(i).alias(f"q{i}") for i in range(n)])
    return small.unionByName(large)


def pair_correlations(rows: DataFrame, layout: RowsLayout = DATASETS,
                      columns: Sequence[ColumnInfo] | None = None) -> DataFrame:
    """Pearson r of every pair of numeric columns a, b (ordinal a < ordinal b)
    over rows where both are present; NULL for fewer than two such rows or a
    constant column, clamped to [-1, 1].

    Columns: by..., column_a, ordinal_a, column_b, ordinal_b, n_both, r.
    """
    cols = list(columns) if columns is not None else layout.of_kind(rows, NUMBER)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    if not pairs:
        schema = ", ".join([f"{k} string" for k in layout.by] + [
            "column_a string", "ordinal_a int", "column_b string", "ordinal_b int",
            "n_both bigint", "r double"])
        return rows.sparkSession.createDataFrame([], schema)
    aggs = []
    for j, (a, b) in enumerate(pairs):
        x, y = as_double(a), as_double(b)
        aggs += [F.regr_count(y, x).alias(f"__n{j}"), F.regr_sxy(y, x).alias(f"__sxy{j}"),
                 F.regr_sxx(y, x).alias(f"__sxx{j}"), F.regr_syy(y, x).alias(f"__syy{j}")]
    wide = rows.groupBy(*layout.keys()).agg(*aggs)
    items = []
    for j, (a, b) in enumerate(pairs):
        r = F.try_divide(F.col(f"__sxy{j}"), F.sqrt(F.col(f"__sxx{j}") * F.col(f"__syy{j}")))
        r = F.when((F.col(f"__sxx{j}") > 0) & (F.col(f"__syy{j}") > 0) & (F.col(f"__n{j}") >= 2),
                   F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        items.append(F.struct(F.lit(a.name).alias("column_a"), F.lit(a.ordinal).alias("ordinal_a"),
                              F.lit(b.name).alias("column_b"), F.lit(b.ordinal).alias("ordinal_b"),
                              F.col(f"__n{j}").cast("bigint").alias("n_both"), r.alias("r")))
    return wide.select(*layout.keys(), _inline(items))
