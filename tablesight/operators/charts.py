"""The data behind the charts: each operator returns the table a chart is drawn from.

Per-column bounds (extremes, quartiles, bin widths, fences) are small -- one row
per dataset and column -- and are joined back to the cells; Spark broadcasts
them when their measured size allows. Counting and summing then run with
partial aggregation, so no dataset is ever gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.operators import profile as P
from tablesight.schema import TEXT, TIME, ColumnInfo, as_double, col
from tablesight.session import in_small_tasks

DENSITY_POINTS = 200
BAR_MAX_CATEGORIES = 50
BAR_TOP = 10


# ---------------------------------------------------------------- histogram

def histogram_bounds(p: P.TableProfile) -> DataFrame:
    """Per dataset and numeric column with a value: min, max, m, bin count k
    and width. Width follows the automatic rule of the charts (the larger of
    Freedman-Diaconis and the square-root rule, capped by Sturges)."""
    s = p.numeric_stats.where(F.col("count") >= 1).join(p.quartiles, p.key("column_name"), "left")
    m = F.col("count").cast("double")
    r = F.col("max") - F.col("min")
    iqr = F.col("q3") - F.col("q1")
    h = F.least(F.greatest(2 * iqr / F.pow(m, 1.0 / 3), r / (2 * F.sqrt(m))), r / (F.log2(m) + 1))
    k = F.when(r == 0, F.lit(1)).otherwise(F.ceil(r / h)).cast("int")
    lo = F.when(r == 0, F.col("min") - 0.5).otherwise(F.col("min"))
    hi = F.when(r == 0, F.col("max") + 0.5).otherwise(F.col("max"))
    return s.select(*p.by, "column_name", "count", "mean", "std", "min", "max", "g1",
                    k.alias("k"), lo.alias("lo"), hi.alias("hi"))


def _bin_of(v: Column) -> Column:
    k = F.col("k")
    raw = F.floor((v - F.col("lo")) / (F.col("hi") - F.col("lo")) * k).cast("int") + 1
    return F.least(F.greatest(raw, F.lit(1)), k)


def histogram(p: P.TableProfile) -> DataFrame:
    bounds = histogram_bounds(p)
    counts = (p.cells.join(bounds.select(*p.by, "column_name", "k", "lo", "hi"), p.key("column_name"))
              .groupBy(*p.by, "column_name", _bin_of(F.col("value")).alias("bin")).count())
    width = (F.col("hi") - F.col("lo")) / F.col("k")
    grid = bounds.select(*p.by, "column_name", "k", "lo", "hi",
                         F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    edge_lo = F.col("lo") + (F.col("bin") - 1) * width
    edge_hi = F.when(F.col("bin") == F.col("k"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)
    return (grid.join(counts, p.key("column_name", "bin"), "left")
            .select(*p.by, "column_name", "bin", edge_lo.alias("lo"), edge_hi.alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


#: Cells of the density curve are half a bandwidth wide. With this many terms, the series of a
#: kernel at most a quarter of a bandwidth from its cell's centre is exact to 1e-16 of its peak.
KERNEL_TERMS = 16


def _kernel_sums(group_cols: list[str], points: int):
    """Per batch of cells: the sums of the kernels of their values at every point.

    A kernel ``exp(-(y - d)^2 / 2)`` around ``d`` is ``exp(-y^2 / 2)`` times the sum of
    ``He_k(y) d^k / k!`` (Hermite polynomials), so the powers of ``d``, summed over a
    cell, stand for all of its values."""
    import numpy as np
    import pandas as pd
    from numpy.polynomial.hermite_e import hermeval

    factorials = np.array([math.factorial(k) for k in range(KERNEL_TERMS)], dtype=np.float64)

    def run(batches):
        for pdf in batches:
            out = []
            for keys, g in pdf.groupby(group_cols, sort=False, dropna=False):
                low, high, bw, step = (float(g[c].iloc[0]) for c in ("min", "max", "bw", "step"))
                x = low + np.arange(points, dtype=np.float64) * step
                x[-1] = high
                series = np.stack(g["powers"].to_numpy()) / factorials
                centres, sums = g["centre"].to_numpy(dtype=np.float64), np.zeros(points)
                for s0 in range(0, len(centres), 4096):
                    y = (x[None, :] - centres[s0:s0 + 4096, None]) / bw
                    y = np.clip(y, -40.0, 40.0)  # a kernel is zero there
                    terms = hermeval(y, series[s0:s0 + 4096].T[:, :, None], tensor=False)
                    sums += (np.exp(-y * y / 2) * terms).sum(axis=0)
                frame = pd.DataFrame({"point": np.arange(1, points + 1, dtype=np.int32), "kernel_sum": np.maximum(sums, 0.0)})
                for name, value in zip(group_cols, keys):
                    frame[name] = value
                out.append(frame)
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def density_curve(p: P.TableProfile, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian KDE (bandwidth s * m^(-1/5)) at ``points`` even points from min
    to max, scaled by m times the histogram bin width.

    Values are first summed up by cells of half a bandwidth (partial aggregation), so
    neither the shuffle nor the work at the points grows with the rows of a column."""
    b = histogram_bounds(p).where((F.col("count") >= 2) & (F.col("std") > 0))
    m = F.col("count").cast("double")
    b = b.select(*p.by, "column_name", "count", "min", "max",
                 (F.col("std") * F.pow(m, -0.2)).alias("bw"),
                 ((F.col("max") - F.col("min")) / (points - 1)).alias("step"),
                 ((F.col("max") - F.col("min")) / F.col("k")).alias("w"))
    group_cols, scale = p.key("column_name"), ["min", "max", "step", "bw"]
    centre = F.col("min") + (F.floor((F.col("value") - F.col("min")) / F.col("bw") * 2) + 0.5) * F.col("bw") / 2
    valued = p.cells.join(b.select(*group_cols, *scale), group_cols).withColumn("centre", centre)
    away = (F.col("value") - F.col("centre")) / F.col("bw")
    cells = valued.select(*group_cols, *scale, "centre", away.alias("d1")).withColumns(
        {f"d{k}": F.pow("d1", F.lit(k)) for k in range(2, KERNEL_TERMS)}).groupBy(*group_cols, *scale, "centre").agg(
        F.array(F.count(F.lit(1)).cast("double"), *[F.sum(f"d{k}") for k in range(1, KERNEL_TERMS)]).alias("powers"))
    fields = {f.name: f.dataType.simpleString() for f in cells.schema.fields}
    schema = ", ".join([f"{c} {fields[c]}" for c in group_cols] + ["point int", "kernel_sum double"])
    partial = cells.mapInPandas(_kernel_sums(group_cols, points), schema)
    sums = partial.groupBy(*group_cols, "point").agg(F.sum("kernel_sum").alias("kernel_sum"))
    grid = b.select(*group_cols, "count", *scale, "w", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = F.when(F.col("point") == points, F.col("max")).otherwise(F.col("min") + (F.col("point") - 1) * F.col("step"))
    dens = F.coalesce(F.col("kernel_sum"), F.lit(0.0)) / (F.col("count") * F.col("bw") * math.sqrt(2 * math.pi))
    return (grid.join(sums, p.key("column_name", "point"), "left")
            .select(*p.by, "column_name", "point", x.alias("x"),
                    (dens * F.col("count") * F.col("w")).alias("density")))


def box_stats(p: P.TableProfile) -> DataFrame:
    fences = (p.numeric_stats.where(F.abs("g1") > P.SKEW_LIMIT)
              .join(p.quartiles, p.key("column_name"))
              .select(*p.by, "column_name", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lf"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("uf")))
    v = F.col("value")
    agg = (p.cells.join(fences.select(*p.by, "column_name", "lf", "uf"), p.key("column_name"))
           .groupBy(*p.by, "column_name")
           .agg(F.min(F.when(v >= F.col("lf"), v)).alias("low_whisker"),
                F.max(F.when(v <= F.col("uf"), v)).alias("high_whisker"),
                F.count_if((v < F.col("lf")) | (v > F.col("uf"))).alias("n_outliers")))
    return (fences.join(agg, p.key("column_name"))
            .select(*p.by, "column_name", "q1", "median", "q3", "low_whisker", "high_whisker",
                    F.col("n_outliers").cast("bigint")))


# ---------------------------------------------------------------- categories

def bar_counts(p: P.TableProfile, top: int = BAR_TOP, max_categories: int = BAR_MAX_CATEGORIES) -> DataFrame:
    ranked = p.frequent(top).where((F.col("ndv") > 1) & (F.col("ndv") < max_categories))
    return ranked.select(*p.by, "column_name", F.col("rank").cast("int"), "value", "count",
                         (F.col("rank") == 1).alias("is_leader"))


# ---------------------------------------------------------------- scatter

def scatter_points(p: P.TableProfile) -> DataFrame:
    pairs = p.pairs.where(F.abs("r") > P.STRONG_R).select(*p.by, "column_a", "column_b", "r")
    values = F.create_map(*[x for c in p.numeric for x in (F.lit(c.name), as_double(c))])
    rows = p.rows.select(*p.layout.keys(), col(p.layout.row_id).alias("row_id"), values.alias("__vals"))
    joined = rows.join(pairs, p.by)
    a = F.col("__vals")[F.col("column_a")]
    b = F.col("__vals")[F.col("column_b")]
    both = joined.where(a.isNotNull() & b.isNotNull())
    return both.select(*p.by, F.inline(F.array(
        F.struct(F.col("column_a").alias("x_column"), F.col("column_b").alias("y_column"),
                 F.col("row_id"), a.alias("x"), b.alias("y"), F.col("r")),
        F.struct(F.col("column_b").alias("x_column"), F.col("column_a").alias("y_column"),
                 F.col("row_id"), b.alias("x"), a.alias("y"), F.col("r")))))


# ---------------------------------------------------------------- time

DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"
DATETIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def _parsed_time(c: ColumnInfo) -> Column:
    """The column as a wall-clock time: date and timestamp values as they are;
    strings that are exactly yyyy-MM-dd or yyyy-MM-dd HH:mm:ss and a valid
    calendar time, built from their parts (independent of the session's time
    zone); anything else NULL."""
    if c.kind == TIME:
        return col(c.name).cast("timestamp_ntz")
    s = col(c.name)

    def parts(pattern: str, n: int) -> list[Column]:
        got = [F.regexp_extract(s, pattern, i).cast("int") for i in range(1, n + 1)]
        return got + [F.lit(0)] * (6 - n)

    day = F.call_function("try_make_timestamp_ntz", *parts(DATE_PATTERN, 3))
    moment = F.call_function("try_make_timestamp_ntz", *parts(DATETIME_PATTERN, 6))
    return F.when(s.rlike(DATE_PATTERN), day).when(s.rlike(DATETIME_PATTERN), moment)


def time_candidates(p: P.TableProfile) -> list[ColumnInfo]:
    return [c for c in p.columns
            if ("date" in c.name.lower() or "time" in c.name.lower()) and c.kind in (TEXT, TIME)]


def detect_time_column(p: P.TableProfile) -> DataFrame:
    """The first date- or time-named column whose every non-NULL value parses."""
    cands = time_candidates(p)
    if not cands:
        return p.datasets.select(*p.by, F.lit(None).cast("string").alias("time_column"),
                                 F.lit(None).cast("int").alias("ordinal"))
    bad = p.rows.groupBy(*p.layout.keys()).agg(*[
        F.count_if(col(c.name).isNotNull() & _parsed_time(c).isNull()).alias(f"__bad{c.ordinal}")
        for c in cands])
    name = F.coalesce(*[F.when(F.col(f"__bad{c.ordinal}") == 0, F.lit(c.name)) for c in cands])
    ordinal = F.coalesce(*[F.when(F.col(f"__bad{c.ordinal}") == 0, F.lit(c.ordinal)) for c in cands])
    return bad.select(*p.by, name.alias("time_column"), ordinal.cast("int").alias("ordinal"))


def rows_with_time(p: P.TableProfile) -> DataFrame:
    """Rows of datasets that have a time column, with ``ts`` parsed from it."""
    cands = time_candidates(p)
    det = detect_time_column(p).where(F.col("time_column").isNotNull())
    ts = F.coalesce(*[F.when(F.col("time_column") == c.name, _parsed_time(c)) for c in cands]) if cands \
        else F.lit(None).cast("timestamp_ntz")
    # With one line for each dataset sent to all tasks, no dataset's rows come together in one.
    return in_small_tasks(p.rows).join(F.broadcast(det.select(*p.by, "time_column")), p.by).withColumn("ts", ts)


def sort_by_time(p: P.TableProfile) -> DataFrame:
    from tablesight.operators.ordering import positions

    rows = rows_with_time(p).select(*p.by, col(p.layout.row_id).alias("row_id"), "ts")
    out = positions(rows, p.by, [F.col("ts"), F.col("row_id")])
    return out.select(*p.by, "position", "row_id", "ts")


def _timed_cells(p: P.TableProfile) -> DataFrame:
    rows = rows_with_time(p).where(F.col("ts").isNotNull())
    items = [F.struct(F.lit(c.name).alias("column_name"), F.lit(c.ordinal).alias("ordinal"),
                      as_double(c).alias("value")) for c in p.numeric]
    return rows.select(*p.by, col(p.layout.row_id).alias("row_id"), "ts", F.inline(F.array(*items)))


def time_series(p: P.TableProfile) -> DataFrame:
    cells = _timed_cells(p).where(F.col("value").isNotNull())
    g = cells.groupBy(*p.by, "column_name", "ts").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("s"))
    half = 1.96 * F.col("s") / F.sqrt(F.col("n"))
    return g.select(*p.by, "column_name", "ts", "n", "mean",
                    F.when(F.col("n") >= 2, F.col("mean") - half).alias("lower"),
                    F.when(F.col("n") >= 2, F.col("mean") + half).alias("upper"))


def trend_direction(p: P.TableProfile) -> DataFrame:
    cells = _timed_cells(p)
    order = F.struct("ts", "row_id")
    g = cells.groupBy(*p.by, "column_name").agg(
        F.min_by("value", order).alias("first_value"), F.max_by("value", order).alias("last_value"))
    up = F.col("first_value").isNotNull() & F.col("last_value").isNotNull() & (F.col("last_value") > F.col("first_value"))
    return g.select(*p.by, "column_name", "first_value", "last_value",
                    F.when(up, "upward").otherwise("downward").alias("direction"))


# ---------------------------------------------------------------- catalog

def chart_catalog(p: P.TableProfile) -> DataFrame:
    null_s = F.lit(None).cast("string")
    num = p.numeric_stats.where(F.col("count") >= 1)
    bars = bar_counts(p).where(F.col("rank") == 1)
    ordinals = p.stats.select(*p.by, "column_name", "ordinal")
    pairs = p.pairs.where(F.abs("r") > P.STRONG_R)
    has_time = detect_time_column(p).where(F.col("time_column").isNotNull()).select(*p.by)

    def sign_word(r: Column) -> Column:
        return F.when(r < 0, "negative").otherwise("positive")

    parts = [
        num.select(*p.by, F.lit(1).alias("__g"), "ordinal", F.lit(0).alias("__o2"), F.lit(0).alias("__o3"),
                   F.lit("histogram").alias("kind"), F.col("column_name").alias("x"), null_s.alias("y"),
                   F.col("g1").alias("statistic"),
                   F.format_string("Distribution of %s (%s, skewness %.2f)", F.col("column_name"),
                                   F.when(F.abs("g1") > P.SKEW_LIMIT, "biased").otherwise("balanced"),
                                   F.coalesce("g1", F.lit(0.0))).alias("caption")),
        num.where(F.abs("g1") > P.SKEW_LIMIT).select(
            *p.by, F.lit(1), "ordinal", F.lit(1), F.lit(0), F.lit("box"), "column_name", null_s, "g1",
            F.format_string("Box plot of %s: outliers of a skewed distribution", F.col("column_name"))),
        bars.join(ordinals, p.key("column_name")).select(
            *p.by, F.lit(2), "ordinal", F.lit(0), F.lit(0), F.lit("bar"), "column_name", null_s,
            F.col("count").cast("double"),
            F.format_string("Top values of %s; the leader '%s' appears %d times", F.col("column_name"),
                            F.col("value"), F.col("count"))),
        pairs.select(*p.by, F.lit(3), "ordinal_a", "ordinal_b", F.lit(0), F.lit("scatter"), "column_a",
                     "column_b", "r",
                     F.format_string("%s against %s: %s correlation (r = %.2f)", F.col("column_b"),
                                     F.col("column_a"), sign_word(F.col("r")), F.col("r"))),
        pairs.select(*p.by, F.lit(3), "ordinal_a", "ordinal_b", F.lit(1), F.lit("scatter"), "column_b",
                     "column_a", "r",
                     F.format_string("%s against %s: %s correlation (r = %.2f)", F.col("column_a"),
                                     F.col("column_b"), sign_word(F.col("r")), F.col("r"))),
        num.join(has_time, p.by, "left_semi").select(
            *p.by, F.lit(4), "ordinal", F.lit(0), F.lit(0), F.lit("time_series"), "column_name", null_s,
            F.lit(None).cast("double"), F.format_string("%s over time", F.col("column_name"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    w = Window.partitionBy(*p.by).orderBy("__g", "ordinal", "__o2", "__o3")
    return out.select(*p.by, F.row_number().over(w).cast("int").alias("position"), "kind", "x", "y",
                      "statistic", "caption")

