"""Profile, KPI and data-quality operators over a rows table of many datasets.

Every operator takes a :class:`TableProfile`, which holds the rows table, its
layout and the shared lazy aggregates. Operators that feed one result (the
profile report, the quality signals) reuse the same aggregate DataFrames, so
Spark plans each shared exchange once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.functions.keywords import FINANCIAL_KEYWORDS, first_keyword
from tablesight.functions.text import display_number_or_na, exact_mean_text
from tablesight.operators import stats
from tablesight.schema import DATASETS, FLAG, NUMBER, TEXT, RowsLayout

# Thresholds of the profile and quality rules.
IDENTIFIER_SHARE = 0.8        # ndv above this share of rows: identifier-like
GROUPABLE_SHARE = 0.1         # 2 < ndv below this share of rows: groupable
HIGH_CV = 1.0                 # std / mean above: high variability
LOW_CV = 0.1                  # std / mean below: low variability
SKEW_LIMIT = 1.0              # |skew| above: skewed / biased
STRONG_R = 0.7                # |r| above: strong pair
REDUNDANT_R = 0.9             # |r| above: redundant pair
HIGH_CARDINALITY = 50         # text ndv above: high cardinality
LOW_STD = 1e-3                # sample std below: low variance
NULL_HEAVY_SHARE = 0.5        # missing share above: null-heavy
MOST_LISTED = 10              # frequent values kept for each column


_with_kept_aggregates: list[TableProfile] = []


def release_all() -> None:
    """Drop the aggregates of every profile, so that a job which starts now sees its
    table as it is now. Results not computed yet stay right; they just compute anew."""
    for profile in list(_with_kept_aggregates):
        profile.release()


class TableProfile:
    """Lazy shared aggregates of one rows table."""

    def __init__(self, rows: DataFrame, layout: RowsLayout = DATASETS):
        self.rows = rows
        self.layout = layout
        self.by = list(layout.by)
        self.columns = layout.data_columns(rows)
        self.numeric = [c for c in self.columns if c.kind == NUMBER]
        self.text = [c for c in self.columns if c.kind == TEXT]

    def _keep(self, df: DataFrame) -> DataFrame:
        """Keep a small shared aggregate (one row per dataset and column or pair)
        in memory so every rule that reads it within a job computes it once. It is
        recomputed from lineage if an executor holding it is lost."""
        if self not in _with_kept_aggregates:
            _with_kept_aggregates.append(self)
        return df.persist()

    @cached_property
    def stats(self) -> DataFrame:
        return self._keep(stats.column_stats(self.rows, self.layout, self.columns))

    @cached_property
    def numeric_stats(self) -> DataFrame:
        return self.stats.where(F.col("kind") == NUMBER)

    @cached_property
    def ndv(self) -> DataFrame:
        counts = stats.distinct_value_counts(self.rows, self.layout, self.columns)
        shape = self.stats.select(*self.by, "column_name", "ordinal", "kind", "n_rows")
        return self._keep(shape.join(counts, [*self.by, "ordinal"], "left").select(*shape.columns, "ndv")
                     .withColumn("ndv", F.coalesce("ndv", F.lit(0)).cast("bigint")))

    def frequent(self, k: int) -> DataFrame:
        """The ``k`` most frequent values of each text and flag column (ties by value in code-point
        order), and how many different ones it has: by..., column_name, ordinal, rank, value, count, ndv."""
        return (self._listed if k <= MOST_LISTED else self._most_frequent(k)).where(F.col("rank") <= k)

    @cached_property
    def _listed(self) -> DataFrame:
        return self._keep(self._most_frequent(MOST_LISTED))

    def _most_frequent(self, k: int) -> DataFrame:
        freq = stats.value_frequencies(self.rows, self.layout, [c for c in self.columns if c.kind in (TEXT, FLAG)])
        w = Window.partitionBy(*self.by, "column_name").orderBy(F.desc("count"), F.asc("value"))
        top = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        ndv = freq.groupBy(*self.by, "column_name").agg(F.count(F.lit(1)).alias("ndv"))
        return top.join(ndv, self.key("column_name"), "left")

    @cached_property
    def pairs(self) -> DataFrame:
        return self._keep(stats.pair_correlations(self.rows, self.layout, self.numeric))

    @cached_property
    def cells(self) -> DataFrame:
        return stats.numeric_cells(self.rows, self.layout, self.numeric)

    @cached_property
    def quartiles(self) -> DataFrame:
        q = stats.exact_quantiles(self.cells, [*self.by, "column_name"], [0.25, 0.5, 0.75])
        return self._keep(q.select(*self.by, "column_name", F.col("q0").alias("q1"),
                              F.col("q1").alias("median"), F.col("q2").alias("q3")))

    @cached_property
    def datasets(self) -> DataFrame:
        return self.rows.select(*self.layout.keys()).distinct()

    def key(self, *extra: str) -> list[str]:
        return [*self.by, *extra]

    def release(self) -> None:
        """Drop the kept aggregates (call when the results have been written,
        for example at the end of each micro-batch of a stream)."""
        for name in ("stats", "ndv", "_listed", "pairs", "quartiles"):
            if name in self.__dict__:
                self.__dict__.pop(name).unpersist()
        self.__dict__.pop("numeric_stats", None)
        if self in _with_kept_aggregates:
            _with_kept_aggregates.remove(self)


# ---------------------------------------------------------------- shape / missing

def table_shape(p: TableProfile) -> DataFrame:
    return (p.rows.groupBy(*p.layout.keys()).agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("n_columns", F.lit(len(p.columns)).cast("int")))


def missing_by_column(p: TableProfile) -> DataFrame:
    return (p.stats.where(F.col("missing") > 0)
            .select(*p.by, "column_name", "ordinal", "missing",
                    F.round(F.try_divide(100.0 * F.col("missing"), F.col("n_rows")), 1)
                    .alias("missing_pct")))


def missing_overall(p: TableProfile) -> DataFrame:
    n_cols = len(p.columns)
    return (p.stats.groupBy(*p.by)
            .agg(F.sum("missing").cast("bigint").alias("missing_cells"),
                 (F.first("n_rows") * n_cols).cast("bigint").alias("total_cells"))
            .withColumn("missing_pct", F.coalesce(
                F.try_divide(100.0 * F.col("missing_cells"), F.col("total_cells")), F.lit(0.0))))


# ---------------------------------------------------------------- distinct values

def distinct_counts(p: TableProfile) -> DataFrame:
    return p.ndv.select(*p.by, "column_name", "ordinal", "ndv")


def approx_distinct_counts(p: TableProfile, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates; rsd 0.01 keeps estimates well inside 5% of ndv."""
    aggs = [F.approx_count_distinct(stats.cell_text(c), rsd).alias(f"__d{c.ordinal}")
            for c in p.columns]
    wide = p.rows.groupBy(*p.layout.keys()).agg(*aggs)
    items = [F.struct(F.lit(c.name).alias("column_name"), F.lit(c.ordinal).alias("ordinal"),
                      F.col(f"__d{c.ordinal}").cast("bigint").alias("ndv_estimate"))
             for c in p.columns]
    return wide.select(*p.layout.keys(), F.inline(F.array(*items)))


def top_values(p: TableProfile, k: int = 5) -> DataFrame:
    return (p.frequent(k).where(F.col("column_name").isin([c.name for c in p.text]))
            .select(*p.by, "column_name", "rank", "value", "count"))


def _cardinality_class(ndv: Column, n: Column) -> Column:
    return (F.when(ndv == 2, "binary")
            .when(ndv > IDENTIFIER_SHARE * n, "identifier")
            .when((ndv > 2) & (ndv < GROUPABLE_SHARE * n), "groupable")
            .otherwise("other"))


def cardinality_class(p: TableProfile) -> DataFrame:
    return (p.ndv.where(F.col("kind") == TEXT)
            .select(*p.by, "column_name", "ordinal", "ndv", "n_rows",
                    _cardinality_class(F.col("ndv"), F.col("n_rows")).alias("class")))


def identifier_like(p: TableProfile) -> DataFrame:
    return (p.ndv.where(F.col("ndv") > IDENTIFIER_SHARE * F.col("n_rows"))
            .select(*p.by, "column_name", "ordinal", "ndv", "n_rows"))


# ---------------------------------------------------------------- moments

def _with_moments(p: TableProfile) -> DataFrame:
    s = p.numeric_stats
    return (s.withColumn("cv", stats.signed_cv(F.col("mean"), F.col("std")))
            .withColumn("skew", stats.bias_corrected_skew(F.col("g1"), F.col("count"))))


def _variability(cv: Column) -> Column:
    return F.when(cv > HIGH_CV, "high").when(cv < LOW_CV, "low").otherwise("none")


def high_variability(p: TableProfile) -> DataFrame:
    return (_with_moments(p).where((F.col("mean") != 0) & (F.col("cv") > HIGH_CV))
            .select(*p.by, "column_name", "mean", "std", "cv"))


def skewed_columns(p: TableProfile) -> DataFrame:
    return (_with_moments(p).where(F.abs("skew") > SKEW_LIMIT)
            .select(*p.by, "column_name", "skew"))


def distribution_shape(p: TableProfile) -> DataFrame:
    return (p.numeric_stats.where(F.col("count") >= 1)
            .select(*p.by, "column_name", "g1",
                    F.when(F.abs("g1") > SKEW_LIMIT, "biased").otherwise("balanced").alias("shape")))


def variability_class(p: TableProfile) -> DataFrame:
    return _with_moments(p).select(*p.by, "column_name", "cv", _variability(F.col("cv")).alias("variability"))


def describe_numeric(p: TableProfile) -> DataFrame:
    return (p.numeric_stats.join(p.quartiles, p.key("column_name"), "left")
            .select(*p.by, "column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max"))


def approx_quartiles(p: TableProfile, accuracy: int = 1000) -> DataFrame:
    """percentile_approx with rank error at most m/accuracy (1000: within 0.01 m)."""
    return (p.cells.groupBy(*p.by, "column_name")
            .agg(F.count("value").alias("count"),
                 F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("__q"))
            .select(*p.by, "column_name", "count", F.col("__q")[0].alias("q1"),
                    F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3")))


def financial_metrics(p: TableProfile, keywords=FINANCIAL_KEYWORDS) -> DataFrame:
    items = [F.struct(F.lit(c.name).alias("column_name"),
                      first_keyword(F.lit(c.name), keywords).alias("keyword")) for c in p.numeric]
    if not items:
        return p.datasets.select(*p.by, F.lit(None).cast("string").alias("column_name"),
                                 F.lit(None).cast("string").alias("keyword")).limit(0)
    return (p.datasets.select(*p.by, F.inline(F.array(*items)))
            .where(F.col("keyword").isNotNull()))


def kpi_table(p: TableProfile, keywords=FINANCIAL_KEYWORDS) -> DataFrame:
    m = _with_moments(p).join(p.quartiles.select(*p.by, "column_name", "median"),
                              p.key("column_name"), "left")
    return m.select(
        *p.by, "column_name", "count", "mean", "std", "min", "median", "max",
        first_keyword(F.col("column_name"), keywords).isNotNull().alias("is_financial"),
        _variability(F.col("cv")).alias("variability"),
        exact_mean_text(F.col("dec_sum"), F.col("dec_count"), F.col("count"), F.col("mean")).alias("mean_text"),
        display_number_or_na(F.col("max")).alias("max_text"))


# ---------------------------------------------------------------- pairs

def correlation_matrix(p: TableProfile) -> DataFrame:
    return p.pairs.select(*p.by, "column_a", "column_b", "n_both", "r")


def strong_pairs(p: TableProfile, threshold: float = STRONG_R) -> DataFrame:
    return (p.pairs.where(F.abs("r") > threshold)
            .select(*p.by, "column_a", "column_b", F.abs("r").alias("abs_r")))


def redundant_pairs(p: TableProfile, threshold: float = REDUNDANT_R) -> DataFrame:
    return (p.pairs.where(F.abs("r") > threshold)
            .select(*p.by, F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"),
                    "r", F.bround("r", 2).alias("r_2dp")))


# ---------------------------------------------------------------- quality signals

def id_columns(p: TableProfile) -> DataFrame:
    return (p.ndv.where(F.col("ndv") == F.col("n_rows"))
            .select(*p.by, "column_name", "ordinal", "ndv"))


def high_cardinality(p: TableProfile, threshold: int = HIGH_CARDINALITY) -> DataFrame:
    return (p.ndv.where((F.col("kind") == TEXT) & (F.col("ndv") > threshold))
            .select(*p.by, "column_name", "ordinal", "ndv"))


def low_variance(p: TableProfile, threshold: float = LOW_STD) -> DataFrame:
    return p.numeric_stats.where(F.col("std") < threshold).select(*p.by, "column_name", "std")


def null_heavy(p: TableProfile, threshold: float = NULL_HEAVY_SHARE) -> DataFrame:
    return (p.stats.withColumn("share", F.try_divide(F.col("missing").cast("double"), F.col("n_rows")))
            .where(F.col("share") > threshold)
            .select(*p.by, "column_name", "ordinal", "share"))


def _signal_rows(p: TableProfile) -> DataFrame:
    """All quality signals of every dataset with a sort key; no all-clear rows."""
    null_s = F.lit(None).cast("string")
    ords = p.stats.select(*p.by, "column_name", "ordinal")
    parts = [
        id_columns(p).select(*p.by, F.lit(1).alias("__g"), "ordinal", F.lit(0).alias("__o2"),
                             F.lit("id_column").alias("signal"), "column_name",
                             null_s.alias("other_column"), F.col("ndv").cast("double").alias("value")),
        high_cardinality(p).select(*p.by, F.lit(2), "ordinal", F.lit(0), F.lit("high_cardinality"),
                                   "column_name", null_s, F.col("ndv").cast("double")),
        low_variance(p).join(ords, p.key("column_name")).select(
            *p.by, F.lit(3), "ordinal", F.lit(0), F.lit("low_variance"), "column_name", null_s,
            F.col("std")),
        p.pairs.where(F.abs("r") > REDUNDANT_R).select(
            *p.by, F.lit(4), "ordinal_a", "ordinal_b", F.lit("redundant_pair"),
            F.col("column_b"), F.col("column_a"), F.bround("r", 2)),
        null_heavy(p).select(*p.by, F.lit(5), "ordinal", F.lit(0), F.lit("null_heavy"),
                             "column_name", null_s, "share"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def quality_signals(p: TableProfile) -> DataFrame:
    """Signals in fixed order per dataset, or one ``all_clear`` row."""
    sig = _signal_rows(p)
    clear = (p.datasets.join(sig.select(*p.by).distinct(), p.by, "left_anti")
             .select(*p.by, F.lit(9).alias("__g"), F.lit(0).alias("ordinal"), F.lit(0).alias("__o2"),
                     F.lit("all_clear").alias("signal"), F.lit(None).cast("string").alias("column_name"),
                     F.lit(None).cast("string").alias("other_column"),
                     F.lit(None).cast("double").alias("value")))
    allrows = sig.union(clear)
    w = Window.partitionBy(*p.by).orderBy("__g", "ordinal", "__o2")
    return allrows.select(*p.by, F.row_number().over(w).cast("int").alias("position"),
                          "signal", "column_name", "other_column", "value")


# ---------------------------------------------------------------- profile report

#: How much of a frequent value the report shows.
SHOWN_CHARS = 60


def profile_report(p: TableProfile) -> DataFrame:
    """Ordered observations per dataset: shape, missing values, text classes,
    identifiers, variability, skew and strong pairs."""
    null_s = F.lit(None).cast("string")
    shape = table_shape(p)
    moments = _with_moments(p)
    text_ndv = p.ndv.where(F.col("kind") == TEXT)
    counted = F.struct("rank", F.format_string("%s (%d)", F.substr("value", F.lit(1), F.lit(SHOWN_CHARS)), F.col("count")).alias("text"))
    top = (top_values(p).groupBy(*p.by, "column_name")
           .agg(F.array_join(F.sort_array(F.collect_list(counted))["text"], ", ").alias("listed")))
    no_missing = (p.stats.groupBy(*p.by).agg(F.sum("missing").alias("__t"))
                  .where(F.col("__t") == 0))
    parts = [
        shape.select(*p.by, F.lit(1).alias("__g"), F.lit(0).alias("__o1"), F.lit(0).alias("__o2"),
                     F.lit("rows").alias("rule"), null_s.alias("column_name"),
                     null_s.alias("other_column"), F.col("n_rows").cast("double").alias("value"),
                     F.format_string("The table has %d rows.", F.col("n_rows")).alias("message")),
        shape.select(*p.by, F.lit(2), F.lit(0), F.lit(0), F.lit("columns"), null_s, null_s,
                     F.col("n_columns").cast("double"),
                     F.format_string("The table has %d columns.", F.col("n_columns"))),
        p.stats.where(F.col("missing") > 0).select(
            *p.by, F.lit(3), "ordinal", F.lit(0), F.lit("missing"), "column_name", null_s,
            F.col("missing").cast("double"),
            F.format_string("Column '%s' has %d missing values.", F.col("column_name"), F.col("missing"))),
        no_missing.select(*p.by, F.lit(3), F.lit(0), F.lit(0), F.lit("no_missing"), null_s, null_s,
                          F.lit(None).cast("double"), F.lit("No column has missing values.")),
        text_ndv.where(F.col("ndv") > 0).join(top, [*p.by, "column_name"]).select(
            *p.by, F.lit(4), "ordinal", F.lit(0), F.lit("top_values"), "column_name", null_s,
            F.col("ndv").cast("double"),
            F.format_string("Column '%s' has %d distinct values, most often: %s.",
                            F.col("column_name"), F.col("ndv"), F.col("listed"))),
        text_ndv.select(
            *p.by, F.lit(4), "ordinal", F.lit(1), F.lit("cardinality"), "column_name", null_s,
            F.col("ndv").cast("double"),
            F.format_string("Column '%s' is %s (%d distinct values).", F.col("column_name"),
                            _cardinality_class(F.col("ndv"), F.col("n_rows")), F.col("ndv"))),
        identifier_like(p).select(
            *p.by, F.lit(5), "ordinal", F.lit(0), F.lit("identifier_like"), "column_name", null_s,
            F.col("ndv").cast("double"),
            F.format_string("Column '%s' looks like an identifier.", F.col("column_name"))),
        moments.where((F.col("mean") != 0) & (F.col("cv") > HIGH_CV)).select(
            *p.by, F.lit(6), "ordinal", F.lit(0), F.lit("high_variability"), "column_name", null_s,
            F.col("cv"),
            F.format_string("Column '%s' varies strongly (std/mean %.2f).", F.col("column_name"), F.col("cv"))),
        moments.where(F.abs("skew") > SKEW_LIMIT).select(
            *p.by, F.lit(7), "ordinal", F.lit(0), F.lit("skewed"), "column_name", null_s, F.col("skew"),
            F.format_string("Column '%s' is skewed (%.2f).", F.col("column_name"), F.col("skew"))),
        p.pairs.where(F.abs("r") > STRONG_R).select(
            *p.by, F.lit(8), "ordinal_a", "ordinal_b", F.lit("strong_pair"), "column_a", "column_b",
            F.abs("r"),
            F.format_string("Columns '%s' and '%s' are strongly correlated (%.2f).",
                            F.col("column_a"), F.col("column_b"), F.abs("r"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    w = Window.partitionBy(*p.by).orderBy("__g", "__o1", "__o2")
    return out.select(*p.by, F.row_number().over(w).cast("int").alias("rule_order"),
                      "rule", "column_name", "other_column", "value", "message")
