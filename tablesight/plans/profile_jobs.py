"""Profile, KPI and quality jobs over the uploaded-rows table.

Each job reads ``upload_rows`` from ``tables_dir`` and returns a lazy
DataFrame with one result per dataset (``dataset_id``). ``row_id`` gives a
dataset's row order; the other columns are the analysed data columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight import schema
from tablesight.operators import profile as P
from tablesight.operators.trends import normalised
from tablesight.session import read_table

ROWS_TABLE = "upload_rows"

JOBS = (
    "select_by_kind", "table_shape", "missing_by_column", "missing_overall", "distinct_counts",
    "approx_distinct_counts", "top_values", "cardinality_class", "identifier_like",
    "high_variability", "skewed_columns", "distribution_shape", "variability_class",
    "describe_numeric", "approx_quartiles", "financial_metrics", "kpi_table",
    "correlation_matrix", "strong_pairs", "redundant_pairs", "id_columns", "high_cardinality",
    "low_variance", "null_heavy", "quality_signals", "profile_report", "segment_kpis", "segment_signals",
)


def rows_profile(spark: SparkSession, tables_dir: str) -> P.TableProfile:
    """The profile a job starts from; what earlier jobs kept in memory is dropped."""
    P.release_all()
    return P.TableProfile(read_table(spark, tables_dir, ROWS_TABLE), schema.DATASETS)


def select_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.select_by_kind(spark, read_table(spark, tables_dir, ROWS_TABLE))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.table_shape(rows_profile(spark, tables_dir))


def missing_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.missing_by_column(rows_profile(spark, tables_dir))


def missing_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.missing_overall(rows_profile(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distinct_counts(rows_profile(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_distinct_counts(rows_profile(spark, tables_dir))


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_values(rows_profile(spark, tables_dir))


def cardinality_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cardinality_class(rows_profile(spark, tables_dir))


def identifier_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.identifier_like(rows_profile(spark, tables_dir))


def high_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.high_variability(rows_profile(spark, tables_dir))


def skewed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.skewed_columns(rows_profile(spark, tables_dir))


def distribution_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distribution_shape(rows_profile(spark, tables_dir))


def variability_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.variability_class(rows_profile(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe_numeric(rows_profile(spark, tables_dir))


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_quartiles(rows_profile(spark, tables_dir))


def financial_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.financial_metrics(rows_profile(spark, tables_dir))


def kpi_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.kpi_table(rows_profile(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.correlation_matrix(rows_profile(spark, tables_dir))


def strong_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.strong_pairs(rows_profile(spark, tables_dir))


def redundant_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.redundant_pairs(rows_profile(spark, tables_dir))


def id_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.id_columns(rows_profile(spark, tables_dir))


def high_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.high_cardinality(rows_profile(spark, tables_dir))


def low_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.low_variance(rows_profile(spark, tables_dir))


def null_heavy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.null_heavy(rows_profile(spark, tables_dir))


def quality_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.quality_signals(rows_profile(spark, tables_dir))


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_report(rows_profile(spark, tables_dir))


def _region_segments(p: P.TableProfile) -> P.TableProfile:
    """Every (dataset, region) segment as a table of its own. Region spellings are
    normalised, so 'North', 'north ' and 'NORTH' are one segment.

    A segment's key is its name after a mark, and a missing region is the empty key,
    so that missing regions meet in joins as well and no name is taken for them."""
    key = F.coalesce(F.concat(F.lit("="), normalised(F.col("region"))), F.lit(""))
    return P.TableProfile(p.rows.withColumn("segment", key).drop("region"),
                          schema.RowsLayout(by=("dataset_id", "segment"), row_id="row_id"))


def _segment_name(segment: Column) -> Column:
    return F.when(segment != "", F.substr(segment, F.lit(2)))


def segment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI table of every (dataset, region) segment; ``segment`` is null for rows without a region."""
    kpis = P.kpi_table(_region_segments(rows_profile(spark, tables_dir)))
    return kpis.withColumn("segment", _segment_name(F.col("segment")))


def segment_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality signals of every region segment of a dataset, each judged as a table
    of its own; ``dataset_wide`` tells those the whole dataset shows as well."""
    whole = rows_profile(spark, tables_dir)
    segments = _region_segments(whole)
    found, wide = P.quality_signals(segments).alias("s"), P.quality_signals(whole).alias("w")
    same = F.lit(True)
    for name in ("dataset_id", "signal", "column_name", "other_column"):
        same = same & F.col(f"s.{name}").eqNullSafe(F.col(f"w.{name}"))
    return found.join(wide, same, "left").select(
        "s.dataset_id", _segment_name(F.col("s.segment")).alias("segment"), "s.position",
        "s.signal", "s.column_name", "s.other_column", "s.value", F.col("w.signal").isNotNull().alias("dataset_wide"))
