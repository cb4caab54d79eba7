"""Chart-data and row-view jobs over the uploaded-rows table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesight.operators import charts as C
from tablesight.operators import forecasts
from tablesight.operators import rows as R
from tablesight.operators import trends
from tablesight.plans.profile_jobs import rows_profile

JOBS = (
    "histogram", "density_curve", "box_stats", "bar_counts", "scatter_points",
    "detect_time_column", "sort_by_time", "time_series", "trend_direction", "chart_catalog",
    "preview", "sample_rows", "example_values", "non_null_values", "format_numbers",
    "row_text", "row_text_sparse", "monthly_trends", "change_drivers", "metric_alerts",
    "forecast_metrics",
)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.histogram(rows_profile(spark, tables_dir))


def density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.density_curve(rows_profile(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.box_stats(rows_profile(spark, tables_dir))


def bar_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.bar_counts(rows_profile(spark, tables_dir))


def scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.scatter_points(rows_profile(spark, tables_dir))


def detect_time_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.detect_time_column(rows_profile(spark, tables_dir))


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.sort_by_time(rows_profile(spark, tables_dir))


def time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.time_series(rows_profile(spark, tables_dir))


def trend_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.trend_direction(rows_profile(spark, tables_dir))


def chart_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.chart_catalog(rows_profile(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.preview(rows_profile(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return R.sample_rows(rows_profile(spark, tables_dir), seed)


def example_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.example_values(rows_profile(spark, tables_dir))


def non_null_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.non_null_values(rows_profile(spark, tables_dir))


def format_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.format_numbers(rows_profile(spark, tables_dir))


def row_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.row_text(rows_profile(spark, tables_dir))


def row_text_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.row_text(rows_profile(spark, tables_dir), sparse=True)


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_means(rows_profile(spark, tables_dir))


def change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.change_drivers(rows_profile(spark, tables_dir))


def metric_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which units, revenue or cost left the range of the twelve weeks before."""
    return trends.metric_alerts(rows_profile(spark, tables_dir))


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units, revenue and cost three months ahead, and how well such forecasts held before."""
    return forecasts.forecast_metrics(rows_profile(spark, tables_dir))
