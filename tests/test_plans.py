"""Plan checks: the profile, KPI, signal and chart jobs stay in the JVM, filters
reach the Parquet scan, and results do not depend on the partitioning."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tablesight.operators import charts as C
from tablesight.operators import profile as P
from tablesight.plans.catalog import jobs
from tablesight.session import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "MapInArrow")

JVM_ONLY = [
    "table_shape", "missing_by_column", "missing_overall", "distinct_counts", "approx_distinct_counts",
    "top_values", "cardinality_class", "identifier_like", "high_variability", "skewed_columns",
    "distribution_shape", "variability_class", "describe_numeric", "approx_quartiles", "financial_metrics",
    "kpi_table", "correlation_matrix", "strong_pairs", "redundant_pairs", "id_columns", "high_cardinality",
    "low_variance", "null_heavy", "quality_signals", "profile_report", "histogram", "box_stats",
    "bar_counts", "scatter_points", "detect_time_column", "time_series", "trend_direction",
    "chart_catalog", "preview", "example_values", "non_null_values", "format_numbers", "row_text",
    "row_text_sparse", "stats_digest", "route_questions", "tag_goals", "clean_completions",
    "highlight_periods",
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, sf001, name):
    plan = executed_plan(jobs()[name](spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], name


def test_filters_and_columns_reach_the_scan(spark, sf001):
    rows = read_table(spark, sf001, "upload_rows").where(F.col("dataset_id").isin("d000-00001", "d000-00002"))
    plan = executed_plan(P.describe_numeric(P.TableProfile(rows)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("dataset_id" in s and ("PushedFilters" in s or "DataFilters" in s) for s in scans)
    assert any("notes" not in s.split("]")[0] for s in scans)     # the quartile branch reads numbers only


@pytest.mark.parametrize("op", ["quality_signals", "histogram", "profile_report"])
def test_partitioning_does_not_change_results(spark, sf001, op):
    fn = getattr(P, op, None) or getattr(C, op)
    base = read_table(spark, sf001, "upload_rows")
    results = []
    for parts in (1, 11):
        df = fn(P.TableProfile(base.repartition(parts)))
        cols = [c for c in df.columns if c != "message"]
        results.append(sorted(tuple(r[c] for c in cols) for r in df.collect()))
    for a, b in zip(*results):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert x == y


def test_odd_tables_present():
    assert os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
