"""Drawings show every row, and dataset reports every chart that applies."""

import datetime as dt
import os
import re
from tablesight.operators.profile import TableProfile
from tablesight.plans import source_jobs

ROWS = "dataset_id string, row_id bigint, order_date string, region string, units bigint, revenue double, late double"


def table(spark):
    rows = [("a<b/c", i, None if i == 0 else f"2024-01-{i:02d}", "n&s" if i % 3 else "east", i, i * 10.0, 5.0 if i == 0 else None)
            for i in range(20)]
    return spark.createDataFrame(rows + [("one", 0, None, None, None, None, None)], ROWS)


def test_reports(spark, tmp_path):
    table(spark).write.parquet(f"{tmp_path}/upload_rows.parquet")
    day = dt.datetime(2024, 5, 1)
    analyses = [("1", "a<b/c", " Summary", "old", day), ("2", "a<b/c", "summary", "new\n<x>", day), ("3", "a<b/c", "summary", " \n", day),
                ("4", "a<b/c", "swot", "other", day), ("5", "a<b/c", "summary", "no time", None)]
    spark.createDataFrame(analyses, "analysis_id string, dataset_id string, analysis_type string, result string, ts timestamp_ntz"
                          ).write.parquet(f"{tmp_path}/analyses.parquet")
    found = {r.dataset_id: r for r in source_jobs.dataset_reports(spark, os.fspath(tmp_path)).collect()}
    assert set(found) == {"a<b/c", "one"}
    report, bare = found["a<b/c"], found["one"]
    assert (report.analysis_id, report.summary_html) == ("2", "new<br>&lt;x&gt;")
    assert report.charts == sorted(report.charts) and report.html.count("<svg") == len(report.charts) == 10
    assert all(line in report.html for line in report.kpi_lines)
    assert (bare.analysis_id, bare.summary_html, bare.charts) == (None, "", [])
