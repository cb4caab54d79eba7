"""What the model jobs write, over small tables made up for the test."""

import datetime as dt
import json

import pytest
from tablesight.plans import chart_jobs, model_jobs

NOON = dt.datetime(2024, 5, 1, 12)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, d, ["north", "south", "south"][i % 3], i % 7, float("nan") if i == 4 else None if i == 5 else 10.0 * i)
            for d in ("shop", "other") for i in range(30)]
    made_up = {
        "upload_rows": (rows, "row_id bigint, dataset_id string, region string, units bigint, revenue double"),
        "sessions": ([("s1", "shop", NOON, "check the margins", ["eda"], [], 30, 3)],
                     "session_id string, dataset_id string, ts timestamp, goal string, completed_stages array<string>, "
                     "feedback_log array<string>, n_rows bigint, n_columns int"),
        "goals": ([(1, "shop", "What are the total units by region?", None, NOON), (2, "shop", "Why is the south ahead", "good", NOON),
                   (3, "shop", "Growth overview", None, NOON), (4, None, None, None, NOON)],
                  "goal_id bigint, dataset_id string, goal string, user_feedback string, created_at timestamp"),
        "analyses": ([("a1", "shop", "Sales rose in spring.")], "analysis_id string, dataset_id string, result string"),
        "feedback": ([(1, "a1", "Name the region.")], "feedback_id bigint, analysis_id string, feedback string"),
    }
    for name, (values, schema) in made_up.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_theme_is_written_from_its_own_facts(spark, tables):
    got = {(r.dataset_id, r.theme): r.analysis for r in model_jobs.themed_analyses(spark, tables).collect()}
    assert len(got) == 8 and len({text for (d, _), text in got.items() if d == "shop"}) == 4
    assert "revenue: mean" in got["shop", "financial"] and "south" not in got["shop", "financial"]
    assert "south (20)" in got["shop", "market"] and "revenue: 2" in got["shop", "optimization"]


def test_summaries_hold_kpis_sessions_and_the_domain(spark, tables):
    got = {r.dataset_id: r for r in model_jobs.summarize_tables(spark, tables).collect()}
    assert got["shop"].domain == "finance"
    assert "units: mean" in got["shop"].summary and "check the margins" in got["shop"].summary


def test_revisions_start_from_the_summary_and_its_feedback(spark, tables):
    revised = model_jobs.revise_summaries(spark, tables).first().revised_summary
    assert "Sales rose in spring." in revised and "Name the region." in revised


def test_goals_that_ask_something_are_answered(spark, tables):
    got = {r.goal_id: r for r in model_jobs.goal_reports(spark, tables).collect()}
    answer = lambda goal: got[goal].report.split("## qa\n")[1].split("\n\n## ")[0]
    south = sum(i % 7 for i in range(30) if i % 3)
    assert {"region": "south", "answer": south} in json.loads(answer(1).splitlines()[0])
    assert "south" in answer(2)
    assert "qa" not in got[3].steps and "## kpi\nunits: mean" in got[3].report
    assert set(got) == {1, 2, 3, 4} and "(no data for this section)" not in got[1].report + got[2].report + got[3].report


def test_full_analysis_has_every_section_of_every_dataset(spark, tables):
    got = {(r.dataset_id, r.section) for r in model_jobs.full_analysis(spark, tables).collect()}
    assert {(d, s) for d in ("shop", "other") for s in ("profile", "kpis", "charts", "signals", "summary")} <= got
    only = model_jobs.full_analysis(spark, tables, datasets=["other"]).select("dataset_id").distinct().collect()
    assert [r.dataset_id for r in only] == ["other"]


def test_preview_keeps_nan_apart_from_null(spark, tables):
    rows = {r.row_id: r.revenue for r in chart_jobs.preview(spark, tables).where("dataset_id = 'shop'").collect()}
    assert rows[4] != rows[4] and rows[4] is not None
    assert 5 not in rows or rows[5] is None
