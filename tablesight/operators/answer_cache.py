"""Answers kept for questions that are asked again and again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.operators.trends import overtaken_analyses


def question_text(question: Column) -> Column:
    """A question in lower case, its white space as single spaces."""
    return F.trim(F.regexp_replace(F.lower(question), r"[ \t\r\n]+", " "))


def cached_answers(questions: DataFrame, completions: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per dataset and question text: how often and when last asked, the newest answer to any
    of these questions, and how many rows the dataset got since (``new_rows``; 0: the answer is up to date)."""
    key = ["dataset_id", "question_text"]
    asked = questions.withColumn("question_text", question_text(F.col("question"))).where("question_text <> ''")
    counts = asked.groupBy(*key).agg(F.count(F.lit(1)).alias("n_asked"), F.max("asked_at").alias("last_asked"))
    given = completions.where((F.col("stage") == "answer") & (question_text(F.col("raw")) != ""))
    # The newest answer is chosen by its time and id; only then is its text fetched.
    newest = (asked.select(*key, "question_id").join(given.select("question_id", "completion_id", "created_at"), "question_id")
              .groupBy(*key).agg(F.max(F.struct("created_at", "completion_id")).alias("a"))
              .select(*key, "a.completion_id", F.col("a.created_at").alias("answered_at")))
    newest = newest.join(given.select("completion_id", F.col("raw").alias("answer")), "completion_id")
    dated = newest.select(F.col("completion_id").cast("string").alias("analysis_id"), "dataset_id", F.col("answered_at").alias("ts"))
    later = overtaken_analyses(dated, rows).select(F.col("analysis_id").cast("bigint").alias("completion_id"), "new_rows")
    answers = newest.join(later, "completion_id", "left").withColumn("new_rows", F.coalesce("new_rows", F.lit(0)))
    same = [counts[c].eqNullSafe(answers[c]) for c in key]
    return counts.join(answers, same[0] & same[1], "left").select(
        *[counts[c] for c in key], "n_asked", "last_asked", "completion_id", "answer", "answered_at", "new_rows")
