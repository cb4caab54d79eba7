"""Model stages with deterministic stand-in models (made up for the test), and
the safety check of generated SQL."""

from pyspark.sql import functions as F

from tablesight.operators import generation


def test_failures_become_rows(spark):
    def flaky_model(prompts):
        out = []
        for p in prompts:
            if "boom" in p:
                raise RuntimeError("model failed")
            out.append("ok: " + p.upper())
        return out

    df = spark.createDataFrame([(1, "fine"), (2, "boom"), (3, "also fine")], "id long, prompt string")
    got = {r.id: (r.completion, r.error) for r in generation.generate(df, "prompt", flaky_model, ["id"]).collect()}
    assert got[1] == ("ok: FINE", None) and got[3][0] == "ok: ALSO FINE"
    assert got[2][0] is None and "model failed" in got[2][1]


def test_short_summaries_are_retried_once(spark):
    def model(prompts):
        return [("Summary: " + "long text " * 20) if p.startswith("retry") else "Summary: short" for p in prompts]

    df = spark.createDataFrame([(1, "first", "retry please")], "id long, prompt string, retry string")
    r = generation.generate_with_retry(df, "prompt", "retry", model, ["id"]).collect()[0]
    assert r.attempts == 2 and len(r.text) >= 100


def test_finished_prompts_are_not_asked_again(spark, tmp_path):
    """A made-up model that fails on one prompt at first; equal prompts are asked once."""
    calls = spark.sparkContext.accumulator(0)

    def model(broken):
        def answer(prompts):
            if broken and "bad" in prompts:
                raise RuntimeError("down")
            calls.add(len(prompts))
            return [p.upper() for p in prompts]
        return answer

    ledger = f"{tmp_path}/ledger"
    table = spark.createDataFrame([(1, "a"), (2, "a"), (3, "bad"), (4, None), (5, "b")], "id int, prompt string")
    ask = lambda df, broken: {r.id: (r.completion, r.error) for r in generation.generate_once(
        df, "prompt", model(broken), ["id"], ledger, round_prompts=1).collect()}
    assert ask(table, True) == {1: ("A", None), 2: ("A", None), 3: (None, "RuntimeError: down"), 4: (None, None), 5: ("B", None)}
    assert calls.value == 2
    more = table.union(spark.createDataFrame([(6, "new")], table.schema))
    assert ask(more, False)[3] == ("BAD", None) and calls.value == 4
    assert ask(more, False)[6] == ("NEW", None) and calls.value == 4


def test_text_after_last_marker(spark):
    df = spark.createDataFrame([("intro Summary: a Summary: final",), ("no marker",)], "t string")
    assert [r[0] for r in df.select(generation.after_marker(F.col("t"))).collect()] == ["final", "no marker"]


def test_stand_in_writes_sql_for_the_columns_it_is_given():
    columns = "Columns:\n- region: string\n- unit_price: double\n- rating: int\nQuestion: "
    questions = ["What is the median unit price?", "Mean rating for each region", "How many rows have a missing rating?",
                 "how many rows?", "Compare web and store"]
    assert generation.keyword_sql_model([columns + q for q in questions]) == [
        "SELECT median(unit_price) AS answer FROM data",
        "SELECT region, avg(rating) AS answer FROM data GROUP BY region ORDER BY region",
        "SELECT count(*) AS answer FROM data WHERE rating IS NULL", "SELECT count(*) AS answer FROM data", ""]


def test_every_stored_query_is_tried_before_the_model_is_asked(spark, tmp_path):
    """Questions, queries and rows are made up for the test."""
    from tablesight.plans import model_jobs

    tables = {
        "questions": ([(1, "d", "total units"), (2, "d", "total units"), (3, "d", "compare")],
                      "question_id bigint, dataset_id string, question string"),
        "completions": ([(1, 1, "code", "df.sum()"), (2, 1, "code", "select sum(units) as s from data"),
                         (3, 2, "code", "drop table data")],
                        "completion_id bigint, question_id bigint, stage string, raw string"),
        "upload_rows": ([(1, "d", 2), (2, "d", 3), (3, "other", 9)], "row_id bigint, dataset_id string, units bigint")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.question_id: (r.status, r.result_json) for r in model_jobs.answer_with_sql(spark, str(tmp_path)).collect()}
    assert got == {1: ("ok", '[{"s":5}]'), 2: ("ok", '[{"answer":5}]'), 3: ("no_code", None)}
