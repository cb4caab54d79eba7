"""Jobs that put a language model in the loop: summaries, themed analyses,
revisions, alert prose, answers to questions, full analyses, goal reports and
per-arrival analyses.

Every job takes a ``model`` (see :mod:`tablesight.operators.generation`); the
default is the deterministic offline stand-in, so the jobs run anywhere. The
prompts are built from the Spark aggregates of the other jobs; the wording is
ours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions import rules
from tablesight.operators import charts as C
from tablesight.operators import digests, generation, history
from tablesight.operators import profile as P
from tablesight.operators import sql_answers
from tablesight.operators.ordering import positions
from tablesight.plans import text_jobs
from tablesight.plans.profile_jobs import ROWS_TABLE, rows_profile
from tablesight.session import cut_lineage, read_table, scratch_dir

JOBS = (
    "generate_text", "summarize_tables", "themed_analyses", "revise_summaries", "summarize_alerts",
    "answer_with_sql", "query_results", "retrieval_answers", "answer_questions", "full_analysis", "goal_reports",
    "analyze_arrivals",
)

# The themed analyses in output order: name, brief, and the facts of a dataset that each is written from.
THEMES = (
    ("swot", "a SWOT analysis: strengths, weaknesses, opportunities and threats",
     ("numeric_lines", "top_lines", "missing_lines", "signals")),
    ("financial", "a financial analysis: revenue, costs, margins and risks", ("numeric_lines",)),
    ("market", "a market analysis: segments, demand, competition and trends", ("top_lines",)),
    ("optimization", "a process-optimisation analysis: bottlenecks, waste and improvements",
     ("numeric_lines", "missing_lines", "signals")),
)
# What is asked about the rows closest to a question, by result column.
ROW_PROMPTS = {
    "answer": "Answer the question from the rows below.",
    "explanation": "Explain which rows below support the answer.",
    "reasoning": "Give the reasoning from the rows below to the answer.",
}
NO_HITS_REPLY = "No rows of this dataset match the question, so it cannot be answered from the data."


def _lines(c: Column) -> Column:
    return F.array_join(F.transform(F.coalesce(c, F.array().cast("array<string>")),
                                    lambda x: F.concat(F.lit("- "), x)), "\n")


def _digest_text(p: P.TableProfile) -> DataFrame:
    d = digests.stats_digest(p)
    return d.select("dataset_id", F.concat(
        F.lit("Rows: "), F.col("n_rows").cast("string"), F.lit("\n"), _lines(F.col("type_lines")), F.lit("\n"),
        _lines(F.col("missing_lines")), F.lit("\n"), _lines(F.col("numeric_lines")), F.lit("\n"),
        _lines(F.col("top_lines"))).alias("digest"))


def _signal_line() -> Column:
    return F.concat_ws(" ", "signal", "column_name", "other_column", F.format_number("value", 2))


def _signal_lists(signals: DataFrame, line: Column) -> DataFrame:
    """``dataset_id, signals``: the lines of each dataset's signals in their order."""
    return (signals.groupBy("dataset_id").agg(F.sort_array(F.collect_list(F.struct("position", line.alias("l")))).alias("__s"))
            .select("dataset_id", F.transform("__s", lambda e: e["l"]).alias("signals")))


def _signal_text(p: P.TableProfile) -> DataFrame:
    line = F.when(F.col("signal") == "all_clear", F.lit("No data-quality issue was found.")).otherwise(_signal_line())
    return _signal_lists(P.quality_signals(p), line).select("dataset_id", _lines(F.col("signals")).alias("signals"))


# ---------------------------------------------------------------- generic generation

def generate_text(spark: SparkSession, tables_dir: str, model=generation.extractive_model,
                  ledger: str | None = None) -> DataFrame:
    """Run the model over a table of prompts -- here one per recorded completion
    (its stage and text) -- returning each completion or its error.

    Equal prompts are asked once, and with the ``ledger`` of earlier runs only new ones."""
    c = read_table(spark, tables_dir, "completions")
    prompts = c.select("completion_id", F.when(F.col("raw").isNotNull(), F.concat(
        F.lit("Condense this "), F.col("stage"), F.lit(" output.\n\n"), F.col("raw"))).alias("prompt"))
    out = generation.generate_once(prompts, "prompt", model, ["completion_id", "prompt"], ledger or scratch_dir(spark, "prompts"))
    return out.select("completion_id", "prompt", "completion", "error")


# ---------------------------------------------------------------- summaries

def summarize_tables(spark: SparkSession, tables_dir: str, model=generation.extractive_model) -> DataFrame:
    """A summary per dataset from its domain, recent sessions, digest and
    signals; asked once more when shorter than 100 characters."""
    inputs = summary_inputs(rows_profile(spark, tables_dir), read_table(spark, tables_dir, "sessions"))
    out = generation.generate_with_retry(inputs, "prompt", "retry_prompt", model, ["dataset_id"])
    return (inputs.select("dataset_id", "domain").join(out, "dataset_id")
            .select("dataset_id", "domain", F.col("text").alias("summary"), "attempts", "error"))


def themed_analyses(spark: SparkSession, tables_dir: str, model=generation.extractive_model) -> DataFrame:
    """Four analyses per dataset, each written from the facts that its theme is about."""
    p = rows_profile(spark, tables_dir)
    facts = digests.stats_digest(p).join(_signal_lists(P.quality_signals(p), _signal_line()), "dataset_id", "left")
    prompts = [F.concat_ws("\n", F.lit(f"Write {brief} of this dataset.\n"), F.concat(F.lit("Rows: "), F.col("n_rows")),
                           *[_lines(F.col(part)) for part in parts]) for _, brief, parts in THEMES]
    themes = F.array(*[F.struct(F.lit(theme[0]).alias("theme"), prompt.alias("prompt"))
                       for theme, prompt in zip(THEMES, prompts)])
    out = generation.generate(facts.select("dataset_id", F.inline(themes)), "prompt", model, ["dataset_id", "theme"])
    return out.select("dataset_id", "theme", generation.after_marker(F.col("completion")).alias("analysis"), "error")


def revise_summaries(spark: SparkSession, tables_dir: str, model=generation.extractive_model) -> DataFrame:
    """Rewrite each saved summary that received feedback from the original, the
    feedback and the dataset's schema digest."""
    analyses = read_table(spark, tables_dir, "analyses")
    feedback = read_table(spark, tables_dir, "feedback").where(F.col("analysis_id").isNotNull())
    schema = digests.schema_digest(rows_profile(spark, tables_dir))
    joined = (feedback.join(analyses.select("analysis_id", "dataset_id", "result"), "analysis_id")
              .join(schema, "dataset_id", "left"))
    prompt = F.concat(
        F.lit("Revise the summary below to address the feedback. End with 'Summary:' and the revised summary.\n\n"),
        F.lit("Feedback: "), F.col("feedback"), F.lit("\nColumns:\n"), _lines(F.col("schema_lines")),
        F.lit("\nOriginal summary:\n"), F.col("result"))
    inputs = joined.select("feedback_id", "analysis_id", prompt.alias("prompt"))
    out = generation.generate(inputs, "prompt", model, ["feedback_id", "analysis_id"])
    return out.select("feedback_id", "analysis_id",
                      generation.after_marker(F.col("completion")).alias("revised_summary"), "error")


def summarize_alerts(spark: SparkSession, tables_dir: str, model=generation.extractive_model) -> DataFrame:
    """Prose alerts per dataset with at least one signal; others make no call."""
    p = rows_profile(spark, tables_dir)
    signals = _signal_lists(P.quality_signals(p).where(F.col("signal") != "all_clear"), _signal_line())
    grouped = signals.withColumn("n_signals", F.size("signals").cast("bigint")).join(P.table_shape(p), "dataset_id")
    prompt = F.concat(F.lit("Explain these data-quality alerts for a table of "), F.col("n_rows").cast("string"),
                      F.lit(" rows and "), F.col("n_columns").cast("string"), F.lit(" columns.\n\n"),
                      _lines(F.col("signals")))
    inputs = grouped.select("dataset_id", "n_signals", prompt.alias("prompt"))
    out = generation.generate(inputs, "prompt", model, ["dataset_id", "n_signals"])
    return out.select("dataset_id", "n_signals", generation.after_marker(F.col("completion")).alias("alert_summary"),
                      "error")


# ---------------------------------------------------------------- questions

def _checked_queries(spark: SparkSession, code: DataFrame) -> DataFrame:
    """Per question its first allowed query of ``code`` (question_id, attempt, sql), or
    else its first one, with the reason why it is refused."""
    code = cut_lineage(code.where(F.col("sql") != ""))
    texts = [r["sql"] for r in code.select("sql").distinct().collect()]
    checks = spark.createDataFrame([(s, sql_answers.check_sql(spark, s)) for s in texts], "sql string, rejection string")
    best = F.min_by(F.struct("sql", "rejection"), F.struct(F.col("rejection").isNotNull(), "attempt"))
    return code.join(checks, "sql").groupBy("question_id").agg(best.alias("q")).select("question_id", "q.*")


def answer_with_sql(spark: SparkSession, tables_dir: str, model=generation.extractive_model,
                    sql_model=generation.keyword_sql_model) -> DataFrame:
    """Questions routed to a generated query, answered by SQL over their dataset.

    The stored code completions are tried in order; where none of them is safe
    read-only SQL, ``sql_model`` is asked for a query, given the columns and sample
    rows of the dataset. The query is run on that dataset and its result explained
    from its first rows, which ``result_json`` holds; :func:`query_results` has all."""
    questions, code = _stored_code(spark, tables_dir)
    return query_answers(questions, code, rows_profile(spark, tables_dir), model, sql_model)


def _stored_code(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The questions routed to a generated query, and the code that models wrote for them."""
    questions = read_table(spark, tables_dir, "questions").where(rules.route(F.col("question")) == "generated_query")
    code = (read_table(spark, tables_dir, "completions").where((F.col("stage") == "code") & F.col("raw").isNotNull())
            .select("question_id", F.col("completion_id").alias("attempt"), rules.clean_code(F.col("raw")).alias("sql")))
    return questions, code


def query_results(spark: SparkSession, tables_dir: str, sql_model=generation.keyword_sql_model) -> DataFrame:
    """Every row of every generated query's result, once for each distinct query over a dataset:
    dataset_id, sql, row_no (from 1), result_row (JSON)."""
    p = rows_profile(spark, tables_dir)
    answers = sql_answers.run_on_datasets(p.rows, _pairs(chosen_queries(*_stored_code(spark, tables_dir), p, sql_model)))
    numbered = positions(answers.results, ["pair"], [F.col("position")], name="row_no")
    return answers.pairs.join(numbered, "pair").select("dataset_id", "sql", "row_no", "result_row")


def _pairs(asked: DataFrame) -> list[tuple[str, str]]:
    """The distinct (dataset, allowed query) pairs."""
    return [tuple(r) for r in asked.where("sql is not null and rejection is null and dataset_id is not null").select("dataset_id", "sql").distinct().collect()]


def chosen_queries(questions: DataFrame, code: DataFrame, p: P.TableProfile, sql_model) -> DataFrame:
    """``questions`` with ``sql`` and ``rejection``: the first safe query of ``code`` (``question_id, attempt, sql``), or else ``sql_model``'s."""
    spark = questions.sparkSession
    stored = _checked_queries(spark, code)
    schema = digests.schema_digest(p)
    prompt = F.concat(F.lit("Write one SQL query over the table data that answers the question.\n\nColumns:\n"),
                      _lines(F.col("schema_lines")), F.lit("\nSample rows:\n"), F.array_join("sample_rows", "\n"),
                      F.lit("\nQuestion: "), F.col("question"))
    # What is asked again about a dataset has the same prompt, which the model answers once.
    asked = F.coalesce("question", F.lit("")).alias("question")
    open_questions = (questions.join(stored.where(F.col("rejection").isNull()), "question_id", "left_anti")
                      .select("question_id", "dataset_id", asked))
    prompts = open_questions.select("dataset_id", "question").distinct().join(schema, "dataset_id").select("dataset_id", "question", prompt.alias("prompt"))
    answers = generation.generate(prompts, "prompt", sql_model, ["dataset_id", "question"])
    written = _checked_queries(spark, open_questions.join(answers, ["dataset_id", "question"])
                               .select("question_id", F.lit(1).alias("attempt"),
                                       rules.clean_code(F.col("completion")).alias("sql")))
    query = F.min_by(F.struct("sql", "rejection"), F.col("rejection").isNotNull())
    chosen = stored.union(written).groupBy("question_id").agg(query.alias("q")).select("question_id", "q.*")
    return cut_lineage(questions.join(chosen, "question_id", "left"))


def query_answers(questions: DataFrame, code: DataFrame, p: P.TableProfile, model, sql_model) -> DataFrame:
    """Each question with its query (see :func:`chosen_queries`), the size and first rows of the result, and an explanation."""
    checked = chosen_queries(questions, code, p, sql_model)
    results = sql_answers.run_on_datasets(p.rows, _pairs(checked)).summaries()
    answered = cut_lineage(checked.join(results, ["dataset_id", "sql"], "left"))
    status = (F.when(F.col("sql").isNull(), "no_code").when(F.col("rejection").isNotNull(), "rejected")
              .otherwise(F.coalesce("status", F.lit("failed"))))
    prompt = F.concat(F.lit("Explain the answer to the question from the query result.\n\nQuestion: "),
                      F.coalesce("question", F.lit("")), F.lit("\nQuery: "), F.coalesce("sql", F.lit("")),
                      F.lit("\nResult rows: "), F.coalesce("n_result_rows", F.lit(0)),
                      F.lit("\nFirst rows: "), F.coalesce("result_json", F.lit("none")))
    inputs = answered.select("question_id", "dataset_id", "sql", status.alias("status"), "n_result_rows", "result_json",
                             F.coalesce("rejection", "error").alias("problem"), prompt.alias("prompt"))
    explained = generation.generate(inputs.where(F.col("status") == "ok"), "prompt", model, ["question_id"])
    return (inputs.join(explained, "question_id", "left")
            .select("question_id", "dataset_id", "sql", "status", "n_result_rows", "result_json",
                    generation.after_marker(F.col("completion")).alias("explanation"),
                    F.coalesce("problem", "error").alias("error")))


def retrieval_answers(spark: SparkSession, tables_dir: str, model=generation.extractive_model) -> DataFrame:
    """Questions routed to retrieval: answer, explanation and reasoning from the
    five most similar rows of the dataset, or a fixed reply without hits."""
    questions = read_table(spark, tables_dir, "questions").where(rules.route(F.col("question")) == "retrieval")
    return row_answers(questions, rows_profile(spark, tables_dir), model, list(ROW_PROMPTS))


def row_answers(questions: DataFrame, p: P.TableProfile, model, wanted: list[str]) -> DataFrame:
    """``question_id, n_hits``, the ``wanted`` columns of ``ROW_PROMPTS`` and ``error``, from the rows closest to each question."""
    ctx = cut_lineage(text_jobs.question_context(questions, p)
                      .join(questions.select("question_id", "question"), "question_id"))
    with_hits = ctx.where(F.col("n_hits") > 0)
    out = ctx.select("question_id", "n_hits")
    for name in wanted:
        prompt = F.concat(F.lit(ROW_PROMPTS[name] + " Question: "), F.coalesce("question", F.lit("")), F.lit("\n\n"),
                          F.col("context"))
        res = generation.generate(with_hits.select("question_id", prompt.alias("prompt")), "prompt", model,
                                  ["question_id"])
        out = out.join(res.select("question_id", generation.after_marker(F.col("completion")).alias(name),
                                  F.col("error").alias(f"{name}_error")), "question_id", "left")
    reply = lambda name: F.when(F.col("n_hits") == 0, F.lit(NO_HITS_REPLY)).otherwise(F.col(name)).alias(name)
    return out.select("question_id", "n_hits", *map(reply, wanted),
                      F.coalesce(*[f"{name}_error" for name in wanted]).alias("error"))


def answer_questions(spark: SparkSession, tables_dir: str, model=generation.extractive_model) -> DataFrame:
    """Every question routed and answered by its branch."""
    retrieved = retrieval_answers(spark, tables_dir, model).select(
        "question_id", F.lit("retrieval").alias("route"), "answer", "explanation", "reasoning",
        F.when(F.col("error").isNull(), "ok").otherwise("failed").alias("status"))
    generated = answer_with_sql(spark, tables_dir, model).select(
        "question_id", F.lit("generated_query").alias("route"), F.col("result_json").alias("answer"),
        "explanation", F.col("sql").alias("reasoning"), "status")
    return retrieved.unionByName(generated)


# ---------------------------------------------------------------- composed analyses

def full_analysis(spark: SparkSession, tables_dir: str, datasets: list[str] | None = None,
                  model=generation.extractive_model) -> DataFrame:
    """Profile, KPIs, chart data, quality signals, summary and alert summary of
    every dataset (or of ``datasets`` only) as ordered report lines:
    dataset_id, section, position, text."""
    p = rows_profile(spark, tables_dir)
    if datasets is not None:
        p = P.TableProfile(p.rows.where(F.col("dataset_id").isin(list(datasets))))
    sections = report_sections(p, read_table(spark, tables_dir, "sessions"), model)
    return _stacked(sections, list(sections))


def report_sections(p: P.TableProfile, sessions: DataFrame, model) -> dict[str, DataFrame]:
    """The sections of a full analysis by name, each as ``dataset_id, position, text``."""
    ordinals = p.stats.select("dataset_id", "column_name", "ordinal")
    kpi_line = F.concat(F.col("column_name"), F.lit(": mean "), F.col("mean_text"), F.lit(", max "), F.col("max_text"),
                        F.lit(", variability "), F.col("variability"))
    summaries = generation.generate_with_retry(summary_inputs(p, sessions), "prompt", "retry_prompt", model, ["dataset_id"])
    signals = P.quality_signals(p)
    lines = {
        "profile": (P.profile_report(p), "rule_order", F.col("message")),
        "kpis": (P.kpi_table(p).join(ordinals, ["dataset_id", "column_name"]), "ordinal", kpi_line),
        "charts": (C.chart_catalog(p), "position", F.col("caption")),
        "signals": (signals, "position", _signal_line()),
        "summary": (summaries.withColumn("position", F.lit(1)), "position", F.coalesce("text", "error")),
        "alert": (_alert_texts(signals, model).withColumn("position", F.lit(1)), "position", F.col("text")),
    }
    return {name: rows.select("dataset_id", F.col(order).cast("int").alias("position"), text.alias("text"))
            for name, (rows, order, text) in lines.items()}


def _stacked(sections: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """The named sections in one table: dataset_id, section, position, text."""
    return reduce(DataFrame.union, [sections[n].select("dataset_id", F.lit(n).alias("section"), "position", "text")
                                    for n in names])


def summary_inputs(p: P.TableProfile, sessions: DataFrame) -> DataFrame:
    """``dataset_id, domain, prompt, retry_prompt`` of every dataset's summary."""
    domain = rules.business_domain(F.array(*[F.lit(c.name) for c in p.columns]))["domain"]
    digest = history.session_digest(sessions)
    base = (_digest_text(p).join(_signal_text(p), "dataset_id", "left")
            .join(digest.select("dataset_id", "lines"), "dataset_id", "left").withColumn("domain", domain))
    prompt = F.concat(
        F.lit("You are a business analyst for "), F.col("domain"),
        F.lit(" data. Report the key KPIs, trends, reasoning and actions. End with 'Summary:' and the summary.\n\n"),
        F.lit("Recent sessions:\n"), F.coalesce(_lines(F.col("lines")), F.lit("none")), F.lit("\n"),
        F.col("digest"), F.lit("\n"), F.coalesce(F.col("signals"), F.lit("")))
    retry = F.concat(F.lit("The previous summary was too short. Write at least 100 characters.\n"), prompt)
    return base.select("dataset_id", "domain", prompt.alias("prompt"), retry.alias("retry_prompt"))


def _alert_texts(signals: DataFrame, model) -> DataFrame:
    grouped = _signal_lists(signals.where(F.col("signal") != "all_clear"), _signal_line())
    prompt = F.concat(F.lit("Explain these data-quality alerts.\n\n"), _lines(F.col("signals")))
    out = generation.generate(grouped.select("dataset_id", prompt.alias("prompt")), "prompt", model, ["dataset_id"])
    return out.select("dataset_id", F.coalesce(generation.after_marker(F.col("completion")), F.col("error")).alias("text"))


def goal_answers(goals: DataFrame, p: P.TableProfile, model, sql_model) -> DataFrame:
    """``goal_id, body``: each goal answered as a question, by a query or else from the rows closest to it."""
    questions = goals.select(F.col("goal_id").alias("question_id"), "dataset_id", F.col("goal").alias("question"))
    no_code = goals.sparkSession.createDataFrame([], "question_id bigint, attempt int, sql string")
    queried = query_answers(questions.where(rules.route(F.col("question")) == "generated_query"), no_code, p, model, sql_model)
    queried = cut_lineage(queried.where(F.col("status") == "ok").select(
        "question_id", F.concat_ws("\n", "result_json", "explanation").alias("body")))
    rest = row_answers(questions.join(queried, "question_id", "left_anti"), p, model, ["answer"])
    return queried.union(rest.select("question_id", F.coalesce("answer", "error"))).withColumnRenamed("question_id", "goal_id")


def goal_reports(spark: SparkSession, tables_dir: str, model=generation.extractive_model,
                 sql_model=generation.keyword_sql_model) -> DataFrame:
    """One report per goal with the sections its steps ask for, each computed once
    per dataset that has a goal; a goal that asks something is also answered.
    Every goal is logged as a session entry."""
    goals = read_table(spark, tables_dir, "goals").dropDuplicates(["goal_id"]).withColumn("steps", rules.goal_steps(F.col("goal")))
    goals = cut_lineage(goals)
    rows = rows_profile(spark, tables_dir).rows
    p = P.TableProfile(rows.join(goals.select("dataset_id").distinct(), "dataset_id", "left_semi"))
    section_of = {"eda": "profile", "charts": "charts", "summary": "summary", "kpi": "kpis"}
    sections = report_sections(p, read_table(spark, tables_dir, "sessions"), model)
    body = (_stacked(sections, list(section_of.values())).groupBy("dataset_id", "section")
            .agg(F.sort_array(F.collect_list(F.struct("position", "text"))).alias("__t"))
            .select("dataset_id", "section", F.array_join(F.transform("__t", lambda e: e["text"]), "\n").alias("body")))
    steps = goals.select("goal_id", "dataset_id", F.posexplode("steps").alias("step_no", "step"))
    named = F.create_map(*[F.lit(x) for pair in section_of.items() for x in pair])
    answers = goal_answers(goals.where(F.array_contains("steps", "qa")), p, model, sql_model)
    written = (steps.where("step <> 'qa'").withColumn("section", named[F.col("step")])
               .join(body, ["dataset_id", "section"], "left").select("goal_id", "step_no", "step", "body")
               .union(steps.where("step = 'qa'").join(answers, "goal_id", "left").select("goal_id", "step_no", "step", "body")))
    part = F.concat(F.lit("## "), F.col("step"), F.lit("\n"), F.coalesce("body", F.lit("(no data for this section)")))
    reports = (written.groupBy("goal_id").agg(F.sort_array(F.collect_list(F.struct("step_no", part.alias("part")))).alias("__p"))
               .select("goal_id", F.array_join(F.transform("__p", lambda e: e["part"]), "\n\n").alias("report")))
    entries = goals.join(P.table_shape(p), "dataset_id", "left").select(
        F.concat(F.lit("goal-"), F.col("goal_id").cast("string")).alias("session_id"), "dataset_id",
        F.col("created_at").alias("ts"), F.coalesce("goal", F.lit("N/A")).alias("goal"),
        F.col("steps").alias("completed_stages"),
        F.when(F.col("user_feedback").isNotNull(), F.array("user_feedback")).otherwise(
            F.array().cast("array<string>")).alias("feedback_log"),
        F.col("n_rows").cast("bigint"), F.col("n_columns").cast("int"))
    history.SessionStore(spark, scratch_dir(spark, "goal-sessions")).append(entries)
    return goals.select("goal_id", "dataset_id", "steps").join(reports, "goal_id", "left")


def analyze_arrivals(spark: SparkSession, tables_dir: str, model=generation.extractive_model) -> DataFrame:
    """KPIs, quality alerts and a model-written summary for every changed URL
    snapshot and every uploaded file, each on its own, computed by the URL
    monitor and folder watcher streams as the arrivals come in and written per
    micro-batch. Each stream runs twice from its checkpoint: the restart adds
    nothing."""
    from tablesight.plans.stream_jobs import poll_stream, table_stream
    from tablesight.sources import parsers
    from tablesight.streaming import folder, urls

    url_out, url_ckpt = scratch_dir(spark, "arrivals-urls"), scratch_dir(spark, "arrivals-urls-ckpt")
    file_out, file_ckpt = scratch_dir(spark, "arrivals-files"), scratch_dir(spark, "arrivals-files-ckpt")
    for _ in range(2):
        urls.monitor(spark, poll_stream(spark, tables_dir), url_out, url_ckpt, model=model)
        folder.watch(spark, table_stream(spark, tables_dir, "upload_files", folder.FILE_SCHEMA), file_out,
                     file_ckpt, chooser=parsers.format_of, model=model)
    return (urls.read_output(spark, url_out, "reports")
            .unionByName(spark.read.parquet(f"{file_out}/reports").drop("batch_id")))


def analyze_arrivals_batch(spark: SparkSession, tables_dir: str, model=generation.extractive_model) -> DataFrame:
    """The same per-arrival reports computed in one batch over all polls and
    files (a backfill)."""
    from tablesight.sources import uploads
    from tablesight.streaming import folder, urls

    polls = read_table(spark, tables_dir, "url_polls").dropDuplicates(["poll_id"])
    changes = urls.changed_snapshots(polls)
    with_content = changes.join(polls.select("poll_id", "content"), "poll_id")
    snap = urls.snapshot_profile(cut_lineage(urls.snapshot_rows(with_content)))
    url_reports = urls.url_arrival_reports(urls.snapshot_kpis(snap), urls.snapshot_signals(snap), model)
    parsed = cut_lineage(uploads.parse_uploads(read_table(spark, tables_dir, "upload_files")))
    return url_reports.unionByName(folder.file_arrival_reports(parsed, model))
