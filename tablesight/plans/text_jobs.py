"""Jobs over questions, goals, completions, sessions and saved analyses, plus
digests and retrieval over the uploaded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesight.functions import rules
from tablesight.operators import digests, history, nearest, retrieval
from tablesight.operators import rows as R
from tablesight.operators import answer_cache as answers
from tablesight.operators import trends
from tablesight.operators.vector_store import Encoder, VectorStore
from tablesight.operators.word_vectors import train_word_vectors
from tablesight.plans.profile_jobs import rows_profile
from tablesight.session import cut_lineage, read_table, scratch_dir

JOBS = (
    "route_questions", "tag_goals", "clean_completions", "highlight_periods", "stats_digest",
    "schema_digest", "append_sessions", "append_feedback", "recent_sessions", "session_digest",
    "list_analyses", "get_analyses", "save_analyses", "nearest_rows", "retrieval_context",
    "embed_text", "index_rows", "stale_analyses", "answer_cache",
)


def route_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "questions")
    return q.select("question_id", rules.route(F.col("question")).alias("route"))


def tag_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = read_table(spark, tables_dir, "goals")
    return g.select("goal_id", rules.goal_steps(F.col("goal")).alias("tags"))


def clean_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = read_table(spark, tables_dir, "completions")
    code = c.where((F.col("stage") == "code") & F.col("raw").isNotNull()).select(
        "completion_id", "question_id", rules.clean_code(F.col("raw")).alias("code"))
    return code.withColumn("code_no_print", rules.drop_print_lines(F.col("code")))


def highlight_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = read_table(spark, tables_dir, "analyses")
    text = rules.strip_ws(F.col("result"))
    lines = (a.where(F.col("result").isNotNull() & (text != ""))
             .select("analysis_id", F.posexplode(F.split(text, "\n", -1)).alias("pos", "raw")))
    return lines.select("analysis_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                        rules.mark_periods(F.col("raw")).alias("line"),
                        rules.count_periods(F.col("raw")).cast("int").alias("n_marks"))


def stats_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return digests.stats_digest(rows_profile(spark, tables_dir))


def schema_digest(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return digests.schema_digest(rows_profile(spark, tables_dir), seed)


def append_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the session log to a session store, drop entries beyond the
    newest 20 per dataset, replay the append (it adds nothing) and return the
    store."""
    store = history.SessionStore(spark, scratch_dir(spark, "sessions"))
    entries = history.session_entries(read_table(spark, tables_dir, "sessions"))
    store.append(entries)
    store.compact()
    store.append(entries)
    return store.read().select(*history.SESSION_COLUMNS)


def append_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log every feedback item as a session entry and return the entries."""
    entries = history.feedback_entries(read_table(spark, tables_dir, "feedback"),
                                       read_table(spark, tables_dir, "analyses"))
    store = history.SessionStore(spark, scratch_dir(spark, "feedback-sessions"))
    store.append(entries.withColumn("session_id", F.concat(F.lit("feedback-"), F.col("feedback_id").cast("string"))))
    logged = store.read().where(F.col("session_id").startswith("feedback-"))
    return logged.select(F.substring_index("session_id", "-", -1).cast("bigint").alias("feedback_id"),
                         "dataset_id", "ts", "goal", "completed_stages", "feedback_log", "n_rows", "n_columns")


def recent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = read_table(spark, tables_dir, "sessions").dropDuplicates(["session_id"])
    return history.recent_sessions(entries).select("dataset_id", "rank", "session_id", "ts", "goal",
                                                   "completed_stages")


def session_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.session_digest(read_table(spark, tables_dir, "sessions"))


def list_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.list_analyses(read_table(spark, tables_dir, "analyses"))


def get_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = read_table(spark, tables_dir, "feedback").select("analysis_id")
    return history.get_analyses(read_table(spark, tables_dir, "analyses"), ids)


def save_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the analyses as a batch of new requests under new stable ids; the
    batch is appended twice and the replay adds nothing."""
    batch = history.new_analysis_ids(read_table(spark, tables_dir, "analyses"))
    store = history.AnalysesStore(spark, scratch_dir(spark, "analyses"))
    store.append(batch)
    store.append(batch)
    return store.read()


def nearest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest.nearest_vectors(read_table(spark, tables_dir, "embeddings"))


def retrieval_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most similar rows of the question's dataset (stand-in vectors) as a
    bulleted context per question."""
    questions = read_table(spark, tables_dir, "questions")
    p = rows_profile(spark, tables_dir)
    return question_context(questions, p)


def question_context(questions: DataFrame, p, k: int = nearest.DEFAULT_K) -> DataFrame:
    texts = R.row_text(p).join(questions.where(F.col("question").isNotNull()).select("dataset_id").distinct(),
                               "dataset_id", "left_semi")
    cands = texts.select("dataset_id", F.col("row_id").alias("cand_id"), F.col("row_id").alias("cand_order"),
                         retrieval.hashed_bag_of_words(F.col("text")).alias("vec"), F.col("text").alias("payload"))
    # What is asked again about a dataset is searched once.
    asked = cut_lineage(questions.where(F.col("question").isNotNull()).select("dataset_id", "question").distinct()
                        .withColumn("query_id", F.monotonically_increasing_id()))
    qs = asked.select("dataset_id", "query_id", retrieval.hashed_bag_of_words(F.col("question")).alias("vec"))
    found = nearest.exact_top_k(qs, cands, ["dataset_id"], k).drop("rank").join(asked, ["dataset_id", "query_id"])
    best = F.row_number().over(Window.partitionBy("dataset_id", "question_id").orderBy("distance", "cand_id"))
    hits = (questions.select("question_id", "dataset_id", "question").join(found, ["dataset_id", "question"])
            .withColumn("rank", best).where(F.col("rank") <= k))
    ctx = (hits.groupBy("question_id")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "payload"))).alias("h")))
    ctx = ctx.select("question_id", F.size("h").cast("int").alias("n_hits"),
                     F.array_join(F.transform("h", lambda e: F.concat(F.lit("- "), e["payload"])), "\n").alias("context"))
    return (questions.select("question_id").join(ctx, "question_id", "left")
            .select("question_id", F.coalesce("n_hits", F.lit(0)).cast("int").alias("n_hits"),
                    F.coalesce("context", F.lit("")).alias("context")))


def embed_text(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """Row texts and questions as vectors from one encoder, computed in batch on the executors.

    Without an ``encoder`` one is trained on the row texts first."""
    p = rows_profile(spark, tables_dir)
    rows = R.row_text(p).select(F.lit("row").alias("source"), "dataset_id", F.col("row_id").alias("item_id"), "text")
    encoder = encoder or train_word_vectors(rows)
    qs = read_table(spark, tables_dir, "questions").select(
        F.lit("question").alias("source"), "dataset_id", F.col("question_id").alias("item_id"),
        F.col("question").alias("text"))
    return rows.unionByName(qs).withColumn("embedding", encoder(F.col("text")))


def index_rows(spark: SparkSession, tables_dir: str, encoder: Encoder = retrieval.hashed_bag_of_words,
               path: str | None = None) -> DataFrame:
    """Write row texts and vectors partitioned by dataset, and read them back.

    Given the ``path`` of an index, only rows that it does not hold are encoded."""
    store = VectorStore(spark, path or scratch_dir(spark, "vectors"), encoder)
    store.add(R.row_text(rows_profile(spark, tables_dir)))
    return store.read().select("row_id", "text", "embedding", "dataset_id")


def stale_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved analyses to run again, as their dataset got rows since."""
    return trends.overtaken_analyses(read_table(spark, tables_dir, "analyses"), read_table(spark, tables_dir, "upload_rows"))


def answer_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every question asked about a dataset, whatever its case and spacing, with its newest answer and that answer's age in rows."""
    return answers.cached_answers(*[read_table(spark, tables_dir, name) for name in ("questions", "completions", "upload_rows")])
