"""Run history: the session log and the saved-analyses store as append-only tables.

Both stores are Parquet folders. Appends are idempotent: entries whose key is
already stored are left out (an anti join on the key), so a replayed batch adds
nothing. Retention (the newest N sessions per dataset) is a per-dataset top-N,
which Spark plans as a partial group limit before the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesight.functions.text import iso_timestamp

SESSION_COLUMNS = ("session_id", "dataset_id", "ts", "goal", "completed_stages", "feedback_log",
                   "n_rows", "n_columns")
SESSION_SCHEMA = ("session_id string, dataset_id string, ts timestamp_ntz, goal string, "
                  "completed_stages array<string>, feedback_log array<string>, n_rows bigint, n_columns int")
ANALYSIS_SCHEMA = ("analysis_id string, input_type string, input_text string, analysis_type string, "
                   "model_mode string, result string, ts timestamp_ntz")
RETAINED_SESSIONS = 20
RECENT_SESSIONS = 3


def _empty_array() -> Column:
    return F.array().cast("array<string>")


def session_entries(sessions: DataFrame) -> DataFrame:
    """Sessions as store entries: one per session_id, with defaults filled in
    (goal 'N/A', empty lists); shape stays NULL when unknown."""
    return (sessions.dropDuplicates(["session_id"])
            .select("session_id", "dataset_id", F.col("ts").cast("timestamp_ntz").alias("ts"),
                    F.coalesce("goal", F.lit("N/A")).alias("goal"),
                    F.coalesce("completed_stages", _empty_array()).alias("completed_stages"),
                    F.coalesce("feedback_log", _empty_array()).alias("feedback_log"),
                    F.col("n_rows").cast("bigint"), F.col("n_columns").cast("int")))


def feedback_entries(feedback: DataFrame, analyses: DataFrame) -> DataFrame:
    """Every feedback item as a session entry with no stages, linked to the
    dataset of the analysis it refers to."""
    link = analyses.select("analysis_id", "dataset_id")
    return (feedback.join(link, "analysis_id", "left")
            .select("feedback_id", "dataset_id", F.col("given_at").cast("timestamp_ntz").alias("ts"),
                    F.lit("N/A").alias("goal"), _empty_array().alias("completed_stages"),
                    F.array("feedback").alias("feedback_log"),
                    F.lit(None).cast("bigint").alias("n_rows"), F.lit(None).cast("int").alias("n_columns")))


def newest_per_dataset(entries: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("dataset_id").orderBy(F.desc("ts"), F.desc("session_id"))
    return entries.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n).drop("__r")


class AppendOnlyStore:
    """A folder of Parquet generations of entries keyed by one column.

    Appends go to the current generation in one write and skip every key that any
    generation holds, so a replayed batch adds nothing, even after a crash or after
    retention dropped some of its entries. ``rewrite`` writes a new generation (for
    retention); it becomes current once Spark has committed it, so readers
    never see a half-written store. Older generations are left in place."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str):
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), key, schema

    def _generations(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
        return sorted(n for n in names if re.fullmatch(r"gen-\d{5}", n)
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{n}/_SUCCESS")))

    def current(self) -> str | None:
        gens = self._generations()
        return f"{self.path}/{gens[-1]}" if gens else None

    def read(self) -> DataFrame:
        path = self.current()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def seen_keys(self) -> DataFrame:
        folders = [f"{self.path}/{name}" for name in self._generations()]
        if not folders:
            return self.read().select(self.key)
        return self.spark.read.schema(self.schema).parquet(*folders).select(self.key)

    def append(self, batch: DataFrame) -> None:
        """Append the entries whose key was never appended (idempotent on replay).

        The batch is fixed first, as its keys are looked up in the folder it goes to."""
        from tablesight.session import cut_lineage

        cols = [c.strip().split(" ")[0] for c in self.schema.split(",")]
        new = cut_lineage(batch.select(*cols).join(self.seen_keys(), self.key, "left_anti"))
        new.write.mode("append").parquet(self.current() or f"{self.path}/gen-00001")

    def rewrite(self, entries: DataFrame) -> None:
        gens = self._generations()
        number = int(gens[-1].split("-")[1]) + 1 if gens else 1
        cols = [c.strip().split(" ")[0] for c in self.schema.split(",")]
        entries.select(*cols).write.parquet(f"{self.path}/gen-{number:05d}")


class SessionStore(AppendOnlyStore):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "session_id", SESSION_SCHEMA)

    def retained(self, keep: int = RETAINED_SESSIONS) -> DataFrame:
        return newest_per_dataset(self.read(), keep)

    def compact(self, keep: int = RETAINED_SESSIONS) -> None:
        """Drop entries beyond the newest ``keep`` per dataset (a new generation)."""
        self.rewrite(self.retained(keep))


def recent_sessions(entries: DataFrame, n: int = RECENT_SESSIONS) -> DataFrame:
    """The n newest entries per dataset (not NULL), numbered oldest first;
    copies of a session_id are one entry."""
    entries = entries.dropDuplicates(["session_id"])
    kept = newest_per_dataset(entries.where(F.col("dataset_id").isNotNull()), n)
    w = Window.partitionBy("dataset_id").orderBy("ts", "session_id")
    return kept.select("dataset_id", F.row_number().over(w).cast("int").alias("rank"), "session_id", "ts",
                       F.coalesce("goal", F.lit("N/A")).alias("goal"),
                       F.coalesce("completed_stages", _empty_array()).alias("completed_stages"),
                       F.col("feedback_log"))


def session_digest(entries: DataFrame, n: int = RECENT_SESSIONS) -> DataFrame:
    """Digest lines, past goals and the last completed stage per dataset."""
    recent = recent_sessions(entries, n)

    def listed(c: Column) -> Column:
        return F.when(F.coalesce(F.size(c), F.lit(0)) > 0, F.array_join(c, ", ")).otherwise("None")

    line = F.concat(F.lit("Goal: "), F.col("goal"), F.lit(" | Stages: "), listed(F.col("completed_stages")),
                    F.lit(" | Feedback: "), listed(F.col("feedback_log")))
    raw = entries.dropDuplicates(["session_id"]).select("session_id", F.col("goal").alias("raw_goal"))
    items = recent.join(raw, "session_id").select(
        "dataset_id", F.struct("rank", line.alias("line"), "raw_goal", "completed_stages").alias("e"))
    g = items.groupBy("dataset_id").agg(F.sort_array(F.collect_list("e")).alias("es"))
    last = F.element_at(g["es"], -1)["completed_stages"]
    return g.select("dataset_id", F.transform("es", lambda e: e["line"]).alias("lines"),
                    F.filter(F.transform("es", lambda e: e["raw_goal"]), lambda x: x.isNotNull()).alias("past_goals"),
                    F.when(F.size(last) > 0, F.element_at(last, -1)).alias("last_stage"))


# ---------------------------------------------------------------- analyses

def new_analysis_ids(batch: DataFrame) -> DataFrame:
    """Give each incoming analysis a new stable id: 24 hex digits of a SHA-256
    over the request's content and its request key, so a replayed batch gets
    the same ids and no id repeats within a batch."""
    content = F.concat_ws("\u0001", F.col("analysis_id"), F.col("input_type"), F.col("input_text"),
                          F.col("analysis_type"), F.col("model_mode"), F.col("result"),
                          F.col("ts").cast("string"))
    return batch.select(F.substring(F.sha2(F.concat(F.lit("analysis\u0000"), content), 256), 1, 24).alias("analysis_id"),
                        "input_type", "input_text", "analysis_type", "model_mode", "result",
                        F.col("ts").cast("timestamp_ntz").alias("ts"))


class AnalysesStore(AppendOnlyStore):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "analysis_id", ANALYSIS_SCHEMA)


def list_analyses(analyses: DataFrame) -> DataFrame:
    """All analyses newest first (NULL times last, ties by id) with ISO times."""
    from tablesight.operators.ordering import positions

    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    order = [-F.timestamp_diff("MICROSECOND", epoch, F.col("ts").cast("timestamp_ntz")), F.col("analysis_id")]
    ranked = positions(analyses.select("analysis_id", "analysis_type", "model_mode", "ts"), [], order)
    return ranked.select("position", "analysis_id", "analysis_type", "model_mode",
                         iso_timestamp(F.col("ts")).alias("ts_iso"))


def get_analyses(analyses: DataFrame, ids: DataFrame) -> DataFrame:
    """Analyses whose id is in ``ids`` (column ``analysis_id``), once each."""
    wanted = ids.select("analysis_id").where(F.col("analysis_id").isNotNull())
    return (analyses.join(wanted, "analysis_id", "left_semi")
            .select("analysis_id", "input_type", "analysis_type", "model_mode", "result",
                    iso_timestamp(F.col("ts")).alias("ts_iso")))

