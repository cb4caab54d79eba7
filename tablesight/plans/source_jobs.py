"""Jobs over uploaded files: readers, ingestion with quarantine, per-file KPIs
and domain inference, and the sinks that write tables and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions import rules
from tablesight.functions.keywords import DOMAIN_KEYWORDS
from tablesight.functions.text import display_number_or_na, exact_mean_text
from tablesight.operators import arrivals, cleaning, drawings, file_tables, profile
from tablesight.operators.profile import TableProfile
from tablesight.plans.profile_jobs import rows_profile
from tablesight.session import cut_lineage, path_exists, read_table, scratch_dir
from tablesight.sources import remote, sinks, uploads

JOBS = (
    "read_csv", "read_json", "read_workbooks", "read_auto", "read_text", "ingest_uploads",
    "file_kpis", "infer_domain", "write_csv", "write_reports", "export_reports", "read_urls", "schema_changes",
    "combine_uploads", "clean_rows", "dataset_reports",
)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_files")


def read_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.read_format(_files(spark, tables_dir), "csv")


def read_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.read_format(_files(spark, tables_dir), "json")


def read_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.read_format(_files(spark, tables_dir), "xlsx")


def read_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.read_auto(_files(spark, tables_dir))


def read_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.read_text(_files(spark, tables_dir))


def ingest(spark: SparkSession, files: DataFrame, target: str) -> DataFrame:
    """Load every file into ``target``: typed cells partitioned by dataset under
    ``rows/``, failed files with their reason under ``quarantine/`` and one
    outcome row per file under ``outcomes/``. Files already in ``outcomes/``
    are skipped, so a rerun loads no file twice. Returns the outcomes.

    Everything carries the id of its load, and the outcomes are written last: what
    a load wrote before it broke off stays unseen by :func:`loaded` and is loaded
    anew."""
    outcomes_path, load_id = f"{target}/outcomes", uuid.uuid4().hex
    if path_exists(spark, f"{outcomes_path}/_SUCCESS"):
        files = files.join(spark.read.parquet(outcomes_path).select("file_id"), "file_id", "left_anti")
    staged = scratch_dir(spark, "parsed")
    uploads.parse_uploads(files).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    outcome = uploads.file_outcomes(files, parsed).withColumn("load_id", F.lit(load_id))
    cells = uploads.typed_cells(parsed).join(files.select("file_id", "dataset_id"), "file_id")
    (cells.withColumn("load_id", F.lit(load_id))
     .write.mode("append").partitionBy("load_id", "dataset_id").parquet(f"{target}/rows"))
    (outcome.where(F.col("status") == "failed").join(files.select("file_id", "file_name", "content"), "file_id")
     .write.mode("append").parquet(f"{target}/quarantine"))
    outcome.write.mode("append").parquet(outcomes_path)
    return spark.read.parquet(outcomes_path)


def loaded(spark: SparkSession, target: str, name: str) -> DataFrame:
    """``rows`` or ``quarantine`` of the loads that were finished."""
    finished = spark.read.parquet(f"{target}/outcomes").select("load_id").distinct()
    return spark.read.parquet(f"{target}/{name}").join(finished, "load_id", "left_semi")


def ingest_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = scratch_dir(spark, "ingest")
    files = _files(spark, tables_dir)
    ingest(spark, files, target)
    out = ingest(spark, files, target)
    return out.select("file_id", "dataset_id", "format", "status",
                      F.when(F.col("status") == "ok", F.col("n_rows")).cast("bigint").alias("n_rows"),
                      F.when(F.col("status") == "ok", F.col("n_columns")).cast("int").alias("n_columns"))


def file_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows of every readable file's numeric columns, each file on its own."""
    cells = uploads.read_auto(_files(spark, tables_dir))
    return arrivals.cell_kpis(cells, ["file_id"])


def infer_domain(spark: SparkSession, tables_dir: str, domains=DOMAIN_KEYWORDS) -> DataFrame:
    """Business domain of every readable file from keywords in its column names."""
    parsed = cut_lineage(uploads.parse_uploads(_files(spark, tables_dir)).where(F.col("kind") != "cell"))
    readable = parsed.where((F.col("kind") == "outcome") & (F.col("status") == "ok")).select("file_id")
    headers = parsed.where(F.col("kind") == "header").groupBy("file_id").agg(F.collect_set("column_name").alias("names"))
    return (readable.join(headers, "file_id", "left").withColumn("best", rules.business_domain(F.col("names"), domains))
            .select("file_id", "best.domain", "best.score"))


ROWS_SCHEMA = ("row_id bigint, dataset_id string, order_date string, region string, product string, "
               "customer string, units bigint, unit_price double, discount double, revenue double, cost double, "
               "rating int, promo boolean, channel string, notes string, load_time timestamp_ntz")


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every dataset's rows as CSV (a folder per dataset) and read them back."""
    rows = read_table(spark, tables_dir, "upload_rows")
    path = scratch_dir(spark, "csv")
    sinks.write_csv(rows, path, ["dataset_id"])
    back = sinks.read_csv_back(spark, path, ROWS_SCHEMA)
    return back.select(*[c.split(" ")[0] for c in ROWS_SCHEMA.split(", ")])


def write_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each analysis result as a text report in a folder per analysis
    type, then read the reports back."""
    analyses = read_table(spark, tables_dir, "analyses")
    path = scratch_dir(spark, "reports")
    keys = ["analysis_type", "analysis_id"]
    sinks.write_text_reports(analyses, path, keys, "result")
    back = sinks.read_text_reports(spark, path, keys)
    return back.select("analysis_id", "analysis_type", F.col("value").alias("text"))


def _kpi_lines(p: TableProfile) -> DataFrame:
    """Mean and max of every numeric column of each dataset, as one line of text each."""
    line = F.concat(F.col("column_name"), F.lit(": mean "),
                    exact_mean_text(F.col("dec_sum"), F.col("dec_count"), F.col("count"), F.col("mean")),
                    F.lit(", max "), display_number_or_na(F.col("max")))
    return (profile._with_moments(p).groupBy("dataset_id")
            .agg(F.sort_array(F.collect_list(F.struct("ordinal", line.alias("line")))).alias("__k"))
            .select("dataset_id", F.transform("__k", lambda e: e["line"]).alias("kpi_lines")))


def _summary_html(result: Column) -> Column:
    return F.replace(sinks.html_escape(result), F.lit("\n"), F.lit("<br>"))


def export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One HTML report per saved analysis: its escaped result and the KPI lines
    (mean and max per numeric column) of its dataset; files are written too."""
    kpis = _kpi_lines(rows_profile(spark, tables_dir))
    analyses = read_table(spark, tables_dir, "analyses")
    out = (analyses.join(kpis, "dataset_id", "left")
           .select("analysis_id", "dataset_id", _summary_html(F.col("result")).alias("summary_html"),
                   F.coalesce("kpi_lines", F.array().cast("array<string>")).alias("kpi_lines")))
    out = out.withColumn("html", sinks.html_document(F.col("analysis_id"), F.col("summary_html"), F.col("kpi_lines")))
    sinks.write_files(out.select(F.concat("analysis_id", F.lit(".html")).alias("name"), "html"), scratch_dir(spark, "html"))
    return out


def dataset_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One illustrated HTML report per dataset: its newest summary, its KPI lines and
    a drawing of every chart that applies to it; files are written too.

    A chart that applies but has no values to show, such as a series whose values all
    lack a time, is an empty drawing."""
    p = rows_profile(spark, tables_dir)
    is_summary = (F.lower(F.trim("analysis_type")) == "summary") & F.col("result").rlike(r"\S")
    newest = (read_table(spark, tables_dir, "analyses").where(is_summary).groupBy("dataset_id")
              .agg(F.max_by(F.struct("analysis_id", "result"), F.struct("ts", "analysis_id")).alias("a"))
              .select("dataset_id", "a.analysis_id", _summary_html(F.col("a.result")).alias("summary_html")))
    figures = drawings.figures(p).groupBy("dataset_id").agg(F.sort_array(F.collect_list(F.struct("chart", "svg"))).alias("figures"))
    no_lines = F.array().cast("array<string>")
    out = (p.datasets.join(newest, "dataset_id", "left").join(_kpi_lines(p), "dataset_id", "left").join(figures, "dataset_id", "left")
           .select("dataset_id", "analysis_id", F.coalesce("summary_html", F.lit("")).alias("summary_html"),
                   F.coalesce("kpi_lines", no_lines).alias("kpi_lines"),
                   F.coalesce(F.transform("figures", lambda f: f["chart"]), no_lines).alias("charts"),
                   F.coalesce("figures", F.array().cast("array<struct<chart:string,svg:string>>")).alias("figures")))
    html = sinks.html_document(F.col("dataset_id"), F.col("summary_html"), F.col("kpi_lines"), F.col("figures"))
    out, path = out.withColumn("html", html).drop("figures"), scratch_dir(spark, "dataset-reports")
    out.write.parquet(f"{path}/table")  # drawn once, for the files and for the result
    written = spark.read.schema(out.schema).parquet(f"{path}/table")
    name = F.concat(F.url_encode("dataset_id"), F.lit(".html")).alias("name")
    sinks.write_files(written.select(name, "html"), f"{path}/reports")
    return written


def read_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded response as a table, one row per cell; what did not answer or
    holds no table is one row with the error."""
    status = F.col("http_status")
    error = (F.when(status.isNull(), "no response")
             .when(status != 200, F.concat(F.lit("HTTP "), status.cast("string"))))
    responses = read_table(spark, tables_dir, "url_responses").select(
        "url", "http_status", "content_type", F.col("body").alias("content"), error.alias("error"))
    return remote.parse_responses(responses)


def schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each upload's columns differ from those of the dataset's upload before it."""
    files = _files(spark, tables_dir)
    return file_tables.schema_changes(files, cut_lineage(uploads.file_columns(uploads.parse_uploads(files))))


def combine_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack the uploads that have the same columns into one table each, written
    with each row's file under ``rows/``; files that join none are listed with the
    reason under ``left_out/``. Returns what every combined column holds."""
    files, target = _files(spark, tables_dir), scratch_dir(spark, "combined")
    parsed = cut_lineage(uploads.parse_uploads(files).where(F.col("kind") == "cell"))
    columns = cut_lineage(uploads.file_columns(parsed))
    chosen = cut_lineage(file_tables.files_to_combine(files, columns))
    rows = file_tables.combined_rows(parsed, chosen)
    (rows.withColumn("table_id", F.sha2("table_columns", 256))
     .write.partitionBy("table_id").parquet(f"{target}/rows"))
    chosen.where(F.col("reason").isNotNull()).select("file_id", "reason").write.parquet(f"{target}/left_out")
    return file_tables.combined_columns(columns, chosen)


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset made fit for analysis, written by dataset; rows whose date can't be read are also listed with its text."""
    path = scratch_dir(spark, "clean")
    cleaned = cut_lineage(cleaning.clean_rows(read_table(spark, tables_dir, "upload_rows")))
    cleaned.where("date_status = 'unreadable'").select("dataset_id", "row_id", "order_date").write.parquet(f"{path}/unreadable")
    names = [c for c in (x.split(" ")[0] for x in ROWS_SCHEMA.split(", ")) if c != "order_date"]
    cleaned = cleaned.select(*names[:2], "order_ts", "date_status", *names[2:])
    cleaned.hint("rebalance", "dataset_id").write.partitionBy("dataset_id").parquet(f"{path}/rows")
    return spark.read.schema(cleaned.schema).parquet(f"{path}/rows").select(cleaned.columns)
