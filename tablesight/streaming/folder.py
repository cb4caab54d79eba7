"""A watched folder as a stream: every arriving file is read once, by its name.

The reader is chosen by the case-sensitive ending (.csv, .json, anything else
as a workbook). A file that does not parse is logged as failed and the stream
goes on. Parsed rows and outcomes are written per micro-batch, replacing an
earlier attempt of the same batch, and the checkpoint records which files were
taken, so a restart reads no file twice and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.sources import parsers, uploads

FILE_SCHEMA = ("file_id bigint, dataset_id string, file_name string, content_type string, content binary, "
               "uploaded_at timestamp_ntz, source_url string")


def folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Files arriving in ``folder`` in the shape the watcher takes (a file's
    path stands for its id)."""
    raw = spark.readStream.format("binaryFile").load(folder)
    return raw.select(F.xxhash64("path").alias("file_id"), F.lit(None).cast("string").alias("dataset_id"),
                      F.element_at(F.split("path", "/"), -1).alias("file_name"),
                      F.lit(None).cast("string").alias("content_type"), "content",
                      F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
                      F.lit(None).cast("string").alias("source_url"))


def _replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def watch(spark: SparkSession, files_stream: DataFrame, out_dir: str, checkpoint: str,
          chooser=None, model=None, trigger: dict | None = None) -> None:
    """Read every newly arrived file once; write ``rows/`` (typed cells per
    file) and ``outcomes/`` (one row per file, with the failure reason); with a
    ``model`` also ``reports/`` (KPI lines, alerts and a summary per file).
    By default it stops at the end of the available files; with a ``trigger`` (for
    example ``{"processingTime": "1 minute"}``) it runs until the query is stopped.
    ``chooser(file_name, content_type)`` picks the reader (default: by the
    case-sensitive name ending)."""
    choose = chooser or (lambda name, ctype: parsers.watcher_format(name))

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed_path = f"{out_dir}/parsed"
        _replace_batch(uploads.parse_uploads(batch, choose), parsed_path, batch_id)
        parsed = spark.read.parquet(parsed_path).where(F.col("batch_id") == batch_id).drop("batch_id")
        _replace_batch(uploads.typed_cells(parsed), f"{out_dir}/rows", batch_id)
        outcomes = (parsed.where(F.col("kind") == "outcome")
                    .join(batch.select("file_id", "file_name"), "file_id")
                    .select("file_id", "file_name", F.col("format").alias("reader"), "status", "reason",
                            F.when(F.col("status") == "ok", F.col("n_rows")).alias("n_rows"),
                            F.when(F.col("status") == "ok", F.col("n_columns")).alias("n_columns")))
        _replace_batch(outcomes, f"{out_dir}/outcomes", batch_id)
        if model is not None:
            _replace_batch(file_arrival_reports(parsed, model), f"{out_dir}/reports", batch_id)

    query = (files_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()


def file_arrival_reports(parsed: DataFrame, model) -> DataFrame:
    """Per file: KPI lines of its numeric columns, an alert when it could not
    be read, and a summary (see :mod:`tablesight.operators.arrivals`)."""
    from tablesight.operators import arrivals

    kpis = arrivals.cell_kpis(uploads.typed_cells(parsed), ["file_id"])
    kpi_lines = kpis.select(F.lit("file").alias("kind"), F.col("file_id").cast("string").alias("arrival_id"),
                            arrivals.kpi_line().alias("line"))
    alert_lines = (parsed.where((F.col("kind") == "outcome") & (F.col("status") == "failed"))
                   .select(F.lit("file").alias("kind"), F.col("file_id").cast("string").alias("arrival_id"),
                           F.concat(F.lit("unreadable: "), F.col("reason")).alias("line")))
    return arrivals.arrival_reports(kpi_lines, alert_lines, model)
