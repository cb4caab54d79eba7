"""Uploaded tables side by side: what changed between uploads, and tables that
have the same columns stacked into one.

Both work on ``columns``, the one row per file and column that
:func:`tablesight.sources.uploads.file_columns` gives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def schema_changes(files: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns added, removed or retyped in each file against the dataset's file before it."""
    in_time = Window.partitionBy("dataset_id").orderBy("uploaded_at", "file_id")
    steps = (files.select("file_id", "dataset_id", "uploaded_at")
             .join(columns.select("file_id").distinct(), "file_id", "left_semi")
             .withColumn("previous_file_id", F.lag("file_id").over(in_time))
             .where(F.col("previous_file_id").isNotNull()).drop("uploaded_at"))
    named = (columns.where(F.col("column_name").isNotNull()).groupBy("file_id", "column_name")
             .agg(F.min_by(F.struct("column_type", (F.col("n_values") > 0).alias("filled")), "ordinal").alias("c")))
    nothing = F.lit(None).cast("struct<column_type:string,filled:boolean>")
    later = steps.join(named, "file_id").withColumns({"new": F.col("c"), "old": nothing})
    earlier = (steps.join(named.withColumnRenamed("file_id", "previous_file_id"), "previous_file_id")
               .withColumns({"new": nothing, "old": F.col("c")}))
    key = ["dataset_id", "file_id", "previous_file_id", "column_name"]
    pairs = (later.select(*key, "new", "old").unionByName(earlier.select(*key, "new", "old"))
             .groupBy(*key).agg(F.max("new").alias("new"), F.max("old").alias("old")))
    retyped = F.col("new.filled") & F.col("old.filled") & (F.col("new.column_type") != F.col("old.column_type"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(retyped, "retyped")
    return (pairs.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*key, "change", F.col("old.column_type").alias("old_type"), F.col("new.column_type").alias("new_type")))


def plain_name(header: Column) -> Column:
    """A header lower-cased, with ``_`` for every run of other characters than letters and digits."""
    return F.regexp_replace(F.regexp_replace(F.lower(header), r"[^\p{L}\p{Nd}]+", "_"), r"^_+|_+\z", "")


def files_to_combine(files: DataFrame, columns: DataFrame) -> DataFrame:
    """Per file: ``table_columns`` (its plain names in order, comma-joined) or the
    ``reason`` why it joins no table."""
    same = Window.partitionBy("digest").orderBy("uploaded_at", "file_id")
    first = (files.select("file_id", "uploaded_at", F.sha2("content", 256).alias("digest"))
             .select("file_id", F.first("file_id").over(same).alias("original")))
    names = columns.groupBy("file_id").agg(
        F.sort_array(F.collect_list(plain_name(F.col("column_name")))).alias("names"),
        F.count_if(F.coalesce(plain_name(F.col("column_name")), F.lit("")) == "").alias("unnamed"))
    reason = (F.when(F.col("original") != F.col("file_id"), F.concat(F.lit("copy of file "), F.col("original").cast("string")))
              .when(F.col("names").isNull(), "no rows that can be read")
              .when(F.col("unnamed") > 0, "a column without a name")
              .when(F.size(F.array_distinct("names")) < F.size("names"), "a repeated column name"))
    return (first.join(names, "file_id", "left").withColumn("reason", reason)
            .select("file_id", "reason", F.when(F.col("reason").isNull(), F.array_join("names", ",")).alias("table_columns")))


def combined_rows(cells: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of the combined tables: each with its file and its values by column name."""
    entry = F.struct(plain_name(F.col("column_name")), F.col("value"))
    return (cells.join(chosen.where(F.col("reason").isNull()), "file_id")
            .groupBy("table_columns", "file_id", "row_no")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("row_values")))


def combined_columns(columns: DataFrame, chosen: DataFrame) -> DataFrame:
    """What every column of every combined table holds: its widest type and its counts."""
    width = F.when(F.col("n_values") > 0, F.when(F.col("column_type") == "bigint", 1)
                   .when(F.col("column_type") == "double", 2).otherwise(3))
    return (columns.join(chosen.where(F.col("reason").isNull()), "file_id")
            .groupBy("table_columns", plain_name(F.col("column_name")).alias("column_name"))
            .agg(F.max(width).alias("width"), F.count(F.lit(1)).alias("n_files"), F.sum("last_row").alias("n_rows"),
                 F.sum("n_values").alias("n_values"))
            .select("table_columns", "column_name",
                    F.when(F.col("width") == 1, "bigint").when(F.col("width") == 3, "string").otherwise("double")
                    .alias("column_type"), "n_files", "n_rows", "n_values"))
