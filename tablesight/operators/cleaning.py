"""Rows made fit for analysis: no copies, one spelling per value, real dates, one kind of missing value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.sources.parsers import NA_TOKENS

SPELLED = ("region", "product", "customer", "channel")
ISO_TIME = r"^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?$"
US_DATE = r"^(\d\d)/(\d\d)/(\d{4})$"


def present_text(text: Column) -> Column:
    """Text without outer white space, or null if it only says that a value is missing."""
    bare = F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    return F.when(~bare.isin(*sorted(NA_TOKENS | {""})), bare)


def typed_time(text: Column) -> Column:
    """A date or time as typed, or null where it is none."""
    iso = F.regexp_replace(text, US_DATE, "$3-$1-$2")
    return F.when(iso.rlike(ISO_TIME), iso.try_cast("timestamp_ntz"))


def main_spellings(rows: DataFrame, columns=SPELLED) -> DataFrame:
    """``dataset_id, name, spelling, main``: the spelling to use in place of each rarer one that differs only in case."""
    cells = rows.select("dataset_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("spelling")) for c in columns]))).where("spelling is not null")
    counts = cells.groupBy("dataset_id", "name", "spelling").count()
    main = counts.groupBy("dataset_id", "name", F.lower("spelling").alias("value")).agg(
        F.min(F.struct(-F.col("count"), F.col("spelling").alias("main")))["main"].alias("main"),
        F.collect_list("spelling").alias("spellings")).where(F.size("spellings") > 1)
    return main.select("dataset_id", "name", F.explode("spellings").alias("spelling"), "main").where("spelling <> main")


def clean_rows(rows: DataFrame) -> DataFrame:
    """One row per ``row_id``, with ``order_ts`` and ``date_status`` (ok, missing or unreadable) beside ``order_date``."""
    rows = rows.dropDuplicates(["row_id"]).withColumns({c: present_text(F.col(c)) for c in ("order_date", *SPELLED)})
    rows = rows.withColumns({f.name: F.nanvl(f.name, F.lit(None)) for f in rows.schema if f.dataType.typeName() == "double"})
    spellings = main_spellings(rows)
    for c in SPELLED:
        own = spellings.where(F.col("name") == c).select("dataset_id", F.col("spelling").alias(c), "main")
        rows = rows.join(own, ["dataset_id", c], "left").withColumn(c, F.coalesce("main", c)).drop("main")
    status = F.when(F.col("order_date").isNull(), "missing").when(F.col("order_ts").isNull(), "unreadable").otherwise("ok")
    return rows.withColumn("order_ts", typed_time(F.col("order_date"))).withColumn("date_status", status)
