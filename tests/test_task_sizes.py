"""What one task holds is bounded, however many rows a table or a dataset has."""

import pyarrow as pa
from pyspark.sql import functions as F

from tablesight import session
from tablesight.operators import charts, stats
from tablesight.operators import profile as profile_operators
from tablesight.operators.profile import TableProfile
from tablesight.schema import DATASETS
from tablesight.sources import parsers, uploads


def test_values_are_counted_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10, raising=False)
    rows = spark.range(1_000).select(F.lit("a").alias("dataset_id"), F.col("id").alias("row_id"), (F.col("id") % 7).alias("v"))
    found = stats.value_frequencies(rows, DATASETS)
    assert "RoundRobinPartitioning(100)" in found._jdf.queryExecution().toString()
    assert {r["value"]: r["count"] for r in found.collect()} == {str(i): 143 if i < 6 else 142 for i in range(7)}


def test_rows_of_a_dataset_keep_apart_when_their_times_are_read(spark):
    rows = spark.range(1_000, numPartitions=8).select(
        F.concat(F.lit("d"), F.col("id") % 1).alias("dataset_id"), F.col("id").alias("row_id"), F.lit("2024-01-05").alias("order_date"))
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for many datasets
    try:
        timed = charts.rows_with_time(TableProfile(rows))
        tasks = timed.where("ts is not null").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert sum(r["count"] for r in tasks) == 1_000 and max(r["count"] for r in tasks) <= 125


def test_cells_of_different_types_are_told_apart_without_their_text(spark):
    rows = spark.sql("""select 'a' as dataset_id, id as row_id, id % 3 as whole, if(id = 0, double('nan'), if(id % 2 = 0, 0.0d, -0.0d)) as real,
                        id % 2 = 0 as flag, timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id % 4) as moment, concat('x', id % 5) as name,
                        cast(id % 6 as decimal(9, 2)) as price, cast(null as string) as nothing from range(60)""")
    counted = stats.distinct_value_counts(rows, DATASETS)
    assert {r["ordinal"]: r["ndv"] for r in counted.collect()} == {1: 3, 2: 1, 3: 2, 4: 4, 5: 5, 6: 6}
    keys = {c.name: stats._cell_key(c) for c in DATASETS.data_columns(rows)}
    assert {name for name, key in keys.items() if rows.select(key.alias("k")).where("k.text is not null").count()} == {"name", "price"}


def test_frequent_values_are_counted_once_for_all_that_list_them(spark):
    rows = spark.range(100).select(F.lit("a").alias("dataset_id"), F.col("id").alias("row_id"), F.concat(F.lit("v"), F.col("id") % 12).alias("name"))
    profile = TableProfile(rows)
    for listed in (profile_operators.top_values(profile), charts.bar_counts(profile)):
        assert "InMemoryTableScan" in listed._jdf.queryExecution().executedPlan().toString()
    assert [r["rank"] for r in charts.bar_counts(profile, top=12).orderBy("rank").collect()] == list(range(1, 13))
    profile.release()


def test_parsed_files_leave_a_task_in_small_chunks():
    content = b"a,b\n" + b"1,2\n" * 30_000
    files = pa.RecordBatch.from_pydict({"file_id": [1, 2], "file_name": ["x.csv", "y.csv"], "content_type": ["text/csv"] * 2, "content": [content] * 2})
    chunks = [chunk.num_rows for chunk in uploads._parse_files(parsers.format_of)(iter([files]))]
    assert sum(chunks) == 2 * (1 + 2 + 60_000) and max(chunks) <= 10_010
