"""Uploads compared and combined, replaced tables, and loads and stores that broke off."""

import datetime as dt

import pytest

from tablesight.operators import file_tables, history
from tablesight.plans import profile_jobs, source_jobs, text_jobs
from tablesight.sources import uploads

FILES = "file_id bigint, dataset_id string, file_name string, content_type string, content binary, uploaded_at timestamp_ntz"


def files(spark, *texts, dataset="d"):
    rows = [(i, dataset, f"{i}.csv", None, text.encode(), dt.datetime(2024, 1, i)) for i, text in enumerate(texts, start=1)]
    return spark.createDataFrame(rows, FILES)


def columns(found):
    return uploads.file_columns(uploads.parse_uploads(found))


def test_schema_changes(spark):
    found = files(spark, "a,b,c\n1,x,\n", "b,a,c\nx,1,5\n", "a,b\n1.5,x\n", "a,b,new\n,x,1\n", "only,a,header\n")
    changes = file_tables.schema_changes(found, columns(found)).collect()
    assert {(r.file_id, r.previous_file_id, r.column_name, r.change, r.old_type, r.new_type) for r in changes} == {
        (3, 2, "a", "retyped", "bigint", "double"), (3, 2, "c", "removed", "bigint", None),
        (4, 3, "new", "added", None, "bigint")}


def test_combined_uploads(spark):
    same = "Unit Price,Größe\n1,x\n2,\n"
    found = files(spark, same, same, "größe;,__unit--price\ny,2.5\n", "a,A \n1,2\n", "a,\n1,2\n", "a\n1,2\n", "empty\n")
    chosen = file_tables.files_to_combine(found, columns(found))
    reasons = {r.file_id: r.reason for r in chosen.collect()}
    assert reasons == {1: None, 2: "copy of file 1", 3: None, 4: "a repeated column name", 5: "a column without a name",
                       6: "a column without a name", 7: "no rows that can be read"}
    held = {tuple(r) for r in file_tables.combined_columns(columns(found), chosen).collect()}
    assert held == {("größe,unit_price", "größe", "string", 2, 3, 2), ("größe,unit_price", "unit_price", "double", 2, 3, 3)}
    rows = file_tables.combined_rows(uploads.parse_uploads(found).where("kind = 'cell'"), chosen).collect()
    assert {(r.file_id, r.row_no): r.row_values for r in rows} == {
        (1, 1): {"unit_price": "1", "größe": "x"}, (1, 2): {"unit_price": "2", "größe": None},
        (3, 1): {"unit_price": "2.5", "größe": "y"}}


def test_cells_beyond_the_header_are_kept(spark):
    cells = uploads.read_format(files(spark, "a,b\n1\n2,x,NA,4\n"), "csv").collect()
    assert {(r.row_no, r.ordinal, r.column_name, r.value) for r in cells} == {
        (1, 1, "a", "1"), (1, 2, "b", None), (2, 1, "a", "2"), (2, 2, "b", "x"), (2, 3, None, None), (2, 4, None, "4")}


def test_a_replaced_table_gives_new_results(spark, sf001, tmp_path):
    path = str(tmp_path / "upload_rows.parquet")
    rows = spark.read.parquet(f"{sf001}/upload_rows.parquet")
    counts = []
    for part in (rows, rows.where("row_id % 2 = 0")):
        part.write.mode("overwrite").parquet(path)
        found = profile_jobs.distinct_counts(spark, str(tmp_path)).where("column_name = 'units'")
        counts.append(found.agg({"ndv": "sum"}).first()[0])
    assert counts[1] < counts[0]


def test_segments_are_judged_as_tables_of_their_own(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/upload_rows.parquet")
    dataset = rows.groupBy("dataset_id").count().orderBy("count").first()[0]
    key = ["position", "signal", "column_name", "other_column"]
    got = profile_jobs.segment_signals(spark, sf001).where(f"dataset_id = '{dataset}'").collect()
    assert got
    for segment in {r.segment for r in got}:
        same = "region is null" if segment is None else f"lower(trim(region)) = '{segment}'"
        folder = str(tmp_path / f"s-{segment}")
        rows.where(f"dataset_id = '{dataset}'").where(same).drop("region").write.parquet(f"{folder}/upload_rows.parquet")
        want = profile_jobs.quality_signals(spark, folder).select(*key).collect()
        assert sorted(map(str, want)) == sorted(str(r) for r in spark.createDataFrame(
            [tuple(r[k] for k in key) for r in got if r.segment == segment],
            "position int, signal string, column_name string, other_column string").collect())


def test_a_load_that_broke_off_is_loaded_anew(spark, tmp_path, monkeypatch):
    found, target = files(spark, "a\n1\n", "a\n2\n"), str(tmp_path / "loads")
    source_jobs.ingest(spark, found.where("file_id = 1"), target)
    with monkeypatch.context() as m:
        m.setattr(uploads, "file_outcomes", lambda files, parsed: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            source_jobs.ingest(spark, found, target)
    real = source_jobs.uploads.typed_cells(uploads.parse_uploads(found)).selectExpr("*", "'d' dataset_id", "'broken' load_id")
    real.write.mode("append").partitionBy("load_id", "dataset_id").parquet(f"{target}/rows")   # rows without outcomes
    assert source_jobs.ingest(spark, found, target).count() == 2
    assert sorted(r.file_id for r in source_jobs.loaded(spark, target, "rows").collect()) == [1, 2]


def test_a_replayed_batch_adds_nothing_after_compaction(spark, sf001, tmp_path):
    store = history.SessionStore(spark, str(tmp_path / "sessions"))
    entries = history.session_entries(spark.read.parquet(f"{sf001}/sessions.parquet"))
    store.append(entries)
    store.compact(keep=1)
    kept = store.read().count()
    store.append(entries)
    assert store.read().count() == kept


def test_analyses_without_a_time_or_dataset(spark, tmp_path):
    at = dt.datetime(2024, 5, 1, 12)
    spark.createDataFrame([("late", "d", at), ("same", "d", at + dt.timedelta(days=1)), ("never", "d", None), ("none", None, at)],
                          "analysis_id string, dataset_id string, ts timestamp_ntz").write.parquet(f"{tmp_path}/analyses.parquet")
    loads = [(1, at), (2, at + dt.timedelta(seconds=1)), (2, at + dt.timedelta(seconds=1)), (3, at + dt.timedelta(days=1))]
    spark.createDataFrame([("d", *r) for r in loads], "dataset_id string, row_id bigint, load_time timestamp_ntz") \
        .write.parquet(f"{tmp_path}/upload_rows.parquet")
    got = {r.analysis_id: r.new_rows for r in text_jobs.stale_analyses(spark, str(tmp_path)).collect()}
    assert got == {"late": 2, "never": 3}
