"""Jobs without reference SQL, checked against brute-force Python versions,
round trips and the properties they promise."""

import html
import os

import numpy as np
import pandas as pd
import pytest
from tablesight.plans import chart_jobs, model_jobs, source_jobs, text_jobs
from tablesight.sources import parsers


@pytest.fixture(scope="module")
def files(sf001):
    return pd.read_parquet(os.path.join(sf001, "upload_files.parquet"))


def brute_parse(rec):
    fmt = parsers.format_of(rec.file_name, rec.content_type)
    try:
        return fmt, parsers.parse(fmt, bytes(rec.content))
    except parsers.ParseError:
        return fmt, None


def test_ingest_counts_match_parsing(spark, sf001, files):
    got = {r.file_id: r for r in source_jobs.ingest_uploads(spark, sf001).collect()}
    assert set(got) == set(files.file_id)
    for rec in files.itertuples():
        fmt, table = brute_parse(rec)
        r = got[rec.file_id]
        assert r.format == fmt
        if table is None:
            assert (r.status, r.n_rows, r.n_columns) == ("failed", None, None)
        else:
            assert (r.status, r.n_rows, r.n_columns) == ("ok", len(table.rows), len(table.header))


def test_file_kpis_match_pandas(spark, sf001, files):
    got = {(r.file_id, r.ordinal): r for r in source_jobs.file_kpis(spark, sf001).collect()}
    checked = 0
    for rec in files.itertuples():
        if not rec.file_name.lower().endswith(".csv"):
            continue
        _, table = brute_parse(rec)
        if table is None:
            continue
        frame = pd.DataFrame(table.rows, columns=range(len(table.header)))
        for j in range(len(table.header)):
            col = pd.to_numeric(frame[j], errors="coerce")
            present = frame[j].dropna()
            if len(present) and col.notna().sum() != len(present):
                assert (rec.file_id, j + 1) not in got     # a text column
                continue
            r = got[(rec.file_id, j + 1)]
            vals = col.dropna().to_numpy(dtype=float)
            assert r["count"] == len(vals)
            if len(vals):
                assert r["mean"] == pytest.approx(vals.mean(), rel=1e-9)
                assert r["median"] == pytest.approx(np.median(vals), rel=1e-12)
            checked += 1
    assert checked > 0


def test_samples_are_seeded_rows(spark, sf001):
    a = chart_jobs.sample_rows(spark, sf001, seed=7).collect()
    b = chart_jobs.sample_rows(spark, sf001, seed=7).collect()
    assert sorted((r.dataset_id, r.row_id) for r in a) == sorted((r.dataset_id, r.row_id) for r in b)
    sizes = pd.read_parquet(os.path.join(sf001, "upload_rows.parquet")).groupby("dataset_id").size()
    per = pd.Series([r.dataset_id for r in a]).value_counts()
    assert all(per[d] == min(2, n) for d, n in sizes.items())
    digest = {r.dataset_id: r.sample_rows for r in text_jobs.schema_digest(spark, sf001, seed=7).collect()}
    assert all(len(v) == min(2, sizes[d]) for d, v in digest.items())


def test_saved_analyses_get_new_stable_ids(spark, sf001):
    first = text_jobs.save_analyses(spark, sf001).toPandas()
    second = text_jobs.save_analyses(spark, sf001).toPandas()
    source = pd.read_parquet(os.path.join(sf001, "analyses.parquet"))
    assert len(first) == len(source) and first.analysis_id.is_unique
    assert set(first.analysis_id) == set(second.analysis_id)
    assert not set(first.analysis_id) & set(source.analysis_id)


def test_html_reports_escape_and_list_kpis(spark, sf001):
    out = source_jobs.export_reports(spark, sf001).toPandas()
    source = pd.read_parquet(os.path.join(sf001, "analyses.parquet")).set_index("analysis_id")
    for r in out.itertuples():
        assert r.summary_html == html.escape(source.loc[r.analysis_id, "result"]).replace("\n", "<br>")
        assert r.summary_html in r.html and all(html.escape(k) in r.html for k in r.kpi_lines)


def test_summaries_cover_every_dataset(spark, sf001):
    out = model_jobs.summarize_tables(spark, sf001).toPandas()
    n = pd.read_parquet(os.path.join(sf001, "upload_rows.parquet")).dataset_id.nunique()
    assert len(out) == n and out.summary.str.len().ge(100).all()


def test_session_store_retention_survives_replay(spark):
    import datetime as dt
    import tempfile

    from tablesight.operators import history

    rows = [(f"s{i:03d}", "d1" if i % 2 else "d2", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), "g", [], [], None, None)
            for i in range(60)]
    batch = spark.createDataFrame(rows, history.SESSION_SCHEMA)
    store = history.SessionStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.append(batch)
    store.compact(keep=20)
    store.append(batch)
    kept = store.read().toPandas()
    assert len(kept) == 40 and kept.groupby("dataset_id").size().tolist() == [20, 20]
    assert set(kept.session_id) == {f"s{i:03d}" for i in range(20, 60)}
