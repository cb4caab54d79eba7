"""Boundary and edge cases of the profile, KPI, signal and chart rules on small
tables built here, checked against values worked out independently."""

import math

import numpy as np
import pytest

from tablesight.operators import charts as C
from tablesight.operators import profile as P
from tablesight.operators import stats
from tablesight.schema import RowsLayout


def profile_of(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return P.TableProfile(df, RowsLayout(by=("dataset_id",), row_id="row_id"))


def one(df, **match):
    rows = [r.asDict() for r in df.collect()]
    for k, v in match.items():
        rows = [r for r in rows if r[k] == v]
    assert len(rows) == 1, rows
    return rows[0]


def test_skew_both_definitions(spark):
    p = profile_of(spark, [("d", i, float(x)) for i, x in enumerate([1, 2, 3, 4, 8])],
                   "dataset_id string, row_id bigint, x double")
    shape = one(P.distribution_shape(p))
    assert shape["g1"] == pytest.approx(0.8979, abs=1e-4) and shape["shape"] == "balanced"
    skewed = one(P.skewed_columns(p))
    assert skewed["skew"] == pytest.approx(1.3385, abs=1e-4)
    assert C.box_stats(p).count() == 0


def test_linear_quartiles(spark):
    p = profile_of(spark, [("d", i, float(x)) for i, x in enumerate([1, 2, 3, 4])],
                   "dataset_id string, row_id bigint, x double")
    r = one(P.describe_numeric(p))
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 3.25)


def test_pairwise_complete_correlation(spark):
    rows = [("d", 1, 1.0, 2.0), ("d", 2, 2.0, 4.0), ("d", 3, 3.0, 6.0), ("d", 4, None, 100.0), ("d", 5, 5.0, None)]
    p = profile_of(spark, rows, "dataset_id string, row_id bigint, x double, y double")
    r = one(P.correlation_matrix(p))
    assert r["r"] == pytest.approx(1.0) and r["n_both"] == 3


def test_nan_is_missing(spark):
    p = profile_of(spark, [("d", 1, 1.0), ("d", 2, float("nan")), ("d", 3, None)],
                   "dataset_id string, row_id bigint, x double")
    r = one(P.describe_numeric(p))
    assert r["count"] == 1 and r["mean"] == 1.0 and r["std"] is None
    assert one(P.missing_by_column(p))["missing"] == 2


def test_constant_column(spark):
    p = profile_of(spark, [("d", i, 1.0, float(i)) for i in range(4)],
                   "dataset_id string, row_id bigint, flat double, x double")
    assert one(P.correlation_matrix(p))["r"] is None
    assert one(P.low_variance(p))["column_name"] == "flat"
    assert one(P.distribution_shape(p), column_name="flat")["g1"] is None
    hist = C.histogram(p).where("column_name = 'flat'").collect()
    assert [(h.lo, h.hi, h["count"]) for h in hist] == [(0.5, 1.5, 4)]


def test_cardinality_boundaries(spark):
    def ds(name, n_distinct, n):
        return [(name, i, f"v{i % n_distinct}") for i in range(n)]
    rows = ds("a49", 49, 100) + ds("a50", 50, 100) + ds("a51", 51, 100)
    p = profile_of(spark, rows, "dataset_id string, row_id bigint, s string")
    bars = {r.dataset_id for r in C.bar_counts(p).collect()}
    high = {r.dataset_id for r in P.high_cardinality(p).collect()}
    assert bars == {"a49"} and high == {"a51"}


def test_half_null_and_identifier_share(spark):
    rows = [("d", i, None if i < 5 else i, f"v{i % 8}") for i in range(10)]
    p = profile_of(spark, rows, "dataset_id string, row_id bigint, x bigint, s string")
    assert P.null_heavy(p).count() == 0            # exactly half missing
    assert P.identifier_like(p).where("column_name = 's'").count() == 0   # ndv 8 = 0.8n exactly


def test_repeated_row_disqualifies_id_columns(spark):
    rows = [("d", 1, "a"), ("d", 1, "a"), ("d", 2, "b")]
    p = profile_of(spark, rows, "dataset_id string, row_id bigint, s string")
    assert P.id_columns(p).count() == 0
    assert one(P.table_shape(p))["n_rows"] == 3


def test_awkward_column_names(spark):
    rows = [("d", 1, 1.0, "a"), ("d", 2, 2.0, "b"), ("d", 3, 4.0, "a")]
    p = profile_of(spark, rows, "dataset_id string, row_id bigint, `a.b c` double, `we``ird` string")
    assert P.kpi_table(p).count() == 1
    assert P.top_values(p).count() == 2
    assert C.histogram(p).count() >= 1


def test_empty_input_keeps_schema(spark):
    p = profile_of(spark, [], "dataset_id string, row_id bigint, x double, s string")
    for df in (P.kpi_table(p), P.quality_signals(p), C.histogram(p), P.profile_report(p)):
        assert df.count() == 0 and len(df.columns) > 0


def test_trend_equal_ends_is_downward(spark):
    rows = [("d", 1, "2024-01-01", 5.0), ("d", 2, "2024-01-02", 9.0), ("d", 3, "2024-01-03", 5.0)]
    p = profile_of(spark, rows, "dataset_id string, row_id bigint, order_date string, x double")
    r = one(C.trend_direction(p))
    assert (r["first_value"], r["last_value"], r["direction"]) == (5.0, 5.0, "downward")


def test_time_column_needs_every_value_to_parse(spark):
    rows = [("ok", 1, "2024-01-01", "2024-01-01 10:00:00"), ("bad", 1, "01/02/2024", "2024-02-30 10:00:00"),
            ("bad", 2, "2024-01-01", "2024-01-01 10:00:00")]
    p = profile_of(spark, rows, "dataset_id string, row_id bigint, order_date string, ship_time string")
    found = {r.dataset_id: r.time_column for r in C.detect_time_column(p).collect()}
    assert found == {"ok": "order_date", "bad": None}


@pytest.mark.parametrize("accuracy", [10, 50, 10_000])
def test_exact_quantiles_match_numpy_on_both_paths(spark, accuracy):
    rng = np.random.default_rng(7)
    groups = {"small": rng.normal(size=40), "large": np.concatenate([rng.lognormal(size=3000), [1e9, -1e9]]),
              "dupes": rng.integers(0, 5, size=2000).astype(float)}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    cells = spark.createDataFrame(rows, "g string, value double").repartition(7)
    got = {r.g: (r.q0, r.q1, r.q2) for r in stats.exact_quantiles(cells, ["g"], [0.25, 0.5, 0.75], accuracy=accuracy).collect()}
    for g, vals in groups.items():
        want = np.percentile(vals, [25, 50, 75])
        assert got[g] == pytest.approx(tuple(want), rel=1e-12, abs=1e-12), g


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tablesight.plans.profile_jobs import rows_profile

    a = P.kpi_table(rows_profile(spark, sf001)).orderBy("dataset_id", "column_name").collect()
    rows = rows_profile(spark, sf001).rows.repartition(13)
    b = P.kpi_table(P.TableProfile(rows)).orderBy("dataset_id", "column_name").collect()
    for x, y in zip(a, b):
        for k, v in x.asDict().items():
            w = y[k]
            if isinstance(v, float):
                assert math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert v == w


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    from tablesight.plans.profile_jobs import rows_profile

    p = rows_profile(spark, sf001)
    exact = {(r.dataset_id, r.column_name): r.ndv for r in P.distinct_counts(p).collect()}
    est = {(r.dataset_id, r.column_name): r.ndv_estimate for r in P.approx_distinct_counts(p).collect()}
    assert exact.keys() == est.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, (key, n, est[key])


def test_approx_quartiles_rank_within_one_percent(spark, sf001):
    from tablesight.operators import rows as R
    from tablesight.plans.profile_jobs import rows_profile

    p = rows_profile(spark, sf001)
    values = R.non_null_values(p).toPandas()
    groups = {k: np.sort(g["value"].to_numpy()) for k, g in values.groupby(["dataset_id", "column_name"])}
    for r in P.approx_quartiles(p).collect():
        v = groups[(r.dataset_id, r.column_name)]
        m = len(v)
        assert r["count"] == m
        for q, est in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = np.searchsorted(v, est, side="left") + 1
            hi = np.searchsorted(v, est, side="right")
            assert lo <= hi, "estimate is not a value of the column"
            nearest = min(max(q * m, lo), hi)
            assert abs(nearest - q * m) <= 0.01 * m, (r.dataset_id, r.column_name, q)
