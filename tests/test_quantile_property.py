"""Exact quantiles equal NumPy's linear percentiles on random inputs, with a
tiny sketch accuracy so almost every group takes the bracketed path."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablesight.operators import stats

values = st.one_of(st.integers(-5, 5).map(float),
                   st.floats(-1e12, 1e12, allow_nan=False, allow_infinity=False))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(st.lists(values, min_size=1, max_size=300), min_size=1, max_size=3))
def test_quantiles_match_numpy(spark, groups):
    rows = [(f"g{i}", v) for i, vals in enumerate(groups) for v in vals]
    cells = spark.createDataFrame(rows, "g string, value double").repartition(3)
    got = {r.g: (r.q0, r.q1, r.q2)
           for r in stats.exact_quantiles(cells, ["g"], [0.25, 0.5, 0.75], accuracy=5).collect()}
    for i, vals in enumerate(groups):
        want = np.percentile(np.array(vals), [25, 50, 75])
        scale = max(1.0, float(np.max(np.abs(vals))))
        assert got[f"g{i}"] == pytest.approx(tuple(want), rel=1e-9, abs=1e-12 * scale)
