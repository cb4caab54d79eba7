"""The density curve from summed cells equals the sum of all kernels."""

import numpy as np

from tablesight.operators import charts
from tablesight.operators.profile import TableProfile


def test_curve_equals_the_sum_of_all_kernels(spark):
    rng = np.random.default_rng(4)
    columns = {"near": rng.normal(1e6, 1e-3, 3000), "far": rng.standard_cauchy(3000), "whole": rng.integers(0, 4, 3000).astype(float)}
    rows = [("d", i, *(float(values[i]) for values in columns.values())) for i in range(3000)]
    p = TableProfile(spark.createDataFrame(rows, "dataset_id string, row_id bigint, near double, far double, whole double"))
    width = {r.column_name: r.width for r in charts.histogram_bounds(p).selectExpr("column_name", "(max - min) / k as width").collect()}
    curve = charts.density_curve(p).orderBy("point").toPandas()
    for name, values in columns.items():
        found = curve[curve["column_name"] == name]["density"].to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min(), values.max(), charts.DENSITY_POINTS)
        kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).sum(axis=1)
        expected = kernels / (bandwidth * np.sqrt(2 * np.pi)) * width[name]
        assert np.abs(found - expected).max() < 1e-9 * max(1.0, expected.max())
