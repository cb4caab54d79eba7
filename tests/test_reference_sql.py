"""Each job that has reference SQL returns the same rows as DuckDB running it,
on the regular tables and on the odd ones (nulls, repeated rows and keys)."""

import os

import pytest

from compare import assert_same, duck_query
from tablesight.plans.catalog import jobs
from tablesight.plans.reference import reference_sql, reference_sql_names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, folder, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = jobs()[name](spark, tables).toPandas()
    want = duck_query(tables, reference_sql(name))
    assert_same(got, want, f"{name} on {folder}")
