"""Jobs with one free-worded text column match their reference SQL on every
other column."""

import os

import pytest

from compare import assert_same, duck_query
from tablesight.plans.catalog import jobs
from tablesight.plans.reference import FREE_TEXT_COLUMNS, partial_reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(FREE_TEXT_COLUMNS))
def test_matches_partial_reference_sql(spark, folder, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = jobs()[name](spark, tables).drop(FREE_TEXT_COLUMNS[name]).toPandas()
    want = duck_query(tables, partial_reference_sql(name))
    assert_same(got, want, f"{name} on {folder}")
