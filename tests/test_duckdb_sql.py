"""Batch jobs against DuckDB SQL stating the same result."""

import pytest

from millwright.plans import batch
from millwright.plans.duckdb_sql import BY_QUERY
from tests.frames import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    result = getattr(batch, name)(spark, folder)
    expected = duck(folder, BY_QUERY[name])
    assert_same_rows(result.collect(), expected, name)
