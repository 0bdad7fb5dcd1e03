"""Every query that has reference SQL returns exactly what the SQL returns.

The SQL runs in DuckDB over the same Parquet tables; the comparison is on
column names and order, row count and every value, ignoring row order.
"""

from __future__ import annotations

import pytest

from loanlens import jobs, reference_sql

from .compare import assert_same_rows
from .conftest import data_dir, duck

NAMES = reference_sql.names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale) if scale != "odd" else data_dir("odd")
    result = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    expected = con.sql(reference_sql.query_sql(name))
    assert list(result.columns) == list(expected.columns)
    assert_same_rows(result.collect(), expected.fetchall(), name)
