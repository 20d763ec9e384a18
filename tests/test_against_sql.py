"""Every read-only query equals its DuckDB statement on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from fleetvitals import oracles
from fleetvitals.plans import jobs

from tests.helpers import duck, rows_of

SQL = oracles.all_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duck(tables, SQL[name])
    assert df.columns == cols
    assert rows_of(df.collect()) == rows_of(expected)
