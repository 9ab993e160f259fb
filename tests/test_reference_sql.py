"""Each query with reference SQL gives the same rows as DuckDB running that SQL."""

import os

import pytest

import compare
from matchlake import entry_points as ep
from matchlake.reference_sql import reference_queries

SQL = reference_queries()


def _runner(name):
    return getattr(ep, f"run_{name}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    df = _runner(name)(spark, tables_dir)
    got = compare.rows_of_spark(df)
    want = compare.rows_of_duck(compare.duck(tables_dir), SQL[name], df.columns)
    assert got == want, compare.diff(got, want)
