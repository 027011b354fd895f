"""Every exact query equals its DuckDB reference SQL on the small and the
odd (nulls, repeats, repeated keys) tables."""

import os

import pytest

from compare import diff, duck_connection
from registry import job
from songcast.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    tables_dir = os.path.join(data_root, dataset)
    df = job(name)(spark, tables_dir)
    rows = df.collect()
    con = duck_connection(tables_dir)
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    assert [c[0] for c in con.description] == df.columns
    spark_only, duck_only = diff(rows, expected)
    assert not spark_only and not duck_only, (list(spark_only.items())[:3], list(duck_only.items())[:3])
