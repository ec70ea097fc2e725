"""The integrity audit equals its reference SQL run by DuckDB over the same stored tables."""

import os

import duckdb
import pytest

from starloom import jobs
from starloom.operators.star import SPECS
from starloom.sql import reference_sql


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_audit_matches_sql(spark, data_root, odd_dir, which):
    tables_dir = odd_dir if which == "odd" else os.path.join(data_root, which)
    con = duckdb.connect()
    for name in SPECS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/wh_{name}.parquet')")
    expected = sorted(tuple(r) for r in con.execute(reference_sql("star_integrity_audit")).fetchall())
    got = sorted(tuple(r) for r in jobs.star_integrity_audit(spark, tables_dir).collect())
    assert got == expected
    assert len(got) == 19


def test_audit_sees_a_broken_star(spark, tmp_path):
    from starloom.operators.audit import integrity_audit
    from starloom.operators.star import Star, SPECS as S
    import datetime
    # A deliberately broken star made up for this test: a repeated customer and a fact with a missing store.
    empty = {n: spark.createDataFrame([], S[n].schema()) for n in S}
    empty["dim_customer"] = spark.createDataFrame(
        [(1, "a", None, None, None, None, None, None, None, None), (1, "b", None, None, None, None, None, None, None, None)],
        S["dim_customer"].schema())
    empty["dim_date"] = spark.createDataFrame([(20210101, datetime.date(2021, 1, 1), 2021, 1, 1)], S["dim_date"].schema())
    empty["fact_sales"] = spark.createDataFrame(
        [(1, 20210101, 1, 0, 0, "s", "u", 1, None)], S["fact_sales"].schema())
    result = {(r.table_name, r.constraint_name): r.violations for r in integrity_audit(Star(**empty)).collect()}
    assert result[("dim_customer", "primary_key")] == 2
    assert result[("fact_sales", "fk_store")] == 1
    assert result[("fact_sales", "fk_date")] == 0
