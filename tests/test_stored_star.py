"""Feeds, repairs and accounts of the stored star, checked by what applying or repeating them gives."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.change_feed import write_change_feed
from starloom.operators.merge import merge_star
from starloom.operators.repair import calendar_date, repair_star
from starloom.operators.merge import read_star
from starloom.operators.star import SALES_STAR


def _same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_applying_the_feed_gives_the_merged_star(spark, data_root, which, tmp_path):
    tables_dir = os.path.join(data_root, which)
    feed = jobs.star_change_feed(spark, tables_dir, str(tmp_path / "feed"))
    assert feed.groupBy("table_name", "key_text").count().where("count > 1").isEmpty()
    assert feed.where("change = 'insert' AND size(changed_columns) > 0").isEmpty()
    stored = jobs.stored_star(spark, tables_dir)
    new = jobs.staged_star(spark, tables_dir)[0]
    merged = merge_star(stored, new)
    for spec in SALES_STAR:
        rows = spark.read.parquet(str(tmp_path / "feed" / spec.name))
        kept = stored.table(spec.name).join(rows.select(*spec.key), list(spec.key), "left_anti")
        applied = kept.select(*stored.table(spec.name).columns).unionByName(rows.drop("change", "changed_columns"))
        assert _same(applied, merged.table(spec.name)), spec.name
    assert write_change_feed(merged, new, str(tmp_path / "again")).isEmpty()


def test_feed_names_the_columns_that_differ(spark):
    from starloom.operators.change_feed import table_changes
    from starloom.operators.star import SPECS

    # Made-up sellers: one equal, one changed, one stored twice, one new.
    columns = "seller_id bigint, first_name string, last_name string, email string, country string, postal_code string"
    stored = spark.createDataFrame([(1, "a", None, "e", "c", "p"), (2, "b", None, "e", "c", "p"), (3, "c", "x", "e", "c", "p"),
                                    (3, "c", "x", "e", "c", "p"), (9, "z", "z", "z", "z", "z")], columns)
    new = spark.createDataFrame([(1, "a", None, "e", "c", "p"), (2, "B", "l", "e", "c", "p"), (3, "c", "x", "e", "c", "p"),
                                 (4, "d", None, None, None, None)], columns.replace("bigint", "int"))
    got = {r.seller_id: (r.change, r.changed_columns) for r in table_changes(stored, new, SPECS["dim_seller"]).collect()}
    assert got == {2: ("update", ["first_name", "last_name"]), 3: ("update", []), 4: ("insert", [])}


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_repair_keeps_every_sale_and_is_done_once(spark, data_root, which, tmp_path):
    tables_dir = os.path.join(data_root, which)
    log = {(r.table_name, r.key_text, r.repair): r.rows for r in jobs.stored_star_repair(spark, tables_dir, str(tmp_path / "one")).collect()}
    facts = pd.read_parquet(os.path.join(tables_dir, "wh_fact_sales.parquet"))
    customers = set(pd.read_parquet(os.path.join(tables_dir, "wh_dim_customer.parquet")).customer_id)
    named = facts.customer_id.value_counts()
    assert {k[1]: n for k, n in log.items() if k[0] == "dim_customer" and k[2] == "missing_row"} == {
        str(c): n for c, n in named.items() if c not in customers}
    ids = facts.sale_id.value_counts()
    assert {k[1]: n for k, n in log.items() if k[0] == "fact_sales" and k[2] == "repeated_key"} == {
        str(s): n for s, n in ids.items() if n > 1}
    undated = facts[pd.to_datetime(facts.date_key.astype("Int64").astype(str), format="%Y%m%d", errors="coerce").isna()].sale_id.value_counts()
    assert {k[1]: n for k, n in log.items() if k[2] == "default_date"} == {str(s): n for s, n in undated.items()}
    repaired = read_star(spark, str(tmp_path / "one"))
    assert sorted(r.sale_id for r in repaired.fact_sales.select("sale_id").collect()) == sorted(set(facts.sale_id))
    assert repair_star(repaired, str(tmp_path / "two")).isEmpty()


def test_calendar_dates(spark):
    keys = [20210228, 20210229, 20200229, 20211301, 20210100, 0, -20210101, 202101011, None]
    got = spark.createDataFrame([(k,) for k in keys], "k bigint").select(calendar_date(F.col("k")).isNotNull()).collect()
    assert [r[0] for r in got] == [True, False, True] + [False] * 6


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_every_csv_record_is_accounted_for(spark, data_root, which):
    tables_dir = os.path.join(data_root, which)
    rows = jobs.load_reconciliation(spark, tables_dir).collect()
    assert {r.file_name for r in rows} == {r.file_name for r in jobs.csv_fileset_scan(spark, tables_dir).collect()}
    assert all(r.records == r.rejected + r.overwritten + r.current and r.overwritten >= 0 for r in rows)
    assert sum(r.records for r in rows) == jobs.csv_records(spark, tables_dir).count()
    facts = jobs.batch_star_load(spark, tables_dir).agg(F.count("*"), F.sum("sale_total_price")).first()
    assert (sum(r.current for r in rows), sum(r.revenue or 0 for r in rows)) == tuple(facts)
