"""Integrity audit of a stored star: keys, uniqueness, not-null, key width and foreign keys.

Parquet enforces no constraint, so the audit is a job: one row per
(table_name, constraint_name) with the number of violating rows, zeros
included. Key checks are grouped counts (partial aggregation handles hot
keys); foreign-key checks count the facts of each key first and anti-join those
counts against the dimension, so that a hot key is one row in the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.star import FACT_SALES, SPECS, Star

MAX_KEY_WIDTH = 512


def _row(table: str, constraint: str, violations: DataFrame) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"),
        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"),
    )


def _count_where(df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(F.count_if(cond).alias("v"))


def repeated_or_null(df: DataFrame, col: str, nulls_count: bool = True) -> DataFrame:
    """Rows whose value of ``col`` is null or occurs on more than one row."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col("n") > 1
    if nulls_count:
        bad = bad | F.col(col).isNull()
    else:
        counts = counts.where(F.col(col).isNotNull())
    return counts.agg(F.sum(F.when(bad, F.col("n"))).alias("v"))


def integrity_audit(star: Star) -> DataFrame:
    rows = []
    for spec_name in ("dim_date", "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "fact_sales"):
        key = SPECS[spec_name].key[0]
        rows.append(_row(spec_name, "primary_key", repeated_or_null(star.table(spec_name), key)))
    d = star.dim_date
    rows.append(_row("dim_date", "full_date_unique", repeated_or_null(d, "full_date", nulls_count=False)))
    rows.append(_row("dim_date", "not_null", _count_where(
        d, reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("full_date", "year_num", "month_num", "day_num")]))))
    rows.append(_row("dim_store", "key_width", _count_where(star.dim_store, F.length("store_key") > MAX_KEY_WIDTH)))
    rows.append(_row("dim_supplier", "key_width",
                     _count_where(star.dim_supplier, F.length("supplier_email") > MAX_KEY_WIDTH)))
    f = star.fact_sales
    fks = [col for col, _, _ in FACT_SALES.references]
    rows.append(_row("fact_sales", "not_null", _count_where(f, reduce(lambda a, b: a | b, [F.col(c).isNull() for c in fks]))))
    rows.append(_row("fact_sales", "key_width", _count_where(
        f, (F.length("store_key") > MAX_KEY_WIDTH) | (F.length("supplier_email") > MAX_KEY_WIDTH))))
    for col, table, key in FACT_SALES.references:
        facts = f.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        orphans = facts.join(star.table(table).select(F.col(key).alias(col)), col, "left_anti")
        rows.append(_row("fact_sales", "fk_" + table[len("dim_"):], orphans.agg(F.sum("n").alias("v"))))
    return reduce(DataFrame.unionByName, rows)
