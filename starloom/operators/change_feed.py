"""What merging a newly loaded star changes in a stored one, row by row.

Copies of the stored star elsewhere need only the rows of this feed. The new rows have one row per
key, so comparing them with the stored rows is one join on the key for each table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_all
from starloom.operators.star import SALES_STAR, Star, TableSpec


def table_changes(stored: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """The new rows that change ``stored``, whole and in its types, with ``change`` and ``changed_columns``.

    ``change`` is 'insert' where no stored row has the key, and 'update' where one differs or several have it. An
    update lists the columns in which any stored row differs. Tables whose rows never change have inserts alone.
    """
    key = spec.key[0]
    new = new.select(*[F.col(c).cast(stored.schema[c].dataType).alias(c) for c in stored.columns])
    if not spec.replace:
        added = new.join(stored.select(key), key, "left_anti")
        return added.select(*stored.columns, F.lit("insert").alias("change"), F.array().cast("array<string>").alias("changed_columns"))
    others = [c for c in stored.columns if c != key]
    old = stored.select(F.col(key).alias("_key"), F.struct(*others).alias("_old"))
    differs = [F.bool_or(F.col("_old").isNotNull() & ~F.col(f"_old.{c}").eqNullSafe(F.col(c))).alias(f"_d_{c}") for c in others]
    compared = new.join(old, F.col(key) == F.col("_key"), "left").groupBy(key).agg(
        F.first(F.struct(*others)).alias("_new"), F.count("_key").alias("_stored"), *differs)
    changed = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in others]))
    return compared.select(
        *[F.col(c) if c == key else F.col(f"_new.{c}").alias(c) for c in stored.columns],
        F.when(F.col("_stored") == 0, "insert").when((F.col("_stored") > 1) | (F.size(changed) > 0), "update").alias("change"),
        changed.alias("changed_columns")).where(F.col("change").isNotNull())


def write_change_feed(stored: Star, new: Star, path: str) -> DataFrame:
    """Write each table's changes to ``path/<table>``; returns (table_name, key_text, change, changed_columns)."""
    run_all([(lambda s=spec: table_changes(stored.table(s.name), new.table(s.name), s).write.parquet(f"{path}/{s.name}"))
             for spec in SALES_STAR])
    spark = new.fact_sales.sparkSession
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{path}/{spec.name}").select(
            F.lit(spec.name).alias("table_name"), F.col(spec.key[0]).cast("string").alias("key_text"), "change", "changed_columns")
        for spec in SALES_STAR])
