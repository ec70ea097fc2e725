"""Merging a newly loaded star into a star stored by an earlier load.

Each merged table holds every new row plus every stored row whose key no new
row has (a left anti-join on the key, which shuffles both sides on the key or
broadcasts a side that adaptive execution measures small). For dim_date the
stored row is kept and only new keys are added. The merge repairs nothing:
stored repeats and orphans stay. Running it twice gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_all
from starloom.operators.star import SALES_STAR, Star, TableSpec


def merge_table(stored: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    key = list(spec.key)
    new = new.select(*[F.col(c).cast(stored.schema[c].dataType).alias(c) for c in stored.columns])
    if spec.replace:
        kept = stored.join(new.select(*key).distinct(), key, "left_anti")
        return kept.unionByName(new)
    added = new.join(stored.select(*key).where(F.col(key[0]).isNotNull()).distinct(), key, "left_anti")
    return stored.unionByName(added)


def merge_star(stored: Star, new: Star) -> Star:
    return Star(**{s.name: merge_table(stored.table(s.name), new.table(s.name), s) for s in SALES_STAR})


def write_star(star: Star, path: str, mode: str = "overwrite") -> None:
    """Write each table to ``path/<table>`` as Parquet, the seven writes running concurrently."""
    run_all([(lambda name=name, df=df: df.write.mode(mode).parquet(f"{path}/{name}")) for name, df in star.items()])


def read_star(spark, path: str) -> Star:
    return Star(**{s.name: spark.read.parquet(f"{path}/{s.name}") for s in SALES_STAR})


def create_star(spark, path: str) -> Star:
    """Create the seven tables as empty typed Parquet tables under ``path`` if absent.

    Existing tables are left as they are (write mode "ignore"); the schemas
    come from the table specs, so keys are non-nullable and types match the
    loaded star.
    """
    from starloom.operators.star import SPECS

    for name, spec in SPECS.items():
        spark.createDataFrame([], spec.schema()).write.mode("ignore").parquet(f"{path}/{name}")
    return read_star(spark, path)
