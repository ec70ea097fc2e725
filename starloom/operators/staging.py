"""Staging typed records once for jobs that build several tables from them.

Decoding and typing the messages is the costly part of every table build.
A job that needs three or more of the seven tables writes the typed records,
narrowed to the columns the star uses, as Parquet under the session's
checkpoint folder and builds every table from that copy: the messages are
decoded once, each table reads only its own columns, and the lineage is cut,
so a lost executor recomputes from the staged files rather than from the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.star import ORDER_COL, SALES_STAR
from starloom.workspace import new_run_dir

POSITION = ("msg_partition", "msg_offset")


def star_columns(records: DataFrame) -> list[str]:
    """The record columns the seven tables read, plus order, reject reason and position if present."""
    wanted = {src for spec in SALES_STAR for _, src, _ in spec.columns}
    wanted |= {ORDER_COL, "_reason", *POSITION, "file_name", "row_in_file"}
    return [c for c in records.columns if c in wanted]


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder under the checkpoint folder and read it back."""
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def staged_star_records(spark: SparkSession, records: DataFrame) -> DataFrame:
    return stage(spark, records.select(*star_columns(records)), "star-records")
