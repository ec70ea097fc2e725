"""Accounting for every CSV record after a load, file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """One row per file of ``files``: its records, and how many were rejected, overwritten by a later sale or are current.

    ``records`` are the typed records of those files, stored, since they are read twice. ``revenue`` adds up the
    totals of the file's current records.
    """
    sales = records.where(F.col("_reason").isNull()).groupBy("sale_id").agg(
        F.max_by(F.struct("file_name", F.col("t_sale_total_money").alias("total")), "_order").alias("sale"))
    current = sales.groupBy("sale.file_name").agg(
        F.count(F.lit(1)).alias("current"), F.sum("sale.total").cast("decimal(24,2)").alias("revenue"))
    counted = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count("_reason").alias("rejected"))
    n = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("records", "rejected", "current")}
    return files.select("file_name").join(counted, "file_name", "left").join(current, "file_name", "left").select(
        "file_name", n["records"].alias("records"), n["rejected"].alias("rejected"),
        (n["records"] - n["rejected"] - n["current"]).alias("overwritten"), n["current"].alias("current"), "revenue")
