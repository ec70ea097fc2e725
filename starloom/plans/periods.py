"""Sales and distinct customers of any period of days, from summaries that are written once for each sale date.

A day's summary holds its number of sales and a sketch of its customers. Sketches merge without counting a customer
twice. So that a long period needs few of them, days are merged into aligned blocks of 2, 4, 8 and more days, and a period is
cut into the fewest blocks that fill it exactly: at most two of each size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans.reports import date_of, dated

# 2^14 registers: a standard error of 0.8%, so that 5% is six deviations.
SKETCH_BITS = 14
# The largest blocks have 2^22 days, more than any calendar of four-digit years.
BLOCK_SIZES = 23


def write_daily_summaries(fact: DataFrame, path: str) -> DataFrame:
    """Write one row for each sale date, with ``sales`` and the sketch ``customers``, to ``path``. Undated facts are left out."""
    dated(fact).groupBy(date_of(F.col("date_key")).alias("sale_date")).agg(
        F.count(F.lit(1)).alias("sales"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")).write.parquet(path)
    return fact.sparkSession.read.parquet(path)


def _blocks_of(first: Column, end: Column) -> Column:
    """The blocks, as (size, place), that fill the days from ``first`` to before ``end``."""

    def of_size(size: Column) -> Column:
        def inside(place: Column, doublings: Column) -> Column:
            width = F.pow(F.lit(2), doublings).cast("bigint")
            return (place * width >= first) & ((place + 1) * width <= end)

        width = F.pow(F.lit(2), size).cast("bigint")
        outermost = F.array_distinct(F.array(F.ceil(first / width), F.floor(end / width) - 1))
        # A block whose double lies inside as well is left to that one.
        needed = F.filter(outermost, lambda place: inside(place, size) & ~inside(F.floor(place / 2), size + 1))
        return F.transform(needed, lambda place: F.struct(size.alias("size"), place.alias("place")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1)), of_size))


def period_totals(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (first_day, last_day, both included) with their exact ``sales`` and the estimate ``customers_est``.

    Reads the daily summaries only. Repeated periods count once; those without sales or that end before they begin are left out.
    """
    sizes = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1))).alias("size")
    blocks = summaries.select("*", sizes).groupBy(
        "size", F.floor(F.unix_date("sale_date") / F.pow(F.lit(2), F.col("size"))).alias("place")
    ).agg(F.sum("sales").alias("sales"), F.hll_union_agg("customers").alias("customers"))
    needed = periods.select("first_day", "last_day").distinct().select("first_day", "last_day", F.inline(
        _blocks_of(F.unix_date("first_day"), F.unix_date("last_day") + 1)))
    return needed.join(blocks, ["size", "place"]).groupBy("first_day", "last_day").agg(
        F.sum("sales").alias("sales"), F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers_est"))


def customers_between_months(summaries: DataFrame) -> DataFrame:
    """Totals of every period from one month with sales to the same or a later one; months are given by their first day."""
    months = summaries.agg(F.collect_set(F.trunc("sale_date", "month")).alias("months"))
    pairs = months.select("months", F.explode("months").alias("first_month")).select(
        F.col("first_month").alias("first_day"), F.explode(F.filter("months", lambda m: m >= F.col("first_month"))).alias("last_month"))
    totals = period_totals(summaries, pairs.select("first_day", F.last_day("last_month").alias("last_day")))
    return totals.select(F.col("first_day").alias("first_month"), F.trunc("last_day", "month").alias("last_month"), "sales", "customers_est")
