"""What the monthly revenue report said at the end of each load day.

A sale's last version of a day counts from that day until the next day that brings another version. Both ends are changes to
a month's totals; these changes are few (one row for each day and month) and their running sums are the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.records import topic_records
from starloom.operators.staging import stage
from starloom.operators.star import FACT_SALES, TableSpec, build_table
from starloom.plans.reports import REVENUE, month_of, year_of

DAY_MICROS = 86_400_000_000
VERSION_OF_DAY = TableSpec(
    "version_of_day", ("sale_id", "as_of_date"),
    (("as_of_date", "load_date", T.DateType()),) + tuple(c for c in FACT_SALES.columns if c[0] in ("sale_id", "date_key", "sale_total_price")),
)


def revenue_as_reported(topic: DataFrame) -> DataFrame:
    """Sales and revenue of each month as the facts loaded up to the end of each day (UTC) gave them."""
    load_date = F.date_from_unix_date(F.floor(F.unix_micros("msg_timestamp") / DAY_MICROS).cast("int"))
    versions = build_table(topic_records(topic).withColumn("load_date", load_date), VERSION_OF_DAY)
    replaced = F.lead("as_of_date").over(Window.partitionBy("sale_id").orderBy("as_of_date"))
    ends = F.inline(F.array(F.struct(F.col("as_of_date").alias("day"), F.lit(1).alias("sign")),
                            F.struct(F.col("replaced").alias("day"), F.lit(-1).alias("sign"))))
    price = F.col("sale_total_price")
    changes = stage(topic.sparkSession, versions.withColumn("replaced", replaced).select("date_key", "sale_total_price", ends).where("day IS NOT NULL")
                    .groupBy("day", year_of(F.col("date_key")).alias("year_num"), month_of(F.col("date_key")).alias("month_num"))
                    .agg(F.sum("sign").alias("sales"), F.sum(F.when(price.isNotNull(), F.col("sign"))).alias("priced"),
                         F.sum(F.when(F.col("sign") > 0, price).otherwise(-price)).alias("revenue")), "report-changes")

    month = Window.partitionBy("year_num", "month_num").orderBy("day")
    totals = changes.select("year_num", "month_num", "day", F.lead("day").over(month).alias("next_day"),
                            *[F.sum(c).over(month).alias(c) for c in ("sales", "priced", "revenue")])
    days = changes.agg(F.collect_set("day").alias("days")).select("days").scalar()
    holds = F.filter("days", lambda d: (d >= F.col("day")) & (F.col("next_day").isNull() | (d < F.col("next_day"))))
    return totals.where("sales > 0").withColumn("days", days).select(F.explode(holds).alias("as_of_date"), "year_num", "month_num", "sales",
                                            F.when(F.col("priced") > 0, F.col("revenue")).cast(REVENUE).alias("revenue"))
