"""Products that many customers have in common."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.staging import stage

LARGEST = 63  # baskets that fit the bits of a long


def products_bought_together(fact: DataFrame, min_customers: int = 10) -> DataFrame:
    """Every set of two or more products that at least ``min_customers`` customers have all bought, with their number.

    A customer's basket holds each product once, whatever the dates. Customer 0 and product 0 stand for unreadable ids
    and are left out, and so are products below the threshold. Sets grow by one product at a time: two listed sets of a basket that
    differ in their last product alone make a longer one.

    The largest baskets, such as the guest account's, take no part in this, so that their pairs are never listed. Each is a bit of a number
    that says which of them hold a product, and those that hold a set are the bits its products share. They are fewer than
    ``min_customers``, so every set wanted is in another basket too.
    """
    spark = fact.sparkSession
    bought = stage(spark, fact.where("customer_id <> 0 AND product_id <> 0").select("customer_id", "product_id").distinct(), "bought-products")
    common = bought.groupBy("product_id").count().where(F.col("count") >= min_customers).select("product_id")
    bought = stage(spark, bought.join(common, "product_id"), "common-products")

    by_size = bought.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id")
    largest = [(r.customer_id, 1 << k) for k, r in enumerate(by_size.limit(max(0, min(min_customers - 1, LARGEST))).collect())]
    bits = spark.createDataFrame(largest, f"customer_id {bought.schema['customer_id'].dataType.simpleString()}, bit long")
    marked = bought.join(F.broadcast(bits), "customer_id", "left")
    holders = marked.groupBy("product_id").agg(F.bit_or(F.coalesce("bit", F.lit(0))).alias("holders"))
    sets = stage(spark, marked.where("bit IS NULL").join(holders, "product_id").select(
        "customer_id", F.array("product_id").alias("products"), "holders"), "product-sets")

    listed = []
    while True:
        parts = sets.select("customer_id", F.expr("slice(products, 1, size(products) - 1)").alias("first"),
                            F.element_at("products", -1).alias("last"), "holders")
        longer = parts.alias("a").join(parts.alias("b"), ["customer_id", "first"]).where("a.last < b.last").selectExpr(
            "customer_id", "concat(first, array(a.last, b.last)) AS products", "a.holders & b.holders AS holders")
        found = stage(spark, longer.groupBy("products", "holders").count().select(
            "products", (F.col("count") + F.bit_count("holders")).alias("customers")).where(F.col("customers") >= min_customers), "common-sets")
        listed.append(found)
        if found.isEmpty():
            return reduce(DataFrame.unionAll, listed)
        sets = stage(spark, longer.join(found, "products", "left_semi"), "product-sets")
