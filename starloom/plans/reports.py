"""Reports over a loaded star.

Every report aggregates the fact table on the keys it needs before joining a
dimension, so a join sees one row per key instead of one per sale, and hot
keys are reduced by partial aggregation before any shuffle. Calendar parts come
from the yyyymmdd date key itself: dim_date holds exactly the key's parts, so
no join is needed for them. Dimension joins are plain equi-joins; adaptive
query execution turns them into broadcast joins when the dimension side is
measured small at run time, and keeps a shuffle join otherwise.

Sums follow SQL: nulls are skipped and a sum over only nulls is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.star import Star

DEFAULT_DATE_KEY = 19700101
REVENUE = "decimal(24,2)"


def year_of(date_key: Column) -> Column:
    return F.floor(date_key / 10000).cast("smallint")


def month_of(date_key: Column) -> Column:
    return (F.floor(date_key / 100) % 100).cast("smallint")


def date_of(date_key: Column) -> Column:
    return F.make_date(
        F.floor(date_key / 10000).cast("int"), (F.floor(date_key / 100) % 100).cast("int"), (date_key % 100).cast("int")
    )


def partial_measures() -> list[Column]:
    """Per-group facts, quantity and revenue, to be combined by ``combined_measures``."""
    return [
        F.count(F.lit(1)).alias("sales"),
        F.sum("sale_quantity").alias("quantity"),
        F.sum("sale_total_price").alias("revenue"),
    ]


def combined_measures() -> list[Column]:
    return [
        F.sum("sales").alias("sales"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    ]


def dated(fact: DataFrame) -> DataFrame:
    """Facts with a readable sale date (the default 1970-01-01 left out)."""
    return fact.where(F.col("date_key") != F.lit(DEFAULT_DATE_KEY))


def monthly_category_sales(star: Star) -> DataFrame:
    """Sales, quantity and revenue by (year, month, product category)."""
    per_product_month = (
        star.fact_sales
        .groupBy(year_of(F.col("date_key")).alias("year_num"), month_of(F.col("date_key")).alias("month_num"), "product_id")
        .agg(*partial_measures())
    )
    products = star.dim_product.select("product_id", "product_category")
    return (
        per_product_month.join(products, "product_id")
        .groupBy("year_num", "month_num", "product_category")
        .agg(*combined_measures())
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Sales, quantity and revenue per sale date, 1970-01-01 included."""
    per_day = fact.groupBy("date_key").agg(*partial_measures())
    return per_day.select(
        date_of(F.col("date_key")).alias("full_date"), "sales",
        F.col("quantity").cast("bigint").alias("quantity"), F.col("revenue").cast(REVENUE).alias("revenue"),
    )


def product_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(*partial_measures())


def top_products_by_revenue(star: Star, n: int = 10) -> DataFrame:
    """The n products with the highest revenue; products without revenue rank last."""
    per_product = product_revenue(star.fact_sales)
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(n)
    names = star.dim_product.select("product_id", "product_name")
    ranked = top.join(names, "product_id", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "product_name", F.col("revenue").cast(REVENUE).alias("revenue"), "sales",
    )


def customer_revenue(fact: DataFrame) -> DataFrame:
    """Per customer: sales, quantity, revenue and first and last readable sale date."""
    readable = F.when(F.col("date_key") != F.lit(DEFAULT_DATE_KEY), F.col("date_key"))
    per_customer = fact.groupBy("customer_id").agg(
        *partial_measures(), F.min(readable).alias("first_key"), F.max(readable).alias("last_key")
    )
    return per_customer.select(
        "customer_id", "sales", F.col("quantity").cast("bigint").alias("quantity"),
        F.col("revenue").cast(REVENUE).alias("revenue"),
        date_of(F.col("first_key")).alias("first_sale"), date_of(F.col("last_key")).alias("last_sale"),
    )


def seller_performance(fact: DataFrame) -> DataFrame:
    """Per seller: sales, quantity, revenue and distinct customers served (0 counts)."""
    per_pair = fact.groupBy("seller_id", "customer_id").agg(*partial_measures())
    return per_pair.groupBy("seller_id").agg(
        *combined_measures(), F.count(F.lit(1)).alias("customers")
    )


def store_country_revenue(star: Star) -> DataFrame:
    per_store = star.fact_sales.groupBy("store_key").agg(*partial_measures())
    stores = star.dim_store.select("store_key", "store_country")
    return (
        per_store.join(stores, "store_key")
        .groupBy("store_country")
        .agg(F.count(F.lit(1)).alias("stores"), *combined_measures())
        .select("store_country", "stores", "sales", "quantity", "revenue")
    )


def supplier_revenue_share(fact: DataFrame) -> DataFrame:
    """Per supplier key: revenue and its share of all revenue (a scalar subquery gives the total)."""
    per_supplier = fact.groupBy("supplier_email").agg(F.sum("sale_total_price").cast(REVENUE).alias("revenue"))
    total = fact.select(F.sum("sale_total_price").cast("double")).scalar()
    share = F.when(total != F.lit(0.0), F.col("revenue").cast("double") / total)
    return per_supplier.select("supplier_email", "revenue", share.alias("share"))


def pet_type_mix(star: Star) -> DataFrame:
    per_pair = star.fact_sales.groupBy("customer_id", "product_id").agg(*partial_measures())
    customers = star.dim_customer.select("customer_id", "pet_type")
    products = star.dim_product.select("product_id", "pet_category")
    per_pet_product = (
        per_pair.join(customers, "customer_id")
        .groupBy("pet_type", "product_id").agg(*combined_measures())
    )
    return (
        per_pet_product.join(products, "product_id")
        .groupBy("pet_type", "pet_category").agg(*combined_measures())
    )


def customer_country_revenue(star: Star) -> DataFrame:
    per_customer = star.fact_sales.groupBy("customer_id").agg(*partial_measures())
    customers = star.dim_customer.select("customer_id", "country")
    return (
        per_customer.join(customers, "customer_id")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("customers"), *combined_measures())
        .select("country", "customers", "sales", "quantity", "revenue")
    )


def iso_weekday(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def weekday_sales(fact: DataFrame) -> DataFrame:
    per_day = dated(fact).groupBy("date_key").agg(*partial_measures())
    return (
        per_day.groupBy(iso_weekday(date_of(F.col("date_key"))).alias("weekday"))
        .agg(*combined_measures())
    )


def _monthly_revenue(fact: DataFrame, *extra: str) -> DataFrame:
    return dated(fact).groupBy(
        year_of(F.col("date_key")).alias("year_num"), month_of(F.col("date_key")).alias("month_num"), *extra
    ).agg(F.sum("sale_total_price").alias("revenue"))


def monthly_running_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month (0.00 when all totals are null) and its running total.

    The running window has no partition key; it runs over one row per month of
    data, a size bounded by the calendar rather than by the data.
    """
    monthly = _monthly_revenue(fact).select(
        "year_num", "month_num", F.coalesce(F.col("revenue").cast(REVENUE), F.lit(0).cast(REVENUE)).alias("revenue")
    )
    w = Window.orderBy("year_num", "month_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_revenue", F.sum("revenue").over(w).cast("decimal(34,2)"))


def category_month_growth(star: Star) -> DataFrame:
    """Each category's monthly revenue against the calendar month just before it."""
    per_product = _monthly_revenue(star.fact_sales, "product_id")
    products = star.dim_product.select("product_id", "product_category")
    monthly = (
        per_product.join(products, "product_id")
        .groupBy("product_category", "year_num", "month_num")
        .agg(F.coalesce(F.sum("revenue").cast(REVENUE), F.lit(0).cast(REVENUE)).alias("revenue"))
        .withColumn("_m", F.col("year_num").cast("int") * 12 + F.col("month_num").cast("int") - 1)
    )
    prev = monthly.select(
        F.col("product_category").alias("_pc"), (F.col("_m") + 1).alias("_pm"), F.col("revenue").alias("prev_revenue")
    )
    joined = monthly.join(
        prev, F.col("product_category").eqNullSafe(F.col("_pc")) & (F.col("_m") == F.col("_pm")), "left"
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != F.lit(0)),
        F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - F.lit(1.0),
    )
    return joined.select(
        "product_category", "year_num", "month_num", "revenue", "prev_revenue", growth.alias("growth")
    )


def product_rank_in_category(star: Star) -> DataFrame:
    """Products ranked by revenue within their category (ties share a rank; nulls rank last).

    A category may hold a large share of all products, so the rank is not a
    window over the category: products are numbered by one distributed sort on
    (category, revenue descending), and a product's rank is the first number of
    its (category, revenue) group less the first number of its category, plus one.
    """
    from starloom.operators.sequences import arrival_numbers

    per_product = star.fact_sales.groupBy("product_id").agg(F.sum("sale_total_price").cast(REVENUE).alias("revenue"))
    products = star.dim_product.select("product_id", "product_category")
    joined = per_product.join(products, "product_id")
    partitions = int(joined.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = arrival_numbers(
        joined, [F.col("product_category").asc_nulls_first(), F.col("revenue").desc_nulls_last()], partitions)
    ties = numbered.groupBy("product_category", "revenue").agg(F.min("_n").alias("_tie")).select(
        F.col("product_category").alias("_tc"), F.col("revenue").alias("_tr"), "_tie")
    starts = ties.groupBy("_tc").agg(F.min("_tie").alias("_cat")).withColumnRenamed("_tc", "_sc")
    same_tie = F.col("product_category").eqNullSafe(F.col("_tc")) & F.col("revenue").eqNullSafe(F.col("_tr"))
    ranked = numbered.join(ties, same_tie).join(starts, F.col("product_category").eqNullSafe(F.col("_sc")))
    return ranked.select(
        "product_category", "product_id", "revenue", (F.col("_tie") - F.col("_cat") + 1).cast("int").alias("rank"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by first-purchase month and how many buy again in each later month."""
    active = (
        dated(fact).where(F.col("customer_id") != F.lit(0))
        .select("customer_id", (F.floor(F.col("date_key") / 10000) * 12 + F.floor(F.col("date_key") / 100) % 100 - 1)
                .cast("int").alias("_m"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("_m").alias("_c"))
    sizes = cohorts.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (
        active.join(cohorts, "customer_id")
        .groupBy("_c", (F.col("_m") - F.col("_c")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return offsets.join(sizes, "_c").select(
        F.floor(F.col("_c") / 12).cast("smallint").alias("cohort_year"),
        (F.col("_c") % 12 + 1).cast("smallint").alias("cohort_month"),
        F.col("month_offset").cast("int"), "customers", "cohort_size",
    )


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull(), "unknown").when(age < 18, "under_18").when(age < 25, "18_24")
        .when(age < 35, "25_34").when(age < 45, "35_44").when(age < 55, "45_54")
        .when(age < 65, "55_64").otherwise("65_plus")
    )


def age_band_order_value(star: Star) -> DataFrame:
    per_customer = star.fact_sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_total_price").alias("total"),
        F.count("sale_total_price").alias("n"),
    )
    customers = star.dim_customer.select("customer_id", "age")
    banded = per_customer.join(customers, "customer_id").groupBy(age_band(F.col("age")).alias("band")).agg(
        F.sum("sales").alias("sales"), F.sum("total").alias("total"), F.sum("n").alias("n")
    )
    avg = F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n"))
    return banded.select("band", "sales", avg.alias("avg_total"))


def rating_band_sales(star: Star) -> DataFrame:
    per_product = product_revenue(star.fact_sales)
    rating = F.col("product_rating")
    floor = F.greatest(F.lit(-2**31), F.least(F.lit(2**31 - 1), F.floor(rating)))  # saturates, as integer fields do
    band = F.when(~F.isnan(rating) & (F.abs(rating) != F.lit(float("inf"))), floor.cast("int"))
    products = star.dim_product.select("product_id", band.alias("band"))
    return per_product.join(products, "product_id").groupBy("band").agg(*combined_measures())


def total_price_mismatch(star: Star) -> DataFrame:
    """Facts whose total differs by more than a cent from current price times quantity."""
    products = star.dim_product.select("product_id", "product_price")
    facts = star.fact_sales.select("sale_id", "product_id", "sale_quantity", "sale_total_price")
    price = F.col("product_price")
    joined = facts.join(products, "product_id").where(
        F.col("sale_quantity").isNotNull() & F.col("sale_total_price").isNotNull() & price.isNotNull()
        & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    )
    expected = F.round(price * F.col("sale_quantity"), 2).try_cast(REVENUE)
    out = joined.select("sale_id", "product_id", "sale_total_price", expected.alias("expected"))
    out = out.withColumn("difference", (F.col("sale_total_price") - F.col("expected")).cast("decimal(25,2)"))
    return out.where(F.abs(F.col("difference")) > F.lit(0.01))


def unreferenced_dimension_rows(star: Star) -> DataFrame:
    """Dimension rows no fact references, with the key as text."""
    fact = star.fact_sales
    parts = []
    for table, key in (
        ("dim_date", "date_key"), ("dim_customer", "customer_id"), ("dim_seller", "seller_id"),
        ("dim_product", "product_id"), ("dim_store", "store_key"), ("dim_supplier", "supplier_email"),
    ):
        used = fact.select(F.col(key)).distinct()
        orphans = star.table(table).select(key).join(used, key, "left_anti")
        parts.append(orphans.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_wide_view(star: Star) -> DataFrame:
    """Every fact with its dimension attributes; old facts show current attributes."""
    f = star.fact_sales
    c = star.dim_customer.select("customer_id", F.col("email").alias("customer_email"), F.col("country").alias("customer_country"))
    s = star.dim_seller.select("seller_id", F.col("email").alias("seller_email"))
    p = star.dim_product.select("product_id", "product_name", "product_category")
    st = star.dim_store.select("store_key", "store_name", "store_country")
    su = star.dim_supplier.select("supplier_email", "supplier_name")
    d = star.dim_date.select("date_key", "full_date")
    joined = f.join(d, "date_key").join(c, "customer_id").join(s, "seller_id").join(p, "product_id") \
        .join(st, "store_key").join(su, "supplier_email")
    return joined.select(
        "sale_id", "full_date", "customer_id", "customer_email", "customer_country", "seller_id", "seller_email",
        "product_id", "product_name", "product_category", "store_key", "store_name", "store_country",
        "supplier_email", "supplier_name", "sale_quantity", "sale_total_price",
    )


def undated_sales(records: DataFrame) -> DataFrame:
    """Facts that fell back to 1970-01-01, with the raw date text of the winning record."""
    from starloom.operators.star import TableSpec, build_table
    from pyspark.sql import types as T

    spec = TableSpec(
        "fact_dates", ("sale_id",),
        (("sale_id", "sale_id", T.LongType()), ("date_key", "date_key", T.IntegerType()),
         ("raw_sale_date", "sale_date", T.StringType())),
    )
    winners = build_table(records, spec)
    return winners.where(F.col("date_key") == F.lit(DEFAULT_DATE_KEY)).select("sale_id", "raw_sale_date")
