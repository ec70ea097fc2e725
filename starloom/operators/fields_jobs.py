"""Per-record views of the typing rules: one row per topic record with the typed fields.

These are the projections a data team inspects when a load looks wrong: the
cleaned text, the lenient numbers, the parsed dates and every derived key,
each keyed by the record's (msg_partition, msg_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.fields import BIGINT_FIELDS, TEXT_FIELDS
from starloom.operators.records import decodable, first_per_position, topic_records

POSITION = ("msg_partition", "msg_offset")


def per_record(topic: DataFrame, columns: dict) -> DataFrame:
    """One row per distinct position of a decodable record, with the given output columns.

    The projection is narrowed before de-duplication, so the shuffle carries
    only the position and the few typed columns, never the message text.
    """
    recs = first_per_position(topic_records(topic), [expr.alias(name) for name, expr in columns.items()])
    return decodable(recs).select(*POSITION, *columns.keys())


def clean_text_columns(topic: DataFrame) -> DataFrame:
    return per_record(topic, {f: F.col(f"t_{f}") for f in TEXT_FIELDS})


def coerce_integer_columns(topic: DataFrame) -> DataFrame:
    return per_record(topic, {f: F.col(f"t_{f}") for f in ("customer_age", "sale_quantity", "product_quantity") + BIGINT_FIELDS})


def coerce_double_columns(topic: DataFrame) -> DataFrame:
    return per_record(topic, {f: F.col(f"t_{f}") for f in ("product_price", "product_weight", "product_rating", "sale_total_price")})


def coerce_money_column(topic: DataFrame) -> DataFrame:
    """Money totals of decodable records that are not rejected for a bad total."""
    recs = first_per_position(topic_records(topic), [F.col("t_sale_total_money").alias("sale_total_price")])
    ok = F.coalesce(F.col("_reason") != F.lit("bad_total"), F.lit(True))
    return decodable(recs).where(ok).select(*POSITION, "sale_total_price")


def parse_sale_dates(topic: DataFrame) -> DataFrame:
    return per_record(topic, {"sale_date_parsed": F.col("sale_date_parsed")})


def resolve_sale_id(topic: DataFrame) -> DataFrame:
    return per_record(topic, {"sale_id": F.col("sale_id")})


def entity_keys(topic: DataFrame) -> DataFrame:
    return per_record(topic, {k: F.col(k) for k in ("customer_id", "seller_id", "product_id")})


def date_keys(topic: DataFrame) -> DataFrame:
    return per_record(topic, {k: F.col(k) for k in ("date_key", "full_date", "year_num", "month_num", "day_num")})


def store_keys(topic: DataFrame) -> DataFrame:
    return per_record(topic, {"store_key": F.col("store_key")})


def supplier_keys(topic: DataFrame) -> DataFrame:
    return per_record(topic, {"supplier_email": F.col("supplier_key")})


