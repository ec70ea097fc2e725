"""Data-quality reports over the topic: rejects, field profiles, re-sends, collisions and changes.

All of them group on a key and count; they aggregate partially before each
shuffle, and where a group must count distinct records, the record table is
first narrowed to the few columns the report needs and de-duplicated by
position, so no shuffle carries whole message texts. Groups over message text
use its SHA-256 digest as the shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.fields import MESSAGE_FIELDS
from starloom.functions.numbers import lenient_bigint
from starloom.operators.fields_jobs import POSITION
from starloom.operators.records import decodable, first_per_position, loadable, topic_records
from starloom.operators.star import DIM_CUSTOMER, FACT_SALES, ORDER_COL
from starloom.sources.topic import ARRIVAL_ORDER, decoded_positions


def rejected_records(topic: DataFrame) -> DataFrame:
    """One row per record that cannot be stored, with the first reason that applies."""
    recs = first_per_position(topic_records(topic), ["msg_timestamp", "msg_value"])
    return recs.where(F.col("_reason").isNotNull()).select(
        *POSITION, "msg_timestamp", F.col("_reason").alias("reason"), "msg_value"
    )


def loaded_records(topic: DataFrame, columns: list) -> DataFrame:
    """Loadable records narrowed to ``columns``, each position once."""
    recs = loadable(first_per_position(topic_records(topic), columns))
    return recs.drop("_null_value", "_malformed", "_reason")


def message_field_profile(topic: DataFrame) -> DataFrame:
    """Per message field: rows, nulls, empties, padded, non-ASCII, distinct texts and longest text.

    The fields are unpivoted into (field, value) rows inside each task; the
    counters aggregate partially, and only distinct (field, value) pairs are
    shuffled for the exact distinct counts.
    """
    decoded = decoded_positions(topic)
    stack = F.expr(
        "stack({n}, {pairs}) as (field, value)".format(
            n=len(MESSAGE_FIELDS), pairs=", ".join(f"'{f}', `{f}`" for f in MESSAGE_FIELDS)
        )
    )
    long = decoded.select(stack)
    v = F.col("value")
    stats = long.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == F.lit("")).alias("empties"),
        F.count_if((v != F.lit("")) & v.rlike(r"^[\x00-\x20]|[\x00-\x20]\z")).alias("padded"),
        F.count_if(v.rlike(r"[^\x00-\x7F]")).alias("non_ascii"),
        F.max(F.length(v)).cast("int").alias("max_length"),
    )
    distinct = long.where(v.isNotNull()).distinct().groupBy("field").agg(F.count(F.lit(1)).alias("distinct_values"))
    return stats.join(distinct, "field", "left").select(
        "field", "records", "nulls", "empties", "padded", "non_ascii",
        F.coalesce(F.col("distinct_values"), F.lit(0).cast("bigint")).alias("distinct_values"), "max_length",
    )


def value_digest(c: str = "msg_value"):
    return F.sha2(F.col(c), 256)


def resent_messages(topic: DataFrame) -> DataFrame:
    """Message texts held at two or more positions, with the first position in arrival order."""
    positions = (
        topic.where(F.col("msg_value").isNotNull())
        .select(value_digest().alias("_digest"), *POSITION, "msg_timestamp")
        .dropDuplicates(list(POSITION))
    )
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER]))
    grouped = positions.groupBy("_digest").agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
    return grouped.where(F.col("copies") >= 2).select(
        F.col("_first.msg_partition").alias("first_partition"), F.col("_first.msg_offset").alias("first_offset"), "copies"
    )


def message_counts_per_file(topic: DataFrame, with_resent: bool = True) -> DataFrame:
    """Records, distinct sale ids and re-sent records per source file index.

    A re-sent record repeats the text of an earlier record; all records with
    one text share one file index, so each text group adds its size minus one.
    """
    narrow = decodable(first_per_position(topic_records(topic), [
        lenient_bigint("stream_file_index").alias("stream_file_index"), "sale_id", value_digest().alias("_digest"),
    ]))
    counts = narrow.groupBy("stream_file_index").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("sale_id").alias("sale_ids")
    )
    if not with_resent:
        return counts
    per_text = narrow.groupBy("_digest").agg(
        F.first("stream_file_index").alias("stream_file_index"), (F.count(F.lit(1)) - 1).alias("_extra")
    )
    resent = per_text.groupBy("stream_file_index").agg(F.sum("_extra").alias("resent"))
    return counts.join(resent, counts["stream_file_index"].eqNullSafe(resent["stream_file_index"]), "left").select(
        counts["stream_file_index"], "records", "sale_ids", F.coalesce(F.col("resent"), F.lit(0)).cast("bigint").alias("resent")
    )


def sale_id_collision_report(topic: DataFrame) -> DataFrame:
    """Sale ids shared by different source sales (file index text, id text)."""
    narrow = loaded_records(topic, ["sale_id", "stream_file_index", "id"])
    grouped = narrow.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct("stream_file_index", "id")).alias("pairs"),
    )
    return grouped.where(F.col("pairs") > 1)


def store_key_collision_report(topic: DataFrame) -> DataFrame:
    """Store keys shared by different (name, phone, email) triples."""
    triple = F.struct(*[F.coalesce(F.col(c), F.lit("")) for c in ("store_name", "store_phone", "store_email")])
    narrow = loaded_records(topic, ["store_key", triple.alias("_triple")])
    grouped = narrow.groupBy("store_key").agg(
        F.count_distinct("_triple").alias("variants"), F.count(F.lit(1)).alias("records")
    )
    return grouped.where(F.col("variants") > 1)


def supplier_fallback_keys(topic: DataFrame) -> DataFrame:
    """Supplier keys built from the name because the email was empty or missing."""
    narrow = loaded_records(topic, ["supplier_key", "supplier_email", F.struct("supplier_name").alias("_name")])
    fallback = narrow.where(F.col("supplier_email").isNull() | (F.col("supplier_email") == F.lit("")))
    return fallback.groupBy(F.col("supplier_key").alias("supplier_email")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("_name").alias("names")
    )


def overwritten_sales(topic: DataFrame) -> DataFrame:
    """Sales that arrived more than once, whether later versions changed the fact, and
    whether the surviving version carries the greatest date."""
    version = F.struct(*[F.col(src) for _, src, _ in FACT_SALES.columns])
    narrow = loaded_records(topic, ["sale_id", "date_key", version.alias("_version"), F.col(ORDER_COL)])
    grouped = narrow.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("_version").alias("versions"),
        F.max_by("date_key", ORDER_COL).alias("_final_date"),
        F.max("date_key").alias("_max_date"),
    )
    return grouped.where(F.col("records") > 1).select(
        "sale_id", "records", "versions", (F.col("versions") > 1).alias("changed"),
        (F.col("_final_date") == F.col("_max_date")).alias("final_is_latest_date"),
    )


def customer_version() -> F.Column:
    """The nine dim_customer attributes of a record as one comparable struct."""
    return F.struct(*[F.col(src).alias(n) for n, src, _ in DIM_CUSTOMER.columns if n != "customer_id"])


def customer_attribute_changes(topic: DataFrame) -> DataFrame:
    narrow = loaded_records(topic, ["customer_id", customer_version().alias("_v")])
    grouped = narrow.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("_v").alias("versions"),
        F.count_distinct(F.struct(F.col("_v.email"))).alias("email_versions"),
    )
    return grouped.where(F.col("versions") > 1)


def dimension_change_counts(records: DataFrame) -> DataFrame:
    """Per dimension table: keys seen, keys whose attributes changed between records, and versions.

    A version is a distinct set of the table's attributes for one key (null
    equal to null). The current-value dimensions keep only the latest
    version; this report says how much history each of them hides.
    """
    from functools import reduce

    from starloom.operators.star import DIMENSIONS

    parts = []
    for spec in DIMENSIONS:
        key = spec.key[0]
        src = {n: s for n, s, _ in spec.columns}
        valid = loadable(records)
        version = F.struct(*[F.col(src[a]).alias(a) for a in spec.attributes]) if spec.attributes else F.lit(0)
        per_key = valid.select(F.col(src[key]).alias("_k"), version.alias("_v")).groupBy("_k").agg(
            F.count_distinct("_v").alias("versions"))
        parts.append(per_key.agg(
            F.count(F.lit(1)).alias("keys"), F.count_if(F.col("versions") > 1).alias("changed_keys"),
            F.sum("versions").cast("bigint").alias("versions"),
        ).select(F.lit(spec.name).alias("table_name"), "keys", "changed_keys", "versions"))
    return reduce(DataFrame.unionByName, parts)
