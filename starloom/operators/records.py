"""Typed sale records: every field cleaned, typed and keyed once, ready to feed all seven tables.

A record table has the message fields as text plus an arrival-order column
``_order`` (a struct whose greatest value is the latest record). ``type_records``
adds the typed and keyed columns and the reject reason; each star table is then
a projection of the same typed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.fields import BIGINT_FIELDS, DOUBLE_FIELDS, INT_FIELDS, SALE_FIELDS, TEXT_FIELDS
from starloom.functions.dates import date_part_columns_sql, date_part_sqls, sale_date_sql
from starloom.functions.keys import store_key_sql, supplier_key_sql
from starloom.functions.numbers import (
    bad_total_sql,
    digit_run_sql,
    double_sql,
    integral_sql,
    money_sql,
    parsed_double_sql,
)
from starloom.functions.text import empty_to_null_sql, strip_controls_sql
from starloom.sources.topic import ARRIVAL_ORDER, decoded_field_sqls, nul_in_fields_sql, with_parsed

REJECT_REASONS = ("null_value", "malformed_json", "bad_total", "nul_character")

# Fields read as numbers: the typed measures and attributes, and the sources of the keys.
NUMERIC_SOURCES = INT_FIELDS + BIGINT_FIELDS + DOUBLE_FIELDS + (
    "id", "stream_sale_id", "sale_customer_id", "sale_seller_id", "sale_product_id",
)


def reject_reason_sql(null_value: str | None = None, malformed: str | None = None) -> str:
    """First reason a record cannot be stored, or null when it loads.

    Reasons in order: no value, malformed JSON, a sale total that is not finite
    or does not fit decimal(14,2) money, and a U+0000 character in any sale field.
    Expects the typed column ``t_sale_total_price``.
    """
    branches = []
    if null_value:
        branches.append(f"WHEN {null_value} THEN 'null_value'")
    if malformed:
        branches.append(f"WHEN {malformed} THEN 'malformed_json'")
    branches.append(f"WHEN {bad_total_sql('t_sale_total_price')} THEN 'bad_total'")
    branches.append(f"WHEN {nul_in_fields_sql(SALE_FIELDS)} THEN 'nul_character'")
    return "CASE " + " ".join(branches) + " END"


def type_records(records: DataFrame, null_value: str | None = None, malformed: str | None = None) -> DataFrame:
    """Add typed columns (``t_<field>``, keys, dates, money) and ``_reason`` to a table of text fields.

    The typing runs in stages, one ``selectExpr`` each: strip the numeric and
    date texts, parse them once, derive values and keys from the parsed parts,
    then the date parts, money and reject reason. Each expensive expression is
    computed once per row and referenced afterwards.
    """
    stage1 = [f"{strip_controls_sql(f'`{f}`')} AS `_s_{f}`" for f in NUMERIC_SOURCES]
    stage1.append(f"{strip_controls_sql('sale_date')} AS _s_sale_date")
    stripped = records.selectExpr("*", *stage1)

    stage2 = [f"{parsed_double_sql(f'`_s_{f}`')} AS `_d_{f}`" for f in NUMERIC_SOURCES]
    stage2 += [f"{digit_run_sql(f'`_s_{f}`')} AS `_i_{f}`" for f in NUMERIC_SOURCES]
    stage2 += [f"{e} AS _{n}" for e, n in zip(date_part_sqls("_s_sale_date"), ("dm", "dd", "dy"))]
    parsed = stripped.selectExpr("*", *stage2)

    def integral(f: str, spark_type: str) -> str:
        return integral_sql(f"`{f}`", f"`_s_{f}`", f"`_i_{f}`", f"`_d_{f}`", spark_type)

    def key(f: str) -> str:
        return f"coalesce({integral(f, 'int')}, 0)"

    zero = "CAST(0 AS BIGINT)"
    stage3 = [
        f"CASE WHEN stream_sale_id IS NOT NULL THEN coalesce({integral('stream_sale_id', 'bigint')}, {zero}) "
        f"ELSE coalesce({integral('id', 'bigint')}, {zero}) END AS sale_id",
        f"{sale_date_sql('_dm', '_dd', '_dy')} AS sale_date_parsed",
        f"{key('sale_customer_id')} AS customer_id",
        f"{key('sale_seller_id')} AS seller_id",
        f"{key('sale_product_id')} AS product_id",
        f"{store_key_sql('store_name', 'store_phone', 'store_email')} AS store_key",
        f"{supplier_key_sql('supplier_email', 'supplier_name')} AS supplier_key",
    ]
    stage3 += [f"{integral(f, 'int')} AS `t_{f}`" for f in INT_FIELDS]
    stage3 += [f"{integral(f, 'bigint')} AS `t_{f}`" for f in BIGINT_FIELDS]
    stage3 += [f"{double_sql(f'`{f}`', f'`_d_{f}`')} AS `t_{f}`" for f in DOUBLE_FIELDS]
    stage3 += [f"{empty_to_null_sql(f'`{f}`')} AS `t_{f}`" for f in TEXT_FIELDS]
    drop = [f"_{p}_{f}" for p in "sdi" for f in NUMERIC_SOURCES] + ["_s_sale_date", "_dm", "_dd", "_dy"]
    typed = parsed.selectExpr("*", *stage3).drop(*drop)

    stage4 = [f"{e} AS {n}" for n, e in date_part_columns_sql("sale_date_parsed").items()]
    stage4.append(f"{money_sql('t_sale_total_price')} AS t_sale_total_money")
    stage4.append(f"{reject_reason_sql(null_value, malformed)} AS _reason")
    return typed.selectExpr("*", *stage4)


def topic_records(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode and type every topic row; ``_reason`` says why a record is rejected, else null.

    Copies of a record stay; they are identical and so never change a
    last-write-wins result. ``_order`` is (msg_timestamp, msg_partition, msg_offset).
    ``keep`` names extra input columns to carry along.
    """
    parsed = with_parsed(topic)
    order = "named_struct(" + ", ".join(f"'{c}', {c}" for c in ARRIVAL_ORDER) + ") AS _order"
    decoded = parsed.selectExpr(
        "msg_partition", "msg_offset", "msg_timestamp", "msg_value", *keep,
        "_null_value", "_malformed", *decoded_field_sqls(), order,
    )
    return type_records(decoded, "_null_value", "_malformed")


def loadable(records: DataFrame) -> DataFrame:
    """Records that can be stored: those without a reject reason.

    Apply this only above a shuffle (after a de-duplication or aggregate):
    below one, Spark pushes the predicate under the JSON decoding and decodes
    again for every field the reason reads.
    """
    return records.where(F.col("_reason").isNull())


def first_per_position(records: DataFrame, columns: list) -> DataFrame:
    """Each (msg_partition, msg_offset) once, narrowed to ``columns`` plus the reject flags.

    Copies of a record are identical, so any row of a position represents it.
    The shuffle carries only the narrow projection.
    """
    return records.select(
        "msg_partition", "msg_offset", *columns, "_null_value", "_malformed", "_reason"
    ).dropDuplicates(["msg_partition", "msg_offset"])


def decodable(records: DataFrame) -> DataFrame:
    """Records whose value decodes (not null, not malformed); apply above a shuffle."""
    return records.where(~F.col("_null_value") & ~F.col("_malformed"))
