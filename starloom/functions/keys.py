"""Key derivation: sale ids, entity keys, store and supplier keys, file provenance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.numbers import lenient_bigint, lenient_int
from starloom.functions.text import col_of, ident

STORE_KEY_LENGTH = 500
SUPPLIER_KEY_LENGTH = 512
SUPPLIER_FALLBACK_PREFIX = "unknown+"
FILE_ID_STRIDE = 1_000_000


def store_key_sql(name: str, phone: str, email: str) -> str:
    """name|phone|email with missing parts as '', cut to 500 characters; bars are not escaped."""
    parts = ", ".join(f"coalesce({p}, '')" for p in (name, phone, email))
    return f"substring(concat_ws('|', {parts}), 1, {STORE_KEY_LENGTH})"


def supplier_key_sql(email: str, name: str) -> str:
    """The email when non-empty, else 'unknown+' and the name with each run of space, tab,
    line feed, vertical tab, form feed or carriage return as '_'; cut to 512 characters."""
    fallback = f"concat('{SUPPLIER_FALLBACK_PREFIX}', regexp_replace(coalesce({name}, ''), r'[ \\t\\n\\x0B\\f\\r]+', '_'))"
    return f"substring(CASE WHEN {email} <> '' THEN {email} ELSE {fallback} END, 1, {SUPPLIER_KEY_LENGTH})"


def store_key(name: str, phone: str, email: str) -> Column:
    return F.expr(store_key_sql(ident(name), ident(phone), ident(email)))


def supplier_key(email: str, name: str) -> Column:
    return F.expr(supplier_key_sql(ident(email), ident(name)))


def resolve_sale_id(stream_sale_id: str, record_id: str) -> Column:
    """The stream sale id when present and not JSON null, else the record id, else 0.

    An empty stream sale id is present: it gives 0 and does not fall back.
    """
    s = F.col(stream_sale_id)
    zero = F.lit(0).cast("bigint")
    return F.when(s.isNotNull(), F.coalesce(lenient_bigint(stream_sale_id), zero)).otherwise(
        F.coalesce(lenient_bigint(record_id), zero)
    )


def entity_key(c: str) -> Column:
    """Customer, seller or product key: the lenient int, with 0 for missing, empty or junk."""
    return F.coalesce(lenient_int(c), F.lit(0))


def file_index_from_name(file_name: Column | str) -> Column:
    """Integer between the first '(' directly followed by digits and the ')' closing them, else 0."""
    digits = F.regexp_extract(col_of(file_name), r"\(([0-9]+)\)", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(0))


def strict_record_id(c: Column | str) -> Column:
    """Record id as the producer reads it: an optionally signed base-10 integer after trimming
    white space, else 0 ('3.0', 'abc', '7a', empty and null all give 0)."""
    t = F.regexp_replace(col_of(c), r"^\s+|\s+\z", "")
    return F.coalesce(F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint")), F.lit(0).cast("bigint"))


def global_sale_id(file_index: Column | str, record_id: Column | str) -> Column:
    """file_index * 1,000,000 + the strict record id: per-file ids made global. A sum past the greatest bigint stays there."""
    total = F.try_add(col_of(file_index).cast("bigint") * F.lit(FILE_ID_STRIDE), strict_record_id(record_id))
    return F.coalesce(total, F.lit(2**63 - 1))
