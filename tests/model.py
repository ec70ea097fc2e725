"""A plain-Python model of the loading rules, used as the brute-force reference in tests.

It follows the written rules directly, record by record, with Python's own
JSON reader, regular expressions and decimal arithmetic, sharing no code with
the Spark implementation.
"""

from __future__ import annotations

import calendar
import datetime
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

SALE_FIELDS = (
    "id sale_date sale_customer_id sale_seller_id sale_product_id sale_quantity sale_total_price "
    "customer_first_name customer_last_name customer_age customer_email customer_country customer_postal_code "
    "customer_pet_type customer_pet_name customer_pet_breed seller_first_name seller_last_name seller_email "
    "seller_country seller_postal_code product_name product_category product_price product_quantity pet_category "
    "product_weight product_color product_size product_brand product_material product_description product_rating "
    "product_reviews product_release_date product_expiry_date store_name store_location store_city store_state "
    "store_country store_phone store_email supplier_name supplier_contact supplier_email supplier_phone "
    "supplier_address supplier_city supplier_country"
).split()
MESSAGE_FIELDS = SALE_FIELDS + ["stream_file_index", "stream_sale_id"]
CONTROLS = "".join(chr(i) for i in range(0x21))
DEFAULT_DATE = datetime.date(1970, 1, 1)


def _reject_constant(name):
    raise ValueError(name)


def decode(value):
    """('null_value' | 'malformed_json' | None, fields dict)."""
    if value is None:
        return "null_value", {}
    text = value.lstrip(" \t\n\r")
    if text == "":
        return None, {}
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(text)
    except ValueError:
        return "malformed_json", {}
    if not isinstance(obj, dict):
        return None, {}
    out = {}
    for k in MESSAGE_FIELDS:
        if k in obj and obj[k] is not None:
            v = obj[k]
            out[k] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    return None, out


def text(v):
    return None if v is None or v == "" else v


def parse_double(t):
    if re.fullmatch(r"[+-]?NaN", t):
        return math.nan
    if re.fullmatch(r"[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)", t):
        return float(t)
    return None


def lenient_integral(raw, bits):
    if raw is None or raw == "":
        return None
    t = raw.strip(CONTROLS)
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if lo <= v <= hi else 0
    d = parse_double(t)
    if d is None or math.isnan(d):
        return 0
    if d >= hi:
        return hi
    if d <= lo:
        return lo
    return int(d)


def lenient_double(raw):
    if raw is None or raw == "":
        return None
    d = parse_double(raw.strip(CONTROLS))
    return 0.0 if d is None else d


def money(d):
    if d is None or math.isnan(d) or math.isinf(d):
        return None
    q = Decimal(repr(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(q) >= Decimal(10) ** 12 else q


def bad_total(d):
    return d is not None and money(d) is None


def sale_date(raw):
    m = re.fullmatch(r"([0-9]{1,19})/([0-9]{1,19})/([0-9]{4})", (raw or "").strip(CONTROLS))
    if not m:
        return DEFAULT_DATE
    mo, da, y = (int(g) for g in m.groups())
    if not (1 <= mo <= 12 and 1 <= da <= 31 and y >= 1):
        return DEFAULT_DATE
    return datetime.date(y, mo, min(da, calendar.monthrange(y, mo)[1]))


def store_key(name, phone, email):
    return ((name or "") + "|" + (phone or "") + "|" + (email or ""))[:500]


def supplier_key(email, name):
    if email:
        return email[:512]
    return ("unknown+" + re.sub(r"[ \t\n\x0b\f\r]+", "_", name or ""))[:512]


def sale_id(f):
    if "stream_sale_id" in f:
        v = lenient_integral(f["stream_sale_id"], 64)
        return 0 if v is None else v
    v = lenient_integral(f.get("id"), 64)
    return 0 if v is None else v


def entity(raw):
    v = lenient_integral(raw, 32)
    return 0 if v is None else v


def typed(f):
    """Typed values of one decoded record."""
    g = f.get
    d = sale_date(g("sale_date"))
    total = lenient_double(g("sale_total_price"))
    return {
        "sale_id": sale_id(f),
        "date": d,
        "date_key": d.year * 10000 + d.month * 100 + d.day,
        "customer_id": entity(g("sale_customer_id")),
        "seller_id": entity(g("sale_seller_id")),
        "product_id": entity(g("sale_product_id")),
        "store_key": store_key(g("store_name"), g("store_phone"), g("store_email")),
        "supplier_key": supplier_key(g("supplier_email"), g("supplier_name")),
        "total": total,
        "money": money(total),
        "quantity": lenient_integral(g("sale_quantity"), 32),
    }


def reason(status, f):
    if status:
        return status
    if bad_total(lenient_double(f.get("sale_total_price"))):
        return "bad_total"
    if any("\x00" in f[k] for k in SALE_FIELDS if f.get(k) is not None):
        return "nul_character"
    return None


CUSTOMER = ["first_name", "last_name", "age", "email", "country", "postal_code", "pet_type", "pet_name", "pet_breed"]
SELLER = ["first_name", "last_name", "email", "country", "postal_code"]
PRODUCT = ["product_name", "product_category", "product_price", "product_quantity", "pet_category", "product_weight",
           "product_color", "product_size", "product_brand", "product_material", "product_description",
           "product_rating", "product_reviews", "product_release_date", "product_expiry_date"]
STORE = ["store_name", "store_location", "store_city", "store_state", "store_country", "store_phone", "store_email"]
SUPPLIER = ["supplier_name", "supplier_contact", "supplier_phone", "supplier_address", "supplier_city",
            "supplier_country"]


def product_attr(f, a):
    if a in ("product_price", "product_weight", "product_rating"):
        return lenient_double(f.get(a))
    if a == "product_quantity":
        return lenient_integral(f.get(a), 32)
    if a == "product_reviews":
        return lenient_integral(f.get(a), 64)
    return text(f.get(a))


def rows_of(f, t):
    """(table, key, row) for the seven tables of one loadable record."""
    g = f.get
    d = t["date"]
    yield "dim_date", t["date_key"], (t["date_key"], d, d.year, d.month, d.day)
    cust = [lenient_integral(g("customer_age"), 32) if a == "age" else text(g("customer_" + a)) for a in CUSTOMER]
    yield "dim_customer", t["customer_id"], (t["customer_id"], *cust)
    yield "dim_seller", t["seller_id"], (t["seller_id"], *[text(g("seller_" + a)) for a in SELLER])
    yield "dim_product", t["product_id"], (t["product_id"], *[product_attr(f, a) for a in PRODUCT])
    yield "dim_store", t["store_key"], (t["store_key"], *[text(g(a)) for a in STORE])
    yield "dim_supplier", t["supplier_key"], (t["supplier_key"], *[text(g(a)) for a in SUPPLIER])
    yield "fact_sales", t["sale_id"], (
        t["sale_id"], t["date_key"], t["customer_id"], t["seller_id"], t["product_id"], t["store_key"],
        t["supplier_key"], t["quantity"], t["money"])


def star(messages):
    """Seven tables from (msg_partition, msg_offset, msg_timestamp, msg_value) tuples."""
    tables = {n: {} for n in ("dim_date", "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier",
                              "fact_sales")}
    for p, o, ts, value in sorted(messages, key=lambda m: (m[2], m[0], m[1])):
        status, f = decode(value)
        if reason(status, f):
            continue
        t = typed(f)
        for name, key, row in rows_of(f, t):
            if name == "dim_date" and key in tables[name]:
                continue
            tables[name][key] = row
    return {n: list(v.values()) for n, v in tables.items()}


def norm(v):
    """Comparable form of a cell: NaN as a marker, floats rounded, decimals as text."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows):
    return sorted((tuple(norm(c) for c in r) for r in rows), key=repr)
