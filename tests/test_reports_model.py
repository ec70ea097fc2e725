"""Reports over the loaded star against plain-Python versions computed from the model star."""

import collections
import datetime
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from starloom import jobs
from tests import model

WHICH = "sf0.01"
DEFAULT = 19700101


@pytest.fixture(scope="module")
def star(data_root):
    df = pd.read_parquet(os.path.join(data_root, WHICH, "sale_messages.parquet"))
    msgs = [(int(r.msg_partition), int(r.msg_offset), r.msg_timestamp.to_pydatetime().replace(tzinfo=None),
             r.msg_value if isinstance(r.msg_value, str) else None) for r in df.itertuples(index=False)]
    tables = model.star(msgs)
    fact = [dict(zip(["sale_id", "date_key", "customer_id", "seller_id", "product_id", "store_key", "supplier_email",
                      "sale_quantity", "sale_total_price"], r)) for r in tables["fact_sales"]]
    cust = {r[0]: dict(zip(["customer_id"] + model.CUSTOMER, r)) for r in tables["dim_customer"]}
    prod = {r[0]: dict(zip(["product_id"] + model.PRODUCT, r)) for r in tables["dim_product"]}
    store = {r[0]: dict(zip(["store_key"] + model.STORE, r)) for r in tables["dim_store"]}
    return {"fact": fact, "cust": cust, "prod": prod, "store": store, "tables": tables}


def run(spark, data_root, name):
    return [tuple(r) for r in getattr(jobs, name)(spark, os.path.join(data_root, WHICH)).collect()]


def dsum(values):
    vals = [v for v in values if v is not None]
    return sum(vals, Decimal("0")) if vals else None


def isum(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def measures(facts):
    return (len(facts), isum(f["sale_quantity"] for f in facts), dsum(f["sale_total_price"] for f in facts))


def groups(facts, key):
    out = collections.defaultdict(list)
    for f in facts:
        out[key(f)].append(f)
    return out


def ym(k):
    return k // 10000, k // 100 % 100


def as_date(k):
    return datetime.date(k // 10000, k // 100 % 100, k % 100)


def check(got, expected):
    assert model.norm_rows(got) == model.norm_rows(expected)


def test_group_reports(spark, data_root, star):
    fact, prod, cust, store = star["fact"], star["prod"], star["cust"], star["store"]
    check(run(spark, data_root, "monthly_category_sales"),
          [(*k, *measures(v)) for k, v in groups(fact, lambda f: (*ym(f["date_key"]), prod[f["product_id"]]["product_category"])).items()])
    check(run(spark, data_root, "daily_revenue"),
          [(as_date(k), *measures(v)) for k, v in groups(fact, lambda f: f["date_key"]).items()])
    check(run(spark, data_root, "seller_performance"),
          [(k, *measures(v), len({f["customer_id"] for f in v})) for k, v in groups(fact, lambda f: f["seller_id"]).items()])
    check(run(spark, data_root, "store_country_revenue"),
          [(k, len({f["store_key"] for f in v}), *measures(v))
           for k, v in groups(fact, lambda f: store[f["store_key"]]["store_country"]).items()])
    check(run(spark, data_root, "customer_country_revenue"),
          [(k, len({f["customer_id"] for f in v}), *measures(v))
           for k, v in groups(fact, lambda f: cust[f["customer_id"]]["country"]).items()])
    check(run(spark, data_root, "pet_type_mix"),
          [(*k, *measures(v)) for k, v in groups(
              fact, lambda f: (cust[f["customer_id"]]["pet_type"], prod[f["product_id"]]["pet_category"])).items()])
    dated = [f for f in fact if f["date_key"] != DEFAULT]
    check(run(spark, data_root, "weekday_sales"),
          [(k, *measures(v)) for k, v in groups(dated, lambda f: as_date(f["date_key"]).isoweekday()).items()])

    def rating_band(p):
        r = prod[p]["product_rating"]
        return None if r is None or math.isnan(r) or math.isinf(r) else math.floor(r)
    check(run(spark, data_root, "rating_band_sales"),
          [(k, *measures(v)) for k, v in groups(fact, lambda f: rating_band(f["product_id"])).items()])


def test_customer_reports(spark, data_root, star):
    fact, cust = star["fact"], star["cust"]
    expected = []
    for k, v in groups(fact, lambda f: f["customer_id"]).items():
        keys = [f["date_key"] for f in v if f["date_key"] != DEFAULT]
        expected.append((k, *measures(v), as_date(min(keys)) if keys else None, as_date(max(keys)) if keys else None))
    check(run(spark, data_root, "customer_revenue"), expected)

    def band(age):
        if age is None:
            return "unknown"
        for hi, name in ((18, "under_18"), (25, "18_24"), (35, "25_34"), (45, "35_44"), (55, "45_54"), (65, "55_64")):
            if age < hi:
                return name
        return "65_plus"
    exp = []
    for k, v in groups(fact, lambda f: band(cust[f["customer_id"]]["age"])).items():
        totals = [f["sale_total_price"] for f in v if f["sale_total_price"] is not None]
        exp.append((k, len(v), float(sum(totals)) / len(totals) if totals else None))
    check(run(spark, data_root, "age_band_order_value"), exp)

    active = {(f["customer_id"], f["date_key"] // 10000 * 12 + f["date_key"] // 100 % 100 - 1)
              for f in fact if f["date_key"] != DEFAULT and f["customer_id"] != 0}
    first = {}
    for c, m in active:
        first[c] = min(first.get(c, m), m)
    size = collections.Counter(first.values())
    cells = collections.Counter((first[c], m - first[c]) for c, m in active)
    check(run(spark, data_root, "cohort_retention"),
          [(c // 12, c % 12 + 1, off, n, size[c]) for (c, off), n in cells.items()])


def test_rankings_and_shares(spark, data_root, star):
    fact, prod = star["fact"], star["prod"]
    per_product = groups(fact, lambda f: f["product_id"])
    rev = {p: dsum(f["sale_total_price"] for f in v) for p, v in per_product.items()}
    ordered = sorted(per_product, key=lambda p: (rev[p] is None, -(rev[p] or 0), p))[:10]
    check(run(spark, data_root, "top_products_by_revenue"),
          [(i + 1, p, prod[p]["product_name"], rev[p], len(per_product[p])) for i, p in enumerate(ordered)])

    expected = []
    for p in per_product:
        cat = prod[p]["product_category"]
        peers = [q for q in per_product if prod[q]["product_category"] == cat]
        if rev[p] is None:
            rank = 1 + sum(1 for q in peers if rev[q] is not None)
        else:
            rank = 1 + sum(1 for q in peers if rev[q] is not None and rev[q] > rev[p])
        expected.append((cat, p, rev[p], rank))
    check(run(spark, data_root, "product_rank_in_category"), expected)

    total = dsum(f["sale_total_price"] for f in fact)
    exp = []
    for k, v in groups(fact, lambda f: f["supplier_email"]).items():
        r = dsum(f["sale_total_price"] for f in v)
        exp.append((k, r, None if r is None or not total else float(r) / float(total)))
    check(run(spark, data_root, "supplier_revenue_share"), exp)


def test_monthly_series(spark, data_root, star):
    fact, prod = star["fact"], star["prod"]
    dated = [f for f in fact if f["date_key"] != DEFAULT]
    months = sorted(groups(dated, lambda f: ym(f["date_key"])).items())
    running, exp = Decimal("0"), []
    for k, v in months:
        r = dsum(f["sale_total_price"] for f in v) or Decimal("0.00")
        running += r
        exp.append((*k, r, running))
    check(run(spark, data_root, "monthly_running_revenue"), exp)

    cells = {k: dsum(f["sale_total_price"] for f in v) or Decimal("0.00") for k, v in groups(
        dated, lambda f: (prod[f["product_id"]]["product_category"], *ym(f["date_key"]))).items()}
    exp = []
    for (cat, y, m), r in cells.items():
        py, pm = (y, m - 1) if m > 1 else (y - 1, 12)
        prev = cells.get((cat, py, pm))
        exp.append((cat, y, m, r, prev, None if not prev else float(r) / float(prev) - 1))
    check(run(spark, data_root, "category_month_growth"), exp)


def test_star_checks(spark, data_root, star):
    fact, prod, tables = star["fact"], star["prod"], star["tables"]
    exp = []
    for f in fact:
        price = prod[f["product_id"]]["product_price"]
        if f["sale_quantity"] is None or f["sale_total_price"] is None or price is None or not math.isfinite(price):
            continue
        e = Decimal(repr(price * f["sale_quantity"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if abs(f["sale_total_price"] - e) > Decimal("0.01"):
            exp.append((f["sale_id"], f["product_id"], f["sale_total_price"], e, f["sale_total_price"] - e))
    check(run(spark, data_root, "total_price_mismatch"), exp)

    counts = {n: len(rows) for n, rows in tables.items()}
    got = dict(run(spark, data_root, "star_table_counts"))
    assert {k: v for k, v in got.items() if k != "rejected"} == counts

    used = {"dim_date": {f["date_key"] for f in fact}, "dim_customer": {f["customer_id"] for f in fact},
            "dim_seller": {f["seller_id"] for f in fact}, "dim_product": {f["product_id"] for f in fact},
            "dim_store": {f["store_key"] for f in fact}, "dim_supplier": {f["supplier_email"] for f in fact}}
    exp = [(t, str(r[0])) for t, keys in used.items() for r in tables[t] if r[0] not in keys]
    check(run(spark, data_root, "unreferenced_dimension_rows"), exp)
    assert len(run(spark, data_root, "star_wide_view")) == len(fact)


def test_sketches(spark, data_root, star):
    fact, prod = star["fact"], star["prod"]
    dated = [f for f in fact if f["date_key"] != DEFAULT]
    exact = {k: len({f["customer_id"] for f in v}) for k, v in groups(dated, lambda f: ym(f["date_key"])).items()}
    got = {(y, m): est for y, m, est in run(spark, data_root, "approx_distinct_customers_by_month")}
    assert set(got) == set(exact) and all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    exact = {k: len({f["product_id"] for f in v}) for k, v in groups(fact, lambda f: f["store_key"]).items()}
    got = dict(run(spark, data_root, "approx_distinct_products_per_store"))
    assert set(got) == set(exact) and all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    n = len(fact)
    counts = collections.Counter(f["product_id"] for f in fact)
    got = dict(run(spark, data_root, "approx_top_products"))
    assert {p for p, c in counts.items() if c / n >= 0.0055} <= set(got)
    assert all(counts[p] / n >= 0.0045 and abs(est - counts[p]) <= 0.0005 * n for p, est in got.items())

    values = collections.defaultdict(list)
    for f in fact:
        if f["sale_total_price"] is not None:
            values[prod[f["product_id"]]["product_category"]].append(float(f["sale_total_price"]))
    for cat, cnt, *qs in run(spark, data_root, "approx_sale_total_quantiles"):
        vs = sorted(values[cat])
        assert cnt == len(vs)
        for q, v in zip((0.5, 0.9, 0.99), qs):
            lo = vs[max(0, math.ceil((q - 0.01) * len(vs)) - 1)]
            hi = vs[min(len(vs) - 1, math.ceil((q + 0.01) * len(vs)) - 1)]
            assert lo <= v <= hi
