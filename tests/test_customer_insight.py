"""Matches, baskets, periods, past reports, lookups and masked copies against plain versions of them."""

import datetime
import hashlib
import hmac
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.lookup_copy import LookupCopy
from starloom.operators.quality import loaded_records
from starloom.operators.supplier_matches import supplier_matches
from starloom.plans.baskets import products_bought_together
from starloom.plans.periods import period_totals
from tests import model


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(b[:i] + b[i + 1:] in (a, a[:i] + a[i + 1:] if len(a) == len(b) else a) for i in range(len(b)))


def _matches(suppliers):
    names = {key: " ".join((name or "").split()).lower() for key, name in suppliers}
    return {(a, b, int(names[a] != names[b])) for a, b in combinations(sorted(k for k in names if names[k]), 2)
            if names[a] == names[b] or _one_edit(names[a], names[b])}


def test_supplier_matches_equal_a_comparison_of_all_pairs(spark, data_root):
    draw = random.Random(5)
    # Made-up supplier names over few letters, so that many are near.
    made_up = [(f"k{i}", "".join(draw.choice("aB é😀\t") for _ in range(draw.randrange(6)))) for i in range(150)]
    made_up += [("none", None), ("long", "x" * 3000), ("longer", "x" * 3001), ("swapped", "ab cd"), ("other", "ba cd")]
    got = supplier_matches(spark.createDataFrame(made_up, "supplier_email string, supplier_name string")).collect()
    assert len(got) == len({r[:2] for r in got})
    assert {tuple(r) for r in got} == _matches(made_up)

    tables = os.path.join(data_root, "sf0.01")
    suppliers = [tuple(r) for r in jobs.dim_supplier(spark, tables).select("supplier_email", "supplier_name").collect()]
    assert {tuple(r) for r in jobs.supplier_matches(spark, tables).collect()} == _matches(suppliers)


def test_product_sets_equal_counts_over_all_subsets(spark):
    draw = random.Random(7)
    # Made-up sales: 40 customers and few products, a guest who buys all, unreadable ids and repeat purchases.
    sales = [(c, p) for c in range(1, 41) for p in draw.sample(range(7), 4)] + [(99, p) for p in range(40)] + [(0, 1), (0, 2), (3, 0)]
    fact = spark.createDataFrame(sales + sales[:50], "customer_id int, product_id int")
    baskets = defaultdict(set)
    for customer, product in sales:
        if customer and product:
            baskets[customer].add(product)
    counts = Counter(s for basket in baskets.values() for n in range(2, 7) for s in combinations(sorted(basket & set(range(7))), n))
    for least in (3, 10):
        got = products_bought_together(fact, least).collect()
        assert {tuple(r.products): r.customers for r in got} == {s: n for s, n in counts.items() if n >= least}
    assert products_bought_together(fact.limit(0)).isEmpty()


def test_product_sets_with_a_guest_who_bought_thousands_of_common_products(spark):
    # Made-up sales: the guest has all products, each of which two more customers bought; three sets have company.
    sales = [(1, p) for p in range(1, 3001)] + [(10 * p + k, p) for p in range(1, 3001) for k in (0, 1)]
    sales += [(c, p) for c in (50_001, 50_002) for p in (7, 8, 9)] + [(50_003, p) for p in (2000, 2001)]
    got = products_bought_together(spark.createDataFrame(sales, "customer_id int, product_id int"), 3).collect()
    assert {tuple(r.products): r.customers for r in got} == {(7, 8): 3, (7, 9): 3, (8, 9): 3, (7, 8, 9): 3}


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_any_period_from_daily_summaries(spark, data_root, which, tmp_path):
    tables = os.path.join(data_root, which)
    months = jobs.distinct_customers_any_period(spark, tables, str(tmp_path / "days")).collect()
    facts = [(datetime.datetime.strptime(str(r.date_key), "%Y%m%d").date(), r.customer_id)
             for r in jobs.fact_sales(spark, tables).collect() if r.date_key != 19700101]
    firsts = sorted({day.replace(day=1) for day, _ in facts})
    assert sorted((r.first_month, r.last_month) for r in months) == [(a, b) for a in firsts for b in firsts if a <= b]

    def check(rows, within):
        for first, last, sales, estimate in rows:
            bought = [customer for day, customer in facts if within(day, first, last)]
            assert sales == len(bought)
            assert abs(estimate - len(set(bought))) <= 0.05 * len(set(bought))

    check(months, lambda day, first, last: first <= day.replace(day=1) <= last)
    draw = random.Random(3)
    days = sorted({day for day, _ in facts})
    periods = [tuple(sorted(draw.choices(days, k=2))) for _ in range(40)] + [(datetime.date(1960, 5, 5), days[-1])]
    totals = period_totals(spark.read.parquet(str(tmp_path / "days")), spark.createDataFrame(periods, "first_day date, last_day date")).collect()
    assert {tuple(r[:2]) for r in totals} == set(periods)
    check(totals, lambda day, first, last: first <= day <= last)


def test_lookups_find_every_fact_in_few_files(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    stored = jobs.fact_lookup_by_customer(spark, tables, str(tmp_path / "copy"))
    facts = jobs.fact_sales(spark, tables).collect()
    assert stored.columns == list(facts[0].asDict())
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, facts))
    copy = LookupCopy(spark, str(tmp_path / "copy"))
    all_files = len(copy.facts().inputFiles())
    for customer in (1, facts[0].customer_id, 0):
        found = copy.of_customer(customer)
        assert sorted(map(repr, found.collect())) == sorted(repr(f) for f in facts if f.customer_id == customer)
        assert len(found.inputFiles()) <= all_files / 10
    for date in (19700101, facts[0].date_key):
        assert sorted(map(repr, copy.of_date(date).collect())) == sorted(repr(f) for f in facts if f.date_key == date)
    assert copy.of_customer(2**31 - 1).isEmpty() and copy.of_date(99991231).isEmpty()
    shares = {r.lookup: r for r in spark.read.parquet(str(tmp_path / "copy" / "shares_read")).collect()}
    assert shares["by_customer"].stored_files == all_files
    assert all(0 < r.mean_share <= r.largest_share < 0.2 for r in shares.values())


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_past_reports_equal_loading_up_to_each_day(spark, data_root, which):
    tables = os.path.join(data_root, which)
    records = sorted(loaded_records(jobs.topic(spark, tables), [
        "sale_id", "date_key", "t_sale_total_money", "_order", F.date_format("msg_timestamp", "yyyy-MM-dd").alias("day")]).collect(),
        key=lambda r: tuple(r._order))
    expected, facts = set(), {}
    for at, record in enumerate(records):
        facts[record.sale_id] = record
        if at + 1 == len(records) or records[at + 1].day != record.day:
            months = defaultdict(list)
            for fact in facts.values():
                months[fact.date_key // 100].append(fact.t_sale_total_money)
            expected |= {(record.day, m // 100, m % 100, len(prices), sum(p for p in prices if p is not None) if any(p is not None for p in prices) else None)
                         for m, prices in months.items()}
    got = jobs.revenue_as_reported(spark, tables).collect()
    assert len({r.as_of_date for r in got}) > 1
    assert sorted(map(repr, model.norm_rows([(str(r[0]), *r[1:]) for r in got]))) == sorted(map(repr, model.norm_rows(list(expected))))


def test_masked_copy_joins_like_the_star_and_names_nobody(spark, odd_dir, tmp_path):
    secret = b"made up for this test only"
    customers = jobs.star_masked_copy(spark, odd_dir, secret, str(tmp_path / "copy"))
    assert customers.columns == ["customer_id", "age", "country", "pet_type", "pet_breed", "email_ref"]
    star, _ = jobs.staged_star(spark, odd_dir)

    def ref(email):
        return None if email is None else hmac.new(secret, email.encode(), hashlib.sha256).hexdigest()

    assert {(r.customer_id, r.email_ref) for r in customers.collect()} == {(r.customer_id, ref(r.email)) for r in star.dim_customer.collect()}
    sellers = spark.read.parquet(str(tmp_path / "copy" / "dim_seller"))
    assert {tuple(r) for r in sellers.select("seller_id", "country", "email_ref").collect()} == {
        (r.seller_id, r.country, ref(r.email)) for r in star.dim_seller.collect()}
    for name in ("dim_date", "dim_product", "dim_store", "fact_sales"):
        copied = spark.read.parquet(str(tmp_path / "copy" / name))
        assert copied.columns == star.table(name).columns and copied.exceptAll(star.table(name)).isEmpty()
        assert copied.count() == star.table(name).count()
    for path in (tmp_path / "copy").rglob("*"):
        assert path.is_dir() or secret not in path.read_bytes()
    with pytest.raises(ValueError):
        jobs.star_masked_copy(spark, odd_dir, b"short")
