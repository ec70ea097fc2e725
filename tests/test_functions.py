"""Edge cases of the typing and keying rules, checked value by value."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    entity_key, file_index_from_name, global_sale_id, lenient_bigint, lenient_double, lenient_int,
    money, parse_sale_date, resolve_sale_id, store_key, supplier_key,
)


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn).collect()]


def test_lenient_int(spark):
    cases = {None: None, "": None, "42": 42, " 42 ": 42, "-3.7": -3, "1.005": 1, "1e3": 1000, " ": 0, "abc": 0,
             "1,5": 0, "inf": 0, "99999999999": 0, "1e12": 2147483647, "-1e12": -2147483648, "NaN": 0,
             "+5": 5, "\t7\n": 7, "Infinity": 2147483647, "-Infinity": -2147483648, "2.0": 2, "n/a": 0}
    got = _one(spark, list(cases), lenient_int("v"))
    assert got == list(cases.values())


def test_lenient_bigint(spark):
    cases = {"9223372036854775807": 9223372036854775807, "9223372036854775808": 0, "1e30": 9223372036854775807,
             "-1e30": -9223372036854775808, "12": 12, "": None}
    assert _one(spark, list(cases), lenient_bigint("v")) == list(cases.values())


def test_lenient_double(spark):
    cases = {None: None, "": None, " 42 ": 42.0, "-3.7": -3.7, "1e3": 1000.0, "1,5": 0.0, " ": 0.0,
             "abc": 0.0, "inf": 0.0, "99999999999": 99999999999.0, "-Infinity": float("-inf")}
    assert _one(spark, list(cases), lenient_double("v")) == list(cases.values())
    nan = _one(spark, ["NaN"], lenient_double("v"))[0]
    assert nan != nan


def test_money_rounds_half_away_from_zero(spark):
    cases = {"1.005": Decimal("1.01"), "12.345": Decimal("12.35"), "-3.7": Decimal("-3.70"), "42": Decimal("42.00"),
             "abc": Decimal("0.00"), "": None, "99999999999": Decimal("99999999999.00"), "1e12": None}
    df = spark.createDataFrame([(v,) for v in cases], "v string").withColumn("d", lenient_double("v"))
    assert [r[0] for r in df.select(money("d")).collect()] == list(cases.values())


def test_sale_dates(spark):
    d = datetime.date
    cases = {"5/14/2021": d(2021, 5, 14), "05/14/2021": d(2021, 5, 14), " 1/2/2021 ": d(2021, 1, 2),
             "001/002/2021": d(2021, 1, 2), "2/30/2021": d(2021, 2, 28), "2/30/2020": d(2020, 2, 29),
             "4/31/2021": d(2021, 4, 30), None: d(1970, 1, 1), "": d(1970, 1, 1), "2/32/2021": d(1970, 1, 1),
             "13/1/2021": d(1970, 1, 1), "0/1/2021": d(1970, 1, 1), "1/2/21": d(1970, 1, 1),
             "2021-05-14": d(1970, 1, 1), "1/2/2021 10:00": d(1970, 1, 1)}
    assert _one(spark, list(cases), parse_sale_date("v")) == list(cases.values())


def test_store_keys(spark):
    rows = [("A", "1", "a@x"), ("A", None, "a@x"), (None, None, None), ("A|1", "", ""), ("A", "1|", ""),
            ("n" * 600, "1", "a@x")]
    df = spark.createDataFrame(rows, "n string, p string, e string")
    got = [r[0] for r in df.select(store_key("n", "p", "e")).collect()]
    assert got == ["A|1|a@x", "A||a@x", "||", "A|1||", "A|1||", "n" * 500]


def test_supplier_keys(spark):
    rows = [("S@x", "Acme"), (" ", "Acme"), ("", " Acme  Pet Co"), (None, None), ("e" * 600, "Acme"),
            (None, "a\tb\x0bc\x0cd\re\nf")]
    df = spark.createDataFrame(rows, "e string, n string")
    got = [r[0] for r in df.select(supplier_key("e", "n")).collect()]
    assert got == ["S@x", " ", "unknown+_Acme_Pet_Co", "unknown+", "e" * 512, "unknown+a_b_c_d_e_f"]


def test_sale_id_resolution(spark):
    rows = [("3000007", "7"), (None, "7"), ("", "7"), (None, None), (None, "abc"), ("3.0", "1")]
    df = spark.createDataFrame(rows, "s string, i string")
    assert [r[0] for r in df.select(resolve_sale_id("s", "i")).collect()] == [3000007, 7, 0, 0, 0, 3]


def test_entity_keys(spark):
    assert _one(spark, [" 42 ", "42.0", "n/a", "", None, "-3.7"], entity_key("v")) == [42, 42, 0, 0, 0, -3]


@pytest.mark.parametrize("name,index", [
    ("MOCK_DATA (7).csv", 7), ("MOCK_DATA (copy).csv", 0), ("MOCK_DATA (12) (3).csv", 12), ("MOCK_DATA (x)(5).csv", 5),
])
def test_file_index(spark, name, index):
    assert _one(spark, [name], file_index_from_name("v")) == [index]


def test_global_sale_id(spark):
    rows = [(3, "7"), (3, " 7 "), (3, ""), (3, "abc"), (3, "3.0"), (3, "1000007"), (0, "7"), (3, None), (3, "7a")]
    df = spark.createDataFrame(rows, "f int, i string")
    got = [r[0] for r in df.select(global_sale_id(F.col("f"), F.col("i"))).collect()]
    assert got == [3000007, 3000007, 3000000, 3000000, 3000000, 4000007, 7, 3000000, 3000000]


def test_values_at_the_edges(spark):
    from pyspark.sql import functions as F

    from starloom.functions.dates import parse_sale_date
    from starloom.functions.keys import global_sale_id
    from starloom.sources.dropfolder import _rows
    from starloom.sources.topic import with_parsed

    zeros = "0" * 30
    dates = spark.createDataFrame([(f"{zeros}5/{zeros}14/2021",), ("2/30/0000",), ("123/1/2021",)], "d string")
    assert [r[0] for r in dates.select(F.date_format(parse_sale_date("d"), "yyyy-MM-dd")).collect()][::2] == ["2021-05-14", "1970-01-01"]
    assert dates.where(F.year(parse_sale_date("d")) == 0).count() == 1
    ids = spark.createDataFrame([(7, str(2**63 - 1)), (7, "5")], "f int, i string")
    assert [r[0] for r in ids.select(global_sale_id("f", "i")).collect()] == [2**63 - 1, 7_000_005]
    assert next(_rows("x" * 200_000)) == ["x" * 200_000]
    values = {'[{"a":1,"a":2}]': False, '[1]': False, '[{"a":1,"a":2}] x': True, '[{"a":1,"a":2}], [3]': True, "[{'a'": True,
              '{"a":1,"a":2}': False, '[{"a":1,"a":2}]]': True}
    topic = spark.createDataFrame([(v,) for v in values], "msg_value string")
    assert dict(map(tuple, with_parsed(topic).select("msg_value", "_malformed").collect())) == values
