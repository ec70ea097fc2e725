"""The seven star tables built by Spark equal the plain-Python model of the rules."""

import os

import pandas as pd
import pytest

from starloom import jobs
from tests import model

TABLES = ["dim_date", "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "fact_sales"]


def _messages(tables_dir):
    df = pd.read_parquet(os.path.join(tables_dir, "sale_messages.parquet"))
    out = []
    for r in df.itertuples(index=False):
        ts = r.msg_timestamp.to_pydatetime().replace(tzinfo=None)
        value = None if r.msg_value is None or (isinstance(r.msg_value, float)) else r.msg_value
        out.append((int(r.msg_partition), int(r.msg_offset), ts, value))
    return out


@pytest.mark.parametrize("which", ["odd", "small"])
def test_star_tables_equal_model(spark, which, odd_dir, small_dir):
    tables_dir = odd_dir if which == "odd" else small_dir
    expected = model.star(_messages(tables_dir))
    for name in TABLES:
        got = [tuple(r) for r in getattr(jobs, name)(spark, tables_dir).collect()]
        assert model.norm_rows(got) == model.norm_rows(expected[name]), name
