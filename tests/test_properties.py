"""Property tests: random message sequences, split into random batches, give the model's tables."""

import datetime
import json
from dataclasses import replace

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.incremental import load_in_batches, star_violations
from starloom.operators.merge import create_star
from starloom.operators.records import topic_records
from starloom.operators.star import SALES_STAR, build_table
from starloom.streaming.star_stream import StarStore
from tests import model

# Made-up sales: small key ranges so that keys repeat and later records overwrite earlier ones.
TEXT = st.sampled_from(["", " ", "a", "A", "b ", "Ünal", "x|y", None])
NUMBER = st.sampled_from(["", "1", " 2 ", "3.7", "n/a", "1e3", None])
message = st.fixed_dictionaries({
    "id": st.sampled_from(["1", "2", "3", "", "abc"]),
    "sale_date": st.sampled_from(["5/14/2021", "2/30/2021", "", "2021-05-14", None]),
    "sale_customer_id": st.sampled_from(["1", "2", "", None]),
    "sale_product_id": st.sampled_from(["7", "8"]),
    "customer_first_name": TEXT,
    "customer_age": NUMBER,
    "sale_quantity": NUMBER,
    "sale_total_price": st.sampled_from(["10.00", "1.005", "", "abc", None]),
    "store_name": TEXT,
    "supplier_email": TEXT,
    "supplier_name": TEXT,
})


def _topic(spark, msgs):
    base = datetime.datetime(2026, 6, 1)
    rows = []
    for i, (m, shift) in enumerate(msgs):
        value = json.dumps({k: v for k, v in m.items() if v is not None})
        rows.append((i % 2, i, base + datetime.timedelta(seconds=shift), None, value))
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_timestamp timestamp, "
                                       "msg_key string, msg_value string"), rows


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(msgs=st.lists(st.tuples(message, st.integers(0, 5)), min_size=1, max_size=12),
       batch=st.integers(1, 6), seed=st.integers(0, 1000))
def test_random_sequences_and_batches(spark, tmp_path_factory, msgs, batch, seed):
    topic, rows = _topic(spark, msgs)
    expected = model.star([(p, o, ts, v) for p, o, ts, _, v in rows])
    shuffled = topic.repartition(3, "msg_offset") if seed % 2 else topic
    for s in SALES_STAR:
        got = [tuple(r) for r in build_table(topic_records(shuffled), s).collect()]
        assert model.norm_rows(got) == model.norm_rows(expected[s.name]), s.name
    store = StarStore(spark, str(tmp_path_factory.mktemp("store")), "p")
    load_in_batches(spark, topic_records(topic), store, batch, check=False)
    for s in SALES_STAR:
        got = [tuple(r) for r in store.table(s.name).collect()]
        assert model.norm_rows(got) == model.norm_rows(expected[s.name]), s.name


def test_uncommitted_batch_is_invisible(spark, tmp_path):
    """A crash after some table writes leaves nothing visible; the rerun commits the whole batch."""
    topic, _ = _topic(spark, [({"id": "1", "sale_product_id": "7", "sale_total_price": "1.00"}, 0),
                              ({"id": "2", "sale_product_id": "8", "sale_total_price": "2.00"}, 1)])
    records = topic_records(topic)
    store = StarStore(spark, str(tmp_path / "s"), "w")
    store.write_batch(0, records)
    assert store.table("fact_sales").count() == 0 and store.table("dim_product").count() == 0
    store.write_batch(0, records)
    store.commit(0)
    assert store.table("fact_sales").count() == 2 and store.table("dim_product").count() == 2
    store.write_batch(0, records)
    store.commit(0)
    assert store.table("fact_sales").count() == 2


def test_batches_of_a_step_share_their_jobs(spark, tmp_path):
    """One job writes a table's rows of all batches, each to its own folder; faults are counted by batch. Messages are made up."""
    topic, _ = _topic(spark, [({"id": str(k), "sale_product_id": "7", "sale_total_price": "1.00"}, k) for k in range(6)])
    store = StarStore(spark, str(tmp_path), "w")
    load_in_batches(spark, topic_records(topic), store, 1)
    assert store.log.committed() == [store.log.batch_key(k) for k in range(6)]
    for s in SALES_STAR:
        files = [*tmp_path.glob(f"generation-*/{s.name}/_batch=*/part-*.parquet")]
        assert len(files) == 6 and len({f.name.split("-", 2)[2] for f in files}) == 1, s.name  # names end in the job's id
    sound = store.batches(range(6))
    assert star_violations(sound) == {}
    key = "w-000000000003"
    lacking = replace(sound, dim_product=sound.dim_product.where(F.col("_batch") != key), dim_date=sound.dim_date.unionAll(
        sound.dim_date.where(F.col("_batch") == key)))
    assert star_violations(lacking) == {key: {"fact_sales.fk_product": 1, "dim_date.primary_key": 2}}


def test_create_star_is_idempotent(spark, tmp_path):
    star = create_star(spark, str(tmp_path / "star"))
    for name, df in star.items():
        assert df.count() == 0
        assert [f.name for f in df.schema] == [f.name for f in next(s for s in SALES_STAR if s.name == name).schema()]
    create_star(spark, str(tmp_path / "star"))
