"""Streaming loads: any batching, a stop and restart, and a full replay give the one-shot results."""

import os
import shutil
import tempfile
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.history import customer_history
from starloom.operators.incremental import load_in_batches
from starloom.operators.records import topic_records
from starloom.operators.star import SALES_STAR, build_table
from starloom.sources.topic import read_topic, read_topic_stream
from starloom.streaming import history_stream, star_stream, topic_streams
from tests import model


def _split_topic(src_dir, out_dir, parts):
    """Write the topic's rows as ``parts`` files in arrival order, a folder standing for the topic."""
    df = pd.read_parquet(os.path.join(src_dir, "sale_messages.parquet"))
    df = df.sort_values(["msg_timestamp", "msg_partition", "msg_offset"]).reset_index(drop=True)
    os.makedirs(out_dir, exist_ok=True)
    size = -(-len(df) // parts)
    names = []
    for i in range(parts):
        chunk = df.iloc[i * size:(i + 1) * size]
        name = f"part-{i:03d}.parquet"
        chunk.to_parquet(os.path.join(out_dir, name), index=False)
        os.utime(os.path.join(out_dir, name), (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
    return names


def _table_rows(df):
    return model.norm_rows([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def split_topic(odd_dir):
    root = tempfile.mkdtemp(prefix="starloom-topic-")
    _split_topic(odd_dir, os.path.join(root, "all"), 4)
    return root


def test_stream_star_in_batches_restart_and_replay(spark, odd_dir, split_topic, tmp_path):
    topic = os.path.join(split_topic, "all")
    expected = {s.name: _table_rows(build_table(topic_records(jobs.topic(spark, odd_dir)), s)) for s in SALES_STAR}

    # First run sees two files, one per batch; the restart picks up the rest.
    staged = tmp_path / "staged"
    staged.mkdir()
    files = sorted(os.listdir(topic))
    for f in files[:2]:
        os.link(os.path.join(topic, f), staged / f)
    store_root, checkpoint = str(tmp_path / "star"), str(tmp_path / "ckpt")
    stream = read_topic_stream(spark, str(staged), max_files_per_trigger=1)
    star_stream.load_topic_stream(spark, stream, store_root, checkpoint)
    for f in files[2:]:
        os.link(os.path.join(topic, f), staged / f)
    store = star_stream.load_topic_stream(spark, read_topic_stream(spark, str(staged), max_files_per_trigger=1),
                                          store_root, checkpoint)
    assert len(store.log.committed()) == 4
    for s in SALES_STAR:
        assert _table_rows(store.table(s.name)) == expected[s.name], s.name

    # A full replay from the earliest record with a new checkpoint changes nothing.
    replayed = star_stream.load_topic_stream(spark, read_topic_stream(spark, topic), store_root,
                                             str(tmp_path / "ckpt2"))
    for s in SALES_STAR:
        assert _table_rows(replayed.table(s.name)) == expected[s.name], s.name
    rejects = {(r.msg_partition, r.msg_offset, r.reason) for r in replayed.quarantine().collect()}
    assert rejects == {tuple(r) for r in jobs.reject_bad_records(spark, odd_dir).collect()}


def test_topic_monitor_across_batches(spark, odd_dir, split_topic, tmp_path):
    topic = os.path.join(split_topic, "all")
    log = topic_streams.monitor_topic(spark, read_topic_stream(spark, topic, max_files_per_trigger=1),
                                      str(tmp_path / "out"), str(tmp_path / "ckpt"))
    late = _table_rows(topic_streams.read_late(log))
    assert late == _table_rows(jobs.late_messages(spark, odd_dir))
    archive = topic_streams.read_archive(log)
    assert archive.count() == archive.select("msg_partition", "msg_offset").distinct().count()
    assert archive.count() == jobs.topic(spark, odd_dir).select("msg_partition", "msg_offset").distinct().count()
    counts = _table_rows(topic_streams.read_file_counts(log))
    batch_counts = jobs.message_counts_per_file(spark, odd_dir).drop("resent")
    assert counts == _table_rows(batch_counts)
    hourly = topic_streams.read_hourly(log)
    assert hourly.agg(F.sum("late")).first()[0] == len(late)
    assert hourly.agg(F.sum("records")).first()[0] == archive.count()


def test_stream_daily_revenue_equals_batch(spark, odd_dir, split_topic, tmp_path):
    topic = os.path.join(split_topic, "all")
    store = star_stream.load_topic_stream(spark, read_topic_stream(spark, topic, max_files_per_trigger=1),
                                          str(tmp_path / "star"), str(tmp_path / "ckpt"), with_daily_revenue=True)
    expected = _table_rows(jobs.daily_revenue(spark, odd_dir))
    assert _table_rows(star_stream.current_daily_revenue(store)) == expected
    replayed = star_stream.load_topic_stream(spark, read_topic_stream(spark, topic), str(tmp_path / "star"),
                                             str(tmp_path / "ckpt2"), with_daily_revenue=True)
    assert _table_rows(star_stream.current_daily_revenue(replayed)) == expected


def test_compaction_between_batches_changes_no_table(spark, odd_dir, split_topic, tmp_path):
    """Compacted after the first batch, after the third, twice at the end, and broken off once on the way."""
    topic, staged, root, checkpoint = os.path.join(split_topic, "all"), tmp_path / "staged", str(tmp_path / "star"), str(tmp_path / "ckpt")
    expected = {s.name: _table_rows(build_table(topic_records(jobs.topic(spark, odd_dir)), s)) for s in SALES_STAR}
    staged.mkdir()
    files = sorted(f for f in os.listdir(topic) if f.endswith(".parquet"))
    for k, name in enumerate(reversed(files)):  # the latest records first, so that later batches bring older ones
        shutil.copy(os.path.join(topic, name), staged / name)
        store = star_stream.load_topic_stream(spark, read_topic_stream(spark, str(staged)), root, checkpoint, with_daily_revenue=True)
        if k in (0, 2):
            before = {s.name: _table_rows(store.table(s.name)) for s in SALES_STAR}
            broken = star_stream.StarStore(spark, root, "other")
            broken.log._write("fact_sales", store.table("fact_sales", keep_order=True).limit(1), broken.log.generation() + 1, "compacted")
            assert _table_rows(store.table("fact_sales")) == before["fact_sales"]
            star_stream.compact(store)
            assert len(store.log.committed()) == 1 and store.log.is_committed(k) and not store.log.is_committed(k + 1)
            assert {s.name: _table_rows(store.table(s.name)) for s in SALES_STAR} == before
    for _ in range(2):
        star_stream.compact(store)
        assert {s.name: _table_rows(store.table(s.name)) for s in SALES_STAR} == expected
    rejects = {(r.msg_partition, r.msg_offset, r.reason) for r in store.quarantine().collect()}
    assert rejects == {tuple(r) for r in jobs.reject_bad_records(spark, odd_dir).collect()}
    assert _table_rows(star_stream.current_daily_revenue(store)) == _table_rows(jobs.daily_revenue(spark, odd_dir))
    assert _table_rows(jobs.star_compaction(spark, odd_dir)) == expected["fact_sales"]


def test_history_stream_puts_late_records_in_their_place(spark, odd_dir, split_topic, tmp_path):
    """The latest records come first; after every batch the stored history is that of the records read so far."""
    topic, staged = os.path.join(split_topic, "all"), tmp_path / "staged"
    staged.mkdir()
    for k, name in enumerate(sorted((f for f in os.listdir(topic) if f.endswith(".parquet")), reverse=True)):
        shutil.copy(os.path.join(topic, name), staged / name)
        log = history_stream.load_history_stream(spark, read_topic_stream(spark, str(staged)), str(tmp_path / "history"), str(tmp_path / "ckpt"))
        expected = _table_rows(customer_history(read_topic(spark, str(staged))))
        assert _table_rows(history_stream.read_history(log)) == expected
        if k == 1:
            history_stream.compact_history(log)
            assert _table_rows(history_stream.read_history(log)) == expected
    assert expected == _table_rows(jobs.customer_history(spark, odd_dir))


def test_first_batches_without_a_loadable_record(spark, tmp_path):
    """Made-up messages, the first of which cannot be stored."""
    columns = "msg_partition int, msg_offset bigint, msg_timestamp timestamp, msg_key string, msg_value string"
    message = lambda k, value: (0, k, datetime(2026, 6, 1, 0, 0, k), None, value)
    (tmp_path / "empty").mkdir()
    load = lambda: star_stream.load_topic_stream(spark, read_topic_stream(spark, str(tmp_path / "topic")), str(tmp_path / "star"),
                                                 str(tmp_path / "ckpt"), with_daily_revenue=True)
    for k, (value, days) in enumerate([("{broken", 0), ("{broken", 0), ('{"id": "1", "sale_date": "1/2/2024", "sale_total_price": "3.00"}', 1)]):
        spark.createDataFrame([message(k, value)], columns).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        assert star_stream.current_daily_revenue(load()).count() == days
    none = star_stream.load_topic_stream(spark, read_topic_stream(spark, str(tmp_path / "empty")), str(tmp_path / "star2"),
                                         str(tmp_path / "ckpt2"), with_daily_revenue=True)
    assert star_stream.current_daily_revenue(none).count() == 0 == none.table("fact_sales").count()
    star_stream.compact(none)
    assert none.table("fact_sales").count() == 0
    records = topic_records(spark.createDataFrame([message(0, "{broken"), message(1, '{"id": "1"}'), message(2, None)], columns))
    assert load_in_batches(spark, records, star_stream.StarStore(spark, str(tmp_path / "steps"), "w"), 1).table("fact_sales").count() == 1


def test_topic_monitor_with_offsets_out_of_order_and_a_restart(spark, odd_dir, tmp_path):
    """Files whose offsets go down, and a stop between them, give what one batch gives."""
    rows = jobs.topic(spark, odd_dir).toPandas().sort_values(["msg_offset", "msg_partition"], ascending=False)
    size = len(rows) // 3 + 1
    one, many, first = tmp_path / "one", tmp_path / "many", tmp_path / "first"
    for folder in (one, many):
        folder.mkdir()
    rows.to_parquet(one / "all.parquet", coerce_timestamps="us")
    logs = []
    for k in range(3):
        rows[k * size:(k + 1) * size].to_parquet(many / f"{k}.parquet", coerce_timestamps="us")
        log = topic_streams.monitor_topic(spark, read_topic_stream(spark, str(many)), str(first / "out"), str(first / "ckpt"))
    logs = [log, topic_streams.monitor_topic(spark, read_topic_stream(spark, str(one)), str(tmp_path / "out"), str(tmp_path / "ckpt"))]
    for read in (topic_streams.read_archive, topic_streams.read_file_counts, topic_streams.read_hourly, topic_streams.read_late):
        several, single = (_table_rows(read(log)) for log in logs)
        assert several == single and several


def test_streams_without_rows_keep_their_columns(spark, tmp_path):
    from starloom.streaming.batchlog import BatchLog
    log = BatchLog(spark, str(tmp_path / "none"), "w")
    assert topic_streams.read_late(log).columns == ["msg_partition", "msg_offset", "msg_timestamp", "lateness_seconds"]
    for read in (topic_streams.read_archive, topic_streams.read_file_counts, topic_streams.read_hourly):
        assert read(log).count() == 0
    store = star_stream.StarStore(spark, str(tmp_path / "star"), "w")
    assert store.quarantine().columns == ["msg_partition", "msg_offset", "msg_timestamp", "reason", "msg_value"]


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_of_one_file_or_many(spark, small_dir, tmp_path, parts):
    """Parts of 1 is a single file; otherwise each table is a folder of part files."""
    tables = small_dir
    if parts > 1:
        tables = str(tmp_path)
        for name in ("sale_messages", "mock_files"):
            spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(parts).write.parquet(f"{tables}/{name}.parquet")
    sent = spark.read.parquet(f"{small_dir}/sale_messages.parquet").count()
    assert jobs.topic_stream_source(spark, tables).count() == sent > 0
    loaded = jobs.csv_stream_star_load(spark, tables)
    assert loaded.count() == jobs.batch_star_load(spark, small_dir).count() > 0
