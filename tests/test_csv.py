"""The CSV drop folder: selection, record splitting, header binding, encoding, publishing and loading."""

import csv
import datetime
import io
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.incremental import load_in_batches
from starloom.operators.records import topic_records
from starloom.operators.star import SALES_STAR, build_table
from starloom.sinks.topic_sink import publish_to_folder
from starloom.sources import dropfolder
from starloom.sources.topic import read_topic
from starloom.streaming.star_stream import StarStore
from tests import model

HEADER = ",".join(model.SALE_FIELDS)


def _row(**cells):
    return ",".join(cells.get(f, "") for f in model.SALE_FIELDS)


def _files_df(spark, files):
    ts = datetime.datetime(2026, 6, 1)
    rows = [(n, ts + datetime.timedelta(hours=i), b) for i, (n, b) in enumerate(files)]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp, body string")


def test_selection_order_and_failure(spark):
    files = _files_df(spark, [(n, HEADER + "\n") for n in (
        "MOCK_DATA (2).csv", "MOCK_DATA (10).csv", "MOCK_DATA (1).csv", "MOCK_DATA (copy).csv",
        "MOCK_DATA.csv", "notes.txt", "mock_data (3).csv", "MOCK_DATA (4).csv)")])
    selected = dropfolder.select_files(files)
    got = sorted(tuple(r) for r in dropfolder.with_send_order(selected, selected).select("file_name", "file_index", "send_order").collect())
    assert got == [("MOCK_DATA (1).csv", 1, 1), ("MOCK_DATA (10).csv", 10, 2), ("MOCK_DATA (2).csv", 2, 3),
                   ("MOCK_DATA (copy).csv", 0, 4)]
    none = _files_df(spark, [("MOCK_DATA.csv", HEADER + "\n"), ("notes.txt", "x")])
    with pytest.raises(ValueError):
        dropfolder.require_files(dropfolder.select_files(none))


def test_record_splitting_and_binding(spark):
    # Made-up files exercising quoting, line ends, ragged rows, a byte-order mark and reordered headers.
    reordered = ["sale_date", "id"] + [f for f in model.SALE_FIELDS if f not in ("id", "sale_date")]
    body_a = (
        HEADER + "\r\n"
        + _row(id="1", customer_first_name='"Smith, Ann"', product_description='"say ""hi""\nthere"') + "\r\n"
        + "\r\n"
        + _row(id="2", store_name="back\\") + "\r\n"
        + "3,1/2/2021\r\n"
        + _row(id="4") + ",extra1,extra2\r\n"
    )
    body_b = "﻿" + ",".join(reordered + ["loyalty_note"]) + "\n" + "5/6/2021,9," + ",".join(
        ["Ünal "] + [""] * (len(reordered) - 3)) + ",gold\n"
    files = _files_df(spark, [("MOCK_DATA (1).csv", body_a), ("MOCK_DATA (2).csv", body_b)])
    sel = dropfolder.select_files(files)
    recs = {(r.file_name, r.row_in_file): r for r in dropfolder.csv_records(sel).collect()}
    a1 = recs[("MOCK_DATA (1).csv", 1)]
    assert a1.customer_first_name == "Smith, Ann"
    assert a1.product_description == 'say "hi"\nthere'
    assert a1.sale_date is None
    assert recs[("MOCK_DATA (1).csv", 2)].store_name == "back\\"
    short = recs[("MOCK_DATA (1).csv", 3)]
    assert (short.id, short.sale_date, short.sale_customer_id) == ("3", "1/2/2021", None)
    assert recs[("MOCK_DATA (1).csv", 4)].id == "4"
    b1 = recs[("MOCK_DATA (2).csv", 1)]
    assert (b1.id, b1.sale_date, b1.sale_customer_id) == ("9", "5/6/2021", "Ünal ")
    assert len(recs) == 5

    checks = {r.file_name: r for r in dropfolder.header_check(sel).collect()}
    a, b = checks["MOCK_DATA (1).csv"], checks["MOCK_DATA (2).csv"]
    assert (a.missing, a.extra, a.has_bom, a.crlf, a.records, a.short_records, a.long_records) == (
        [], [], False, True, 4, 1, 1)
    assert (b.missing, b.extra, b.has_bom, b.crlf, b.records) == ([], ["loyalty_note"], True, False, 1)

    values = {(r.file_name, r.row_in_file): json.loads(r.value) for r in
              dropfolder.json_messages(sel).collect()}
    v = values[("MOCK_DATA (1).csv", 3)]
    assert v["id"] == "3" and v["sale_customer_id"] is None
    assert v["stream_file_index"] == 1 and v["stream_sale_id"] == 1000003
    assert values[("MOCK_DATA (2).csv", 1)]["loyalty_note"] == "gold"
    assert values[("MOCK_DATA (2).csv", 1)]["sale_customer_id"] == "Ünal "


def test_files_reach_python_line_by_line(spark):
    """Made-up files: line breaks in quotes and of each kind, an open quote at the end, and files without a record or a line."""
    bodies = ["\ufeffid,note\r\n1,\"a\nb\r\nc\"\r\n\r\n2,x", "id\r1\r2\n3\n", "\n\nid,note\n1,\"open\n", "id\n", "", None]
    files = _files_df(spark, [(f"MOCK_DATA ({k}).csv", body) for k, body in enumerate(bodies)])
    batches = [dropfolder._lines(files.coalesce(1)).toPandas()]
    assert batches[0]["line"].str.count("\n").max() == 1
    whole = [[r for r in csv.reader(io.StringIO((b or "").removeprefix("\ufeff"), newline="")) if r] for b in bodies]
    assert [[*dropfolder._rows(lines)] for _, _, lines in dropfolder._files(iter(batches))] == whole
    assert {(r.file_name, r.records, r.crlf) for r in dropfolder.header_check(files).collect()} == {
        (f"MOCK_DATA ({k}).csv", max(0, len(rows) - 1), k == 0) for k, rows in enumerate(whole)}


def test_carriage_returns_alone_end_lines(spark):
    """A made-up file with all three line ends reaches Python line by line, and its header line does not end in CR LF."""
    files = _files_df(spark, [("MOCK_DATA (1).csv", "id,note\r1,\"a\rb\"\r\r\n2,x\n3,y\r")])
    lines = [r.line for r in dropfolder._lines(files).orderBy("place").collect()]
    assert lines == ["id,note\r", '1,"a\r', 'b"\r', "\r\n", "2,x\n", "3,y\r", ""]
    assert [r.cells for r in dropfolder.split_records(files, ("id", "note")).orderBy("row_in_file").collect()] == [
        ["1", "a\rb"], ["2", "x"], ["3", "y"]]
    assert [(r.records, r.crlf) for r in dropfolder.header_check(files).collect()] == [(3, False)]


def _model_messages(tables_dir):
    """Messages the producer sends for the drop folder, in send order, from Python's csv reader."""
    files = pd.read_parquet(os.path.join(tables_dir, "mock_files.parquet"))
    names = sorted(n for n in files.file_name if n.startswith("MOCK_DATA") and n.endswith(".csv") and "(" in n)
    bodies = dict(zip(files.file_name, files.body))
    out = []
    for order, name in enumerate(names):
        import re
        m = re.search(r"\(([0-9]+)\)", name)
        index = int(m.group(1)) if m else 0
        body = bodies[name].removeprefix("﻿")
        reader = csv.DictReader(io.StringIO(body, newline=""))
        for n, rec in enumerate(reader, start=1):
            rid = (rec.get("id") or "").strip()
            num = int(rid) if re.fullmatch(r"[+-]?[0-9]+", rid) else 0
            fields = {k: v for k, v in rec.items() if k in model.SALE_FIELDS and v is not None}
            fields["stream_file_index"] = str(index)
            fields["stream_sale_id"] = str(index * 1_000_000 + num)
            out.append(((order, n), fields))
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_batch_star_load_matches_model(spark, data_root, which, tmp_path):
    tables_dir = os.path.join(data_root, which)
    msgs = _model_messages(tables_dir)
    expected = {n: {} for n in ("dim_date", "dim_customer", "dim_seller", "dim_product", "dim_store",
                                "dim_supplier", "fact_sales")}
    for _, f in sorted(msgs, key=lambda m: m[0]):
        if model.reason(None, f):
            continue
        for name, key, row in model.rows_of(f, model.typed(f)):
            if name == "dim_date" and key in expected[name]:
                continue
            expected[name][key] = row
    jobs.batch_star_load(spark, tables_dir, out_dir=str(tmp_path / "star"))
    store = StarStore(spark, str(tmp_path / "star"), "batch")
    for name, rows in expected.items():
        got = [tuple(r) for r in store.table(name).collect()]
        assert model.norm_rows(got) == model.norm_rows(rows.values()), name


def test_publish_round_trip(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "odd")
    topic = str(tmp_path / "topic")
    msgs = jobs.csv_to_topic(spark, tables_dir, topic_dir=topic)
    sent = {r.value for r in msgs.collect()}
    back = read_topic(spark, topic).collect()
    assert {r.msg_value for r in back} == sent and len(back) == len(sent)
    for part in {r.msg_partition for r in back}:
        offsets = sorted(r.msg_offset for r in back if r.msg_partition == part)
        assert offsets == list(range(len(offsets)))
    files = jobs._drop_files(spark, tables_dir)
    more = dropfolder.with_send_order(dropfolder.json_messages(files), files)
    assert publish_to_folder(spark, more, topic) == len(sent)
    again = read_topic(spark, topic).groupBy("msg_partition").agg(F.count("*").alias("n"), F.max("msg_offset").alias("m"))
    assert all(r.m == r.n - 1 for r in again.collect())


@pytest.mark.parametrize("batch_records,limit", [(1, 3), (7, 15), (100000, None)])
def test_incremental_batches_equal_one_shot(spark, data_root, tmp_path, batch_records, limit):
    tables_dir = os.path.join(data_root, "odd")
    topic = jobs.topic(spark, tables_dir)
    if limit:
        topic = topic.orderBy("msg_timestamp", "msg_partition", "msg_offset").limit(limit)
    distinct = topic.dropDuplicates(["msg_partition", "msg_offset"])
    records = topic_records(distinct)
    store = load_in_batches(spark, records, StarStore(spark, str(tmp_path / "s"), "b"), batch_records)
    assert len(store.log.committed()) == -(-distinct.count() // batch_records)
    for s in SALES_STAR:
        expected = model.norm_rows([tuple(r) for r in build_table(topic_records(topic), s).collect()])
        assert model.norm_rows([tuple(r) for r in store.table(s.name).collect()]) == expected, s.name


def test_star_through_the_topic_equals_the_batch_load(spark, small_dir, tmp_path):
    """All seven tables agree, also after the whole folder is published and loaded once more."""
    from starloom import jobs
    from starloom.operators.star import SALES_STAR
    from starloom.streaming.star_stream import StarStore

    jobs.batch_star_load(spark, small_dir, str(tmp_path / "batch"))
    batch = StarStore(spark, str(tmp_path / "batch"), "batch")
    for _ in range(2):
        streamed = jobs.load_star_through_topic(spark, small_dir, str(tmp_path / "path"))
        for spec in SALES_STAR:
            one, other = streamed.table(spec.name), batch.table(spec.name)
            assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty(), spec.name


def test_no_shuffle_carries_a_file(spark, small_dir):
    """Not even where Spark may broadcast nothing."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.csv_records, jobs.json_encode, jobs.file_provenance, jobs.global_sale_id):
            assert "Exchange" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_send_order_never_gathers_the_records(spark):
    """Not even where Spark takes them for less than the files' names, as it may with a well compressed drop folder."""
    files = spark.range(1, 101).select(F.format_string("MOCK_DATA (%d).csv", "id").alias("file_name"))
    records = spark.range(1).select(F.lit("MOCK_DATA (2).csv").alias("file_name"), F.col("id").alias("row_in_file"))
    ordered = dropfolder.with_send_order(records, files)
    assert "BuildLeft" not in ordered._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in ordered.collect()] == [("MOCK_DATA (2).csv", 0, 13)]


def test_latest_modified_file_wins_the_stream(spark, tmp_path):
    """Files are made up for the test. The first by name is the last modified, by a microsecond."""
    from starloom.streaming.csv_stream import file_table_stream, load_drop_folder_stream

    at = datetime.datetime(2026, 6, 1)
    rows = [("MOCK_DATA (1).csv", at + datetime.timedelta(microseconds=1), f"{HEADER}\n{_row(id='1000007', sale_quantity='5')}\n"),
            ("MOCK_DATA (2).csv", at, f"{HEADER}\n{_row(id='7', sale_quantity='6')}\n")]
    spark.createDataFrame(rows, "file_name string, modified_at timestamp, body string").write.parquet(str(tmp_path / "in" / "files.parquet"))

    def load():
        stream = file_table_stream(spark, str(tmp_path / "in" / "files.parquet"), "*")
        store = load_drop_folder_stream(spark, stream, str(tmp_path / "star"), str(tmp_path / "checkpoint"))
        return store, [(r.sale_id, r.sale_quantity) for r in store.table("fact_sales").collect()]

    store, facts = load()
    assert facts == [(2000007, 5)]
    batches = store.log.committed()
    store, facts = load()
    assert facts == [(2000007, 5)] and store.log.committed() == batches


@pytest.mark.parametrize("job", ["csv_records", "json_encode", "global_sale_id", "csv_header_check"])
def test_no_python_step_takes_a_whole_file(spark, small_dir, job):
    plan = getattr(jobs, job)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "MapInPandas" in line]
    assert steps and all("line#" in step and "body#" not in step for step in steps)
