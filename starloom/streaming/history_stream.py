"""The history of customers, kept current while the topic streams in.

A late record takes its place by arrival order, not by when it was read: it can split a run of unchanged attributes, make
one start earlier or form a new one. Where a split run goes on depends on single records, so their times and attributes are kept.
Each batch works out anew the history of the customers that it names and writes it beside the earlier ones; a customer's history is
the one written last. Batches are committed as a whole, so a restart or a replay changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.history import customer_records, customer_runs
from starloom.operators.star import ORDER_COL
from starloom.streaming.batchlog import BatchLog, Commits, writer_id
from starloom.streaming.star_stream import run_available

RECORDS = "customer_records"
HISTORY = "customer_history"
WRITTEN = "_written"


def history_loader(log: BatchLog):
    """A ``foreachBatch`` function that brings the stored history up to date with each micro-batch."""

    def load(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        fresh = customer_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            log.write(RECORDS, fresh, batch_id)
            records = log.read(RECORDS, also=batch_id)
            if records is not None:
                touched = fresh.select("customer_id").distinct()
                # A record may come again in a later batch.
                known = records.join(touched, "customer_id", "left_semi").dropDuplicates(["customer_id", ORDER_COL])
                log.write(HISTORY, customer_runs(known).withColumn(WRITTEN, F.lit(batch_id).cast("long")), batch_id)
            log.commit(batch_id)
        finally:
            fresh.unpersist()

    return load


def _current(log: BatchLog, commits: Commits | None = None) -> DataFrame | None:
    rows = log.read(HISTORY, commits=commits)
    if rows is None:
        return None
    last = rows.groupBy("customer_id").agg(F.max(WRITTEN).alias(WRITTEN))
    return rows.join(last, ["customer_id", WRITTEN], "left_semi")


def read_history(log: BatchLog) -> DataFrame:
    """One row per run of unchanged attributes of each customer, over all records read so far."""
    rows = _current(log)
    if rows is None:
        columns = "customer_id int, version int, first_name string, last_name string, age int, email string, country string, " \
                  "postal_code string, pet_type string, pet_name string, pet_breed string, valid_from timestamp, valid_to timestamp, is_current boolean"
        return log.spark.createDataFrame([], columns)
    return rows.drop(WRITTEN)


def compact_history(log: BatchLog) -> None:
    """Replace all batches by one that holds each record once and each customer's current history."""

    def records(commits: Commits) -> DataFrame | None:
        rows = log.read(RECORDS, commits=commits)
        return None if rows is None else rows.dropDuplicates(["customer_id", ORDER_COL])

    log.compact({RECORDS: records, HISTORY: lambda commits: _current(log, commits)})


def load_history_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> BatchLog:
    """Bring the history at ``root`` up to date with everything the stream has now."""
    log = BatchLog(spark, root, writer_id(checkpoint))
    run_available(stream, history_loader(log), checkpoint)
    return log
