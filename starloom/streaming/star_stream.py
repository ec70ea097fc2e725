"""Loading the star from a stream of records, one committed micro-batch at a time.

Each micro-batch is typed once and persisted, reduced to its latest row per key
for each of the seven tables, and written as that batch's delta; rejected
records go to the quarantine of the same batch. The commit marker makes the
batch visible. A table is read as the latest row per key over all committed
deltas, which is associative and idempotent: the result does not depend on how
records fall into batches, on restarts, or on a full replay from the earliest
record.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starloom.concurrency import run_all
from starloom.operators.star import DIMENSIONS, FACT_SALES, ORDER_COL, SALES_STAR, SPECS, Star, TableSpec, build_table, latest
from starloom.streaming.batchlog import BATCH_COL, BatchLog, Commits

QUARANTINE = "quarantine"
TOPIC_REJECTS = "msg_partition int, msg_offset bigint, msg_timestamp timestamp, reason string, msg_value string"
QUARANTINE_COLUMNS = ("msg_partition", "msg_offset", "msg_timestamp", "reason", "msg_value")


class StarStore:
    """The seven star tables kept as committed batch deltas under one folder."""

    def __init__(self, spark: SparkSession, root: str, writer: str = "batch"):
        self.log = BatchLog(spark, root, writer)
        self.spark = spark

    def write_batch(self, batch_id: int, records: DataFrame, quarantine: DataFrame | None = None) -> None:
        """Write one batch of typed records (with ``_order`` and ``_reason``), not yet committed.

        The tables are written concurrently; ``commit`` makes the batch visible
        only once all of them are written, so a reader never sees a fact
        without its dimension rows.
        """
        writes = [
            (lambda spec=spec: self.log.write(spec.name, build_table(records, spec, keep_order=True), batch_id))
            for spec in DIMENSIONS + (FACT_SALES,)
        ]
        if quarantine is not None:
            writes.append(lambda: self.log.write(QUARANTINE, quarantine, batch_id))
        run_all(writes)

    def write_batches(self, records: DataFrame) -> None:
        """Write several batches as ``write_batch`` would one after the other, with one job for each table.

        The column ``_batch`` of ``records`` holds the id of each record's batch.
        """
        def of_batches(spec: TableSpec) -> TableSpec:
            return replace(spec, key=(BATCH_COL, *spec.key), columns=((BATCH_COL, BATCH_COL, LongType()), *spec.columns))

        run_all([lambda spec=spec: self.log.write_batches(spec.name, build_table(records, of_batches(spec), keep_order=True))
                 for spec in SALES_STAR])

    def commit(self, batch_id: int) -> None:
        self.log.commit(batch_id)

    def table(self, name: str, keep_order: bool = False, also: int | None = None,
              commits: Commits | None = None) -> DataFrame:
        """Current rows of a table; ``also`` includes the batch being written."""
        spec = SPECS[name]
        rows = self.log.read(name, also=also, commits=commits)
        if rows is None:
            return self.spark.createDataFrame([], spec.schema())
        return latest(rows, spec, keep_order=keep_order)

    def star(self) -> Star:
        """All seven tables as of one commit list, so they form one consistent star."""
        commits = self.log.commits()
        return Star(**{s.name: self.table(s.name, commits=commits) for s in SALES_STAR})

    def batches(self, batch_ids: Collection[int]) -> Star:
        """The rows that these batches wrote, committed or not, each with its batch's key in ``_batch``."""
        return Star(**{s.name: self._batch_rows(s, batch_ids) for s in SALES_STAR})

    def _batch_rows(self, spec: TableSpec, batch_ids: Collection[int]) -> DataFrame:
        rows = self.log.read(spec.name, only=batch_ids, keep_batch=True)
        return self.spark.createDataFrame([], spec.schema().add(BATCH_COL, "string")) if rows is None else rows

    def quarantine(self) -> DataFrame:
        """The rejected records, each once: by position if they came from a topic, else by file and row."""
        rows = self.log.read(QUARANTINE, empty=TOPIC_REJECTS)
        return rows.dropDuplicates([c for c in ("msg_partition", "msg_offset", "file_name", "row_in_file") if c in rows.columns])


def star_batch_loader(store: StarStore, to_records: Callable[[DataFrame], DataFrame],
                      quarantine: Callable[[DataFrame], DataFrame] | None = None,
                      after: Callable[[int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that loads each micro-batch into ``store``.

    ``to_records`` types a raw micro-batch (adding ``_order`` and ``_reason``);
    ``quarantine`` selects the rejected rows to keep; ``after`` runs once the
    batch's tables are written and before its commit (for example to refresh a
    report that must change together with the tables).
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        if store.log.is_committed(batch_id):
            return  # stopped between this store's commit and the stream's own: the tables are complete and visible
        records = to_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects = quarantine(records) if quarantine is not None else None
            store.write_batch(batch_id, records, rejects)
        finally:
            records.unpersist()
        if after is not None:
            after(batch_id)
        store.commit(batch_id)

    return load


def topic_quarantine(records: DataFrame) -> DataFrame:
    """Rejected topic records of a batch, each position once, with reason and raw value."""
    rejected = records.select(
        "msg_partition", "msg_offset", "msg_timestamp", F.col("_reason").alias("reason"), "msg_value"
    ).dropDuplicates(["msg_partition", "msg_offset"])
    return rejected.where(F.col("reason").isNotNull())


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``process`` over everything the stream has now, then stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


DAILY_DELTAS = "daily_revenue_deltas"
DAILY_DELTA_COLUMNS = "date_key int, sales bigint, quantity bigint, quantity_n bigint, revenue decimal(38,2), revenue_n bigint"


def daily_revenue_delta(store: StarStore, batch_id: int) -> DataFrame:
    """Change in revenue per sale date caused by one batch's facts.

    Only the sale ids the batch names are looked at: their winners before the
    batch are subtracted and their winners after it added, so a sale that
    moves to another date leaves its old date, and a replayed record (which
    changes no winner) adds nothing. Rows: date_key, sales, quantity and its
    count of non-null values, revenue and its count of non-null values.
    """
    cols = FACT_SALES.names + [ORDER_COL]
    before = store.log.read(FACT_SALES.name, without=batch_id)
    batch = store.log.read(FACT_SALES.name, only=batch_id)
    if batch is None:  # nothing but rejected records so far
        return store.spark.createDataFrame([], DAILY_DELTA_COLUMNS)
    touched = before.join(batch.select("sale_id"), "sale_id", "left_semi").select(*cols) \
        if before is not None else None
    after_rows = batch.select(*cols) if touched is None else touched.unionByName(batch.select(*cols))
    new = latest(after_rows, FACT_SALES).withColumn("_sign", F.lit(1))
    parts = new
    if touched is not None:
        parts = parts.unionByName(latest(touched, FACT_SALES).withColumn("_sign", F.lit(-1)))
    sign = F.col("_sign")
    return parts.groupBy("date_key").agg(
        F.sum(sign).alias("sales"),
        F.sum(sign * F.col("sale_quantity")).alias("quantity"),
        F.sum(F.when(F.col("sale_quantity").isNotNull(), sign)).alias("quantity_n"),
        F.sum(sign * F.col("sale_total_price")).cast("decimal(38,2)").alias("revenue"),
        F.sum(F.when(F.col("sale_total_price").isNotNull(), sign)).alias("revenue_n"),
    )


def load_topic_stream(spark: SparkSession, stream: DataFrame, store_root: str, checkpoint: str,
                      with_daily_revenue: bool = False, compact_every: int | None = None) -> StarStore:
    """Load a topic stream into the star store at ``store_root`` until it has no more data.

    Rejected records go to the store's quarantine and the stream keeps going.
    With ``with_daily_revenue`` each batch also writes its change to revenue
    per sale date, committed together with the batch's tables. With ``compact_every``
    the store is compacted after that many batches, time and again.
    """
    from starloom.operators.records import topic_records
    from starloom.streaming.batchlog import writer_id

    store = StarStore(spark, store_root, writer_id(checkpoint))
    after = None
    if with_daily_revenue:
        def after(batch_id: int) -> None:
            store.log.write(DAILY_DELTAS, daily_revenue_delta(store, batch_id), batch_id)
    loader = star_batch_loader(store, topic_records, topic_quarantine, after)

    def load(batch: DataFrame, batch_id: int) -> None:
        loader(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(store)

    run_available(stream, load, checkpoint)
    return store


def _summed(deltas: DataFrame) -> DataFrame:
    counted = [F.sum(c).alias(c) for c in ("sales", "quantity", "quantity_n", "revenue_n")]
    return deltas.groupBy("date_key").agg(*counted, F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def current_daily_revenue(store: StarStore) -> DataFrame:
    """Revenue per sale date over the current facts: the sum of all committed batch deltas."""
    from starloom.plans.reports import REVENUE, date_of

    totals = _summed(store.log.read(DAILY_DELTAS, empty=DAILY_DELTA_COLUMNS))
    return totals.where(F.col("sales") > 0).select(
        date_of(F.col("date_key")).alias("full_date"), F.col("sales").cast("bigint").alias("sales"),
        F.when(F.col("quantity_n") > 0, F.col("quantity")).cast("bigint").alias("quantity"),
        F.when(F.col("revenue_n") > 0, F.col("revenue")).cast(REVENUE).alias("revenue"),
    )


def compact(store: StarStore) -> None:
    """Replace the store's batches by one with the current rows of all tables, in one commit.

    Reads then take as long as for one batch, whatever was loaded before. The rows keep their order column, so that loading goes on
    from the same checkpoint as if nothing had happened, late records included. Quarantined records and
    changes of daily revenue are kept too.
    """

    def rows(name: str) -> Callable[[Commits], DataFrame | None]:
        return lambda commits: store.log.read(name, commits=commits)

    def summed(commits: Commits) -> DataFrame | None:
        deltas = store.log.read(DAILY_DELTAS, commits=commits)
        return None if deltas is None else _summed(deltas)

    def current(spec: TableSpec) -> Callable[[Commits], DataFrame | None]:
        def latest_rows(commits: Commits) -> DataFrame | None:
            stored = store.log.read(spec.name, commits=commits)
            return None if stored is None else latest(stored, spec, keep_order=True)
        return latest_rows

    store.log.compact({spec.name: current(spec) for spec in SALES_STAR} | {QUARANTINE: rows(QUARANTINE), DAILY_DELTAS: summed})
