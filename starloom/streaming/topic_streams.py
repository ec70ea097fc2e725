"""Streams over the raw topic: archive, running counts per file, hourly rates and late records.

All of them see each (msg_partition, msg_offset) once, in whatever order the
topic's files bring them. The positions seen are kept as a narrow table, and a
micro-batch is checked against those of its own offset range only: none, where
a partition arrives in order. Whether a record is late depends on all records
with lower offsets, some of which may come in a later batch, so lateness is derived
from the positions when it is read. No watermark applies: late records are never dropped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import lenient_bigint
from starloom.operators.history import OFFSET_BLOCK
from starloom.operators.records import topic_records
from starloom.operators.sequences import prior_running_max
from starloom.streaming.batchlog import BatchLog

POSITION = ["msg_partition", "msg_offset"]
POSITIONS = "positions"
ARCHIVE = "archive"
FILE_COUNTS = "file_counts"
FILE_SALE_IDS = "file_sale_ids"
RATES = "rates"
ALL_OUTPUTS = (ARCHIVE, FILE_COUNTS, RATES)
ARCHIVE_COLUMNS = "msg_partition int, msg_offset bigint, msg_timestamp timestamp, msg_value string, arrival_date date"
POSITION_COLUMNS = "msg_partition int, msg_offset bigint, msg_timestamp timestamp, rejected boolean"


def utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts):
    """A timestamp cut to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def new_positions(log: BatchLog, batch: DataFrame, batch_id: int) -> DataFrame:
    """The batch's records at positions not seen before, each position once."""
    positions = batch.dropDuplicates(POSITION)
    seen = log.read(POSITIONS, without=batch_id)
    low, high = batch.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    if seen is None or low is None:
        return positions
    return positions.join(seen.where(F.col("msg_offset").between(low, high)).select(*POSITION), POSITION, "left_anti")


def topic_monitor(log: BatchLog, outputs: tuple[str, ...] = ALL_OUTPUTS):
    """A ``foreachBatch`` function that writes the chosen monitor outputs for each micro-batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        fresh = new_positions(log, batch, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if ARCHIVE in outputs:
                log.write(ARCHIVE, fresh.withColumn("arrival_date", utc_date(F.col("msg_timestamp"))), batch_id,
                          partition_by=("arrival_date",))
            if FILE_COUNTS in outputs:
                # Flags are aggregated, not filtered on, so the JSON decoding runs once per record.
                recs = topic_records(fresh).select(
                    lenient_bigint("stream_file_index").alias("stream_file_index"), "sale_id",
                    (~F.col("_null_value") & ~F.col("_malformed")).alias("_ok"),
                )
                counts = recs.groupBy("stream_file_index").agg(F.count_if("_ok").alias("records"))
                log.write(FILE_COUNTS, counts.where(F.col("records") > 0), batch_id)
                log.write(FILE_SALE_IDS, recs.distinct().where("_ok").drop("_ok"), batch_id)
            if RATES in outputs:
                checked = topic_records(fresh).withColumn("rejected", F.col("_reason").isNotNull())
            else:
                checked = fresh.withColumn("rejected", F.lit(None).cast("boolean"))
            log.write(POSITIONS, checked.select(*POSITION, "msg_timestamp", "rejected"), batch_id)
            log.commit(batch_id)
        finally:
            fresh.unpersist()

    return process


def with_latest_before(positions: DataFrame) -> DataFrame:
    """Add ``_prior`` (latest timestamp at lower offsets of the partition) and ``_late``."""
    block = F.floor(F.col("msg_offset") / F.lit(OFFSET_BLOCK))
    scanned = prior_running_max(positions, ["msg_partition"], "msg_offset", "msg_timestamp", block, out="_prior")
    return scanned.withColumn("_late", F.coalesce(F.col("msg_timestamp") < F.col("_prior"), F.lit(False)))


def read_archive(log: BatchLog) -> DataFrame:
    return log.read(ARCHIVE, empty=ARCHIVE_COLUMNS)


def read_file_counts(log: BatchLog) -> DataFrame:
    counts = log.read(FILE_COUNTS, empty="stream_file_index bigint, records bigint").groupBy("stream_file_index").agg(F.sum("records").cast("bigint").alias("records"))
    ids = log.read(FILE_SALE_IDS, empty="stream_file_index bigint, sale_id bigint").groupBy("stream_file_index").agg(F.count_distinct("sale_id").alias("sale_ids"))
    return counts.join(ids, counts["stream_file_index"].eqNullSafe(ids["stream_file_index"]), "left").select(
        counts["stream_file_index"], "records", F.coalesce(F.col("sale_ids"), F.lit(0)).cast("bigint").alias("sale_ids")
    )


def read_hourly(log: BatchLog) -> DataFrame:
    """Records, rejected and late records by UTC hour of record time."""
    flagged = with_latest_before(log.read(POSITIONS, empty=POSITION_COLUMNS))
    return flagged.groupBy(utc_hour(F.col("msg_timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("rejected").alias("rejected"), F.count_if("_late").alias("late"))


def read_late(log: BatchLog) -> DataFrame:
    """Late records and by how many seconds."""
    lateness = (F.unix_micros("_prior") - F.unix_micros("msg_timestamp")) / F.lit(1_000_000.0)
    return with_latest_before(log.read(POSITIONS, empty=POSITION_COLUMNS)).where("_late").select(
        *POSITION, "msg_timestamp", lateness.alias("lateness_seconds"))


def monitor_topic(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                  outputs: tuple[str, ...] = ALL_OUTPUTS) -> BatchLog:
    """Run the monitor over everything the stream has now; returns its log for reading."""
    from starloom.streaming.batchlog import writer_id
    from starloom.streaming.star_stream import run_available

    log = BatchLog(spark, root, writer_id(checkpoint))
    run_available(stream, topic_monitor(log, outputs), checkpoint)
    return log
