"""Publishing encoded messages to the topic in send order.

Messages carry no key. Each file's messages go to one topic partition
(files are dealt round-robin over the partitions in send order), so within a
partition they keep send order: files in order, records in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.sources.topic import TOPIC_SCHEMA

DEFAULT_PARTITIONS = 2


def _with_partition(messages: DataFrame, partitions: int) -> DataFrame:
    return messages.withColumn("msg_partition", ((F.col("send_order") - 1) % F.lit(partitions)).cast("int"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str,
                     partitions: int = DEFAULT_PARTITIONS) -> int:
    """Send ``value`` of (send_order, row_in_file, value) rows to Kafka and return how many were sent.

    Every message must be acknowledged by all in-sync replicas (acks=all);
    failed sends are retried by an idempotent producer, which keeps the order
    within a partition. Each Spark task writes one topic partition, sorted in
    send order. Needs the Kafka connector on the classpath.
    """
    ordered = (
        _with_partition(messages, partitions)
        .repartition(partitions, "msg_partition")
        .sortWithinPartitions("send_order", "row_in_file")
        .select(F.lit(None).cast("string").alias("key"), "value", F.col("msg_partition").alias("partition"))
    )
    sent = Observation()
    (
        ordered.observe(sent, F.count(F.lit(1)).alias("messages")).write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.retries", "5")
        .option("kafka.linger.ms", "5")
        .option("kafka.enable.idempotence", "true")
        .save()
    )
    return sent.get["messages"]


def publish_to_folder(spark: SparkSession, messages: DataFrame, folder: str,
                      partitions: int = DEFAULT_PARTITIONS) -> int:
    """Append (send_order, row_in_file, value) rows to a folder-backed topic; return the count.

    A message's offset is its place among its partition's messages in send
    order, after the offsets already in the folder. Places come from one
    distributed numbering of all messages in (partition, send order, record)
    order, less the first number of each partition, so no task holds a whole
    partition or the whole file list.
    """
    from starloom.operators.sequences import arrival_numbers

    staged = _with_partition(messages, partitions)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = arrival_numbers(staged, ["msg_partition", "send_order", "row_in_file"], tasks)
    # Times grow with the send order over all partitions, so whoever orders by time sees the messages as sent.
    sent, rows = numbered.agg(F.count(F.lit(1)), F.max("row_in_file") + 1).first()
    firsts = numbered.groupBy("msg_partition").agg(F.min("_n").alias("_first"))
    try:
        existing = spark.read.schema(TOPIC_SCHEMA).parquet(folder).groupBy("msg_partition").agg(
            (F.max("msg_offset") + 1).alias("_start"))
        firsts = firsts.join(existing, "msg_partition", "left")
    except AnalysisException:
        firsts = firsts.withColumn("_start", F.lit(None).cast("bigint"))
    # One row per topic partition: a size set by the topic's configuration.
    placed = numbered.join(F.broadcast(firsts), "msg_partition")
    offset = F.coalesce(F.col("_start"), F.lit(0)) + F.col("_n") - F.col("_first")
    out = placed.select(
        "msg_partition", offset.cast("bigint").alias("msg_offset"), F.timestamp_micros(
            F.unix_micros(F.current_timestamp()) + F.col("send_order").cast("bigint") * F.lit(rows or 1) + F.col("row_in_file")
        ).alias("msg_timestamp"),
        F.lit(None).cast("string").alias("msg_key"), F.col("value").alias("msg_value"),
    )
    out.write.mode("append").parquet(folder)
    return sent
