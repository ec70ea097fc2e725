"""Customer history as a type-2 dimension, and late topic records.

The current-value dimension keeps only each customer's latest attributes.
The history keeps one row per run of unchanged attributes in arrival order,
with validity times from the topic. Both jobs are order scans, built on the
block-stitched windows of ``sequences`` so that the guest account or a topic
partition never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.quality import customer_version, loaded_records
from starloom.operators.sequences import change_runs, prior_running_max
from starloom.operators.star import DIM_CUSTOMER, ORDER_COL

# Width of the time blocks the history scan cuts each customer's records into.
HISTORY_BLOCK_SECONDS = 1
# What the history reads of a record: whose it is, when it came and the attributes it carried.
CUSTOMER_RECORD = ["customer_id", "msg_timestamp", "_v", ORDER_COL]
# Offsets per block for the per-partition late-record scan.
OFFSET_BLOCK = 100_000


def customer_history(topic: DataFrame, block_seconds: int = HISTORY_BLOCK_SECONDS) -> DataFrame:
    """One row per run of unchanged attributes of each customer, over the whole topic."""
    return customer_runs(customer_records(topic), block_seconds)


def customer_records(topic: DataFrame) -> DataFrame:
    """The loadable records narrowed to CUSTOMER_RECORD, each position once."""
    return loaded_records(topic, ["customer_id", "msg_timestamp", customer_version().alias("_v"), F.col(ORDER_COL)]).select(*CUSTOMER_RECORD)


def customer_runs(recs: DataFrame, block_seconds: int = HISTORY_BLOCK_SECONDS) -> DataFrame:
    """The history of the customers in ``recs``, which has the columns of CUSTOMER_RECORD."""
    block = F.floor(F.unix_micros(F.col("msg_timestamp")) / F.lit(block_seconds * 1_000_000))
    runs = change_runs(recs, "customer_id", ORDER_COL, "msg_timestamp", "_v", block)
    attrs = [n for n, _, _ in DIM_CUSTOMER.columns if n != "customer_id"]
    return runs.select(
        "customer_id", "version", *[F.col(f"_v.{a}").alias(a) for a in attrs],
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def with_lateness(positions: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``prior_max``: the latest timestamp among lower offsets of the same partition.

    ``positions`` has each (msg_partition, msg_offset) once.
    """
    block = F.floor(F.col("msg_offset") / F.lit(offset_block))
    return prior_running_max(positions, ["msg_partition"], "msg_offset", "msg_timestamp", block)


def late_messages(positions: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose timestamp is behind a record with a lower offset in the same partition."""
    scanned = with_lateness(positions, offset_block)
    late = scanned.where(F.col("msg_timestamp") < F.col("prior_max"))
    lateness = (F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("msg_timestamp"))) / F.lit(1_000_000.0)
    return late.select("msg_partition", "msg_offset", "msg_timestamp", lateness.alias("lateness_seconds"))
