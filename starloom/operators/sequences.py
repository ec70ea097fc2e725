"""Order-dependent scans that stay balanced when one key holds a large share of the rows.

A window partitioned by a key sends all of that key's rows to one task, and a
hot key (the guest customer, or one of only two topic partitions) would put a
third of the data there. These scans cut each key's rows into blocks of the
ordering value, run the window inside each (key, block), and stitch the blocks
together with a second window over one summary row per block. Tasks then hold
one block each, and the stitching windows hold one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.workspace import reliable_checkpoint

BLOCK = "_blk"


def prior_running_max(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                      block: Column, out: str = "prior_max") -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among rows of the same keys with a lower ``order_col``.

    ``block`` is a column that grows with ``order_col`` (for offsets, offset div block size).
    """
    blocked = df.withColumn(BLOCK, block)
    inner = Window.partitionBy(*keys, BLOCK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local_max", F.max(value_col).over(inner))
    per_block = local.groupBy(*keys, BLOCK).agg(F.max(value_col).alias("_block_max"))
    outer = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select(*keys, BLOCK, F.max("_block_max").over(outer).alias("_before"))
    joined = local.join(before, [*keys, BLOCK])
    return joined.withColumn(out, F.greatest("_local_max", "_before")).drop("_local_max", "_before", BLOCK)


def change_runs(df: DataFrame, key: str, order: str, time_col: str, value: str, block: Column, every_row: bool = False) -> DataFrame:
    """Runs of consecutive equal ``value`` per ``key`` in ``order`` (a sortable struct or scalar).

    Returns one row per run: ``key``, ``version`` (1-based run number), ``value``,
    ``valid_from`` (``time_col`` of the run's first row) and ``valid_to`` (the
    next run's ``valid_from``, null for the last run). ``block`` must grow with
    ``order`` (for example the second of ``time_col``).

    With ``every_row`` all rows are returned, each with the ``version`` of the run that holds it, its
    ``order`` and, in ``starts``, whether it is the run's first row; only then are its validity times those of the run.
    """
    rows = df.select(key, order, time_col, value).withColumn(BLOCK, block)
    w_in = Window.partitionBy(key, BLOCK).orderBy(order)
    w_blocks = Window.partitionBy(key).orderBy(BLOCK)

    # The previous row's value: inside the block, or the last value of the previous block.
    with_prev = rows.withColumn("_prev_in", F.lag(value).over(w_in)) \
        .withColumn("_first_in", F.row_number().over(w_in) == 1)
    last = rows.groupBy(key, BLOCK).agg(F.max_by(value, order).alias("_last"))
    prev_last = last.select(key, BLOCK, F.lag("_last").over(w_blocks).alias("_prev_block"))
    flagged = with_prev.join(prev_last, [key, BLOCK]).withColumn(
        "_prev", F.when(F.col("_first_in"), F.col("_prev_block")).otherwise(F.col("_prev_in"))
    ).withColumn("_start", F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col(value)))

    # Run numbers and the next run's start, again inside the block and then across blocks.
    # What follows is read backward, so that every frame only grows and each row is added to it once.
    following = Window.partitionBy(key, BLOCK).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = Window.partitionBy(key).orderBy(F.col(BLOCK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    numbered = flagged.withColumns({
        "_cum": F.sum(F.col("_start").cast("int")).over(w_in.rowsBetween(Window.unboundedPreceding, 0)),
        "_next_in": F.min(F.when(F.col("_start"), F.col(time_col))).over(following),
    })
    per_block = flagged.groupBy(key, BLOCK).agg(
        F.sum(F.col("_start").cast("int")).alias("_n"),
        F.min(F.when(F.col("_start"), F.col(time_col))).alias("_first_start"),
    )
    stitched = per_block.select(
        key, BLOCK,
        F.coalesce(F.sum("_n").over(w_blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.last("_first_start", ignorenulls=True).over(later_blocks).alias("_next_block"),
    )
    rows = (numbered if every_row else numbered.where(F.col("_start"))).join(stitched, [key, BLOCK])
    return rows.select(
        key, *([order, F.col("_start").alias("starts")] if every_row else []),
        (F.col("_before") + F.col("_cum")).cast("int").alias("version"),
        value,
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.col("_next_in"), F.col("_next_block")).alias("valid_to"),
    )


def arrival_numbers(df: DataFrame, order: list, partitions: int) -> DataFrame:
    """Add ``_n``: the 0-based place of each row in ``order`` (column names or sort expressions).

    Rows that tie on ``order`` get distinct, consecutive numbers in some order.

    No single task sees all rows: a range-partitioned sort spreads them, each
    task counts its rows, and a running sum over one row per task (a size set
    by ``partitions``, so it is broadcast) gives each task's first number. The
    sorted rows are checkpointed so the numbering is computed once.
    """
    spread = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    tagged = reliable_checkpoint(
        spread.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}))
    per_task = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("_pid", "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_start"))
    numbered = tagged.join(F.broadcast(starts), "_pid")
    return numbered.withColumn("_n", F.col("_start") + F.col("_mid") - F.col("_first")) \
        .drop("_pid", "_mid", "_first", "_start")
