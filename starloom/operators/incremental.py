"""Loading the topic in successive batches of a fixed number of records.

Records are numbered in arrival order without a single-task window: a range
partitioned sort spreads them over tasks, each task counts its rows, and a
running sum over one row per task gives each task's first number. The
numbered records are stored in one folder per step of up to ``BATCHES_AT_ONCE`` batches.
Batch k (records kB to (k+1)B - 1) is upserted onto the tables the earlier batches
left, and its keys and foreign keys are checked. What a batch writes follows from its own
records, so the batches of a step are written, and checked, by the same jobs; each has its own
folder in every table and its own commit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.sequences import arrival_numbers
from starloom.operators.staging import star_columns
from starloom.operators.star import FACT_SALES, SALES_STAR, Star
from starloom.streaming.batchlog import BATCH_COL
from starloom.streaming.star_stream import StarStore
from starloom.workspace import new_run_dir

DEFAULT_BATCH_RECORDS = 10_000
BATCHES_AT_ONCE = 100
RECORDS_AT_ONCE = 1_000_000


class IntegrityError(RuntimeError):
    pass


def star_violations(batches: Star) -> dict[str, dict[str, int]]:
    """Key and foreign-key violations of each batch that has any, by the batch's key in ``_batch``.

    One grouped count over all keys: a table's own, where one that is null or repeated counts every row holding it, and
    those that facts refer to, which must be among their dimension's in the same batch.
    """
    own = [batches.table(s.name).select(BATCH_COL, F.lit(s.name).alias("t"), F.col(s.key[0]).cast("string").alias("k"), F.lit(1).alias("own"))
           for s in SALES_STAR]
    named = F.array(*[F.struct(F.lit(table).alias("t"), F.col(c).cast("string").alias("k")) for c, table, _ in FACT_SALES.references])
    keys = reduce(DataFrame.unionByName, [*own, batches.fact_sales.select(BATCH_COL, F.inline(named)).withColumn("own", F.lit(0))])
    per_key = keys.groupBy(BATCH_COL, "t", "k").agg(F.sum("own").alias("own"), F.count_if(F.col("own") == 0).alias("named"))
    counts = per_key.groupBy(BATCH_COL, "t").agg(
        F.sum(F.when(F.col("k").isNull() | (F.col("own") > 1), F.col("own")).otherwise(0)).alias("primary_key"),
        F.sum(F.when(F.col("k").isNull() | (F.col("own") == 0), F.col("named")).otherwise(0)).alias("foreign_key"))
    out: dict[str, dict[str, int]] = {}
    for r in counts.where("primary_key > 0 OR foreign_key > 0").collect():
        found = {f"{r.t}.primary_key": r.primary_key, f"fact_sales.fk_{r.t[4:]}": r.foreign_key}
        out.setdefault(r[BATCH_COL], {}).update({k: v for k, v in found.items() if v})
    return out


def load_in_batches(spark: SparkSession, records: DataFrame, store: StarStore,
                    batch_records: int = DEFAULT_BATCH_RECORDS, check: bool = True) -> StarStore:
    """Upsert typed records (with ``_order``) into ``store`` in arrival-order batches of ``batch_records``.

    A batch brings the dimension rows of all its facts, and a table's current rows are one per key. So the whole star
    is sound when every batch is, and no check reads more than its batches. Batches are committed in order, up to the
    first that repeats a key or lacks one; the load fails there.
    """
    if batch_records < 1:
        raise ValueError("batch_records must be at least 1")
    at_once = max(1, min(BATCHES_AT_ONCE, RECORDS_AT_ONCE // batch_records))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [f"_order.{f}" for f in records.schema["_order"].dataType.fieldNames()]
    keyed = records.select(*star_columns(records)).withColumns({f"_o{i}": F.col(c) for i, c in enumerate(order)})
    numbered = arrival_numbers(keyed, [f"_o{i}" for i in range(len(order))], partitions).withColumn(
        BATCH_COL, F.floor(F.col("_n") / F.lit(batch_records)))
    path = new_run_dir(spark, "numbered-records")
    numbered.withColumn("_step", F.floor(F.col(BATCH_COL) / F.lit(at_once))).write.partitionBy("_step").parquet(path)
    numbered = spark.read.schema(f"{numbered.schema.toDDL()}, _step bigint").parquet(path)
    last = numbered.agg(F.max(BATCH_COL)).first()[0]
    batches = 0 if last is None else last + 1
    for first in range(0, batches, at_once):
        ids = [k for k in range(first, min(first + at_once, batches)) if not store.log.is_committed(k)]
        if not ids:
            continue
        rows = numbered.where((F.col("_step") == first // at_once) & F.col(BATCH_COL).isin(ids))
        # A task takes whole batches, so that each has one file a table, unless a batch is a step of its own.
        store.write_batches(rows.repartition(BATCH_COL) if at_once > 1 else rows)
        broken = star_violations(store.batches(ids)) if check else {}
        for k in ids:
            if bad := broken.get(store.log.batch_key(k)):
                raise IntegrityError(f"star integrity violated in batch {k}: {bad}")
            store.commit(k)
    return store
