"""A star that keeps history: versioned dimensions, and facts that name the versions valid when they were sold.

A version is a run of a key's records with equal attributes, in arrival order. Runs are found on digests of
the attributes, so that long texts are not carried through the scans; these cut every key into blocks of time, so
that the guest customer never sits in one task. A fact takes the versions of the record it came from. All of them
meet in one grouping by the record's position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.concurrency import run_all
from starloom.operators.history import HISTORY_BLOCK_SECONDS
from starloom.operators.incremental import IntegrityError
from starloom.operators.quality import loaded_records
from starloom.operators.sequences import change_runs
from starloom.operators.staging import stage
from starloom.operators.star import DIM_DATE, DIMENSIONS, FACT_SALES, ORDER_COL, TableSpec, latest

VERSIONED = tuple(spec for spec in DIMENSIONS if spec.replace)
RECORD = ("msg_partition", "msg_offset")


def version_column(spec: TableSpec) -> str:
    return f"{spec.name.removeprefix('dim_')}_version"


def _attributes(spec: TableSpec) -> Column:
    return F.struct(*[F.col(source).cast(kind).alias(name) for name, source, kind in spec.columns if name not in spec.key]).alias(spec.name)


def _digest(spec: TableSpec) -> Column:
    """A text that two records share exactly if all attributes are equal, null to null and NaN to NaN."""
    values = [F.col(f"{spec.name}.{name}") for name in spec.attributes]
    kinds = [kind for name, _, kind in spec.columns if name not in spec.key]
    # Zero has two signs that count as equal.
    same = [(v + F.lit(0.0) if isinstance(kind, T.DoubleType) else v).alias(name) for v, kind, name in zip(values, kinds, spec.attributes)]
    return F.sha2(F.to_json(F.struct(*same)), 256)


def record_versions(records: DataFrame, spec: TableSpec) -> DataFrame:
    """For each record the number of the version it carries of the row of ``spec`` that it names, and whether it starts that version."""
    key = spec.key[0]
    block = F.floor(F.unix_micros(F.col("msg_timestamp")) / F.lit(HISTORY_BLOCK_SECONDS * 1_000_000))
    rows = records.select(F.col(key), ORDER_COL, "msg_timestamp", _digest(spec).alias("_digest"))
    return change_runs(rows, key, ORDER_COL, "msg_timestamp", "_digest", block, every_row=True).drop("_digest")


def _position(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.col(f"{ORDER_COL}.{name}") for name in RECORD})


def load_with_history(topic: DataFrame, root: str) -> DataFrame:
    """Write dim_date, the versioned dimensions and fact_sales, with a version for each of them, under ``root``; returns the facts.

    A dimension has one row for each key and version, with ``valid_from`` and ``valid_to``, null for the current one.
    Fails if a fact finds no row for its date or one of its versions.
    """
    spark = topic.sparkSession
    facts = [F.col(source).cast(kind).alias(name) for name, source, kind in FACT_SALES.columns]
    records = stage(spark, loaded_records(topic, [*facts, *map(_attributes, DIMENSIONS), "msg_timestamp", ORDER_COL]), "versioned-records")
    versions: dict[str, DataFrame] = {}

    def write_dimension(spec: TableSpec) -> None:
        versions[spec.name] = numbered = _position(stage(spark, record_versions(records, spec), f"{spec.name}-versions"))
        starts = numbered.where("starts").select(*RECORD, spec.key[0], "version", "valid_from", "valid_to")
        starts.join(records.select(*RECORD, f"{spec.name}.*"), list(RECORD)).select(
            spec.key[0], "version", *spec.attributes, "valid_from", "valid_to").write.parquet(f"{root}/{spec.name}")

    dates = records.select("date_key", f"{DIM_DATE.name}.*").dropDuplicates(["date_key"])
    run_all([lambda: dates.write.parquet(f"{root}/{DIM_DATE.name}"), *[lambda spec=spec: write_dimension(spec) for spec in VERSIONED]])

    numbers = [version_column(spec) for spec in VERSIONED]
    found = reduce(DataFrame.unionByName, [versions[spec.name].select(
        *RECORD, *[F.when(F.lit(name == version_column(spec)), F.col("version")).alias(name) for name in numbers]) for spec in VERSIONED])
    of_record = found.groupBy(*RECORD).agg(*[F.max(name).alias(name) for name in numbers])
    named = {spec.key[0]: [spec.key[0], version_column(spec)] for spec in VERSIONED}
    columns = [column for name in FACT_SALES.names for column in named.get(name, [name])]
    _position(latest(records, FACT_SALES, keep_order=True)).join(of_record, list(RECORD), "left").select(*columns).write.parquet(
        f"{root}/{FACT_SALES.name}")
    loaded = spark.read.parquet(f"{root}/{FACT_SALES.name}")
    _check(loaded, root)
    return loaded


def _check(facts: DataFrame, root: str) -> None:
    """Fail if a fact finds no row for its date or one of its versions."""
    missing = []

    def look_up(spec: TableSpec) -> None:
        key = spec.key[0]
        stored = facts.sparkSession.read.parquet(f"{root}/{spec.name}")
        if spec is DIM_DATE:
            wanted, on = facts.select(key), [key]
        else:
            wanted, on = facts.select(key, F.col(version_column(spec)).alias("version")), [key, "version"]
        if not wanted.distinct().join(stored.select(*on), on, "left_anti").isEmpty():
            missing.append(spec.name)

    run_all([lambda spec=spec: look_up(spec) for spec in DIMENSIONS])
    if missing:
        raise IntegrityError(f"facts without their row in {', '.join(sorted(missing))}")
