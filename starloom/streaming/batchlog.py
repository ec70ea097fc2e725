"""Committed micro-batch outputs in plain Parquet folders.

Layout under a root folder::

    <root>/generation-<n>/<table>/[<partition cols>=.../]_batch=<writer>-<batch id>/part-*.parquet
    <root>/generation-<n>/_commits/_batch=<writer>-<batch id>/committed
    <root>/_generations/_generation=<n>/part-*.parquet

A batch writes its tables with dynamic partition overwrite, so writing the
same batch again replaces exactly its own folders, then writes its commit
marker. Readers list the markers' names and read only committed batches.
``writer`` names the stream (for example a hash of its checkpoint folder) so
that a new checkpoint, whose batch ids restart at 0, never overwrites another
stream's batches.

A compaction writes what all batches so far amount to as one batch of the next
generation. Its marker in ``_generations`` puts the new generation in force at
once and says up to which batch each writer is contained in it. Readers then list the new
generation alone, so that neither they nor the start of a batch take longer the more
batches there were. Earlier generations stay as they are for readers that have begun; one
that broke off before its marker is written over by the next attempt.

One process at a time loads or compacts a log, and a writer's batches come in order of their ids.
This is a folder layout, not a storage engine: tables are read back with ``spark.read.parquet``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.workspace import folder_names, leave_mark

BATCH_COL = "_batch"
COMPACTED = "compacted"


def writer_id(checkpoint_location: str) -> str:
    """A stable name for the stream that owns ``checkpoint_location``."""
    return hashlib.sha1(checkpoint_location.encode("utf-8")).hexdigest()[:12]


class Commits(NamedTuple):
    """The batches that are in force at one moment, all of one generation."""

    generation: int
    batches: list[str]


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, writer: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.writer = writer
        self._contained: tuple[int, int] | None = None  # a generation, and this writer's last batch in its compaction

    def batch_key(self, batch_id: int) -> str:
        return f"{self.writer}-{batch_id:012d}"

    def generation(self) -> int:
        """The number of the generation in force: how often the log was compacted."""
        return max((int(name.partition("=")[2]) for name in folder_names(self.spark, f"{self.root}/_generations")
                    if name.startswith("_generation=")), default=0)

    def _folder(self, generation: int) -> str:
        return f"{self.root}/generation-{generation:06d}"

    def _write(self, name: str, df: DataFrame, generation: int, key: str | Column, partition_by: tuple[str, ...] = ()) -> None:
        (
            df.withColumn(BATCH_COL, F.lit(key))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by, BATCH_COL)
            .parquet(f"{self._folder(generation)}/{name}")
        )

    def write(self, name: str, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        self._write(name, df, self.generation(), self.batch_key(batch_id), partition_by)

    def write_batches(self, name: str, df: DataFrame) -> None:
        """Write the rows of several batches in one job; the column ``_batch`` holds the id of each row's batch."""
        key = F.concat(F.lit(f"{self.writer}-"), F.lpad(F.col(BATCH_COL).cast("string"), 12, "0"))
        self._write(name, df, self.generation(), key)

    def _mark(self, generation: int, key: str) -> None:
        leave_mark(self.spark, f"{self._folder(generation)}/_commits/{BATCH_COL}={key}/committed")

    def commit(self, batch_id: int) -> None:
        self._mark(self.generation(), self.batch_key(batch_id))

    def commits(self) -> Commits:
        generation = self.generation()
        names = folder_names(self.spark, f"{self._folder(generation)}/_commits")
        return Commits(generation, [name.partition("=")[2] for name in names if name.startswith(f"{BATCH_COL}=")])

    def committed(self) -> list[str]:
        return self.commits().batches

    def is_committed(self, batch_id: int) -> bool:
        """Whether a batch is in force, by its own marker or within the compaction that its generation began with."""
        generation = self.generation()
        if folder_names(self.spark, f"{self._folder(generation)}/_commits/{BATCH_COL}={self.batch_key(batch_id)}"):
            return True
        if self._contained is None or self._contained[0] != generation:
            self._contained = generation, self._last_batches(generation).get(self.writer, -1)
        return batch_id <= self._contained[1]

    def _last_batches(self, generation: int) -> dict[str, int]:
        """Each writer's last batch in the compaction that ``generation`` began with."""
        if generation == 0:
            return {}
        marker = self.spark.read.parquet(f"{self.root}/_generations/_generation={generation}")
        return {r.writer: r.last_batch for r in marker.where(F.col("writer").isNotNull()).collect()}

    def compact(self, tables: dict[str, Callable[[Commits], DataFrame | None]]) -> None:
        """Replace all batches so far by one.

        ``tables`` gives for each table a function from the batches in force to the rows that stand for
        them, or to None where the table has none.
        """
        now = self.commits()
        following = now.generation + 1
        for name, rows in tables.items():
            df = rows(now)
            if df is not None:
                self._write(name, df, following, COMPACTED)
        self._mark(following, COMPACTED)
        last = self._last_batches(now.generation)
        for key in now.batches:
            if key != COMPACTED:
                writer, _, batch_id = key.rpartition("-")
                last[writer] = max(last.get(writer, -1), int(batch_id))
        marker = self.spark.createDataFrame(list(last.items()) or [(None, None)], "writer string, last_batch long").coalesce(1)
        marker.withColumn("_generation", F.lit(following)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("_generation").parquet(f"{self.root}/_generations")

    def read(self, name: str, also: int | None = None, without: int | None = None,
             keep_batch: bool = False, commits: Commits | None = None,
             only: int | Collection[int] | None = None, empty: str | None = None) -> DataFrame | None:
        """Rows of committed batches of ``name``; where none was written yet, no rows with the
        columns that ``empty`` names, or None without it.

        ``also`` adds one uncommitted batch of this writer (the batch being
        written); ``without`` leaves one batch out (the batch being replayed);
        ``only`` reads one or several of this writer's batches, committed or not, and no other batch's files;
        ``commits`` passes what was in force at a moment, to read several
        tables as of then.
        """
        commits = commits or self.commits()
        chosen = [only] if isinstance(only, int) else only
        keys = set(commits.batches) if chosen is None else {self.batch_key(k) for k in chosen}
        if also is not None:
            keys.add(self.batch_key(also))
        if without is not None:
            keys.discard(self.batch_key(without))
        path = f"{self._folder(commits.generation)}/{name}"
        # Batches without rows leave no folders, only Spark's mark of success.
        folders = folder_names(self.spark, path)
        if not any("=" in found for found in folders):
            return None if empty is None else self.spark.createDataFrame([], empty)
        places = [f"{path}/{found}" for found in folders if chosen is not None and found.removeprefix(f"{BATCH_COL}=") in keys]
        df = self.spark.read.option("basePath", path).parquet(*places or [path]).where(F.col(BATCH_COL).isin(sorted(keys)))
        return df if keep_batch else df.drop(BATCH_COL)
