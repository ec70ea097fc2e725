"""A copy of the sales facts in which one customer's or one date's sales are found by reading a small part.

The facts are stored twice, once for each kind of lookup. Customers are dealt over a fixed number of folders by their id,
dates over one folder for each month. Within a folder the rows are sorted by the key, so that Parquet's statistics skip
most of what is left. Rows are dealt to tasks by ranges of the key and then of the sale id: the guest account's facts spread over many
tasks and files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.star import FACT_SALES
from starloom.workspace import folder_names

CUSTOMER_FOLDERS = 64


@dataclass(frozen=True)
class LookupCopy:
    """The copy under ``root``. ``customer_folders`` is fixed when it is written."""

    spark: SparkSession
    root: str
    customer_folders: int = CUSTOMER_FOLDERS

    def write(self, fact: DataFrame) -> None:
        for kind, key, folder in (("by_customer", "customer_id", F.pmod("customer_id", F.lit(self.customer_folders))),
                                  ("by_date", "date_key", F.floor(F.col("date_key") / 100))):
            fact.select(*FACT_SALES.names, folder.cast("int").alias("folder")).repartitionByRange("folder", key, "sale_id") \
                .sortWithinPartitions("folder", key).write.partitionBy("folder").parquet(f"{self.root}/{kind}")

    def facts(self) -> DataFrame:
        """All facts, each once."""
        return self.spark.read.schema(FACT_SALES.schema()).parquet(f"{self.root}/by_customer").select(*FACT_SALES.names)

    def of_customer(self, customer_id: int) -> DataFrame:
        return self._folder("by_customer", customer_id % self.customer_folders).where(F.col("customer_id") == customer_id)

    def of_date(self, date_key: int) -> DataFrame:
        return self._folder("by_date", date_key // 100).where(F.col("date_key") == date_key)

    def _folder(self, kind: str, folder: int) -> DataFrame:
        if f"folder={folder}" not in folder_names(self.spark, f"{self.root}/{kind}"):
            return self.spark.createDataFrame([], FACT_SALES.schema())
        return self.spark.read.schema(FACT_SALES.schema()).parquet(f"{self.root}/{kind}/folder={folder}")

    def shares_read(self) -> DataFrame:
        """For each kind of lookup its stored files, and the mean and largest share of them that one lookup reads."""
        def shares(kind: str) -> DataFrame:
            stored = self.spark.read.parquet(f"{self.root}/{kind}")
            files = stored.groupBy("folder").agg(F.count_distinct("_metadata.file_path").alias("files"))
            return files.agg(F.lit(kind).alias("lookup"), F.sum("files").alias("stored_files"),
                             (F.avg("files") / F.sum("files")).alias("mean_share"), (F.max("files") / F.sum("files")).alias("largest_share"))

        return shares("by_customer").union(shares("by_date"))
