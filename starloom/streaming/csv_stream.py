"""Loading the star from CSV files as they arrive in a drop folder.

The folder is a file stream read whole-file; the checkpoint remembers every
file already taken, so a file is loaded once even across restarts. Each
micro-batch's files are split into records and loaded like topic messages,
with arrival order (modification time, file name, record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.dropfolder import csv_typed_records, decoded_file_name, select_files
from starloom.sources.tables import stream_place
from starloom.streaming.batchlog import writer_id
from starloom.streaming.star_stream import StarStore, run_available, star_batch_loader

ARRIVAL_ORDER = ("modified_at", "file_name", "row_in_file")


def drop_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.option("pathGlobFilter", "MOCK_DATA*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.text(folder, wholetext=True)
    return df.select(decoded_file_name(F.col("_metadata.file_name")).alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("value").alias("body"))


def file_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stream of (file_name, modified_at, body) rows from a Parquet table of files in ``tables_dir``."""
    folder, file_name = stream_place(spark, f"{tables_dir}/{name}.parquet")
    reader = spark.readStream.schema("file_name string, modified_at timestamp, body string")
    return (reader.option("pathGlobFilter", file_name) if file_name else reader).parquet(folder)


def csv_quarantine(records: DataFrame) -> DataFrame:
    return records.select("file_name", "row_in_file", F.col("_reason").alias("reason")) \
        .dropDuplicates(["file_name", "row_in_file"]).where(F.col("reason").isNotNull())


def load_drop_folder_stream(spark: SparkSession, stream: DataFrame, store_root: str, checkpoint: str) -> StarStore:
    """Load every file the stream has now into the star store; rejected rows go to its quarantine."""
    store = StarStore(spark, store_root, writer_id(checkpoint))

    def to_records(files: DataFrame) -> DataFrame:
        return csv_typed_records(select_files(files), order=ARRIVAL_ORDER)

    run_available(stream, star_batch_loader(store, to_records, csv_quarantine), checkpoint)
    return store
