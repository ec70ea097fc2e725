"""Where a file stream finds a table that is stored as Parquet."""

from __future__ import annotations

from pyspark.sql import SparkSession


def stream_place(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder to stream the table at ``path`` from, and the name of its only file if it is no folder of part files.

    A file stream reads folders only, so a table in a single file is streamed from the folder around it.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).isFile(place):
        folder, _, name = path.rpartition("/")
        return folder or "/", name
    return path, None
