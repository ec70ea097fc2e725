"""Working folders for jobs that write tables, checkpoints and quarantines.

Folders live under the session's ``spark.checkpoint.dir``, the shared folder a
cluster names for reliable checkpoints, so every executor sees them and they
survive the loss of any one machine. Where none is named, they live in the
warehouse folder, which a cluster shares as well. Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, or one in its warehouse where none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jvm_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jvm_dir.get() if jvm_dir.isDefined() else f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/starloom/{job}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the session's checkpoint folder.

    ``DataFrame.checkpoint`` uses the SparkContext's folder; when only the
    session option names one, the context is pointed at that same folder.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def leave_mark(spark: SparkSession, path: str) -> None:
    """Make an empty file at ``path``, and the folders above it, unless it is there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).createNewFile(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in the folder at ``path``, none if there is no such folder. Nothing is read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return sorted(status.getPath().getName() for status in files.listStatus(place)) if files.exists(place) else []
