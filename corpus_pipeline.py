"""The corpus pipeline: documents in, a clean and mixed training corpus out.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps. Between stages the
documents are written as Parquet under the session's checkpoint folder, so that no stage repeats the work of an earlier one
and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, mixing, quality_rules, secret_scan, simhash
from starloom.operators.staging import stage


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break a quality rule go, and so do those of hosts whose documents nearly all do."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays, the one with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document stays; secrets in its text give way to a mark."""
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return secret_scan.redact_secrets(docs).withColumn("n_chars", n_chars)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix of sources takes words of, with their number in ``taken``."""
    return mixing.take_mix(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("secret scan", secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES[:-1]:
        docs = stage(spark, function(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
