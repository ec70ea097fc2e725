"""The corpus operators applied to a folder of tables (documents, labels, pages and benchmark as Parquet).

Every function takes (spark, tables_dir) and returns one row for each document or page, except that
``benchmark_leaks`` returns the documents that hold a benchmark item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, language_id, line_quality, main_text, mixing, quality_rules, repeated_text, secret_scan, simhash, token_counts, token_files
from starloom.workspace import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out() -> Column:
    """One document in five, by a checksum of its id: nothing is learnt from these."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document would be labelled good, learnt from the labels of the documents not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = line_quality.learn(docs, _table(spark, tables_dir, "labels").where(~_held_out()))
    return docs.select("doc_id", _held_out().alias("held_out"), line_quality.quality_score(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from the labelled texts of the documents not held out."""
    docs = _table(spark, tables_dir, "documents")
    profiles = language_id.learn_profiles(docs.where(~_held_out()).select("doc_id", "text", "lang"))
    return docs.select("doc_id", _held_out().alias("held_out"), language_id.language(F.col("text"), profiles).alias("_l")).select(
        "doc_id", "held_out", "_l.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what remains."""
    return repeated_text.remove_repeated_text(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has under the unigram model of a public vocabulary."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), token_counts.read_ranks())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint over three-word shingles and the smallest doc_id of its near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold at least half of a benchmark item, in any order, with the item."""
    return decontamination.leaked_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length in code points."""
    return main_text.main_texts(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of the three general kinds each document holds, a digest of where, and all spans."""
    kinds = ("assign", "access", "hex")
    found = F.col("secrets")
    return secret_scan.find_secrets(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *[F.size(_of_kinds(found, kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(_span_text(_of_kinds(found, *kinds)).cast("binary"), 256).alias("base_sha256"),
        _span_text(found).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources share 150% of all words by weight."""
    return mixing.mix(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of each document and whether it passes its own rules and those of its host."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents"))


def token_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the tokenised corpus, and their checksum, read back from the files written."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), folder)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
