"""Quality rules by document and by host.

Every document is measured by a few word counts and tested against simple rules.
Failures are then added up by host (the column ``source``): a host whose documents
fail nearly always is a source of junk, and what little of it passes is mostly junk
that the rules miss. Raw shares mislead for hosts with few documents, so each is
drawn toward the share that is usual among all hosts by a beta prior whose two
parameters come from the hosts themselves. Host verdicts are joined back to the documents.

Defined cases: a null or empty text has no words and fails; a null source is no host,
so such a document is judged by its own text alone; of repeated rows each is judged;
other columns pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.joins import join_measured, unused_name
from starloom.llm.words import WHITE_SPACE, covered, repeated, run_hashes, word_hashes
from starloom.operators.staging import stage

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUPLICATE_LINES_PER_WORD = 0.1
MAX_HOST_FAILURE = 0.8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The counts named by ``COUNTS`` for one text."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    starts = repeated(run_hashes(word_hashes(words), WINDOW_WORDS))
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        covered(starts, WINDOW_WORDS, len(words)) if len(starts) else 0,
    )


def text_counts(text: Column) -> Column:
    """A struct of the counts named by ``COUNTS``: words, code points in words, symbols, lines that repeat
    an earlier one, and words inside 8-word windows that occur twice or more in the text."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(np.array([count_text(t) for t in batch], np.int64).reshape(-1, len(COUNTS)), columns=COUNTS)

    # Called non-deterministic so that a later filter on the counts does not count the text again.
    return counts.asNondeterministic()(text.cast("binary"))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Rules that reject a document by itself: too few words, or too many of them in repeated windows."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def any_failed(counts: Column) -> Column:
    """Whether a document fails any rule, those too weak to reject it alone included."""
    return (
        base_failed(counts["n_words"], counts["n_repeat_words"])
        | (counts["n_symbols"] > MAX_SYMBOLS_PER_WORD * counts["n_words"])
        | (counts["n_dup_lines"] > MAX_DUPLICATE_LINES_PER_WORD * counts["n_words"])
    )


def host_verdicts(judged: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """One row per host of ``judged`` (source, failed): documents, failures, the shrunken rate and a verdict.

    The prior's mean is the failure share of all documents and its weight in
    documents follows from how far the hosts' own shares spread about it (method of
    moments): hosts that differ little give a strong prior, hosts that differ much a weak one.
    """
    hosts = judged.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("host_docs"), F.count_if("failed").alias("host_failures"))
    share = F.col("host_failures") / F.col("host_docs")
    spread = hosts.agg((F.sum("host_failures") / F.sum("host_docs")).alias("_mean"), F.var_pop(share).alias("_var"))
    weight = F.when(F.col("_var") > 0, F.greatest(F.lit(1.0), F.col("_mean") * (1 - F.col("_mean")) / F.col("_var") - 1))
    return hosts.crossJoin(F.broadcast(spread)).select(  # the spread is one row
        "source", "host_docs", "host_failures",
        ((F.col("host_failures") + F.coalesce(weight, F.lit(1.0)) * F.col("_mean"))
         / (F.col("host_docs") + F.coalesce(weight, F.lit(1.0)))).alias("host_failure_rate"),
    ).withColumn("host_rejected", F.col("host_failure_rate") > max_failure)


def judge_documents(docs: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """(doc_id, the counts, base_failed, kept, source, host_failure_rate) for every document.

    Texts are read once; the counts are stored before they are added up by host.
    """
    counts = docs.select("doc_id", "source", text_counts(F.col("text")).alias("_c"))
    judged = stage(docs.sparkSession, counts.select(
        "doc_id", "source", "_c.*", base_failed(F.col("_c.n_words"), F.col("_c.n_repeat_words")).alias("base_failed"),
        any_failed(F.col("_c")).alias("failed")), "quality-rules")
    hosts = stage(docs.sparkSession, host_verdicts(judged, max_failure), "host-verdicts")
    return join_measured(judged, hosts, "source").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
        "source", "host_failure_rate")


def keep_good(docs: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """The documents that pass their own rules and come from no rejected host, with their columns unchanged.

    Texts are counted twice, for the hosts and for the filter, so that none is shuffled or stored.
    """
    judged = docs.select("source", text_counts(F.col("text")).alias("_c")).select("source", any_failed(F.col("_c")).alias("failed"))
    hosts = stage(docs.sparkSession, host_verdicts(judged, max_failure), "host-verdicts")
    host, counts = unused_name(docs, "host"), unused_name(docs, "counts")
    rejected = hosts.where("host_rejected").select(F.col("source").alias(host))
    passed = docs.withColumn(counts, text_counts(F.col("text"))).where(
        ~base_failed(F.col(counts)["n_words"], F.col(counts)["n_repeat_words"])).drop(counts)
    return join_measured(passed, rejected, F.col("source") == F.col(host), "left_anti")
