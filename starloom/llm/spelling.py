"""Spelling variants: words one edit apart, found through neighbourhoods over a reduced alphabet.

Every letter stands for one of a few symbols, so a word becomes a string over a small alphabet. Two words that differ by one inserted,
deleted or replaced letter have reduced strings that differ by one edit at most. All strings within one edit of a reduced word are
listed, which takes few because the symbols are few, and looked up among the reduced words of the vocabulary; what is found is
verified on the words themselves. The lookup is a join of short rows on the listed string's hash, whose skewed keys adaptive
execution splits.

A word's form is the most frequent of its near words, if that is ``TIMES`` times as frequent. Forms are followed to the last one, the
root of a group of variants. Frequencies grow at each step, so a chain is short however large the corpus is.

Defined cases: a null text has no words; words are counted in every one of repeated rows; of near words with equal counts the
first in code-point order is the form; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.staging import stage

MIN_LETTERS = 6
MIN_COUNT = 5
TIMES = 5
SYMBOLS = "abcdefgh"
LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
WORD = r"[A-Za-zÀ-ÿ]+"


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each run of letters occurs, A to Z taken as lower-case."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run")
    return docs.select(runs).groupBy(F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")).agg(
        F.count(F.lit(1)).alias("n"))


def reduced(word: Column | str) -> Column:
    """The word with each letter replaced by its symbol."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS))


def one_edit_around(text: Column) -> Column:
    """The distinct strings over SYMBOLS within one edit of ``text``, itself included."""
    size = F.length(text)
    symbols = F.array(*map(F.lit, SYMBOLS))
    head = lambda at: F.substring(text, F.lit(1), at - 1)
    tail = lambda at: F.substring(text, at, size)
    deleted = F.transform(F.sequence(F.lit(1), size), lambda at: F.concat(head(at), tail(at + 1)))
    replaced = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda at: F.transform(symbols, lambda s: F.concat(head(at), s, tail(at + 1)))))
    inserted = F.flatten(F.transform(F.sequence(F.lit(1), size + 1), lambda at: F.transform(symbols, lambda s: F.concat(head(at), s, tail(at)))))
    return F.array_distinct(F.concat(deleted, replaced, inserted))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each word of ``words`` (word, n; every word once) with each word one edit away."""
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a short table lists many strings
    small = words.repartition(tasks).select("word", "n", reduced("word").alias("_reduced"))
    listed = small.select("word", "n", F.explode(one_edit_around(F.col("_reduced"))).alias("_around")).select(
        "word", "n", F.xxhash64("_around").alias("_key"))
    filed = small.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64("_reduced").alias("_key"))
    return listed.join(filed, "_key").where(F.levenshtein("word", "near", 1) == 1).drop("_key").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for the words of ``forms`` (word, form): the last word that following the forms leads to.

    Each round doubles the distance followed.
    """
    spark = forms.sparkSession
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = stage(spark, steps.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "spelling-roots")
        if steps.where("_moved").isEmpty():
            return steps.drop("_moved")
        steps = steps.drop("_moved")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: float = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of at least ``min_letters`` letters and ``min_count`` occurrences.

    ``n_near`` is how many such words are one edit away; ``form`` and ``form_n`` are null where none is frequent enough.
    """
    spark = docs.sparkSession
    words = stage(spark, word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near"))).alias("_best"))
    chosen = words.join(best, "word", "left").withColumn("_fits", -F.col("_best.minus_n") >= times * F.col("n"))
    chosen = stage(spark, chosen.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("_fits"), F.col("_best.near")).alias("form"),
        F.when(F.col("_fits"), -F.col("_best.minus_n")).alias("form_n")), "spelling-forms")
    roots = follow_forms(chosen.where(F.col("form").isNotNull()))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
