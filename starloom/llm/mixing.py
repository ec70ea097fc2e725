"""Mixing sources to target weights, by Sainte-Laguë apportionment of equal blocks of words.

Sources share a word budget by weight. No source gives more than ``MAX_REPEATS`` times what it has;
what such sources cannot give goes to the others, again by weight. The budget is counted in blocks of
equally many words: ``BLOCK_WORDS``, or fewer where the smallest target would not fill ``LEAST_BLOCKS`` of these. Blocks go to sources by highest quotient (a source's target over 1, 3, 5, ...). A source's
documents are split by a seeded hash into shards of about ``SHARD_DOCS`` documents, and its blocks go to its
shards in the same way, so each shard knows how many whole blocks to give. Within a shard
documents lie in seeded order and blocks are taken from the start, beginning anew if the shard must give more than it has.

No source, however large, is ordered or summed in one task: only shards are. Everything is built-in
SQL functions, and the same input and seed give the same mix.

Defined cases: a null or empty text has size 0 and is taken 0 words; a null source is a source of its own, ordered last;
each of repeated rows counts; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.joins import unused_name
from starloom.operators.staging import stage

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
LEAST_BLOCKS = 16
SHARD_DOCS = 10_000
SEED = 17


def word_count(text: Column | str = "text") -> Column:
    """How many runs of characters other than ASCII white space a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """(source, place, source_size, docs, target): the words each source is to give.

    ``sizes`` has (source, size). Sources take the weights in turn, by code point with null last. All
    sources below their limit give the same number of words per weight; that level follows from running sums
    over the sources, the soonest exhausted first. The windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")).withColumn(
        "place", F.row_number().over(by_name)).withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1).cast("double")
    ).withColumn("_most", max_repeats * F.col("source_size").cast("double"))
    soonest = Window.orderBy(F.col("_most") / F.col("_weight"), "place")
    whole = Window.partitionBy()
    levels = sources.withColumn("_spent", F.sum("_most").over(soonest) - F.col("_most")).withColumn(
        "_left", F.sum("_weight").over(whole) - F.sum("_weight").over(soonest) + F.col("_weight")).withColumn(
        "_level", (budget * F.sum("source_size").over(whole) - F.col("_spent")) / F.col("_left"))
    # The first source that outlasts the level its turn would set is where the level is.
    levels = levels.withColumn("_at", F.min(F.when(
        F.col("_level") <= F.col("_most") / F.col("_weight"), F.struct(F.col("_most") / F.col("_weight"), "place", "_level")
    )).over(whole)["_level"])
    return levels.select("source", "place", "source_size", "docs", F.coalesce(
        F.least("_most", F.col("_at") * F.col("_weight")), F.col("_most")).alias("target"))


def apportion(parties: DataFrame, votes: str, seats: str, within: Sequence[str] = (), order: Sequence[str] = ()) -> DataFrame:
    """``parties`` with a column ``quota``: whole seats by Sainte-Laguë's highest quotients.

    In each group of the columns ``within``, the number in ``seats`` is shared by ``votes``; ties go by ``order``.
    With n parties, the last seat's quotient lies within n / 2 seats of an even share, so only the
    quotients near that bound are listed and ranked, about four for each party, however many seats there are.
    """
    group = Window.partitionBy(*within)
    total, parts = F.sum(votes).over(group), F.count(F.lit(1)).over(group)
    share = lambda n: F.coalesce(F.try_divide(F.col(votes) * n, total), F.lit(0.0))
    bounded = parties.withColumn(
        "_sure", F.greatest(F.lit(0), F.floor(share(F.col(seats) - parts / 2) - 0.5)).cast("long")).withColumn(
        "_most", (F.floor(share(F.col(seats) + parts / 2) + 0.5) + 1).cast("long")).withColumn(
        "_open", F.col(seats) - F.sum("_sure").over(group))
    ranked = bounded.select("*", F.explode(F.sequence(F.col("_sure") + 1, F.greatest("_most", F.col("_sure") + 1))).alias("_seat")).withColumn(
        "_rank", F.row_number().over(group.orderBy((F.col(votes) / (2 * F.col("_seat") - 1)).desc(), *order)))
    won = F.count_if((F.col("_rank") <= F.col("_open")) & (F.col(votes) > 0))
    return ranked.groupBy(*parties.columns).agg((F.first("_sure") + won).alias("quota"))


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET, max_repeats: float = MAX_REPEATS,
        block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, size, source_size, target, taken, source) for every document, sizes in words.

    ``taken`` is how many words of the document the mix holds, repeats counted: all of it once or more, or its
    beginning where a shard's last block ends.
    """
    spark = docs.sparkSession
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 31)).alias("draw")
    sizes = stage(spark, docs.select("doc_id", "source", word_count().alias("size"), draw), "mix-sizes")
    targets = source_targets(sizes, weights, budget, max_repeats)
    whole = Window.partitionBy()
    smallest = F.floor(F.min(F.when(F.col("target") > 0, F.col("target"))).over(whole) / LEAST_BLOCKS)
    targets = targets.withColumn("_block", F.greatest(F.lit(1), F.least(F.lit(block_words), smallest))).withColumn(
        "_blocks", F.round(F.sum("target").over(whole) / F.col("_block")).cast("long"))
    sources = stage(spark, apportion(targets, "target", "_blocks", order=["place"]).select(
        F.col("source").alias("_name"), "place", "source_size", "target", "_block", F.col("quota").alias("_source_quota"),
        F.ceil(F.col("docs") / SHARD_DOCS).alias("_shards")), "mix-sources")
    placed = sizes.join(sources, F.col("source").eqNullSafe(F.col("_name"))).withColumn(
        "shard", F.floor(F.col("draw") * F.col("_shards") / (1 << 31)))
    shards = placed.groupBy("place", "shard").agg(
        F.sum("size").alias("shard_size"), *[F.first(name).alias(name) for name in ("_source_quota", "_block")])
    quotas = apportion(shards, "shard_size", "_source_quota", ["place"], ["shard"]).select(
        "place", "shard", "shard_size", F.least(F.col("quota") * F.col("_block"), F.floor(max_repeats * F.col("shard_size"))).alias("_give"))
    line = Window.partitionBy("place", "shard").orderBy("draw", "doc_id")
    before = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rest = F.col("_give") - F.col("_passes") * F.col("shard_size")
    return placed.withColumn("_before", before).join(quotas, ["place", "shard"]).withColumn(
        "_passes", F.coalesce(F.floor(F.try_divide("_give", "shard_size")), F.lit(0))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("_passes") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("_before")))).cast("long").alias("taken"), "source")


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of which the mix takes any words, with that number in a column ``taken``.

    Rows that share a doc_id all get the largest number of any of them. A column ``taken`` of ``docs`` is replaced.
    """
    key = unused_name(docs, "id")
    taken = mix(docs, **options).where(F.col("taken") > 0).groupBy(F.col("doc_id").alias(key)).agg(F.max("taken").alias("taken"))
    return docs.drop("taken").join(taken, F.col("doc_id") == F.col(key)).drop(key)
