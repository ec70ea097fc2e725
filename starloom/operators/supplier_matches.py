"""Supplier keys that probably stand for one supplier: their names are equal or one typing error apart.

Two names are one inserted, removed or replaced character apart only if they meet once at most one character is left
out of each. Every distinct name is therefore sent to the digests of itself and of itself without each of its characters,
names that meet are compared, and only the matching ones are joined back to their keys. No name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.staging import stage


def comparable_name(name: str) -> Column:
    """The name in lower case, each run of white space as one space, none at its ends."""
    return F.trim(F.lower(F.regexp_replace(name, r"[ \t\n\x0B\f\r]+", " ")))


def _meeting_places(name: str) -> Column:
    """Digests of the name and of the name without each of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.xxhash64(
        F.concat(F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.length(name)))))
    return F.array_distinct(F.array_append(shorter, F.xxhash64(name)))


def supplier_matches(suppliers: DataFrame) -> DataFrame:
    """Pairs of keys in ``suppliers`` (supplier_email, supplier_name) whose names match, and the ``edits`` between the names (0 or 1).

    The key that sorts first is ``supplier_a``. Suppliers without a name match nothing; matches are not carried on.
    """
    named = stage(suppliers.sparkSession, suppliers.select("supplier_email", comparable_name("supplier_name").alias("name"))
                  .where("name <> ''"), "supplier-names")
    places = named.select("name").distinct().select("name", F.explode(_meeting_places("name")).alias("place"))
    near = (places.select(F.col("name").alias("name_a"), "place")
            .join(places.select(F.col("name").alias("name_b"), "place"), "place")
            .where("name_a < name_b").select("name_a", "name_b").distinct()
            .where(F.levenshtein("name_a", "name_b", 1) == 1))
    first = named.select(F.col("supplier_email").alias("a"), F.col("name").alias("name_a"))
    second = named.select(F.col("supplier_email").alias("b"), F.col("name").alias("name_b"))
    equal = first.join(second, F.col("name_a") == F.col("name_b")).where("a < b").select("a", "b", F.lit(0).alias("edits"))
    typos = near.join(first, "name_a").join(second, "name_b").select("a", "b", F.lit(1).alias("edits"))
    return equal.union(typos).select(F.least("a", "b").alias("supplier_a"), F.greatest("a", "b").alias("supplier_b"), "edits")
