"""Near-duplicate documents by SimHash, with candidates from the pigeonring principle.

A document's fingerprint has 64 bits, each the majority of that bit in the hashes of its
word shingles. Documents link when their fingerprints differ in few bits, and everything
that links connects one group.

Fingerprints are cut into eight segments laid in a ring. If two of them differ in at most t
bits, then from some segment on, every chain of l segments differs in at most l * t / 8 bits.
For t = 3 the first two segments of such a chain are therefore equal, and among the next three
at most one differs. Each fingerprint is filed under what that leaves equal, for every start and
every segment that may differ, and only fingerprints filed together are compared: first by the
budgets of the growing chain, then in full. This loses no link.

Defined cases: a null or empty text, or one of white space alone, has fingerprint zero and links
like any other; copies share a fingerprint and are compared once; a text of fewer words than a shingle
is one shingle; of repeated rows each is returned; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.joins import unused_name
from starloom.operators.clusters import component_labels
from starloom.operators.staging import stage

SEGMENTS = 8
SEGMENT_BITS = 8
SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one text, ASCII letters in lower case, as an unsigned number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = words if width == 1 else map(b" ".join, zip(*(words[k:] for k in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        bits = np.unpackbits(hashes[at:at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every document."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], np.uint64).astype(np.int64))

    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint"))


def _rotated(bits: Column, start: int) -> Column:
    by = start * SEGMENT_BITS
    return bits if not by else F.shiftrightunsigned(bits, by).bitwiseOR(F.shiftleft(bits, 64 - by))


def _mask(segments: list[int]) -> int:
    """The bits of the segments, as a signed long."""
    mask = sum(((1 << SEGMENT_BITS) - 1) << (s * SEGMENT_BITS) for s in segments)
    return mask - (1 << 64) if mask >> 63 else mask


def _filing_masks(max_bits: int) -> list[int]:
    """The parts of a chain that must be equal: its free start, and all but one segment of what may hold one difference."""
    free = sum(length * max_bits < SEGMENTS for length in range(1, SEGMENTS + 1))
    single = sum(length * max_bits < 2 * SEGMENTS for length in range(1, SEGMENTS + 1))
    if free == single:
        return [_mask(list(range(free)))]
    return [_mask([s for s in range(single) if s != out]) for out in range(free, single)]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (low, high) between distinct fingerprints that differ in at most ``max_bits`` bits (1 to 7).

    ``prints`` has one row per fingerprint in a column ``fingerprint``. A link may come more than once.
    """
    if not 1 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 1 to {SEGMENTS - 1}")
    bits = F.col("fingerprint")
    masks = _filing_masks(max_bits)
    filed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(start * len(masks) + k).cast("short").alias("part"), _rotated(bits, start).bitwiseAND(F.lit(mask)).alias("key"))
        for start in range(SEGMENTS) for k, mask in enumerate(masks)])).alias("_f")).select("fingerprint", "_f.*")
    low, high = filed.alias("low"), filed.alias("high")
    turn = f"(low.part div {len(masks)}) * {SEGMENT_BITS}"
    differ = "(low.fingerprint ^ high.fingerprint)"
    ring = F.expr(f"shiftrightunsigned({differ}, int({turn})) | shiftleft({differ}, int(64 - {turn}))")
    within = F.lit(True)
    for length in range(2, SEGMENTS + 1):  # the whole ring is the full comparison
        chain = ring if length == SEGMENTS else ring.bitwiseAND(F.lit(_mask(list(range(length)))))
        within &= F.bit_count(chain) <= length * max_bits // SEGMENTS
    return low.join(high, (F.col("low.part") == F.col("high.part")) & (F.col("low.key") == F.col("high.key"))
                    & (F.col("low.fingerprint") < F.col("high.fingerprint")) & within
                    ).select(F.col("low.fingerprint").alias("low"), F.col("high.fingerprint").alias("high"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint as 16 hexadecimal digits, component_id) for every document.

    ``component_id`` is the smallest doc_id that a chain of links reaches, the document itself included.
    """
    spark = docs.sparkSession
    prints = stage(spark, fingerprints(docs, shingle_words), "simhash")
    distinct = stage(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash-distinct")
    labels = component_labels(near_links(distinct, max_bits))
    grouped = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("label", "fingerprint").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    by_print = grouped.join(smallest, "label").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without those whose group holds a smaller doc_id; columns are unchanged."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    copy = unused_name(docs, "copy")
    copies = groups.where(F.col("doc_id") > F.col("component_id")).select(F.col("doc_id").alias(copy))
    return docs.join(copies, F.col("doc_id") == F.col(copy), "left_anti")
