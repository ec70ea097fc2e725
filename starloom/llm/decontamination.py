"""Documents that contain passages of a benchmark, by greedy string tiling.

Texts are compared as words, without letter case and ASCII punctuation. In scripts that put no spaces between words, such as
Chinese, Japanese and Thai, each character counts as a word. Seeds are runs of ``SEED_WORDS`` words; an item of fewer words is
itself a seed, so it is found where it stands whole. The Karp-Rabin hash of every run of every document is looked up in a
bitmap of the benchmark's hashes, whose size is fixed however large the benchmark is; what
passes is joined with the benchmark's seeds on the words themselves, so a shared hash never
counts as a match. For each document and item that share seeds, the longest match of words
not yet used is marked as a tile, again and again, until none as long as a seed is left (``TILE_CHARACTERS`` for an item
mostly in characters, since five of those are often shared by chance).
An item counts as leaked when tiles cover enough of it. Since tiles may lie in any order, passages that
were rearranged are found as well. An item shorter than a tile, such as a single common word, is reported wherever it stands, but costs only those
documents their place in the corpus that consist mostly of it.

Defined cases: null and empty texts match nothing; an item of one or a few words leaks into every document that
holds these words in a row; an item_id that occurs more than once stands for each of its texts; of repeated documents each is reported once;
other columns are ignored.
"""

from __future__ import annotations

import heapq
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.joins import join_measured, unused_name
from starloom.llm.words import run_hashes, word_hashes
from starloom.operators.staging import stage

SEED_WORDS = 5
TILE_CHARACTERS = 12  # about as much text as the words of a seed
MIN_COVERAGE = 0.5
BITMAP_BITS = 22

_PLAIN = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(),
                         (string.ascii_lowercase + " " * len(string.punctuation)).encode())


#: Thai, Lao, Tibetan, Myanmar, Khmer, kana, bopomofo and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u2e80-\u2fdf\u3005-\u3007\u3040-\u312f\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
_UNSPACED_MARKS = re.compile("[\u3000-\u3004\u3008-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def plain_words(text: bytes | None) -> list[bytes]:
    plain = (text or b"").translate(_PLAIN)
    if not plain.isascii():
        characters = plain.decode("utf-8", "surrogateescape")
        if _UNSPACED.search(characters):
            characters = _UNSPACED.sub(r" \g<0> ", _UNSPACED_MARKS.sub(" ", characters))
            plain = characters.encode("utf-8", "surrogateescape")
    return plain.split()


def _tile_words(words: list[bytes]) -> int:
    """The fewest words that a tile of an item must have, unless the item itself is shorter."""
    characters = sum(_UNSPACED.match(word.decode("utf-8", "replace")) is not None for word in words)
    return TILE_CHARACTERS if 2 * characters > len(words) else SEED_WORDS


def _slots(hashes: np.ndarray, length: int) -> np.ndarray:
    """The place in the bitmap of each run of ``length`` words."""
    return (run_hashes(hashes, length) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """One row per item text and distinct seed: item_id, item (a number for the text), item_words,
    tile_words, seed_words, seed, slot, places."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item_id, item, text in zip(batch["item_id"], batch["item"], batch["text"]):
                words = plain_words(text)
                places: dict[bytes, list[int]] = {}
                length = min(SEED_WORDS, len(words))
                slots = _slots(word_hashes(words), length) if words else []
                for at in range(len(slots)):
                    places.setdefault(b" ".join(words[at:at + length]), []).append(at)
                least = _tile_words(words)
                rows += [(item_id, item, len(words), least, length, seed, slots[at[0]], at) for seed, at in places.items()]
            yield pd.DataFrame(rows, columns=["item_id", "item", "item_words", "tile_words", "seed_words", "seed", "slot", "places"])

    items = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item"), F.col("text").cast("binary").alias("text"))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return items.distinct().mapInPandas(
        cut, f"item_id {id_type}, item long, item_words int, tile_words int, seed_words int, seed binary, slot long, places array<int>")


def document_seeds(docs: DataFrame, bitmaps: dict[int, bytes]) -> DataFrame:
    """(doc_id, doc_words, place, seed) of the documents' runs whose hash is in the bitmap for their number of words.

    Runs shorter than ``SEED_WORDS`` are whole items, of which a document's first is enough.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {length: np.frombuffer(bitmap, np.uint8) for length, bitmap in bitmaps.items()}
        for batch in batches:
            ids, sizes, places, seeds = [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = plain_words(text)
                hashes = word_hashes(words)
                for length, bits in known.items():
                    slots = _slots(hashes, length)
                    found = [(at, b" ".join(words[at:at + length]))
                             for at in np.flatnonzero(bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).tolist()]
                    if length < SEED_WORDS:
                        found = [(at, seed) for seed, at in {seed: at for at, seed in reversed(found)}.items()]
                    ids += [doc_id] * len(found)
                    sizes += [len(words)] * len(found)
                    places += [at for at, _ in found]
                    seeds += [seed for _, seed in found]
            yield pd.DataFrame({"doc_id": ids, "doc_words": sizes, "place": places, "seed": seeds})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        cut, f"doc_id {id_type}, doc_words int, place int, seed binary")


def tiles(matches: list[tuple[int, list[int]]], seed_words: int = SEED_WORDS, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in the document, place in the item, words) of ``least`` words or more from the seeds two texts share.

    ``matches`` has each place of the document where a shared seed starts, in order, with its places in the item.
    """
    runs, growing, last = [], {}, None
    for place, others in [*matches, (-1, [])]:
        before, growing = growing, {}
        if last is not None and place == last + 1:
            growing = {other: before.pop(other - 1) for other in others if other - 1 in before}
        runs += [(-(last - start + seed_words), start, end - (last - start)) for end, start in before.items()
                 if last - start + seed_words >= least]
        growing |= {other: place for other in others if other not in growing}
        last = place
    heapq.heapify(runs)
    used_here, used_there, found = set(), set(), []
    while runs:
        size, here, there = heapq.heappop(runs)
        free = [here + k not in used_here and there + k not in used_there for k in range(-size)]
        if all(free):
            found.append((here, there, -size))
            used_here.update(range(here, here - size))
            used_there.update(range(there, there - size))
            continue
        start = 0
        for k, open_ in enumerate([*free, False]):  # what is left of a match that a longer one has cut
            if not open_:
                if k - start >= least:
                    heapq.heappush(runs, (start - k, here + start, there + start))
                start = k + 1
    return found


def _tiled(matches: Column, seed_words: Column, least: Column) -> Column:
    """The number of tiles and the words they cover, from an array of (place, places)."""

    @F.pandas_udf("n_tiles int, covered_words int")
    def tiled(pairs: pd.Series, seed_words: pd.Series, least: pd.Series) -> pd.DataFrame:
        found = [tiles(sorted((m["place"], list(m["places"])) for m in pair), *sizes) for pair, *sizes in zip(pairs, seed_words, least)]
        return pd.DataFrame({"n_tiles": [len(f) for f in found], "covered_words": [sum(size for *_, size in f) for f in found]})

    return tiled.asNondeterministic()(matches, seed_words, least)


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, item_words, n_tiles, covered_words, coverage, tile_words, doc_words) where tiles cover ``min_coverage`` of the item."""
    spark = docs.sparkSession
    seeds = stage(spark, benchmark_seeds(benchmark), "benchmark-seeds")
    bitmaps = {}
    for length, slots in seeds.select("seed_words", "slot").distinct().toPandas().groupby("seed_words")["slot"]:  # at most one row per bit
        bits = np.zeros(1 << BITMAP_BITS, bool)
        bits[slots.to_numpy(np.int64)] = True
        bitmaps[int(length)] = np.packbits(bits, bitorder="little").tobytes()
    shared = document_seeds(docs, bitmaps).distinct().join(seeds, "seed")
    pairs = shared.groupBy("doc_id", "item_id", "item", "item_words", "tile_words", "seed_words").agg(
        F.collect_list(F.struct("place", "places")).alias("matches"), F.max("doc_words").alias("doc_words"))
    # Seeds cover at most SEED_WORDS words each, so pairs with too few of them need no tiling.
    likely = pairs.where(F.size("matches") * SEED_WORDS >= min_coverage * F.col("item_words"))
    tiled = _tiled(F.col("matches"), F.col("seed_words"), F.least("tile_words", "item_words"))
    return likely.select("doc_id", "item_id", "item_words", tiled.alias("_t"), "tile_words", "doc_words").select(
        "doc_id", "item_id", "item_words", "_t.*", (F.col("_t.covered_words") / F.col("item_words")).alias("coverage"), "tile_words", "doc_words"
    ).where(F.col("coverage") >= min_coverage)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged.

    An item shorter than a tile counts only where it is more than half of the document.
    """
    leaked = unused_name(docs, "leaked")
    telling = (F.col("item_words") >= F.col("tile_words")) | (2 * F.col("covered_words") > F.col("doc_words"))
    leaks = stage(docs.sparkSession, leaked_items(docs, benchmark, min_coverage).where(telling).select(
        F.col("doc_id").alias(leaked)).distinct(), "leaked-documents")
    return join_measured(docs, leaks, F.col("doc_id") == F.col(leaked), "left_anti")
