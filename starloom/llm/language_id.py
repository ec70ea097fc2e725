"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent runs of one to three letters, most frequent first, with word
boundaries counted as a letter. A language's profile comes from labelled texts; a document's from its whole
text. Their distance adds up how far each of the document's n-grams is out of place in the
language's profile, and the nearest language wins (Cavnar and Trenkle, 1994).

Profiles are learnt from at most ``DOCS_PER_LANGUAGE`` labelled documents of each language, chosen by a
hash of their id; every language that has any labelled text gets a profile.

Defined cases: a null or empty text, or one without a letter, is ``und`` with score 0; ties go to the language that sorts
first; of repeated rows each is returned; without labelled texts every document is ``und``; other columns are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_GRAMS = 400
DOCS_PER_LANGUAGE = 300
UNDETERMINED = "und"
_CHUNK = 1 << 20
_BITS = np.uint64(21)  # enough for any code point
_BOUNDARY = 1  # not 0, so that n-grams of different lengths never have the same number


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or ``_BOUNDARY`` if it is no letter."""
    table = np.full(sys.maxunicode + 1, _BOUNDARY, np.uint64)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as numbers in ascending order, and how often each occurs."""
    grams, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for at in range(0, len(text), _CHUNK):  # two characters of the part before complete the n-grams across the cut
        part = text[max(0, at - 2):at + _CHUNK]
        letters = _letters()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")]
        ends = np.array([_BOUNDARY], np.uint64)
        letters = np.concatenate((ends[at > 0:], letters, ends[at + _CHUNK < len(text):]))
        old = 2 if at else 0
        pairs = (letters[:-1] << _BITS) | letters[1:]
        triples = (pairs[:-1] << _BITS) | letters[2:]
        found = np.sort(np.concatenate((
            letters[old:][letters[old:] > _BOUNDARY],
            pairs[old // 2:][(letters[:-1] + letters[1:])[old // 2:] > 2 * _BOUNDARY],
            triples[letters[1:-1] > _BOUNDARY],
        )))
        if len(found):
            starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            sizes = np.diff(np.r_[starts, len(found)])
            if len(grams):
                grams, back = np.unique(np.concatenate((grams, found[starts])), return_inverse=True)
                counts = np.bincount(back, np.concatenate((counts, sizes))).astype(np.int64)
            else:
                grams, counts = found[starts], sizes
    return grams, counts


def profile(text: str, size: int = PROFILE_GRAMS) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first, ties by the n-gram's number."""
    grams, counts = gram_counts(text)
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """The languages' profiles, with each known n-gram's rank in every one of them."""

    def __init__(self, ranked: dict[str, np.ndarray]):
        self.languages = sorted(ranked)
        self.grams = np.unique(np.concatenate([np.empty(0, np.uint64), *ranked.values()]))
        self.ranks = np.full((len(self.grams) + 1, len(ranked)), -1, np.int64)  # the last row is for unknown n-grams
        for k, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, ranked[language]), k] = np.arange(len(ranked[language]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: how much of the greatest possible distance is missing."""
        found = profile(text or "")
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        place = np.searchsorted(self.grams, found)
        known = np.append(self.grams, 0)[place] == found
        ranks = self.ranks[np.where(known, place, len(self.grams))]
        away = np.where(ranks < 0, PROFILE_GRAMS, np.abs(ranks - np.arange(len(found))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return self.languages[best], 1.0 - float(away[best]) / (PROFILE_GRAMS * len(found))


def learn_profiles(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Profiles:
    """Profiles from ``labelled`` (doc_id, text, lang); rows with a null lang or text teach nothing.

    The sample is drawn before any text moves: languages are counted, then each keeps the share of ids, by
    hash, that gives about the wanted number. Only ranked n-grams reach the driver, one short row for each sampled document's
    language and n-gram, added up by Spark.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}  # a row for each language
    if not counts:
        return Profiles({})
    spark = labelled.sparkSession
    shares = spark.createDataFrame([(k, min(1.0, docs_per_language / n)) for k, n in counts.items()], "_lang string, _share double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # Languages too rare for their share to be sure of a document are those that keep all of them.
    sample = labelled.join(F.broadcast(shares), (F.col("lang") == F.col("_lang")) & (draw <= F.col("_share"))).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                grams, sizes = gram_counts(text)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": sizes})

    ranked = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = ranked.groupBy("lang").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram"))), 1, PROFILE_GRAMS)
                                     .alias("top"))
    return Profiles({row["lang"]: np.array([g["gram"] for g in row["top"]], np.uint64) for row in top.collect()})


def language(text: Column, profiles: Profiles) -> Column:
    """A struct (lang_pred, score) for a text."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([profiles.nearest(t) for t in batch], columns=["lang_pred", "score"])

    return identify.asNondeterministic()(text)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, lang_pred, score) for every document."""
    return docs.select("doc_id", language(F.col("text"), profiles).alias("_l")).select("doc_id", "_l.*")
