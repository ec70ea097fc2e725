"""Token counts of texts under a unigram model, computed over a trie of their pre-tokens.

A text is split into pre-tokens (words with their leading blank, numbers, punctuation, white
space), and each is cut into the pieces of a vocabulary whose chances multiply to the most. The vocabulary is a
public rank file; a piece's chance follows from its rank by Zipf's law. All distinct pre-tokens of a block of texts
are walked in order, as the branches of a trie: the best score of every prefix is computed once and serves
all pre-tokens that share it, and the number of pieces at each pre-token's end is kept for every later occurrence.

Defined cases: a null or empty text has 0 tokens; every byte is a piece, so any text can be cut; equal scores
take fewer pieces; of repeated rows each is counted; other columns are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from math import log

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_CHARS = 1 << 20
KEPT_COUNTS = 300_000  # counts that a task remembers between blocks; forgetting them costs time, not accuracy


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The pieces of a rank file (lines of a piece in base 64 and its rank); by default one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def piece_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """The logarithm of each piece's chance: 1 / (rank + 256), normalised, with a rank past the last for single bytes without one."""
    ranks = {bytes([b]): len(ranks) for b in range(256)} | ranks
    whole = log(sum(1 / (rank + 256) for rank in ranks.values()))
    return {piece: -log(rank + 256) - whole for piece, rank in ranks.items()}


class TrieCounter:
    """Piece counts of pre-tokens. ``scores`` must hold every single byte."""

    def __init__(self, scores: dict[bytes, float]):
        # Every ending of a piece, with the score of those that are pieces: a search for pieces that end at
        # a place can stop at the first string that is no ending.
        self.endings = {piece[k:]: None for piece in scores for k in range(1, len(piece))} | scores

    def count(self, tokens: Iterable[bytes]) -> dict[bytes, int]:
        """How many pieces the best cut of each of the distinct ``tokens`` has."""
        counts, before = {}, b""
        path = [(0.0, 0)]  # for each prefix of the branch: its best score and, negative, that cut's pieces
        for token in sorted(tokens):
            shared = len(os.path.commonprefix((before, token)))
            del path[shared + 1:]
            for end in range(shared + 1, len(token) + 1):
                best = (float("-inf"), 0)
                for start in range(end - 1, -1, -1):
                    score = self.endings.get(token[start:end], 0)
                    if score == 0:
                        break
                    if score is not None:
                        best = max(best, (path[start][0] + score, path[start][1] - 1))
                path.append(best)
            counts[token] = -path[-1][1]
            before = token
        return counts


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens) for every document."""
    spark: SparkSession = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(piece_scores(ranks))  # as large as the rank file, whatever the corpus

    def blocks(texts: pd.Series) -> Iterator[list[str]]:
        block, size = [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                yield block
                block, size = [], 0
        yield block

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter, split = TrieCounter(vocabulary.value), regex.compile(PRE_TOKEN)
        known: dict[str, int] = {}
        for batch in batches:
            totals = []
            for block in blocks(batch):
                cut = [split.findall(text) for text in block]
                new = {token.encode("utf-8", "surrogatepass"): token for found in cut for token in set(found).difference(known)}
                known |= {new[token]: n for token, n in counter.count(new).items()}
                totals += [sum(map(known.__getitem__, found)) for found in cut]
                if len(known) > KEPT_COUNTS:
                    known = {}
            yield pd.Series(totals, dtype="int64")

    return docs.select("doc_id", tokens("text").alias("n_tokens"))
