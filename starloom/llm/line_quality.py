"""Document quality from a linear-chain conditional random field over lines.

Every line with a word is good or bad. How likely depends on the line's own features, on those of the
line before and after it, and on the neighbours' labels. The forward and the backward pass give
each line's chance of being good; weighted by the lines' lengths, these add up to the document's share
of good text, which a logistic curve turns into the chance that a reader would call the document good.

The field is fitted to labelled documents, each of whose lines takes the document's label: at most
``TRAINING_DOCS`` of them, chosen by a hash of their id, and of each at most ``TRAINING_LINES`` lines in a row, from a place
that a checksum of the text chooses. Scores are always those of whole texts.

Defined cases: a null or empty text, or one of white space alone, counts as one empty line and gets a
score like any other; of repeated rows each is scored; without a labelled document of either kind every
score is the share of good ones, or 0.5; other columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCS = 4000
TRAINING_LINES = 100
STEPS = 150
_SETS = tuple(s.encode() for s in (string.ascii_uppercase, string.digits, "#*$%&|<>", "!?", ".,;:", "/@_=+~^\\{}[]()\"'`-"))
N_FEATURES = 3 * (len(_SETS) + 7)


def _line_features(line: bytes, words: list[bytes], repeated: bool) -> list[float]:
    size, n = len(line) or 1, len(words) or 1
    distinct = len(set(words)) / n
    return [
        1.0, *[(len(line) - len(line.translate(None, chars))) / size for chars in _SETS], repeated,
        distinct if n > 8 else 1.0, min(size / n, 20.0) / 10, min(len(max(words, key=len, default=b"")), 60) / 20,
        min(n, 50) / 50, 1.0 if n < 4 else 0.0,
    ]


def text_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line with a word, its neighbours' included, and the lines' lengths in bytes."""
    lines = [(line, words) for line in (text or b"").split(b"\n") if (words := line.split())] or [(b"", [])]
    seen, own = set(), []
    for line, words in lines:
        own.append(_line_features(line, words, line in seen))
        seen.add(line)
    own = np.array(own)
    edge = np.zeros((1, own.shape[1]))
    features = np.hstack((own, np.vstack((edge, own[:-1])), np.vstack((own[1:], edge))))
    return features, np.array([max(1, len(line)) for line, _ in lines], float)


def excerpt(text: bytes | None, max_lines: int) -> bytes | None:
    """The text, or ``max_lines`` lines in a row of a longer one."""
    lines = (text or b"").split(b"\n")
    spare = len(lines) - max_lines
    if spare <= 0:
        return text
    start = crc32(text) % (spare + 1)
    return b"\n".join(lines[start:start + max_lines])


@dataclass(frozen=True)
class LineModel:
    """Feature weights for a good line, scores of the four label pairs (before, after), and the final curve."""

    weights: np.ndarray
    pairs: np.ndarray
    slope: float
    offset: float

    def good_share(self, features: np.ndarray, sizes: np.ndarray) -> float:
        """The length-weighted chance of the lines to be good. Both passes carry odds, which cannot underflow."""
        (bad_bad, bad_good), (good_bad, good_good) = np.exp(self.pairs).tolist()
        own = np.exp(np.clip(features @ self.weights, -30, 30)).tolist()
        ahead, odds = [own[0]], own[0]
        for here in own[1:]:
            odds = here * (bad_good + odds * good_good) / (bad_bad + odds * good_bad)
            ahead.append(odds)
        back, total = 1.0, 0.0
        for k in range(len(own) - 1, -1, -1):
            both = ahead[k] * back
            total += sizes[k] * both / (1 + both)
            step = own[k] * back
            back = (good_bad + step * good_good) / (bad_bad + step * bad_good)
        return total / float(sizes.sum())

    def score(self, text: bytes | None) -> float:
        return _curve(self.slope * _log_odds(self.good_share(*text_features(text))) + self.offset)


def _curve(x: float) -> float:
    return 1 / (1 + exp(-max(-30.0, min(30.0, x))))


def _log_odds(share):
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = STEPS) -> LineModel:
    """Fit the field to documents (features, line lengths) with labels 0 or 1 by gradient ascent on the likelihood."""
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        return LineModel(np.zeros(N_FEATURES), np.zeros((2, 2)), 0.0, float(_log_odds(share)))
    order = np.argsort([-len(sizes) for _, sizes in documents], kind="stable")  # so the documents with a k-th line come first
    documents, labels = [documents[k] for k in order], labels[order].astype(int)
    lengths = np.array([len(sizes) for _, sizes in documents])
    first = np.r_[0, np.cumsum(lengths)[:-1]]
    x, y = np.vstack([f for f, _ in documents]), np.repeat(labels, lengths)
    active = [int((lengths > k).sum()) for k in range(lengths[0])]
    pair_counts = np.array([[((lengths - 1) * (labels == 0)).sum(), 0], [0, ((lengths - 1) * (labels == 1)).sum()]])
    n, theta = len(labels), np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        own = np.stack((np.zeros(len(x)), x @ theta[:-4]), axis=1)
        pairs = theta[-4:].reshape(2, 2)
        ahead, back = own.copy(), np.zeros_like(own)
        for k in range(1, lengths[0]):
            at = first[:active[k]] + k
            ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + pairs, axis=1)
        for k in range(lengths[0] - 1, 0, -1):
            at = first[:active[k]] + k
            back[at - 1] = np.logaddexp.reduce(pairs + (own[at] + back[at])[:, None, :], axis=2)
        whole = np.repeat(np.logaddexp.reduce(ahead[first + lengths - 1], axis=1), lengths)
        good = np.exp(ahead[:, 1] + back[:, 1] - whole)
        later = np.setdiff1d(np.arange(len(x)), first, assume_unique=True)
        joint = np.exp(ahead[later - 1][:, :, None] + pairs + (own[later] + back[later] - whole[later, None])[:, None, :])
        slope = np.r_[x.T @ (y - good), (pair_counts - joint.sum(axis=0)).ravel()] / n - 1e-3 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta = theta + 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model = LineModel(theta[:-4], theta[-4:].reshape(2, 2), 1.0, 0.0)
    shares = _log_odds(np.array([model.good_share(*d) for d in documents]))
    line = np.stack((shares, np.ones(n)), axis=1)
    curve = np.array([0.5, 0.0])
    for _ in range(25):  # Newton's method, with a little weight on the start so that separable samples stay finite
        p = 1 / (1 + np.exp(-np.clip(line @ curve, -30, 30)))
        curve = curve + np.linalg.solve((line.T * (p * (1 - p))) @ line + 0.1 * np.eye(2),
                                        line.T @ (labels - p) - 0.1 * (curve - [0.5, 0.0]))
    return LineModel(model.weights, model.pairs, float(curve[0]), float(curve[1]))


def learn(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, max_lines: int = TRAINING_LINES) -> LineModel:
    """Fit the field to ``max_docs`` of the documents that ``labels`` (doc_id, quality) names at most, and ``max_lines`` lines of each.

    Labels are chosen before texts are read; tasks turn the chosen texts into features, and only these reach the driver.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "quality").limit(max_docs)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_features(excerpt(t, max_lines)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype(str), "quality": batch["quality"],
                                "features": [f.astype(np.float32).tobytes() for f, _ in found], "sizes": [s.tobytes() for _, s in found]})

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "quality", "text")
    rows = sample.mapInPandas(features, "doc_id string, quality int, features binary, sizes binary").toPandas().sort_values(["doc_id", "features"])
    return fit([(np.frombuffer(f, np.float32).reshape(-1, N_FEATURES).astype(float), np.frombuffer(s)) for f, s in zip(rows["features"], rows["sizes"])],
               rows["quality"].to_numpy(int))


def quality_score(text: Column, model: LineModel) -> Column:
    """The chance, from 0 to 1, that a text would be labelled good."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(t) for t in batch], dtype=float)

    return score.asNondeterministic()(text.cast("binary"))
