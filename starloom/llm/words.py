"""Words of a text as bytes, their hashes, and hashes of runs of words.

A word is a run of bytes other than the six ASCII white-space characters, which
is how ``bytes.split()`` cuts. Texts reach these functions as UTF-8 bytes, so
nothing is decoded that need not be.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
_STEP = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier, so that no hash bits are lost


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash for each word, the same in every process."""
    return (np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)) * _STEP


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, by their first word's position; none for shorter texts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total = (total ^ (total >> np.uint64(29))) * _STEP + hashes[k:k + n]
    return total


def covered(starts: np.ndarray, length: int, n: int) -> int:
    """How many of ``n`` positions lie in a run of ``length`` that begins at one of the distinct ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + length] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:n])))


def repeated(hashes: np.ndarray) -> np.ndarray:
    """The positions whose value occurs at two or more of them."""
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return np.empty(0, np.int64)
    again = again[np.r_[True, again[1:] != again[:-1]]]
    place = np.searchsorted(again, hashes)
    return np.flatnonzero(again[np.minimum(place, len(again) - 1)] == hashes)
