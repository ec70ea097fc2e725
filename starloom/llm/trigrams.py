"""Boolean trigram queries for regular expressions, and a trigram index over a block of texts.

Any text that a regular expression matches must hold certain strings of three bytes. The query
of an expression is a list of clauses, all of which must hold; a clause is a list of alternatives,
one of which must hold; an alternative is a set of trigrams, all of which must occur. Letter case is
ignored on both sides, which can only add candidates. An expression without such strings has an empty query,
which every text satisfies.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import product
from re import _constants as sre  # the standard library's own reading of an expression
from re import _parser as parser

import numpy as np

MAX_STRINGS = 64
_CHUNK = 1 << 20

Query = list[list[frozenset[bytes]]]


def _strings(node) -> set[str] | None:
    """All strings that a part of an expression can match, or None if they are many."""
    kind, value = node
    if kind is sre.LITERAL:
        return {chr(value).lower()}
    if kind is sre.AT:
        return {""}
    if kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is sre.SUBPATTERN:
        return _joined(value[-1])
    if kind is sre.BRANCH:
        parts = [_joined(part) for part in value[1]]
        return None if None in parts else _few(set().union(*parts))
    if kind is sre.MAX_REPEAT and value[1] is not sre.MAXREPEAT and value[1] <= 4:
        once = _joined(value[2])
        if once is not None:
            return _few({"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)})
    return None


def _few(strings: set[str]) -> set[str] | None:
    return strings if len(strings) <= MAX_STRINGS else None


def _joined(nodes: Iterable) -> set[str] | None:
    strings: set[str] | None = {""}
    for node in nodes:
        more = _strings(node)
        strings = None if more is None else _few({a + b for a in strings for b in more})
        if strings is None:
            return None
    return strings


def _clause(strings: set[str]) -> list[frozenset[bytes]]:
    """What one of the strings asks for; empty if one of them is too short to ask for anything."""
    asked = {frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in (x.encode() for x in strings)}
    if frozenset() in asked:
        return []
    return sorted((a for a in asked if not any(b < a for b in asked)), key=sorted)


def trigram_query(pattern: str) -> Query:
    """The trigrams that any match of ``pattern`` needs."""
    clauses, run = [], {""}

    def close() -> None:
        nonlocal run
        clauses.append(_clause(run))
        run = {""}

    def walk(nodes: Iterable) -> None:
        nonlocal run
        for node in nodes:
            kind, value = node
            strings = _strings(node)
            longer = None if strings is None else _few({a + b for a in run for b in strings})
            if longer is not None:
                run = longer
                continue
            close()
            if strings is not None:
                run = strings
            elif kind is sre.SUBPATTERN:
                walk(value[-1])
            elif kind is sre.MAX_REPEAT and value[0] > 0:
                walk(value[2])
                close()

    walk(parser.parse(pattern, re.ASCII))
    close()
    return [clause for clause in clauses if clause]


class TrigramIndex:
    """Postings of the trigrams that some queries name, over one block of texts at a time."""

    def __init__(self, queries: Iterable[Query]):
        named = sorted({t for query in queries for clause in query for part in clause for t in part})
        self.rows = {t: k for k, t in enumerate(named)}
        self.table = np.full(1 << 24, -1, np.int16)
        for t, k in self.rows.items():
            self.table[int.from_bytes(t, "big")] = k

    def postings(self, texts: list[bytes]) -> np.ndarray:
        """A row for each named trigram, with the texts that hold it."""
        found = np.zeros((len(self.rows), len(texts)), bool)
        joined = np.frombuffer(b"\0".join(texts).lower() + b"\0\0", np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts])
        for at in range(0, len(joined) - 2, _CHUNK):
            part = joined[at:at + _CHUNK + 2].astype(np.int32)
            rows = self.table[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
            places = np.flatnonzero(rows >= 0)
            found[rows[places], np.searchsorted(ends, places + at, side="right")] = True
        return found

    def candidates(self, query: Query, postings: np.ndarray) -> np.ndarray:
        """The texts that satisfy ``query``: postings intersected within an alternative and between clauses."""
        fits = np.ones(postings.shape[1], bool)
        for clause in query:
            fits &= np.logical_or.reduce([postings[[self.rows[t] for t in part]].all(axis=0) for part in clause])
        return fits
