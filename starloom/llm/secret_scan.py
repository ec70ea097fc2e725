"""Credentials in texts: passwords and tokens that are assigned, access keys, long hexadecimal keys and known key formats.

Rules are regular expressions. Running each over each text is slow, so texts are first indexed by
the trigrams that the rules cannot do without, block by block inside each task, and a rule runs only
on the texts its trigram query leaves. A rule without mandatory trigrams runs on every text.

Defined cases: a null or empty text has no finds; every row is scanned, repeated ones as well; texts of any length are scanned
whole; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.trigrams import TrigramIndex, trigram_query

BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``least`` is the fewest characters that ``group`` of a match must have."""

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    least: int = 1


# A private key reaches to its END line. Where that is missing, it is the header fields and lines of base64 that follow, the last
# of which may be short. Line ends may be escaped and lines quoted, as in source code.
_KEY_GAP = r"""(?:[\s"'>,+]|\\+[nrt])*+"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----|"
    rf"(?:{_KEY_GAP}[A-Za-z-]+:\x20[^\r\n\\]*+)*+(?:{_KEY_GAP}[A-Za-z0-9+/=]{{16,}}+)++(?:(?<!=){_KEY_GAP}[A-Za-z0-9+/=]++)?|)")

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


class Scanner:
    """The rules with their compiled expressions, trigram queries and index."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0)),
                       trigram_query(rule.pattern)) for rule in rules]
        self.index = TrigramIndex(query for *_, query in self.rules)

    def scan(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """For each text its finds (kind, start, end) in code points, by start and then in the rules' order."""
        postings = self.index.postings(texts)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        decoded: dict[int, str] = {}
        for order, (rule, expression, query) in enumerate(self.rules):
            for k in self.index.candidates(query, postings).nonzero()[0].tolist():
                text = decoded.get(k)
                if text is None:
                    text = decoded[k] = texts[k].decode("utf-8", "replace")
                found[k] += [(m.start(), order, m.end()) for m in expression.finditer(text)
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [[(self.rules[order][0].kind, start, end) for start, order, end in sorted(finds)] for finds in found]


@cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _blocks(texts: pd.Series) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text or b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """An array of (kind, start, end) for each secret in ``text``, by start and then in the order of ``rules``."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": kind, "start": start, "end": end} for kind, start, end in finds]
                             for block in _blocks(batch) for finds in _scanner(rules).scan(block)], dtype=object)

    return scan.asNondeterministic()(text.cast("binary"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, secrets) for every document."""
    return docs.select("doc_id", secrets(F.col("text"), rules).alias("secrets"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; overlapping secrets get one mark."""

    @F.pandas_udf("string")
    def redacted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = []
            for block in _blocks(batch):
                for text, finds in zip(block, _scanner(rules).scan(block)):
                    plain, kept, at = text.decode("utf-8", "replace"), [], 0
                    for _, start, end in finds:
                        if start >= at:
                            kept += [plain[at:start], mark]
                        at = max(at, end)
                    out.append("".join([*kept, plain[at:]]))
            yield pd.Series(out, dtype=object)

    text = F.col("text")
    return docs.withColumn("text", F.when(text.isNotNull(), redacted(text.cast("binary"))))
