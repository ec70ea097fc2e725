"""Joining documents with small tables without moving their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``docs`` has a column of that name."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def join_measured(docs: DataFrame, found: DataFrame, on: str | list[str] | Column, how: str = "left",
                  max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``docs`` with ``found``, a stored table of short rows.

    ``found`` is counted first. Up to ``max_rows`` rows are sent to every task, so
    that no text is shuffled; a larger table takes an ordinary join, whose skewed
    keys adaptive execution splits.
    """
    small = found.limit(max_rows + 1).count() <= max_rows
    return docs.join(F.broadcast(found) if small else found, on, how)
