"""Reference SQL for jobs whose result plain SQL can state, kept beside each job's code.

Each text runs over the input tables registered as views under their own names
and is used to check the Spark job against an independent engine.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

REFERENCE_SQL_FILES = {
    "star_integrity_audit": "operators/integrity_audit.sql",
    "resent_messages": "operators/resent_messages.sql",
    "stream_late_messages": "operators/late_records.sql",
    "stream_topic_archive": "streaming/topic_archive.sql",
    "topic_stream_source": "sources/topic_rows.sql",
}


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, REFERENCE_SQL_FILES[name]), encoding="utf-8") as f:
        return f.read()


def stored_star_sql(text: str) -> str:
    """Point star table names at the stored wh_ tables."""
    import re
    return re.sub(r"\b(FROM|JOIN) (dim_\w+|fact_sales)\b", r"\1 wh_\2", text)
