"""Text cleaning: empty to null, and stripping of control characters and spaces.

Each rule is written once as Spark SQL expression text (``*_sql`` builders
taking a column expression); the Column functions wrap that text with
``F.expr``. Wide projections pass many such texts to one ``selectExpr``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 at either end, the set Java's String.trim removes.
EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ident(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null_sql(c: str) -> str:
    return f"CASE WHEN {c} <> '' THEN {c} END"


def strip_controls_sql(c: str) -> str:
    return f"regexp_replace({c}, r'{EDGE_CONTROLS}', '')"


def empty_to_null(c: str) -> Column:
    """Null for a null or '' field; any other text is kept exactly as sent."""
    return F.expr(empty_to_null_sql(ident(c)))


def strip_controls(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends of the text."""
    return F.regexp_replace(col_of(c), EDGE_CONTROLS, "")
