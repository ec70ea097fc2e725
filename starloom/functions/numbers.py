"""Lenient number typing of text fields.

A null or '' field is null. Any other text is stripped of U+0000..U+0020 at
both ends. A plain (optionally signed) run of ASCII digits is read as an
integer and gives 0 when it overflows the target type. Other text is read as a
decimal floating-point number (exponent, 'NaN' and 'Infinity' allowed); for
integer targets NaN gives 0 and other values are truncated toward zero and
saturated at the type's range. Text that is no number gives 0.

The rules are SQL expression text over column expressions, so a wide
projection computes the stripped text, the digit-run flag and the parsed
double once per field and derives every typed value from them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import ident, strip_controls_sql

# An optionally signed run of ASCII digits.
DIGITS = r"^[+-]?[0-9]+\z"
# A decimal floating-point literal, or the spellings NaN and Infinity.
DECIMAL_FLOAT = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def parsed_double_sql(stripped: str) -> str:
    """Double of already stripped text, or null when the text is no decimal number."""
    return (
        f"CASE WHEN {stripped} RLIKE r'^[+-]?NaN\\z' THEN double('NaN') "
        f"WHEN {stripped} RLIKE r'{DECIMAL_FLOAT}' THEN try_cast({stripped} AS DOUBLE) END"
    )


def digit_run_sql(stripped: str) -> str:
    return f"({stripped} RLIKE r'{DIGITS}')"


def integral_sql(raw: str, stripped: str, digits: str, dbl: str, spark_type: str) -> str:
    """Lenient integer from its parts: raw text, stripped text, digit-run flag, parsed double."""
    lo, hi = _RANGES[spark_type]
    zero = f"CAST(0 AS {spark_type})"
    return (
        f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN CAST(NULL AS {spark_type}) "
        f"WHEN {digits} THEN coalesce(try_cast({stripped} AS {spark_type}), {zero}) "
        f"WHEN {dbl} IS NULL OR isnan({dbl}) THEN {zero} "
        f"WHEN {dbl} >= CAST('{float(hi)!r}' AS DOUBLE) THEN CAST('{hi}' AS {spark_type}) "
        f"WHEN {dbl} <= CAST('{float(lo)!r}' AS DOUBLE) THEN CAST('{lo}' AS {spark_type}) "
        f"ELSE CAST({dbl} AS {spark_type}) END"
    )


def double_sql(raw: str, dbl: str) -> str:
    """Lenient double from the raw text and its parsed double."""
    return f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN CAST(NULL AS DOUBLE) ELSE coalesce({dbl}, 0.0D) END"


def _integral(c: str, spark_type: str) -> Column:
    raw = ident(c)
    s = strip_controls_sql(raw)
    return F.expr(integral_sql(raw, s, digit_run_sql(s), f"({parsed_double_sql(s)})", spark_type))


def lenient_int(c: str) -> Column:
    """Lenient 32-bit integer of a text column (see module doc)."""
    return _integral(c, "int")


def lenient_bigint(c: str) -> Column:
    """Lenient 64-bit integer of a text column (see module doc)."""
    return _integral(c, "bigint")


def lenient_double(c: str) -> Column:
    """Lenient double: null for null or '', 0.0 for text that is no decimal number."""
    raw = ident(c)
    return F.expr(double_sql(raw, f"({parsed_double_sql(strip_controls_sql(raw))})"))


def money_sql(d: str) -> str:
    """decimal(14,2) of a double from its shortest decimal rendering, ties away from zero;
    null for NaN, infinite or too large values (caught earlier as bad totals)."""
    return f"CASE WHEN NOT isnan({d}) THEN try_cast({d} AS DECIMAL(14,2)) END"


def bad_total_sql(d: str) -> str:
    """True when a non-null lenient double cannot be stored as decimal(14,2) money."""
    return f"({d} IS NOT NULL AND (isnan({d}) OR try_cast({d} AS DECIMAL(14,2)) IS NULL))"


def money(c: str) -> Column:
    return F.expr(money_sql(ident(c)))


def is_bad_total(c: str) -> Column:
    return F.expr(bad_total_sql(ident(c)))
