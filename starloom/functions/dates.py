"""Sale date parsing and the yyyymmdd date key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import col_of, ident, strip_controls_sql

# month '/' day '/' year: month and day are digit runs (leading zeros allowed), the year four digits.
MDY = r"^0*([0-9]{1,2})/0*([0-9]{1,2})/([0-9]{4})\z"
DEFAULT_DATE_SQL = "DATE'1970-01-01'"


def date_part_sqls(stripped: str) -> tuple[str, str, str]:
    """Month, day and year of stripped month/day/year text, as int expressions (null if no match)."""
    return tuple(f"try_cast(nullif(regexp_extract({stripped}, r'{MDY}', {i}), '') AS INT)" for i in (1, 2, 3))


def sale_date_sql(m: str, d: str, y: str) -> str:
    """Date from month, day and year; days past the month's end clamp to its last day.
    Anything invalid (no match, month 13, day 32) gives 1970-01-01."""
    return (
        f"CASE WHEN {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 "
        f"THEN make_date({y}, {m}, least({d}, day(last_day(make_date({y}, {m}, 1))))) "
        f"ELSE {DEFAULT_DATE_SQL} END"
    )


def parse_sale_date(c: str) -> Column:
    """Date of a month/day/year text column; see ``sale_date_sql``."""
    m, d, y = date_part_sqls(strip_controls_sql(ident(c)))
    return F.expr(sale_date_sql(f"({m})", f"({d})", f"({y})"))


def date_key(d: Column | str) -> Column:
    """yyyymmdd integer key of a date."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_part_columns_sql(d: str) -> dict[str, str]:
    """The dim_date columns of a date expression: key, date and calendar parts as smallint."""
    return {
        "date_key": f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INT)",
        "full_date": d,
        "year_num": f"CAST(year({d}) AS SMALLINT)",
        "month_num": f"CAST(month({d}) AS SMALLINT)",
        "day_num": f"CAST(day({d}) AS SMALLINT)",
    }
