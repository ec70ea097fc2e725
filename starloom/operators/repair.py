"""Repairing a stored star until every constraint of its schema holds, without losing a sale.

Keys are cut to the schema's width and the date dimension takes its parts from its keys. Then facts without a
readable date get the default one, a repeated key keeps one of its rows, and dimension rows that facts name but
nobody stored are added with empty attributes. Each of these three repairs is logged by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.audit import MAX_KEY_WIDTH, integrity_audit
from starloom.operators.merge import read_star, write_star
from starloom.operators.star import FACT_SALES, SALES_STAR, Star

DEFAULT_DATE_KEY = 19700101
WIDE_KEYS = ("store_key", "supplier_email")


class RepairError(RuntimeError):
    pass


def calendar_date(key: Column) -> Column:
    """The date of a yyyymmdd number, or null if there is no such day."""
    text = F.lpad(key.cast("string"), 8, "0")
    parts = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(key.between(0, 99991231), parts.try_cast("date"))


def _with_date_parts(dates: DataFrame) -> DataFrame:
    """``dates`` with every other column derived from date_key."""
    day = calendar_date(F.col("date_key"))
    parts = {"full_date": day, "year_num": F.year(day), "month_num": F.month(day), "day_num": F.dayofmonth(day)}
    return dates.withColumns({c: part.cast(dates.schema[c].dataType) for c, part in parts.items()})


def _log(table: str, key: str, repair: str, rows: DataFrame) -> DataFrame:
    """Log rows from (key, rows)."""
    return rows.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_text"),
                       F.lit(repair).alias("repair"), F.col("rows").cast("bigint").alias("rows"))


def repair_star(stored: Star, path: str) -> DataFrame:
    """Write the repaired tables to ``path/<table>`` and return the log: (table_name, key_text, repair, rows).

    ``rows`` counts the stored rows that a repair concerns. Fails if the written star still breaks a constraint.
    """
    rows = F.count(F.lit(1)).alias("rows")
    tables = {name: df.withColumns({c: F.substring(c, 1, MAX_KEY_WIDTH) for c in WIDE_KEYS if c in df.columns})
              for name, df in stored.items()}
    tables["dim_date"] = _with_date_parts(tables["dim_date"]).where(F.col("full_date").isNotNull())
    undated = calendar_date(F.col("date_key")).isNull()
    facts = tables["fact_sales"]
    log = [_log("fact_sales", "sale_id", "default_date", facts.where(undated).groupBy("sale_id").agg(rows))]
    default = F.lit(DEFAULT_DATE_KEY).cast(facts.schema["date_key"].dataType)
    facts = tables["fact_sales"] = facts.withColumn("date_key", F.when(undated, default).otherwise(F.col("date_key")))

    repaired = {}
    for spec in SALES_STAR:
        key, table = spec.key[0], tables[spec.name]
        log.append(_log(spec.name, key, "repeated_key", table.groupBy(key).agg(rows).where("rows > 1")))
        repaired[spec.name] = table.dropDuplicates([key])
    for column, name, key in FACT_SALES.references:
        # Facts are counted by key first, so that a key on many of them is one row in the join.
        named = facts.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(key)).agg(rows)
        missing = named.join(tables[name].select(key), key, "left_anti")
        log.append(_log(name, key, "missing_row", missing))
        added = missing.select(*[(F.col(c) if c == key else F.lit(None)).cast(f.dataType).alias(c)
                                 for c, f in zip(tables[name].columns, tables[name].schema)])
        repaired[name] = repaired[name].unionByName(_with_date_parts(added) if name == "dim_date" else added)

    write_star(Star(**repaired), path)
    broken = integrity_audit(read_star(facts.sparkSession, path)).where("violations > 0").collect()  # a row per constraint
    if broken:
        raise RepairError(f"constraints still broken: {broken}")
    return reduce(DataFrame.unionByName, log)
