"""Upserting the star into a relational database over JDBC, one transaction per batch.

Spark's JDBC writer only appends or overwrites. So each batch is staged: every
table's rows (already one per key) are written in parallel by the executors to
a staging table, then the driver opens one connection and runs seven
set-based upserts, dimensions first, in a single transaction, and drops the
staging tables. Foreign keys therefore hold at every commit, a failed batch
leaves no trace, and loading the same rows again changes nothing. No row
passes through the driver: it only sends SQL statements.

PostgreSQL gets ``INSERT ... ON CONFLICT``; other databases the standard
``MERGE``. dim_date rows are inserted once and never updated; every other
table replaces the whole row of a key it names again. Table definitions come
from the same specs that build the star, so the DDL and the DataFrames agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.operators.star import DIMENSIONS, FACT_SALES, SALES_STAR, Star, TableSpec

KEY_WIDTH = 512


def sql_type(spec: TableSpec, name: str, t: T.DataType) -> str:
    if isinstance(t, T.StringType):
        return f"VARCHAR({KEY_WIDTH})" if name in spec.key or name in {c for c, _, _ in spec.references} else "TEXT"
    if isinstance(t, T.DecimalType):
        return f"NUMERIC({t.precision},{t.scale})"
    return {
        T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.ShortType: "SMALLINT",
        T.DoubleType: "DOUBLE PRECISION", T.DateType: "DATE",
    }[type(t)]


def create_table_sql(spec: TableSpec) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with the primary key, NOT NULL keys and foreign keys."""
    not_null = set(spec.key) | {c for c, _, _ in spec.references}
    if spec.name == "dim_date":
        not_null |= set(spec.names)
    cols = [f"{n} {sql_type(spec, n, t)}{' NOT NULL' if n in not_null else ''}" for n, _, t in spec.columns]
    cols.append(f"PRIMARY KEY ({', '.join(spec.key)})")
    if spec.name == "dim_date":
        cols.append("UNIQUE (full_date)")
    cols += [f"FOREIGN KEY ({c}) REFERENCES {table} ({key})" for c, table, key in spec.references]
    return f"CREATE TABLE IF NOT EXISTS {spec.name} (\n  " + ",\n  ".join(cols) + "\n)"


def upsert_sql(spec: TableSpec, stage: str, dialect: str = "postgresql") -> str:
    """One set-based statement moving a staging table's rows into the target table."""
    names = spec.names
    attrs = spec.attributes
    col_list = ", ".join(names)
    if dialect == "postgresql":
        conflict = ", ".join(spec.key)
        action = "DO NOTHING" if not spec.replace or not attrs else \
            "DO UPDATE SET " + ", ".join(f"{a} = EXCLUDED.{a}" for a in attrs)
        return f"INSERT INTO {spec.name} ({col_list}) SELECT {col_list} FROM {stage} ON CONFLICT ({conflict}) {action}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in spec.key)
    insert = f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({', '.join('s.' + n for n in names)})"
    update = "" if not spec.replace or not attrs else \
        "WHEN MATCHED THEN UPDATE SET " + ", ".join(f"{a} = s.{a}" for a in attrs) + " "
    return f"MERGE INTO {spec.name} t USING {stage} s ON {on} {update}{insert}"


def stage_name(spec: TableSpec, batch_id: int) -> str:
    return f"{spec.name}__stage_{batch_id}"


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def create_star_tables(spark: SparkSession, url: str, properties: dict[str, str]) -> None:
    """Create the seven tables if absent (dimensions before the fact that references them)."""
    conn = _connection(spark, url, properties)
    try:
        stmt = conn.createStatement()
        for spec in SALES_STAR:
            stmt.execute(create_table_sql(spec))
    finally:
        conn.close()


def upsert_batch(spark: SparkSession, star: Star, url: str, properties: dict[str, str], batch_id: int = 0,
                 dialect: str = "postgresql", partitions: int | None = None) -> None:
    """Stage each table in parallel, then apply all seven upserts in one transaction."""
    specs = DIMENSIONS + (FACT_SALES,)
    staged = []
    try:
        for spec in specs:
            rows = star.table(spec.name).select(*spec.names)
            if partitions:
                rows = rows.repartition(partitions)
            staged.append(stage_name(spec, batch_id))
            rows.write.mode("overwrite").option("batchsize", "10000").jdbc(url, staged[-1], properties=properties)
        _in_transaction(spark, url, properties, [upsert_sql(spec, stage_name(spec, batch_id), dialect) for spec in specs])
    finally:
        _in_transaction(spark, url, properties, [f"DROP TABLE IF EXISTS {name}" for name in staged])


def _in_transaction(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run all statements, or none if one fails."""
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for statement in statements:
                stmt.execute(statement)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
    finally:
        conn.close()


def read_fact(spark: SparkSession, url: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, FACT_SALES.name, properties=properties)
