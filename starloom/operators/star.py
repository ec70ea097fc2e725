"""The star schema as data, and last-write-wins table building and upserts.

Each table is a ``TableSpec``: its key, its columns as expressions over typed
records, whether a stored row may change, and its foreign keys. Building a
table is a projection plus ``latest``: per key, the row of the greatest
``_order`` wins whole (later nulls erase earlier values). ``latest`` is a
grouped ``max_by`` so Spark aggregates partially before the shuffle, which
keeps hot keys (the guest customer, key 0) cheap. Because the winner is the
greatest order value, upserts are associative and idempotent: any split into
batches and any replay give the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.fields import CUSTOMER_ATTRS, PRODUCT_ATTRS, SELLER_ATTRS, STORE_ATTRS, SUPPLIER_ATTRS

ORDER_COL = "_order"


@dataclass(frozen=True)
class TableSpec:
    """One star table: name, key columns, output columns and change policy."""

    name: str
    key: tuple[str, ...]
    columns: tuple[tuple[str, str, T.DataType], ...]  # (output name, record column, type)
    replace: bool = True  # False: a stored row never changes (insert once)
    references: tuple[tuple[str, str, str], ...] = field(default=())  # (column, table, key)

    @property
    def names(self) -> list[str]:
        return [c[0] for c in self.columns]

    @property
    def attributes(self) -> list[str]:
        return [n for n in self.names if n not in self.key]

    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(n, t, nullable=n not in self.key) for n, _, t in self.columns
        ])

    def project(self, records: DataFrame, keep_order: bool = True) -> DataFrame:
        cols = [F.col(src).cast(t).alias(n) for n, src, t in self.columns]
        if keep_order:
            cols.append(F.col(ORDER_COL))
        return records.select(*cols)


_S, _I, _L, _D, _SH = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.ShortType()
_MONEY = T.DecimalType(14, 2)


def _attr_type(name: str) -> T.DataType:
    return {
        "age": _I, "product_price": _D, "product_quantity": _I, "product_weight": _D,
        "product_rating": _D, "product_reviews": _L,
    }.get(name, _S)


DIM_DATE = TableSpec(
    "dim_date", ("date_key",),
    (("date_key", "date_key", _I), ("full_date", "full_date", T.DateType()),
     ("year_num", "year_num", _SH), ("month_num", "month_num", _SH), ("day_num", "day_num", _SH)),
    replace=False,
)
DIM_CUSTOMER = TableSpec(
    "dim_customer", ("customer_id",),
    (("customer_id", "customer_id", _I),)
    + tuple((a, f"t_customer_{a}", _attr_type(a)) for a in CUSTOMER_ATTRS),
)
DIM_SELLER = TableSpec(
    "dim_seller", ("seller_id",),
    (("seller_id", "seller_id", _I),) + tuple((a, f"t_seller_{a}", _S) for a in SELLER_ATTRS),
)
DIM_PRODUCT = TableSpec(
    "dim_product", ("product_id",),
    (("product_id", "product_id", _I),) + tuple((a, f"t_{a}", _attr_type(a)) for a in PRODUCT_ATTRS),
)
DIM_STORE = TableSpec(
    "dim_store", ("store_key",),
    (("store_key", "store_key", _S),) + tuple((a, f"t_{a}", _S) for a in STORE_ATTRS),
)
DIM_SUPPLIER = TableSpec(
    "dim_supplier", ("supplier_email",),
    (("supplier_email", "supplier_key", _S),) + tuple((a, f"t_{a}", _S) for a in SUPPLIER_ATTRS),
)
FACT_SALES = TableSpec(
    "fact_sales", ("sale_id",),
    (("sale_id", "sale_id", _L), ("date_key", "date_key", _I), ("customer_id", "customer_id", _I),
     ("seller_id", "seller_id", _I), ("product_id", "product_id", _I),
     ("store_key", "store_key", _S), ("supplier_email", "supplier_key", _S),
     ("sale_quantity", "t_sale_quantity", _I), ("sale_total_price", "t_sale_total_money", _MONEY)),
    references=(
        ("date_key", "dim_date", "date_key"), ("customer_id", "dim_customer", "customer_id"),
        ("seller_id", "dim_seller", "seller_id"), ("product_id", "dim_product", "product_id"),
        ("store_key", "dim_store", "store_key"), ("supplier_email", "dim_supplier", "supplier_email"),
    ),
)

DIMENSIONS: tuple[TableSpec, ...] = (DIM_DATE, DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER)
SALES_STAR: tuple[TableSpec, ...] = DIMENSIONS + (FACT_SALES,)
SPECS: dict[str, TableSpec] = {s.name: s for s in SALES_STAR}


VALID_COL = "_ok"


def latest(rows: DataFrame, spec: TableSpec, keep_order: bool = False, valid: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``_order`` wins whole.

    For insert-once tables (dim_date) the row with the smallest order wins, so a
    stored row is never replaced; its columns are a function of the key anyway.

    With ``valid`` naming a boolean column, rows where it is false take no part:
    their order is nulled inside the aggregate (``max_by`` skips null
    orderings) and keys left without a valid row are dropped after it. Rejected
    records are excluded this way rather than by a filter below the aggregate,
    because Spark would push such a filter under the JSON decoding and repeat
    the decoding for every field the filter reads.
    """
    key = list(spec.key)
    attrs = spec.attributes
    pick = F.max_by if spec.replace else F.min_by
    extreme = F.max if spec.replace else F.min
    order = F.col(ORDER_COL) if valid is None else F.when(F.col(valid), F.col(ORDER_COL))
    payload = F.struct(*[F.col(a) for a in attrs])
    aggs = [extreme(order).alias("_latest")]
    if attrs:
        aggs.append(pick(payload, order).alias("_row"))
    out = rows.groupBy(*key).agg(*aggs)
    if valid is not None:
        out = out.where(F.col("_latest").isNotNull())
    cols = [F.col(k) for k in key] + [F.col(f"_row.{a}").alias(a) for a in attrs]
    if keep_order:
        cols.append(F.col("_latest").alias(ORDER_COL))
    return out.select(*cols)


def build_table(records: DataFrame, spec: TableSpec, keep_order: bool = False) -> DataFrame:
    """A star table from typed records; records with a reject reason take no part."""
    cols = [f"CAST(`{src}` AS {t.simpleString()}) AS `{n}`" for n, src, t in spec.columns]
    if "_reason" not in records.columns:
        return latest(records.selectExpr(*cols, ORDER_COL), spec, keep_order=keep_order)
    projected = records.selectExpr(*cols, ORDER_COL, f"_reason IS NULL AS {VALID_COL}")
    return latest(projected, spec, keep_order=keep_order, valid=VALID_COL)


def upsert(stored: DataFrame, new_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge new rows (with ``_order``) onto stored rows (with ``_order``) by the table's policy."""
    cols = spec.names + [ORDER_COL]
    return latest(stored.select(*cols).unionByName(new_rows.select(*cols)), spec, keep_order=True)


@dataclass
class Star:
    """The seven tables of a loaded star, as DataFrames."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_supplier: DataFrame
    fact_sales: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(s.name, self.table(s.name)) for s in SALES_STAR]


def build_star(records: DataFrame) -> Star:
    """All seven tables from typed records; records with a reject reason take no part."""
    return Star(**{s.name: build_table(records, s) for s in SALES_STAR})
