"""Column expressions that clean, type and key sale fields.

The rules are written as Spark SQL expression text so that wide projections
can compute them with one ``selectExpr`` per stage; the Column functions here
wrap the same text for use on single columns. Everything runs inside Spark's
generated code, in batch and streaming plans alike.
"""

from starloom.functions.text import empty_to_null, strip_controls
from starloom.functions.numbers import lenient_bigint, lenient_double, lenient_int, money
from starloom.functions.dates import date_key, parse_sale_date
from starloom.functions.keys import (
    entity_key,
    file_index_from_name,
    global_sale_id,
    resolve_sale_id,
    store_key,
    supplier_key,
)

__all__ = [
    "empty_to_null", "strip_controls", "lenient_int", "lenient_bigint", "lenient_double",
    "money", "parse_sale_date", "date_key", "entity_key", "file_index_from_name",
    "global_sale_id", "resolve_sale_id", "store_key", "supplier_key",
]
