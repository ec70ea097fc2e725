"""Names of the fields a flat sale record carries, grouped by the table they feed."""

from __future__ import annotations

# The 50 fields of one flat sale, in the order the CSV header lists them.
SALE_FIELDS: tuple[str, ...] = (
    "id", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "sale_quantity", "sale_total_price",
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
    "product_name", "product_category", "product_price", "product_quantity", "pet_category",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
)

# Fields the producer adds to every message: the source file's index and the global sale id.
STREAM_FIELDS: tuple[str, ...] = ("stream_file_index", "stream_sale_id")

MESSAGE_FIELDS: tuple[str, ...] = SALE_FIELDS + STREAM_FIELDS

INT_FIELDS: tuple[str, ...] = ("customer_age", "sale_quantity", "product_quantity")
BIGINT_FIELDS: tuple[str, ...] = ("product_reviews",)
DOUBLE_FIELDS: tuple[str, ...] = ("product_price", "product_weight", "product_rating", "sale_total_price")
KEY_SOURCE_FIELDS: tuple[str, ...] = ("id", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id")

# Free-text fields: every sale field that is neither an id, a date nor a number.
TEXT_FIELDS: tuple[str, ...] = tuple(
    f for f in SALE_FIELDS
    if f not in KEY_SOURCE_FIELDS + INT_FIELDS + BIGINT_FIELDS + DOUBLE_FIELDS
)

CUSTOMER_ATTRS: tuple[str, ...] = (
    "first_name", "last_name", "age", "email", "country", "postal_code",
    "pet_type", "pet_name", "pet_breed",
)
SELLER_ATTRS: tuple[str, ...] = ("first_name", "last_name", "email", "country", "postal_code")
PRODUCT_ATTRS: tuple[str, ...] = (
    "product_name", "product_category", "product_price", "product_quantity", "pet_category",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date",
)
STORE_ATTRS: tuple[str, ...] = (
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
)
SUPPLIER_ATTRS: tuple[str, ...] = (
    "supplier_name", "supplier_contact", "supplier_phone", "supplier_address",
    "supplier_city", "supplier_country",
)
FACT_COLUMNS: tuple[str, ...] = (
    "sale_id", "date_key", "customer_id", "seller_id", "product_id", "store_key",
    "supplier_email", "sale_quantity", "sale_total_price",
)
