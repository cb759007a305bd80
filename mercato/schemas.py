"""Declared schemas of the raw and clean marketplace tables."""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
TIMESTAMP = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", STRING),
        ("customer_id", STRING),
        ("order_status", STRING),
        ("order_purchase_timestamp", TIMESTAMP),
        ("order_approved_at", TIMESTAMP),
        ("order_delivered_carrier_date", TIMESTAMP),
        ("order_delivered_customer_date", TIMESTAMP),
        ("order_estimated_delivery_date", TIMESTAMP),
    ),
    "customers": _schema(
        ("customer_id", STRING),
        ("customer_unique_id", STRING),
        ("customer_zip_code_prefix", STRING),
        ("customer_city", STRING),
        ("customer_state", STRING),
    ),
    "order_items": _schema(
        ("order_id", STRING),
        ("order_item_id", INT),
        ("product_id", STRING),
        ("seller_id", STRING),
        ("shipping_limit_date", TIMESTAMP),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "payments": _schema(
        ("order_id", STRING),
        ("payment_sequential", INT),
        ("payment_type", STRING),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    "reviews": _schema(
        ("review_id", STRING),
        ("order_id", STRING),
        ("review_score", INT),
        ("review_comment_title", STRING),
        ("review_comment_message", STRING),
        ("review_creation_date", TIMESTAMP),
        ("review_answer_timestamp", TIMESTAMP),
    ),
    "products": _schema(
        ("product_id", STRING),
        ("product_category_name", STRING),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    "sellers": _schema(
        ("seller_id", STRING),
        ("seller_zip_code_prefix", STRING),
        ("seller_city", STRING),
        ("seller_state", STRING),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", STRING),
        ("geolocation_lat", DOUBLE),
        ("geolocation_lng", DOUBLE),
        ("geolocation_city", STRING),
        ("geolocation_state", STRING),
    ),
    "category_translation": _schema(
        ("product_category_name", STRING),
        ("product_category_name_english", STRING),
    ),
}

# The nine raw tables, in the order a delivery is read.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The eight clean tables; the category translation is folded into products.
CLEAN_TABLES: tuple[str, ...] = (
    "customers",
    "sellers",
    "payments",
    "shop_orders",
    "order_items",
    "reviews",
    "products",
    "geolocation",
)

# Columns that hold timestamps without zone, per table.
TIMESTAMP_COLUMNS: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields if isinstance(f.dataType, T.TimestampNTZType))
    for name, schema in RAW_SCHEMAS.items()
    if any(isinstance(f.dataType, T.TimestampNTZType) for f in schema.fields)
}

# Misspelt product columns as delivered, and their corrected names.
PRODUCT_COLUMN_FIXES: dict[str, str] = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}


def _clean_schemas() -> dict[str, T.StructType]:
    raw = RAW_SCHEMAS
    orders = T.StructType(
        raw["shop_orders"].fields
        + [T.StructField("delivery_days", LONG, True), T.StructField("delay_days", LONG, True)]
    )
    products = T.StructType(
        [
            T.StructField(PRODUCT_COLUMN_FIXES.get(f.name, f.name), f.dataType, True)
            for f in raw["products"].fields
        ]
        + [T.StructField("product_category_name_english", STRING, True)]
    )
    geolocation = _schema(
        ("geolocation_zip_code_prefix", STRING),
        ("geolocation_lat", DOUBLE),
        ("geolocation_lng", DOUBLE),
    )
    return {
        "customers": raw["customers"],
        "sellers": raw["sellers"],
        "payments": raw["payments"],
        "shop_orders": orders,
        "order_items": raw["order_items"],
        "reviews": raw["reviews"],
        "products": products,
        "geolocation": geolocation,
    }


CLEAN_SCHEMAS: dict[str, T.StructType] = _clean_schemas()


# The RFM outputs.
RFM_CUSTOMERS_SCHEMA = _schema(
    ("customer_unique_id", STRING),
    ("last_purchase", TIMESTAMP),
    ("frequency", LONG),
    ("monetary", MONEY_SUM),
    ("recency", LONG),
    ("R", INT),
    ("M", INT),
    ("segment", STRING),
)

RFM_SUMMARY_SCHEMA = _schema(
    ("segment", STRING),
    ("customers", LONG),
    ("avg_recency_days", DOUBLE),
    ("avg_orders", DOUBLE),
    ("avg_spend", DOUBLE),
    ("total_revenue", DOUBLE),
    ("customers_pct", DOUBLE),
    ("revenue_pct", DOUBLE),
)
