"""Cleaning: typed timestamps, delivery durations, one review per order,
corrected product columns, English categories and zip-prefix centroids."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.sqltext import DELAY, DELIVERY, LATEST_REVIEWS_CTE
from mercato.functions.timefn import floor_days, parse_timestamp_text
from mercato.schemas import CLEAN_SCHEMAS, PRODUCT_COLUMN_FIXES, RAW_SCHEMAS, TIMESTAMP_COLUMNS


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the named text columns into timestamps without zone.

    Missing or empty text stays missing; malformed text fails the job.
    Columns that are already timestamps pass through unchanged.
    """
    types = dict(df.dtypes)
    todo = {c: parse_timestamp_text(F.col(c), c) for c in columns if types.get(c) == "string"}
    return df.withColumns(todo) if todo else df


def parse_table_timestamps(name: str, df: DataFrame) -> DataFrame:
    """Parse the timestamp columns a raw table declares."""
    return parse_timestamps(df, TIMESTAMP_COLUMNS.get(name, ()))


def delivery_durations(orders: DataFrame) -> DataFrame:
    """Add ``delivery_days`` (delivered minus purchased) and ``delay_days``
    (delivered minus estimated) as floored whole days; null if an end is null."""
    delivered = F.col("order_delivered_customer_date")
    return orders.withColumns(
        {
            "delivery_days": floor_days(delivered, F.col("order_purchase_timestamp")),
            "delay_days": floor_days(delivered, F.col("order_estimated_delivery_date")),
        }
    )


# Review fields that decide which review of an order is the latest, in order:
# an undated answer beats any date, then the later answer, then the higher
# review id, the higher score and the later creation date.
REVIEW_PRECEDENCE = (
    "review_answer_timestamp",
    "review_id",
    "review_score",
    "review_creation_date",
)


def review_rank(columns: Iterable[str] = ()) -> Column:
    """A struct whose maximum over an order's reviews is its latest review.

    Extra ``columns`` ride along after the deciding fields, so rows that tie
    on every deciding field are still picked deterministically.
    """
    extra = [c for c in columns if c not in REVIEW_PRECEDENCE and c != "order_id"]
    return F.struct(
        F.col("review_answer_timestamp").isNull().alias("_undated"),
        *[F.col(c) for c in REVIEW_PRECEDENCE],
        *[F.col(c) for c in extra],
    )


def review_rank_type(columns: Iterable[str] = ()) -> T.StructType:
    """The type of ``review_rank(columns)`` over the declared reviews schema."""
    schema = RAW_SCHEMAS["reviews"]
    extra = [c for c in columns if c not in REVIEW_PRECEDENCE and c != "order_id"]
    return T.StructType(
        [T.StructField("_undated", T.BooleanType(), False)]
        + [T.StructField(c, schema[c].dataType, True) for c in (*REVIEW_PRECEDENCE, *extra)]
    )


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Keep one review per order: the latest by ``REVIEW_PRECEDENCE``.

    Runs as one aggregation on ``order_id`` with map-side combining, so exact
    copies and repeated reviews collapse before the shuffle.
    """
    cols = reviews.columns
    latest = reviews.groupBy("order_id").agg(F.max(review_rank(cols)).alias("_latest"))
    return latest.select(*[F.col(c) if c == "order_id" else F.col(f"_latest.{c}").alias(c) for c in cols])


def latest_review_scores(reviews: DataFrame) -> DataFrame:
    """``order_id`` and the score of its latest review, for joins."""
    latest = reviews.groupBy("order_id").agg(F.max(review_rank()).alias("_latest"))
    return latest.select("order_id", F.col("_latest.review_score").alias("review_score"))


def rename_product_columns(products: DataFrame) -> DataFrame:
    """Correct the two misspelt product column names, keeping column order."""
    fixes = {old: new for old, new in PRODUCT_COLUMN_FIXES.items() if old in products.columns}
    return products.withColumnsRenamed(fixes) if fixes else products


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add ``product_category_name_english``: the exact-match translation,
    else the original name, else 'unknown'. The original keeps its nulls."""
    renamed = rename_product_columns(products)
    names = translation.select(
        F.col("product_category_name").alias("_category"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = renamed.join(names, renamed["product_category_name"] == names["_category"], "left")
    english = F.coalesce(F.col("_english"), F.col("product_category_name"), F.lit("unknown"))
    return joined.select(*renamed.columns, english.alias("product_category_name_english"))


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """``product_id`` and its English ``category``, for joins."""
    return translate_categories(products, translation).select(
        "product_id", F.col("product_category_name_english").alias("category")
    )


def geolocation_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per non-null zip prefix, every row counted.

    Coordinates are summed as decimals: a sum of doubles depends on the order
    in which tasks finish, and reruns would differ in the last digits.
    """
    prefix = "geolocation_zip_code_prefix"
    mean = lambda c: F.avg(F.col(c).cast("decimal(28,14)")).cast("double").alias(c)
    return (
        geolocation.filter(F.col(prefix).isNotNull())
        .groupBy(prefix)
        .agg(mean("geolocation_lat"), mean("geolocation_lng"))
    )


def clean_catalog(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Nine raw tables in, eight clean tables out, all lazy.

    Customers, sellers, payments and order items pass unchanged; orders gain
    durations; reviews keep one per order; products gain English categories;
    geolocation becomes one centroid per prefix.
    """
    typed = {name: parse_table_timestamps(name, df) for name, df in raw.items()}
    return {
        "customers": typed["customers"],
        "sellers": typed["sellers"],
        "payments": typed["payments"],
        "shop_orders": delivery_durations(typed["shop_orders"]),
        "order_items": typed["order_items"],
        "reviews": latest_review_per_order(typed["reviews"]),
        "products": translate_categories(typed["products"], typed["category_translation"]),
        "geolocation": geolocation_centroids(typed["geolocation"]),
    }


# ---------------------------------------------------------------- the same results as SQL (DuckDB)

DELIVERY_DURATIONS_SQL = f"""
SELECT *, {DELIVERY} AS delivery_days, {DELAY} AS delay_days FROM shop_orders
"""

LATEST_REVIEW_PER_ORDER_SQL = f"""
WITH {LATEST_REVIEWS_CTE}
SELECT * FROM latest_reviews
"""

_PRODUCT_COLUMNS = ", ".join(
    f"{c} AS {PRODUCT_COLUMN_FIXES[c]}" if c in PRODUCT_COLUMN_FIXES else c
    for c in RAW_SCHEMAS["products"].fieldNames()
)

RENAME_PRODUCT_COLUMNS_SQL = f"""
SELECT {_PRODUCT_COLUMNS} FROM products
"""

TRANSLATE_CATEGORIES_SQL = f"""
SELECT p.*, COALESCE(t.product_category_name_english, p.product_category_name, 'unknown')
         AS product_category_name_english
FROM ({RENAME_PRODUCT_COLUMNS_SQL}) p
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
"""

GEOLOCATION_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, AVG(geolocation_lat) AS geolocation_lat, AVG(geolocation_lng) AS geolocation_lng
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
"""

CLEAN_TABLE_SQL = {
    "customers": "SELECT * FROM customers",
    "sellers": "SELECT * FROM sellers",
    "payments": "SELECT * FROM payments",
    "shop_orders": DELIVERY_DURATIONS_SQL,
    "order_items": "SELECT * FROM order_items",
    "reviews": LATEST_REVIEW_PER_ORDER_SQL,
    "products": TRANSLATE_CATEGORIES_SQL,
    "geolocation": GEOLOCATION_CENTROIDS_SQL,
}

CLEAN_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS n_rows, "
    f"CAST({len(CLEAN_SCHEMAS[name].fields)} AS INTEGER) AS n_cols FROM ({sql})"
    for name, sql in CLEAN_TABLE_SQL.items()
)
