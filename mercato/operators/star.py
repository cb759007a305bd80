"""A star schema for dashboards: one row per sold item, and the customers,
products, sellers and days that it points to."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.concurrency import in_parallel
from mercato.functions.sqltext import DELAY, DELIVERY, LATEST_REVIEWS_CTE
from mercato.operators.cleaning import delivery_durations, latest_review_scores, translate_categories
from mercato.operators.geo import prefix_centroids

# The fact table's key into each dimension.
DIMENSION_KEYS: dict[str, str] = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_sellers": "seller_id",
    "dim_dates": "date_key",
}


def _date_key(day):
    return (F.year(day) * 10000 + F.month(day) * 100 + F.day(day)).cast("int")


def item_facts(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per item row, whatever its order's status.

    An item whose order is missing stays, with nulls for all that comes from the
    order. Items, orders and latest reviews share one partitioning by order.
    """
    timed = delivery_durations(orders).select(
        "order_id", _date_key(F.col("order_purchase_timestamp")).alias("date_key"), "customer_id", "order_status", "delivery_days", "delay_days"
    )
    joined = items.join(timed, "order_id", "left").join(latest_review_scores(reviews), "order_id", "left")
    return joined.select(
        "order_id", "order_item_id", "date_key", "customer_id", "product_id", "seller_id", "order_status",
        "price", "freight_value", "delivery_days", "delay_days", "review_score",
    )


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row for each known ``key``: of several the one with the greatest
    values, column by column, so that reruns choose alike."""
    others = [c for c in rows.columns if c != key]
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*others)).alias("_row"))
    return best.select(*(F.col(c) if c == key else F.col(f"_row.{c}") for c in rows.columns))


def with_unknown_keys(dimension: DataFrame, key: str, facts: DataFrame, named: Mapping[str, str] | None = None) -> DataFrame:
    """``dimension`` with a row for every key that only ``facts`` knows. Its
    attributes are null but for those in ``named``."""
    used = facts.select(key).where(F.col(key).isNotNull()).distinct()
    unknown = used.join(dimension.select(key), key, "left_anti")
    unknown = unknown.withColumns({c: F.lit(v) for c, v in (named or {}).items()})
    return dimension.unionByName(unknown, allowMissingColumns=True)


def calendar(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase."""
    day = F.col("order_purchase_timestamp").cast("date")
    ends = orders.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("date"))
    return days.select(
        _date_key(F.col("date")).alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.day("date").alias("day"),
        (F.weekday("date") + 1).alias("weekday"),  # Monday is 1
    )


def star_dimensions(tables: Mapping[str, DataFrame], facts: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions by name, one row per key and none missing."""
    geolocation = tables["geolocation"]
    placed = lambda name, prefix: tables[name].join(prefix_centroids(geolocation, prefix), prefix, "left")
    customers = one_row_per_key(placed("customers", "customer_zip_code_prefix"), "customer_id")
    sellers = one_row_per_key(placed("sellers", "seller_zip_code_prefix"), "seller_id")
    products = one_row_per_key(translate_categories(tables["products"], tables["category_translation"]), "product_id")
    return {
        "dim_customers": with_unknown_keys(customers, "customer_id", facts),
        "dim_products": with_unknown_keys(products, "product_id", facts, {"product_category_name_english": "unknown"}),
        "dim_sellers": with_unknown_keys(sellers, "seller_id", facts),
        "dim_dates": calendar(tables["shop_orders"]),
    }


def misfit_keys(facts: DataFrame, dimension: DataFrame, key: str) -> int:
    """How many keys of ``facts`` have no row, or several, in ``dimension``."""
    used = facts.select(key).where(F.col(key).isNotNull()).distinct()
    rows = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return used.join(rows, key, "left").where(F.coalesce("_n", F.lit(0)) != 1).count()


def check_star(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Fail unless every fact key has exactly one dimension row."""
    bad = in_parallel({n: (lambda n=n, d=d: misfit_keys(facts, d, DIMENSION_KEYS[n])) for n, d in dimensions.items()})
    if wrong := {n: k for n, k in bad.items() if k}:
        raise ValueError(f"fact keys without exactly one dimension row: {wrong}")


# ---------------------------------------------------------------- the same results as SQL (DuckDB)

ITEM_FACTS_SQL = f"""
WITH {LATEST_REVIEWS_CTE}
SELECT i.order_id, i.order_item_id, CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INT) AS date_key,
       o.customer_id, i.product_id, i.seller_id, o.order_status, i.price, i.freight_value,
       {DELIVERY} AS delivery_days, {DELAY} AS delay_days, r.review_score
FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id LEFT JOIN latest_reviews r ON r.order_id = i.order_id
"""
