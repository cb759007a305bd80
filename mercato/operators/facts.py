"""Delivered orders and items: the base of every revenue and review report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.timefn import floor_days, month_key
from mercato.operators.cleaning import latest_review_scores, product_categories
from mercato.functions.sqltext import DELAY, DELIVERED_ITEMS_CTE, LATEST_REVIEWS_CTE, PRODUCT_CATEGORY_CTE
from mercato.schemas import MONEY_SUM

DELIVERED = "delivered"


def delivered_orders(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status is exactly ``status``."""
    return orders.filter(F.col("order_status") == F.lit(status))


def order_delay(orders: DataFrame) -> DataFrame:
    """``order_id``, purchase time and floored ``delay_days`` and
    ``delivery_days``."""
    delivered = F.col("order_delivered_customer_date")
    return orders.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        floor_days(delivered, F.col("order_estimated_delivery_date")).alias("delay_days"),
        floor_days(delivered, F.col("order_purchase_timestamp")).alias("delivery_days"),
    )


def order_revenue(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """One row per delivered order with items: ``order_id``, ``customer_id``,
    ``order_purchase_timestamp``, ``revenue`` (sum of item prices) and ``items``.

    Items are summed per order before the join, so the join and every later
    aggregate see one row per order instead of one per item. Order ids are
    unique in the orders table, so a count of these rows counts orders.
    """
    per_order = items.groupBy("order_id").agg(
        F.sum("price").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("items")
    )
    base = delivered_orders(orders, status).select("order_id", "customer_id", "order_purchase_timestamp")
    return base.join(per_order, "order_id")


def delivered_items(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Item rows of delivered orders, with the order's customer and purchase time."""
    base = delivered_orders(orders, status).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    return base.join(items, "order_id")


def delivered_item_facts(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    status: str = DELIVERED,
) -> DataFrame:
    """One wide row per delivered item with its person, state, month, English
    category, seller, delay and latest review score (null without review).

    Items, orders and latest reviews all join on ``order_id``, so they share
    one hash partitioning; the dimension joins follow.
    """
    base = delivered_items(orders, items, status).join(latest_review_scores(reviews), "order_id", "left")
    people = customers.select("customer_id", "customer_unique_id", "customer_state")
    shops = sellers.select("seller_id", "seller_state")
    joined = (
        base.join(people, "customer_id")
        .join(product_categories(products, translation), "product_id")
        .join(shops, "seller_id")
    )
    return joined.select(
        "order_id",
        "order_item_id",
        "customer_unique_id",
        "customer_state",
        month_key(F.col("order_purchase_timestamp")).alias("purchase_month"),
        "category",
        "seller_id",
        "seller_state",
        "price",
        "freight_value",
        floor_days(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias(
            "delay_days"
        ),
        "review_score",
    )


# ---------------------------------------------------------------- the same results as SQL (DuckDB)

DELIVERED_ITEM_FACTS_SQL = f"""
WITH {LATEST_REVIEWS_CTE},
{PRODUCT_CATEGORY_CTE},
{DELIVERED_ITEMS_CTE}
SELECT d.order_id, d.order_item_id, c.customer_unique_id, c.customer_state,
       strftime(d.order_purchase_timestamp, '%Y-%m') AS purchase_month, pc.category,
       d.seller_id, s.seller_state, d.price, d.freight_value, {DELAY} AS delay_days, r.review_score
FROM delivered_items d
JOIN customers c ON c.customer_id = d.customer_id
JOIN product_category pc ON pc.product_id = d.product_id
JOIN sellers s ON s.seller_id = d.seller_id
LEFT JOIN latest_reviews r ON r.order_id = d.order_id
"""
