"""Customers worth winning back, with what they bought and how it went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.sqltext import DELAY, LATEST_REVIEWS_CTE, PRODUCT_CATEGORY_CTE
from mercato.functions.timefn import floor_days
from mercato.operators.cleaning import latest_review_scores, product_categories
from mercato.operators.facts import delivered_orders
from mercato.operators.rfm import HIGH_VALUE_AT_RISK, RFM_SEGMENTS_SQL


def top_order_category(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """order_id and the category that most of its money went to; of equals the
    first by name. Products that are not in ``products`` are left out."""
    spent = items.select("order_id", "product_id", "price").join(product_categories(products, translation), "product_id")
    sums = spent.groupBy("order_id", "category").agg(F.sum("price").alias("spent"))
    return sums.groupBy("order_id").agg(F.min(F.struct((-F.col("spent")).alias("minus"), "category")).category.alias("top_category"))


def winback_list(
    segments: DataFrame, orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, translation: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per person of the segment of high spenders at risk.

    ``segments`` are per-person RFM rows. Such a person has one delivered order
    with items; state, zip prefix, category, delay and review are that order's.
    """
    persons = segments.where(F.col("segment") == HIGH_VALUE_AT_RISK).select("customer_unique_id", "recency", "monetary")
    accounts = customers.select("customer_id", "customer_unique_id", "customer_state", "customer_zip_code_prefix")
    delay = floor_days(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias("delay_days")
    bought = delivered_orders(orders).select("order_id", "customer_id", delay)
    chosen = persons.join(accounts, "customer_unique_id").join(bought, "customer_id").join(items.select("order_id"), "order_id", "left_semi")
    described = chosen.join(top_order_category(items, products, translation), "order_id", "left").join(latest_review_scores(reviews), "order_id", "left")
    return described.select(
        "customer_unique_id", "recency", "monetary", "customer_state", "customer_zip_code_prefix", "top_category", "delay_days", "review_score"
    )


# ---------------------------------------------------------------- the same results as SQL (DuckDB)

WINBACK_LIST_SQL = f"""
WITH segmented AS ({RFM_SEGMENTS_SQL}),
{LATEST_REVIEWS_CTE},
{PRODUCT_CATEGORY_CTE},
spent AS (
  SELECT i.order_id, p.category, row_number() OVER (PARTITION BY i.order_id ORDER BY SUM(i.price) DESC, p.category) AS place
  FROM order_items i JOIN product_category p ON p.product_id = i.product_id GROUP BY i.order_id, p.category)
SELECT s.customer_unique_id, s.recency, s.monetary, c.customer_state, c.customer_zip_code_prefix, t.category AS top_category,
  {DELAY} AS delay_days, r.review_score
FROM segmented s JOIN customers c ON c.customer_unique_id = s.customer_unique_id
JOIN shop_orders o ON o.customer_id = c.customer_id AND o.order_status = 'delivered'
LEFT JOIN spent t ON t.order_id = o.order_id AND t.place = 1 LEFT JOIN latest_reviews r ON r.order_id = o.order_id
WHERE s.segment = 'High-Value At Risk' AND o.order_id IN (SELECT order_id FROM order_items)
"""
